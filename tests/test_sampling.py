import pytest
from pyspark.sql import functions as F

from fleetrisk.ml import sampling
from fleetrisk.plans import evaluation, evaluation_sql
from tests.support import assert_matches_sql, pairwise_auc, sorted_rows


def create_labelled_df(spark, num_drivers, num_positives):
    label = (F.col("id") < num_positives).cast("int").alias("label")
    return spark.range(num_drivers).select(
        F.col("id").cast("string").alias("driver"), label
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_stratified_split_is_70_30_per_task_and_class(spark, request, data):
    data_dir = request.getfixturevalue(data)
    split_df = evaluation.stratified_split(spark, data_dir)
    labels_sql = f"SELECT * EXCLUDE (weight) FROM ({evaluation_sql.BALANCED_WEIGHTS})"
    assert_matches_sql(split_df.drop("is_test"), data_dir, labels_sql)
    for *_, class_size, test_size in (
        split_df.groupBy("task", "label")
        .agg(F.count("*"), F.count_if("is_test"))
        .collect()
    ):
        assert abs(test_size - 0.3 * class_size) <= 0.5 + 1e-9


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    drivers_df = create_labelled_df(spark, 3000, 700)
    split_rows = sorted_rows(sampling.stratified_split(drivers_df, "label"))
    assert split_rows == sorted_rows(
        sampling.stratified_split(drivers_df.repartition(13), "label")
    )
    assert split_rows != sorted_rows(
        sampling.stratified_split(drivers_df, "label", seed=43)
    )
    assert pairwise_auc(
        [int(row[0]) for row in split_rows], [row[2] for row in split_rows]
    ) == pytest.approx(0.5, abs=0.03)


def test_two_driver_class_appears_in_both_train_and_test(spark):
    split_df = sampling.stratified_split(create_labelled_df(spark, 4, 2), "label")
    assert sorted_rows(split_df.drop("driver")) == [
        (0, False),
        (0, True),
        (1, False),
        (1, True),
    ]


def test_fold_sizes_are_balanced_within_each_class(spark):
    folds_df = sampling.stratified_folds(
        create_labelled_df(spark, 60_007, 7), "label", 5
    )
    fold_sizes = sorted_rows(folds_df.groupBy("label", "fold").count())
    assert fold_sizes[:5] == [(0, fold, 12_000) for fold in range(5)]
    assert sorted(size for _, _, size in fold_sizes[5:]) == [1, 1, 1, 2, 2]


def test_balanced_weights(spark):
    def get_class_weights(drivers_df):
        return sorted_rows(
            sampling.balanced_weights(drivers_df, "label").drop("driver").distinct()
        )

    assert get_class_weights(create_labelled_df(spark, 10, 2)) == [(0, 0.625), (1, 2.5)]
    assert get_class_weights(create_labelled_df(spark, 3, 0)) == [(0, 1.0)]
