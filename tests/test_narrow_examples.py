"""Training scans the examples many times, so they are pruned to the columns it needs."""

from pyspark.sql import functions as F

from fleetrisk.ml import classifiers, selection, tasks
from fleetrisk.ml.examples import prepare_holdout_examples
from fleetrisk.plans import models, summaries
from fleetrisk.scratch import materialize
from tests.support import assert_same_rows
from tests.test_large_fits import TASK, create_synthetic_drivers_df


def test_best_model_trains_on_pruned_columns_and_scores_full_rows(spark, monkeypatch):
    drivers_df = create_synthetic_drivers_df(spark, 300).withColumn(
        "routes", F.lit("10, 2, 36A")
    )
    fit_inputs = []

    def spy_fit(examples, task):
        fit_inputs.append(examples)
        return classifiers.fit_logistic(examples, task)

    monkeypatch.setattr(selection, "CANDIDATES", {"Logistic Regression": spy_fit})
    scored_df = selection.fit_best_model(drivers_df, TASK).scored
    required_cols = ["driver", TASK.label, *TASK.features, "is_test"]
    assert [df.columns for df in fit_inputs] == [required_cols, required_cols]
    assert (
        fit_inputs[-1].collect()
        == prepare_holdout_examples(drivers_df, TASK).select(*required_cols).collect()
    )
    assert scored_df.columns == [*drivers_df.columns, TASK.score]
    assert sorted(scored_df.drop(TASK.score).collect()) == sorted(drivers_df.collect())


def test_model_comparison_prunes_columns_per_task(spark, odd_data, monkeypatch):
    columns_by_task = {}

    def fake_compare_models(examples, task):
        columns_by_task[task.name] = examples.columns
        return spark.range(1)

    monkeypatch.setattr(selection, "compare_models", fake_compare_models)
    models.model_comparison(spark, odd_data)
    assert columns_by_task == {
        task.name: ["driver", task.label, *task.features, "is_test"]
        for task in tasks.RISK_TASKS
    }


def test_training_does_not_rematerialize_stored_summary(
    spark, odd_data, out_dir, monkeypatch
):
    monkeypatch.setattr(
        selection, "CANDIDATES", {"Logistic Regression": classifiers.fit_logistic}
    )
    expected_df = models.accident_risk(spark, odd_data).select("driver", "risk_score")
    summaries.driver_summary(spark, odd_data, out_dir)
    original_materialize = selection.materialize
    materialized_cols = set()
    monkeypatch.setattr(
        selection,
        "materialize",
        lambda df: materialized_cols.update(df.columns) or original_materialize(df),
    )
    assert_same_rows(
        models.combined_risk(spark, odd_data, out_dir).select("driver", "risk_score"),
        expected_df,
    )
    assert materialized_cols and "routes" not in materialized_cols


def test_holdout_scoring_uses_one_partition_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    drivers_df = materialize(
        create_synthetic_drivers_df(spark, 300).repartition(num_cores + 3)
    )
    is_test = F.col("driver").endswith("0")
    predictions_df = selection._predict_holdout(
        drivers_df, TASK, "Logistic Regression", is_test, "driver"
    )
    assert predictions_df.rdd.getNumPartitions() == num_cores
    assert sorted(int(row.driver) for row in predictions_df.collect()) == list(
        range(0, 300, 10)
    )
