import numpy as np
import pytest

from fleetrisk.operators import distributions
from fleetrisk.plans import scores, scores_sql
from fleetrisk.sources.literals import create_local_dataframe
from tests.support import run_sql, sorted_rows


def create_values_df(spark, values, dtype="bigint"):
    return create_local_dataframe(
        spark,
        [(str(index), value) for index, value in enumerate(values)],
        f"driver string, v {dtype}",
    )


def test_box_stats_with_one_outlier(spark):
    df = create_values_df(spark, [1, 2, 3, 4, 100, None])
    assert sorted_rows(distributions.compute_box_stats(df, "v")) == [
        (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    ]
    assert sorted_rows(distributions.find_iqr_outliers(df, "v")) == [
        ("4", 100, "high", 7.0)
    ]


def test_whisker_is_clamped_to_quartile(spark):
    box_stats = distributions.compute_box_stats(
        create_values_df(spark, [1, 1, 1, 101]), "v"
    ).first()
    assert (box_stats.q3, box_stats.whisker_high, box_stats.outliers) == (26.0, 26.0, 1)


def test_value_on_fence_is_not_outlier_and_zero_iqr_flags_both_sides(spark):
    assert (
        distributions.find_iqr_outliers(
            create_values_df(spark, [1, 2, 3, 4, 7]), "v"
        ).count()
        == 0
    )
    outliers_df = distributions.find_iqr_outliers(
        create_values_df(spark, [4, 5, 5, 5, 5, 6]), "v"
    )
    assert sorted_rows(outliers_df.select("v", "side", "fence")) == [
        (4, "low", 5.0),
        (6, "high", 5.0),
    ]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_constant_column_has_widened_histogram_and_empty_kde(spark, kind):
    df = create_values_df(spark, [2, 2], kind)
    bins = sorted_rows(distributions.compute_histogram(df, "v"))
    assert (len(bins), bins[0][1], bins[-1][2], bins[15][3]) == (30, 1.5, 2.5, 2)
    assert distributions.compute_kde_curve(df, "v").count() == 0


def test_box_stats_rejects_double_column(spark):
    with pytest.raises(TypeError, match="counts only"):
        distributions.compute_box_stats(create_values_df(spark, [0.5], "double"), "v")


def test_kde_of_clustered_scores_is_within_tolerance_of_exact_kde(spark):
    values = np.r_[np.random.default_rng(3).normal(0.4, 0.002, 5000), 0.0, 1.0]
    curve = np.array(
        sorted_rows(
            distributions.compute_kde_curve(
                create_values_df(spark, values, "double"), "v"
            )
        )
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(
        -0.5 * ((np.linspace(0, 1, 200)[:, None] - values) / bandwidth) ** 2
    )
    exact = kernels.sum(axis=1) / (bandwidth * np.sqrt(2 * np.pi)) / 30
    assert curve[:, 1] == pytest.approx(np.linspace(0, 1, 200))
    assert curve[:, 2] == pytest.approx(exact, abs=exact.max() / 1000)


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_score_densities_are_within_tolerance_of_exact_kde(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = (
        run_sql(data_dir, scores_sql.EXACT_SCORE_DENSITIES)
        .df()
        .sort_values(["board", "point"], ignore_index=True)
    )
    curves = (
        scores.score_densities(spark, data_dir)
        .toPandas()
        .sort_values(["board", "point"], ignore_index=True)
    )
    assert (
        curves[["board", "point"]].values.tolist()
        == exact[["board", "point"]].values.tolist()
    )
    assert curves.x.tolist() == pytest.approx(exact.x.tolist())
    assert (
        (curves.height - exact.height).abs()
        <= exact.groupby("board").height.transform("max") / 1000
    ).all()
