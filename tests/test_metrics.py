import numpy as np
import pytest

from fleetrisk.ml import metrics, selection, uncertainty
from fleetrisk.plans import evaluation
from fleetrisk.sources.literals import create_local_dataframe
from tests.support import pairwise_auc, run_sql, session_settings, sorted_rows

MANY_SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "11",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def test_auc_is_exact_when_group_spans_many_range_partitions(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    scores = np.where(rng.random(2000) < 0.34, 0.5, np.round(rng.normal(labels, 2), 2))
    df = create_local_dataframe(
        spark, zip(scores, labels), "score double, label int"
    ).repartition(5)
    with session_settings(spark, MANY_SMALL_TASKS_CONF):
        result = metrics.holdout_metrics(df, "score", "label").first()
    accuracy = np.mean((scores > 0.5) == labels)
    assert result == pytest.approx(
        (2000, labels.sum(), pairwise_auc(scores, labels), accuracy)
    )


def test_pair_counts_do_not_overflow_for_very_large_fleets(spark):
    slices = [(0, 2 * 10**11, 3 * 10**11, 0), (1, 6 * 10**11, 0, 0)]
    df = create_local_dataframe(
        spark, slices, "position int, votes bigint, negatives bigint, points bigint"
    )
    assert (
        metrics.combine_slices(df, [], "position").select(metrics.auc()).first()[0]
        == 0.75
    )


def test_auc_tie_flags_both_models_and_selects_earlier_candidate(spark):
    rows = [
        ("task", "Gradient Boosting", 0.61),
        ("task", "Random Forest", 0.61),
        ("task", "Logistic Regression", None),
    ]
    results_df = create_local_dataframe(
        spark, rows, "task string, model string, auc double"
    )
    flags = [row[3:] for row in sorted_rows(selection.flag_best_model(results_df))]
    assert flags == [(True, False), (False, False), (True, True)]
    assert sorted_rows(selection.pick_best_model(results_df)) == [rows[1]]


def test_bootstrap_matches_delong_standard_error(spark, medium_data):
    predictions = run_sql(medium_data, "SELECT DISTINCT * FROM prior_predictions").df()
    groups = dict(iter(predictions.groupby(["run_month", "task", "model"])))
    rows = evaluation.auc_uncertainty(spark, medium_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        scores = groups[row[:3]].probability.to_numpy()
        labels = groups[row[:3]].actual.to_numpy()
        concordance = (
            np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1
        ) / 2
        delong_se = np.sqrt(
            sum(
                concordance.mean(axis=1 - axis).var(ddof=1) / concordance.shape[axis]
                for axis in (0, 1)
            )
        )
        assert row.auc == pytest.approx(concordance.mean())
        assert row.std_error == pytest.approx(delong_se, rel=0.2)
        assert (row.auc - row.ci_low, row.ci_high - row.auc) == pytest.approx(
            [1.96 * delong_se] * 2, abs=delong_se
        )


def test_bootstrap_depends_on_seed_but_not_on_partitioning_or_batch_size(
    spark, odd_data
):
    expected = sorted_rows(evaluation.auc_uncertainty(spark, odd_data))
    assert len(expected) == 12 and all(0 <= row[5] <= row[6] <= 1 for row in expected)
    with session_settings(spark, MANY_SMALL_TASKS_CONF):
        assert sorted_rows(evaluation.auc_uncertainty(spark, odd_data)) == expected
    assert sorted_rows(evaluation.auc_uncertainty(spark, odd_data, seed=1)) != expected


def test_resamples_without_both_classes_are_excluded(spark, empty_data):
    rows = [("a", "m", 0.9, 1), ("b", "m", 0.1, 0)]
    df = create_local_dataframe(
        spark, rows, "driver string, model string, score double, label int"
    )
    aucs = [
        row.auc
        for row in uncertainty.resampled_aucs(
            df, "score", "label", ["model"], 1000, 42
        ).collect()
    ]
    assert set(aucs) == {1.0} and len(aucs) == pytest.approx(
        1000 * (1 - np.exp(-1)) ** 2, rel=0.15
    )
    assert evaluation.auc_uncertainty(spark, empty_data).count() == 0
