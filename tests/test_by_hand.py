"""Test jobs against hand-computed results for a synthetic fleet of three drivers."""

import math

import pytest

from fleetrisk.cli import discover_jobs
from fleetrisk.sources.tables import TableFolder
from tests import made_up
from tests.support import assert_same_rows, sorted_rows

NIGHT = "2024-03-05 23:00:00"
NOON = "2024-03-05 12:00:00"

EXPECTED_ROWS_BY_JOB = {
    "route_kpis": [
        ("10", "All Drivers", 1, 1, 4.0),
        ("10", "With Accident", 1, 1, 4.0),
        ("10", "Without Accident", 0, 0, None),
        ("2", "All Drivers", 2, 1, 4.5),
        ("2", "With Accident", 1, 1, 4.0),
        ("2", "Without Accident", 1, 0, 5.0),
        ("", "All Drivers", 1, 1, 1.0),
        ("", "With Accident", 1, 1, 1.0),
        ("", "Without Accident", 0, 0, None),
    ],
    "route_scorecard": [
        ("10", 2, 1, 1, 3.0, 15.0, 2, 0, 0.5),
        ("2", 7, 2, 1, 9.8, 50.0, 2, 4, 1 / 7),
    ],
    "top_drivers_per_route": [
        ("10", 1, "a", 2, 3.0),
        ("2", 1, "b", 5, 7.5),
        ("2", 2, "a", 2, 2.3),
    ],
    "accident_rate_by_alarm_type": [
        ("yawn", 2, 1, 0.5, 1.0, 0.5),
        ("swaying", 1, 1, 1.0, 0.5, 2.0),
        ("speeding", 1, 0, 0.0, 1.0, 0.0),
    ],
    "accident_reconciliation": [
        (4, "C-3", "z", "no alarms"),
        (5, "C-4", "NaN", "no id"),
    ],
    "alarm_quality_profile": [
        ("driver", 0, 0, 1, 10),
        ("alarm_type", 1, 1, 0, 9),
        ("speed_kmh", 1, 1, 1, 8),
        ("alarm_duration", 11, 0, 0, 0),
        ("alarm_start_time", 1, 1, 1, 8),
        ("logged_at", 11, 0, 0, 0),
        ("operation_line", 1, 1, 0, 9),
    ],
    "driver_accident_rows": [
        ("a", 4, 1, 1),
        ("a", 4, 1, 2),
        ("b", 5, 0, None),
        ("c", 1, 1, 3),
    ],
    "score_backtest": [
        ("accident", 9, 2, 1, 0.95, 0.5),
        ("accident", 0, 1, 0, 0.0, 0.0),
        ("fatigue", 2, 1, 0, 0.25, 0.0),
        ("speeding", 5, 2, 1, 0.525, 0.5),
    ],
    "feature_ranges": [
        ("total_alarms", 1.0, 5.0),
        ("severity_score", 0.0, 7.5),
        ("speed_mean", 0.0, 54.0),
        ("speed_std", 0.0, 10.0),
        ("type:yawn", 0.0, 3.0),
        ("type:swaying", 0.0, 1.0),
        ("type:speeding", 0.0, 4.0),
    ],
    "speed_vs_alarms_grid": [(20, 0, 1, 1), (54, 5, 0, 1)],
    "risk_band_distribution": [
        ("Low Risk", "closed", 2, 50.0),
        ("Medium Risk", "closed", 0, 0.0),
        ("High Risk", "closed", 2, 50.0),
        ("Low", "open", 1, 25.0),
        ("Medium", "open", 0, 0.0),
        ("High", "open", 2, 50.0),
    ],
    "top_at_risk": [
        (1, "a", 4, 1, 1.0, "High Risk"),
        (2, "c", 1, 1, 0.9, "High Risk"),
        (3, "b", 5, 0, 0.0, "Low Risk"),
    ],
    "auc_by_task_model": [("Fatigue Risk", 0.625, 0.5, None, None)],
}


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def predictions(run_month, model, *probabilities):
    """Build prediction rows in which only the first driver has label 1."""
    rows = [
        (driver, run_month, "Fatigue Risk", model, int(driver == "a"), p)
        for driver, p in zip("abc", probabilities)
    ]
    return make_rows("driver run_month task model actual probability", *rows)


@pytest.fixture(scope="module")
def three_drivers(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("three"),
        alarms=make_rows(
            "driver alarm_type speed_kmh alarm_start_time operation_line",
            ("a", "yawn", "10", NIGHT, "10"),
            ("a.0", "yawn", "20", NOON, "10"),
            ("a", "yawn", "30", "NaT", "2"),
            ("a", "swaying", "--", "soon", "2"),
            ("b", "yawn", "54", NIGHT, "2"),
            *[("b", "speeding", "54", NOON, "2")] * 4,
            ("c", None, None, None, None),
            (".0", "nan", "nan", NOON, ""),
        ),
        accidents=make_rows(
            "case_no employee_no accident_time",
            ("C-1", "a", NOON),
            ("C-1", " a.0", NOON),
            ("C-2", "c", "2024-02-29 23:59:59"),
            ("C-3", "z", NOON),
            ("C-4", "NaN", NOON),
        ),
        prior_accident_scores=make_rows(
            "driver risk_score",
            ("a", 1.0),
            ("a", 1.0),
            ("b", 0.0),
            ("c", 0.9),
            ("z", 0.3),
        ),
        prior_fatigue_scores=make_rows("driver fatigue_probability", ("a", 0.25)),
        prior_speeding_scores=make_rows(
            "driver speeding_probability", ("a", 0.5), ("b", 0.55)
        ),
        prior_predictions=[
            *predictions("2024-01", "Logistic Regression", 0.9, 0.1, 0.2),
            *predictions("2024-02", "Logistic Regression", 0.4, 0.4, 0.6),
            *predictions("2024-02", "Random Forest", 0.5, 0.5, 0.5),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_JOB)
def test_job_matches_hand_computed_rows(spark, three_drivers, name):
    assert_same_rows(
        discover_jobs()[name](spark, three_drivers), EXPECTED_ROWS_BY_JOB[name]
    )


def test_violin_matches_hand_computed_endpoints_and_quartiles(spark, three_drivers):
    curve = sorted_rows(discover_jobs()["type_count_violin"](spark, three_drivers))
    bandwidth = math.sqrt(2) * 2**-0.2
    endpoint_density = (math.exp(-2) + math.exp(-((2 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    endpoints = [("yawn", 0, 1 - 2 * bandwidth), ("yawn", 99, 3 + 2 * bandwidth)]
    assert len(curve) == 100
    assert_same_rows(
        [curve[0], curve[-1]],
        [(*endpoint, endpoint_density, 1.5, 2.0, 2.5) for endpoint in endpoints],
    )


def test_baseline_legend_maps_count_columns_to_alarm_types(
    spark, three_drivers, out_dir
):
    counts_df = discover_jobs()["baseline_features"](spark, three_drivers, out_dir)
    legend_df = TableFolder(spark, out_dir).read("baseline_type_legend")
    assert sorted_rows(legend_df) == [
        ("type_1", "speeding"),
        ("type_2", "swaying"),
        ("type_3", "yawn"),
    ]
    assert sorted_rows(
        counts_df.select("driver", "type_1", "type_2", "type_3", "type_4")
    ) == [
        ("a", 0, 1, 3, None),
        ("b", 4, 0, 1, None),
        ("c", 0, 0, 0, None),
    ]
