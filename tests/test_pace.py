import numpy as np
import pandas as pd
import pytest

from fleetrisk.operators import pace
from fleetrisk.plans import routes
from fleetrisk.plans.ingest_sql import CLEAN_ALARMS
from tests import made_up
from tests.support import run_sql, sorted_rows


def assert_matches_direct_solution(result_df, data_dir):
    alarms_pdf = (
        run_sql(data_dir, CLEAN_ALARMS)
        .df()
        .dropna(subset=["speed_kmh", "operation_line"])
    )
    driver_dummies = pd.get_dummies(alarms_pdf.driver, dtype=float)
    design = np.hstack(
        [driver_dummies, pd.get_dummies(alarms_pdf.operation_line, dtype=float)]
    )
    mean = alarms_pdf.speed_kmh.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (alarms_pdf.speed_kmh - mean),
    )
    actual_pdf = result_df.toPandas().set_index("driver").sort_index()
    speeds_by_driver = alarms_pdf.groupby("driver").speed_kmh
    assert actual_pdf.readings.to_dict() == speeds_by_driver.count().to_dict()
    assert actual_pdf.raw_speed.tolist() == pytest.approx(
        speeds_by_driver.mean().tolist()
    )
    assert actual_pdf.adjusted_speed.tolist() == pytest.approx(
        mean + effects[: driver_dummies.shape[1]], abs=1e-5 * mean
    )


def test_adjusted_speeds_match_direct_solution(spark, small_data):
    assert_matches_direct_solution(
        routes.route_adjusted_speed(spark, small_data), small_data
    )


def test_adjusted_speeds_match_direct_solution_above_broadcast_limit(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(pace, "MAX_BROADCAST_BYTES", 0)
    assert_matches_direct_solution(
        routes.route_adjusted_speed(spark, odd_data), odd_data
    )


def test_handles_empty_input_and_constant_speeds(spark, empty_data):
    assert routes.route_adjusted_speed(spark, empty_data).count() == 0
    rows = [("1", "40", "a"), ("2", "40", "b"), ("3", "9", None)]
    constant_speed_df = made_up.alarms(spark, "driver speed_kmh operation_line", *rows)
    assert sorted_rows(pace.route_adjusted_speed(constant_speed_df)) == [
        ("1", 1, 40.0, 40.0),
        ("2", 1, 40.0, 40.0),
    ]
