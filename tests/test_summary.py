import statistics
from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from fleetrisk.errors import InputError
from fleetrisk.operators import alarm_types, features, summary
from fleetrisk.plans import alarm_types as type_jobs
from fleetrisk.plans import alarm_types_sql, features_sql, monthly, quality, summaries
from fleetrisk.plans import features as feature_jobs
from fleetrisk.plans.inputs import InputReader
from fleetrisk.sources.tables import TableFolder
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, run_sql, sorted_rows


@pytest.fixture
def no_accidents(spark):
    return made_up.accidents(spark, "employee_no")


def unpivot_counts(pivot_df):
    type_columns = alarm_types.get_type_columns(pivot_df)
    counts = [
        (row.driver, alarm_type, row[column])
        for row in pivot_df.collect()
        for column, alarm_type in type_columns.items()
    ]
    return [count for count in counts if count[2] != 0]


def test_driver_summary_computes_expected_aggregates(spark):
    alarms = made_up.alarms(
        spark,
        "driver alarm_type speed_kmh operation_line",
        ("1", "harsh braking", "10", "2"),
        ("1.0", "harsh braking", "20", "10"),
        ("1", "Harsh Braking", "30", "2"),
        ("1", "nan", "nan", None),
        ("1", None, None, "2"),
        ("2", "yawn", "--", None),
        ("3", None, "40", ""),
    )
    accidents = made_up.accidents(
        spark, "employee_no", (" 1.0",), ("1",), ("4",), (None,)
    )
    assert_same_rows(
        summary.driver_summary(alarms, accidents),
        [
            ("1", 5, 1, 20.0, "10, 2", 4.4, 20.0, 10.0, 30.0, 10.0),
            ("2", 1, 0, None, "", 1.5, 0.0, 0.0, 0.0, 0.0),
            ("3", 1, 0, 40.0, "", 0.0, 40.0, 0.0, 40.0, 40.0),
        ],
    )


def test_speed_std_is_numerically_stable_for_nearly_equal_speeds(spark, no_accidents):
    speeds = {
        "steady": [47.3] * 7,
        "close": [1e6 + step / 1000 for step in (1, 2, 4, 8, 9, 9, 11)],
    }
    rows = [
        (driver, str(speed), "abccddd"[index])
        for driver in speeds
        for index, speed in enumerate(speeds[driver])
    ]
    alarms = made_up.alarms(spark, "driver speed_kmh operation_line", *rows)
    line_aggregates = (
        summary.compute_partial_aggregates(alarms.filter(alarms.operation_line == line))
        for line in "abcd"
    )
    for aggregates_df in (
        summary.compute_partial_aggregates(alarms),
        summary.merge_partial_aggregates(reduce(DataFrame.union, line_aggregates)),
    ):
        std_by_driver = dict(
            summary.with_summary_columns(aggregates_df, no_accidents)
            .select("driver", "speed_std")
            .collect()
        )
        assert std_by_driver == {
            "steady": 0.0,
            "close": pytest.approx(statistics.stdev(speeds["close"]), rel=1e-6),
        }


def test_missing_source_columns_default_severity_to_zero_and_omit_other_features(
    spark, no_accidents
):
    alarms = made_up.alarms(spark, "driver", ("1",))
    assert sorted_rows(
        summary.detailed_summary(alarms.select("driver"), no_accidents)
    ) == [("1", 1, 0, 0.0)]
    with pytest.raises(InputError, match="alarm_duration"):
        features.build_fatigue_features(alarms.drop("alarm_duration"))


def test_driver_summary_is_independent_of_partitioning(spark, odd_data):
    alarms = InputReader(spark, odd_data).alarms()
    accidents = InputReader(spark, odd_data).accidents()
    assert_same_rows(
        summary.driver_summary(alarms.repartition(7), accidents),
        summary.driver_summary(alarms, accidents),
    )


def test_stored_summary_counts_every_alarm_type_and_hour(spark, odd_data, out_dir):
    summaries.driver_summary(spark, odd_data, out_dir)
    stored_df = TableFolder(spark, out_dir).read("driver_summary")
    assert_same_rows(
        unpivot_counts(stored_df),
        run_sql(odd_data, alarm_types_sql.DRIVER_TYPE_COUNTS).fetchall(),
    )
    assert_matches_sql(
        stored_df.select("driver", *features.HOUR_COLUMNS),
        odd_data,
        features_sql.HOURLY_ALARM_PROFILE,
    )


@pytest.mark.parametrize("absent", [(), ("operation_line",), ("alarm_type",)])
def test_detailed_summary_handles_missing_and_duplicate_types_and_lines(
    spark, no_accidents, absent
):
    # Synthetic alarm data.
    alarms = made_up.alarms(
        spark,
        "driver alarm_type operation_line",
        *[("1", "yawn", "2")] * 2,
        ("1", "yawn", None),
        ("1", "Swaying", "2"),
        ("1", "Swaying", "10"),
        ("2", None, None),
        ("3", None, ""),
        ("3", "", None),
        (None, "speeding", "5"),
    )
    summary_df = summary.detailed_summary(alarms.drop(*absent), no_accidents)
    assert sorted_rows(summary_df.select("driver", "total_alarms")) == [
        ("1", 5),
        ("2", 1),
        ("3", 2),
    ]
    if "operation_line" not in absent:
        assert sorted_rows(summary_df.select("driver", "routes")) == [
            ("1", "10, 2"),
            ("2", ""),
            ("3", ""),
        ]
    if "alarm_type" not in absent:
        type_columns = alarm_types.get_type_columns(summary_df)
        assert list(type_columns.items()) == [
            ("alarm_unnamed", ""),
            ("alarm_swaying", "Swaying"),
            ("alarm_yawn", "yawn"),
        ]
        assert sorted_rows(summary_df.select("driver", *type_columns)) == [
            ("1", 0, 2, 3),
            ("2", 0, 0, 0),
            ("3", 1, 0, 0),
        ]


def test_empty_alarms_produce_no_type_columns(spark, no_accidents):
    summary_df = summary.detailed_summary(made_up.alarms(spark, "driver"), no_accidents)
    assert (
        summary_df.columns == [*summary.SUMMARY_COLUMNS, *features.HOUR_COLUMNS]
        and summary_df.isEmpty()
    )


def test_dynamic_pivot_includes_every_driver_and_type(spark, odd_data):
    pivot_df = type_jobs.alarm_type_pivot_discovered(spark, odd_data)
    assert_same_rows(
        unpivot_counts(pivot_df),
        run_sql(odd_data, alarm_types_sql.DRIVER_TYPE_COUNTS).fetchall(),
    )
    assert pivot_df.count() == len(run_sql(odd_data, features_sql.ALARMS_PER_DRIVER))


def test_pivot_without_alarm_types_preserves_drivers(spark):
    assert sorted_rows(
        alarm_types.pivot_alarm_types(made_up.alarms(spark, "driver", ("1",), ("1",)))
    ) == [("1",)]


def test_normalized_type_keeps_unsuffixed_column_name_on_collision():
    assert alarm_types.build_type_column_names(
        ["Yawn", "yawn", "yawn ", "yawn 2", "?", "疲劳"]
    ) == {
        "Yawn": "alarm_yawn_3",
        "yawn": "alarm_yawn",
        "yawn ": "alarm_yawn_4",
        "yawn 2": "alarm_yawn_2",
        "?": "alarm_unnamed",
        "疲劳": "alarm_疲劳",
    }


def test_high_cardinality_pivot_creates_one_column_per_type(spark, tmp_path, out_dir):
    rows = (
        [("1", f"junk {index:04d}") for index in range(1099)]
        + [("1", None)]
        + [("2", "yawn")] * 3
    )
    data_dir = made_up.write_tables(
        tmp_path,
        alarms=[
            {"driver": driver, "alarm_type": alarm_type} for driver, alarm_type in rows
        ],
    )
    summaries.driver_summary(spark, data_dir, out_dir)
    stored_df = TableFolder(spark, out_dir).read("driver_summary")
    for df in (type_jobs.alarm_type_pivot_discovered(spark, data_dir), stored_df):
        assert len(alarm_types.get_type_columns(df)) == 1100
        assert_same_rows(
            unpivot_counts(df), [(*row, 1) for row in rows[:1099]] + [("2", "yawn", 3)]
        )


def test_time_patterns_propagate_to_feature_jobs_and_monthly_run(
    spark, tmp_path, out_dir
):
    times = ["01/03/2024 23:00", "13/03/2024 12:00"]
    data_dir = made_up.write_tables(
        tmp_path, alarms=[{"driver": "7", "alarm_start_time": time} for time in times]
    )
    assert feature_jobs.fatigue_features(spark, data_dir).first().night_share == 0
    assert (
        feature_jobs.fatigue_features(spark, data_dir, ("dd/MM/yyyy HH:mm",))
        .first()
        .night_share
        == 0.5
    )
    with pytest.raises(monthly.StageFailed, match="the models stage"):
        monthly.monthly_run(
            spark, data_dir, out_dir, time_patterns=("dd/MM/yyyy HH:mm",)
        )
    assert (
        features.build_fatigue_features(
            TableFolder(spark, out_dir).read("clean_alarms")
        )
        .first()
        .night_share
        == 0.5
    )


def test_parses_timestamps_with_first_exactly_matching_format(spark, tmp_path, out_dir):
    invalid_times = [
        "1/03/2024 23:00",
        "31/04/2024 10:00",
        " 01/03/2024 23:00",
        "01/03/2024 24:00",
        "01/03/0000 10:00",
    ]
    invalid_times += [
        "01/03/+12024 10:00",
        "01/03/2024 23:00:00",
        "01/03/2024",
        "2024-03-01",
        "NaT",
    ]
    times = [
        "2024-03-02 12:00:00",
        "01/03/2024 23:00",
        "10/03/2024 02:30",
        "29/02/2024 12:00",
        None,
        None,
        *invalid_times,
    ]
    data_dir = made_up.write_tables(
        tmp_path, alarms=[{"driver": "7", "alarm_start_time": time} for time in times]
    )
    recovered_df = quality.recover_alarm_times(
        spark, data_dir, out_dir, ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")
    )
    assert sorted_rows(recovered_df) == [
        ("7", 16, 3, 12, datetime(2024, 3, 10, 2, 30), 0.125)
    ]
    report_df = TableFolder(spark, out_dir).read("unreadable_times")
    assert dict(report_df.collect()) == {"alarm_start_time": 10, "logged_at": 0}


def test_driver_type_counts_filters_by_exact_alarm_type(spark, odd_data):
    expected = [
        row
        for row in run_sql(odd_data, alarm_types_sql.DRIVER_TYPE_COUNTS).fetchall()
        if row[1] == "yawn"
    ]
    assert_same_rows(type_jobs.driver_type_counts(spark, odd_data, "yawn"), expected)


def test_severity_accepts_custom_weights(spark):
    alarms = made_up.alarms(
        spark, "driver alarm_type", ("1", "a"), ("1", "a"), ("1", "b"), ("2", "free")
    )
    weights = {"a": 0.25, "free": 0}
    assert sorted_rows(features.severity_score(alarms, weights, 1.5)) == [
        ("1", 2.0),
        ("2", 0.0),
    ]
    assert sorted_rows(
        alarm_types.compute_severity_breakdown(alarms, weights, 1.5)
    ) == [
        ("1", "a", 2, 0.25, 0.5, 0.25),
        ("1", "b", 1, 1.5, 1.5, 0.75),
        ("2", "free", 1, 0.0, 0.0, None),
    ]


def test_hourly_profile_accepts_custom_time_column(spark):
    alarms = made_up.alarms(
        spark, "driver alarm_start_time", ("1", "2024-03-10 02:30:00"), ("1", "NaT")
    )
    assert (
        list(features.build_hourly_alarm_profile(alarms, "alarm_start_time").first())
        == ["1", 0, 0, 1] + [0] * 21
    )
