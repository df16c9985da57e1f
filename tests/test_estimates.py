import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import sketches
from fleetrisk.plans import estimates
from fleetrisk.plans.alarm_types_sql import DRIVER_TYPE_COUNTS
from fleetrisk.plans.ingest_sql import CLEAN_ALARMS
from fleetrisk.sources.tables import TableFolder
from tests.support import assert_same_rows, run_sql, sorted_rows

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data", ["medium_data", "odd_data", "empty_data"]
)


def assert_near_quantiles(row, values, quantiles, rank_error):
    for column, quantile in quantiles.items():
        assert row[column] in values
        assert (values < row[column]).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= row[column]).sum() >= (quantile - rank_error) * len(
            values
        ) - 1


@PARAMETRIZE_DATASETS
def test_type_quartiles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(data_dir, DRIVER_TYPE_COUNTS).df()
    counts_by_type = {
        alarm_type: counts.to_numpy()
        for alarm_type, counts in exact.groupby("alarm_type").alarms
    }
    rows = estimates.approx_type_quartiles(spark, data_dir).collect()
    assert sorted(row.alarm_type for row in rows) == sorted(counts_by_type)
    for row in rows:
        counts = counts_by_type[row.alarm_type]
        assert (row.drivers, row.min_count, row.max_count) == (
            len(counts),
            counts.min(),
            counts.max(),
        )
        assert_near_quantiles(
            row, counts, {"q1": 0.25, "median": 0.5, "q3": 0.75}, 0.002
        )


@PARAMETRIZE_DATASETS
def test_speed_percentiles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    alarms = run_sql(data_dir, CLEAN_ALARMS).df().dropna(subset="speed_kmh")
    speeds_by_group = {
        key: speeds.to_numpy()
        for key, speeds in alarms.groupby(["operation_line", "alarm_type"]).speed_kmh
    }
    rows = estimates.approx_speed_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(speeds)) for key, speeds in speeds_by_group.items()
    )
    for row in rows:
        assert_near_quantiles(
            row, speeds_by_group[row[:2]], {"p50": 0.5, "p85": 0.85, "p99": 0.99}, 0.002
        )


@PARAMETRIZE_DATASETS
def test_route_driver_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, request, data, out_dir
):
    data_dir = request.getfixturevalue(data)
    periods_expr = "unnest([strftime(alarm_start_time, '%Y-%m-%d'), strftime(alarm_start_time, '%Y-%m')])"
    exact = run_sql(
        data_dir,
        f"""SELECT operation_line, period, count(*), count(DISTINCT driver)
            FROM (SELECT *, {periods_expr} AS period FROM ({CLEAN_ALARMS}))
            WHERE operation_line IS NOT NULL AND period IS NOT NULL GROUP BY ALL""",
    )
    exact = sorted(exact.fetchall())
    estimated = sorted_rows(
        estimates.approx_daily_route_drivers(spark, data_dir, out_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=1
    )
    stored_sketches_df = TableFolder(spark, out_dir).read("daily_route_sketches")
    assert_same_rows(
        sketches.estimate_route_drivers_by_period(stored_sketches_df), estimated
    )


def test_sketches_have_bounded_size_and_deduplicate_drivers_across_days(spark):
    days = F.lit(["2024-03-01", "2024-03-02"]).cast("array<timestamp_ntz>")
    alarms_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("driver"),
        F.lit("10").alias("operation_line"),
        F.explode(days).alias("alarm_start_time"),
    )
    daily_sketches_df = sketches.daily_route_sketches(alarms_df)
    assert max(len(row.driver_sketch) for row in daily_sketches_df.collect()) < 9000
    estimated = [
        row.drivers
        for row in sketches.estimate_route_drivers_by_period(
            daily_sketches_df
        ).collect()
    ]
    assert estimated == pytest.approx([100_000] * 3, rel=0.05)


def test_finds_heavy_hitter_just_above_threshold_in_long_tail(spark):
    driver = F.when(F.col("id") % 499 == 0, "shared").otherwise(
        F.col("id").cast("string")
    )
    alarms_df = spark.range(0, 200_000, numPartitions=5).select(driver.alias("driver"))
    assert sorted_rows(sketches.find_heavy_hitters(alarms_df)) == [
        ("driver", "shared", 401)
    ]
