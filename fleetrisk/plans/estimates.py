"""Fast approximate aggregations with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import sketches
from fleetrisk.operators.alarm_types import count_alarms_by_driver_and_type
from fleetrisk.plans.inputs import InputReader
from fleetrisk.sources.tables import TableFolder


def approx_type_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of per-driver alarm counts for each type."""
    return sketches.approx_type_quartiles(
        count_alarms_by_driver_and_type(InputReader(spark, data_dir).alarms())
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed for each line and alarm type."""
    return sketches.approx_speed_percentiles(InputReader(spark, data_dir).alarms())


def approx_daily_route_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Write ``daily_route_sketches`` and use them to estimate daily and monthly distinct driver counts per line."""
    daily_sketches = sketches.daily_route_sketches(
        InputReader(spark, data_dir, time_patterns).alarms()
    )
    return sketches.estimate_route_drivers_by_period(
        TableFolder.for_output(spark, out_dir).write(
            "daily_route_sketches", daily_sketches
        )
    )


def approx_frequent_sources(
    spark: SparkSession, data_dir: str, share: float = sketches.HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy hitters with over ``share`` of all alarms, such as shared logins, faulty vehicles and busy lines."""
    return sketches.find_heavy_hitters(InputReader(spark, data_dir).alarms(), share)
