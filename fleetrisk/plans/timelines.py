"""Jobs for time-series analysis of alarms."""

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import timelines
from fleetrisk.plans.inputs import InputReader


def rolling_driver_severity(
    spark: SparkSession,
    data_dir: str,
    days: int = timelines.DAYS_PER_WEEK,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Compute daily and rolling (default seven-day) alarm counts and severity per driver to reveal worsening trends."""
    return timelines.compute_rolling_driver_severity(
        InputReader(spark, data_dir, time_patterns).alarms(), days
    )


def alarms_before_accident(
    spark: SparkSession,
    data_dir: str,
    days: int = timelines.DAYS_PER_WEEK,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """For each accident record, aggregate the driver's alarms over a lookback window (seven days by default)."""
    reader = InputReader(spark, data_dir, time_patterns)
    return timelines.alarms_before_accident(
        reader.alarms(), reader.accident_times(), days
    )


def alarm_episodes(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: int = timelines.EPISODE_GAP_SECONDS,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Sessionize a completed month's alarms into per-driver episodes, so that a burst is treated as one incident."""
    return timelines.alarm_episodes(
        InputReader(spark, data_dir, time_patterns).alarms(), gap_seconds
    )
