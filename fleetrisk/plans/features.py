"""Jobs that build individual feature tables, for when the full driver summary is not needed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.alarms import DEFAULT_WEIGHT, SEVERITY_WEIGHTS
from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import features
from fleetrisk.plans.inputs import InputReader


def alarm_flags(
    spark: SparkSession, data_dir: str, time_patterns: tuple[str, ...] = TIME_PATTERNS
) -> DataFrame:
    """Derive the feature inputs for each alarm: hour, severity weight, and night, fatigue and speeding flags."""
    return features.add_alarm_flags(
        InputReader(spark, data_dir, time_patterns).alarms()
    )


def alarms_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's alarms."""
    return features.count_alarms_per_driver(InputReader(spark, data_dir).alarms())


def avg_speed_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's mean speed at alarm time."""
    return features.compute_avg_speed_per_driver(InputReader(spark, data_dir).alarms())


def speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of each driver's speed."""
    return features.compute_speed_stats(InputReader(spark, data_dir).alarms())


def routes_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct routes for each driver."""
    return features.aggregate_routes_per_driver(InputReader(spark, data_dir).alarms())


def severity_score(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    default_weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Compute each driver's alarm severity score using the standard weights or custom ones."""
    return features.severity_score(
        InputReader(spark, data_dir).alarms(), weights, default_weight
    )


def hourly_alarm_profile(
    spark: SparkSession,
    data_dir: str,
    time_column: str = "logged_at",
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Count each driver's alarms for each of the 24 hours of the day."""
    return features.build_hourly_alarm_profile(
        InputReader(spark, data_dir, time_patterns).alarms(), time_column
    )


def fatigue_features(
    spark: SparkSession, data_dir: str, time_patterns: tuple[str, ...] = TIME_PATTERNS
) -> DataFrame:
    """Build each driver's features and label for the fatigue task."""
    return features.build_fatigue_features(
        InputReader(spark, data_dir, time_patterns).alarms()
    )


def speeding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver's features and label for the speeding task."""
    return features.build_speeding_features(InputReader(spark, data_dir).alarms())


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of every engineered feature, for sanity checks and filter bounds."""
    return features.feature_ranges(InputReader(spark, data_dir).alarms())
