"""Timestamp parsing coverage of an alarm export for a given list of patterns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.errors import require_columns
from fleetrisk.functions.clock import is_night
from fleetrisk.operators.cleaning import (
    TIME_COLUMNS,
    clean_alarms,
    normalize_headers,
    get_existing_columns,
    parse_time_column,
)
from fleetrisk.operators.features import total_alarms_aggregate


def recover_times(raw_alarms: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count each driver's start times recovered by a fallback pattern or still null, and derive time-based metrics.

    ``unreadable`` counts the non-null values in each time column that match no pattern.
    """
    raw = normalize_headers(raw_alarms)
    require_columns(raw, "the alarm export", "alarm_start_time")
    time_columns = get_existing_columns(raw, TIME_COLUMNS)
    start_time = F.col("alarm_start_time")
    audit_columns = {
        "_given": F.struct(*time_columns),
        "_by_first_pattern": parse_time_column(raw, "alarm_start_time", patterns[:1]),
    }
    alarms = clean_alarms(raw.withColumns(audit_columns), patterns)
    parse_failure_counts = [
        F.count_if(F.col("_given")[name].isNotNull() & F.col(name).isNull()).alias(name)
        for name in time_columns
    ]
    return alarms.groupBy("driver").agg(
        total_alarms_aggregate(),
        F.count_if(start_time.isNotNull() & F.col("_by_first_pattern").isNull()).alias(
            "recovered_times"
        ),
        F.count_if(start_time.isNull()).alias("missing_times"),
        F.max(start_time).alias("last_alarm"),
        F.avg(is_night(start_time).cast("int")).alias("night_share"),
        F.struct(*parse_failure_counts).alias("unreadable"),
    )


def unreadable_times(recovery_stats: DataFrame) -> DataFrame:
    """Sum parse failures across drivers, returning ``column_name`` and ``unreadable_values`` for each time column."""
    counts = recovery_stats.select("unreadable.*").unpivot(
        [], None, "column_name", "values"
    )
    return counts.groupBy("column_name").agg(F.sum("values").alias("unreadable_values"))
