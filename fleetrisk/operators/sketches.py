"""Approximate aggregations using bounded-size sketches, for fleets where exact computation is too slow."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.operators.cleaning import get_existing_columns
from fleetrisk.operators.distributions import QUARTILES
from fleetrisk.scratch import materialize

SPEED_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}
SOURCE_FIELDS = ("driver", "vehicle", "operation_line")
HEAVY_HITTER_THRESHOLD = 0.002

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Each HyperLogLog (HLL) sketch has 2 ** 13 registers: at most 8 kB, with a standard error of 1.15%.
SKETCH_BITS = 13


def approx_type_quartiles(type_counts: DataFrame) -> DataFrame:
    """Summarize per-driver counts by alarm type: exact driver count, min and max, and approximate quartiles."""
    return type_counts.groupBy("alarm_type").agg(
        F.count("*").alias("drivers"),
        F.min("alarms").alias("min_count"),
        *_approx_quantiles("alarms", QUARTILES),
        F.max("alarms").alias("max_count"),
    )


def approx_speed_percentiles(alarms: DataFrame) -> DataFrame:
    """Compute the reading count and approximate p50, p85 and p99 speed per line and alarm type with valid speeds."""
    groups = alarms.filter(
        F.col("operation_line").isNotNull() & F.col("alarm_type").isNotNull()
    )
    groups = groups.groupBy("operation_line", "alarm_type")
    stats = groups.agg(
        F.count("speed_kmh").alias("readings"),
        *_approx_quantiles("speed_kmh", SPEED_PERCENTILES),
    )
    return stats.filter(F.col("readings") > 0)


def daily_route_sketches(alarms: DataFrame) -> DataFrame:
    """Compute the alarm count and a mergeable HLL sketch of distinct drivers per line and day."""
    day = F.col("alarm_start_time").cast("date").alias("day")
    grouped = alarms.filter(F.col("operation_line").isNotNull()).groupBy(
        "operation_line", day
    )
    sketch = F.hll_sketch_agg("driver", SKETCH_BITS).alias("driver_sketch")
    return grouped.agg(F.count("alarm_start_time").alias("alarms"), sketch).filter(
        F.col("alarms") > 0
    )


def estimate_route_drivers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return daily and monthly alarm counts and estimated distinct drivers per line, using only the daily sketches."""
    day = F.col("day").cast("string")
    daily = daily_sketches.select(
        "operation_line", day.alias("period"), "alarms", "driver_sketch"
    )
    monthly = daily_sketches.groupBy(
        "operation_line", F.substring_index(day, "-", 2).alias("period")
    ).agg(
        F.sum("alarms").alias("alarms"),
        F.hll_union_agg("driver_sketch").alias("driver_sketch"),
    )
    driver_count = F.least(F.hll_sketch_estimate("driver_sketch"), "alarms").alias(
        "drivers"
    )
    return daily.union(monthly).select(
        "operation_line", "period", "alarms", driver_count
    )


def find_heavy_hitters(
    alarms: DataFrame,
    threshold: float = HEAVY_HITTER_THRESHOLD,
    fields: Sequence[str] = SOURCE_FIELDS,
) -> DataFrame:
    """Return the drivers, vehicles and lines whose fraction of all alarms exceeds ``threshold``, with their counts.

    Counts are exact: a single scan over the existing input splits counts every value. Partial aggregation avoids
    skew, so even a value with a third of all alarms shuffles only one row per task.
    """
    fields = get_existing_columns(alarms, fields)
    unpivoted = alarms.unpivot([], fields, "field", "value")
    counts = materialize(
        unpivoted.groupBy("field", "value").agg(F.count("*").alias("alarms"))
    )
    total_alarms = counts.agg(F.sum("alarms") / len(fields)).scalar()
    return counts.filter(
        F.col("value").isNotNull() & (F.col("alarms") > threshold * total_alarms)
    )


def _approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
