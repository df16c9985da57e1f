"""The per-driver safety summary.

The summary is derived from partial aggregates: each driver's counts, sums and distinct operation lines. Partial
aggregates of disjoint sets of alarms are mergeable, so a late export can be added without rescanning earlier alarms.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.alarms import DEFAULT_WEIGHT, SEVERITY_WEIGHTS, severity_weight
from fleetrisk.functions.clock import hour_of_day
from fleetrisk.functions.routes import format_routes
from fleetrisk.operators.accidents import flag_accidents
from fleetrisk.operators.alarm_types import (
    ALARM_TYPE_METADATA_KEY,
    expand_type_counts,
    get_type_columns,
    type_count_aggregates,
    type_map_aggregate,
)
from fleetrisk.operators.cleaning import get_existing_columns, select_existing_columns
from fleetrisk.operators.features import (
    HOUR_COLUMNS,
    distinct_lines_aggregate,
    hour_aggregates,
    join_driver_features,
    total_alarms_aggregate,
)
from fleetrisk.scratch import materialize

SUMMARY_COLUMNS = (
    "driver",
    "total_alarms",
    "has_accident",
    "avg_speed",
    "routes",
    "severity_score",
    "speed_mean",
    "speed_std",
    "speed_max",
    "speed_min",
)
# Summary columns derived from each optional alarm column.
FEATURES_BY_SOURCE = {
    "alarm_type": ("severity_score",),
    "speed_kmh": ("avg_speed", "speed_mean", "speed_std", "speed_max", "speed_min"),
    "operation_line": ("routes",),
}


def driver_summary(
    alarms: DataFrame,
    accidents: DataFrame,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    default_weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Return the alarm count, accident flag, routes, severity and speed statistics for each driver with alarms.

    Severity is 0 if ``alarm_type`` is absent. Other features are omitted if their source column is missing from
    ``alarms``, so selecting fewer columns makes the summary cheaper to compute.
    """
    partials = compute_partial_aggregates(alarms, weights, default_weight)
    return select_existing_columns(
        with_summary_columns(partials, accidents), SUMMARY_COLUMNS
    )


def detailed_summary(
    alarms: DataFrame, accidents: DataFrame, time_column: str | None = "logged_at"
) -> DataFrame:
    """Return the driver summary with alarm counts per hour of day and for every alarm type in the data.

    One scan aggregates each driver's types and lines, and a second computes the fixed-width aggregates. Rescanning two
    columns is cheaper than shuffling all those aggregates once per driver and type or line. The results are joined
    while still partitioned by driver, before the checkpoint that the types are read from.
    """
    hourly_counts = []
    if time_column in alarms.columns:
        alarms = alarms.withColumn("_hour", hour_of_day(F.col(time_column)))
        hourly_counts = hour_aggregates(F.col("_hour"))
    partials = compute_partial_aggregates(
        alarms.drop("operation_line"), other_aggregates=hourly_counts
    )
    if source_columns := get_existing_columns(alarms, ["alarm_type", "operation_line"]):
        partials = join_driver_features(
            partials, _aggregate_types_and_lines(alarms, source_columns)
        )
    summary = with_summary_columns(partials, accidents)
    type_counts = []
    if "alarm_type" in source_columns:
        checkpoint_columns = [
            *SUMMARY_COLUMNS,
            *HOUR_COLUMNS,
            *get_type_columns(summary),
            "type_counts",
        ]
        summary = materialize(select_existing_columns(summary, checkpoint_columns))
        type_counts = expand_type_counts(summary)
    return summary.select(
        *get_existing_columns(summary, SUMMARY_COLUMNS),
        *type_counts,
        *get_existing_columns(summary, HOUR_COLUMNS),
    )


def compute_partial_aggregates(
    alarms: DataFrame,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    default_weight: float = DEFAULT_WEIGHT,
    other_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute one row of partial aggregates per driver from a batch or streaming DataFrame of alarms."""
    aggregates = [total_alarms_aggregate()]
    if "alarm_type" in alarms.columns:
        aggregates.append(
            F.sum(severity_weight(F.col("alarm_type"), weights, default_weight)).alias(
                "weight_sum"
            )
        )
    if "speed_kmh" in alarms.columns:
        aggregates += [
            F.count("speed_kmh").alias("readings"),
            F.sum("speed_kmh").alias("reading_sum"),
            (F.var_pop("speed_kmh") * F.count("speed_kmh")).alias("squared_deviations"),
            F.max("speed_kmh").alias("highest_reading"),
            F.min("speed_kmh").alias("lowest_reading"),
        ]
    if "operation_line" in alarms.columns:
        # Streaming aggregations do not support DISTINCT.
        aggregates.append(
            (
                F.collect_set("operation_line")
                if alarms.isStreaming
                else distinct_lines_aggregate()
            ).alias("lines")
        )
    return alarms.groupBy("driver").agg(*aggregates, *other_aggregates)


def merge_partial_aggregates(
    partials: DataFrame, *other_aggregates: Column
) -> DataFrame:
    """Merge partial aggregates into one row per driver."""
    aggregates = [F.sum("total_alarms").alias("total_alarms")]
    if "weight_sum" in partials.columns:
        aggregates.append(
            F.sum("weight_sum")
            .cast(partials.schema["weight_sum"].dataType)
            .alias("weight_sum")
        )
    if "readings" in partials.columns:
        aggregates += [
            F.sum("readings").alias("readings"),
            F.sum("reading_sum").alias("reading_sum"),
            (F.sum("squared_deviations") + _between_group_sum_of_squares()).alias(
                "squared_deviations"
            ),
            F.max("highest_reading").alias("highest_reading"),
            F.min("lowest_reading").alias("lowest_reading"),
        ]
    if "lines" in partials.columns:
        aggregates.append(
            F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")
        )
    return partials.groupBy("driver").agg(*aggregates, *other_aggregates)


def with_summary_columns(partials: DataFrame, accidents: DataFrame) -> DataFrame:
    """Add the accident flag and the summary columns derived from the partial aggregates."""
    severity = F.col("weight_sum") if "weight_sum" in partials.columns else F.lit(0)
    columns = {"severity_score": severity.cast("double")}
    if "lines" in partials.columns:
        columns["routes"] = format_routes(F.col("lines"))
    if "readings" in partials.columns:
        mean = F.try_divide("reading_sum", "readings")
        stddev = F.sqrt(F.try_divide("squared_deviations", F.col("readings") - 1))
        columns |= {
            "avg_speed": mean,
            "speed_mean": F.zeroifnull(mean),
            "speed_std": F.when(
                F.col("highest_reading") > F.col("lowest_reading"), stddev
            ).otherwise(0.0),
            "speed_max": F.zeroifnull("highest_reading"),
            "speed_min": F.zeroifnull("lowest_reading"),
        }
    return flag_accidents(partials.withColumns(columns), accidents)


def _aggregate_types_and_lines(
    alarms: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Aggregate each driver's ``lines`` and alarm counts per type, for whichever inputs are in ``source_columns``.

    Each weighted type gets its own count column, and all others go into the ``type_counts`` map. The pre-aggregated
    rows are repartitioned by driver first, so each list is built once and no partial lists are shuffled.
    """
    group_keys, aggregates = ["driver"], []
    if "operation_line" in source_columns:
        group_keys.append("operation_line")
        aggregates.append(F.collect_list("operation_line").alias("lines"))
    if "alarm_type" in source_columns:
        preaggregated = _count_types(alarms, group_keys)
        aggregates.append(type_map_aggregate())
        for column, alarm_type in get_type_columns(preaggregated).items():
            aggregates.append(
                F.sum(column).alias(
                    column, metadata={ALARM_TYPE_METADATA_KEY: alarm_type}
                )
            )
    else:
        preaggregated = alarms.select(*group_keys).distinct()
    return preaggregated.repartition("driver").groupBy("driver").agg(*aggregates)


def _count_types(alarms: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count weighted types as columns per ``group_keys``, and other types as rows per driver and ``alarm_type``.

    The few weighted types make up most alarms. As rows, each count would be shuffled with its driver and type name.
    """
    other_type = F.when(
        ~F.col("alarm_type").isin(*SEVERITY_WEIGHTS), F.col("alarm_type")
    )
    grouped = alarms.withColumn("_other", other_type).groupingSets(
        [group_keys, ["driver", "_other"]], *group_keys, "_other"
    )
    counts = grouped.agg(
        F.count("*").alias("alarms"), *type_count_aggregates(list(SEVERITY_WEIGHTS))
    )
    is_relevant_group = (F.grouping("_other") == 1) | F.col("_other").isNotNull()
    return counts.filter(is_relevant_group).withColumnRenamed("_other", "alarm_type")


def _between_group_sum_of_squares() -> Column:
    """Return the sum of ``readings * (group mean - overall mean) ** 2`` over the partial aggregates.

    Uses covariances for numerical stability, since Spark accumulates them around running means. The textbook formula,
    a difference of two sums of squares, suffers catastrophic cancellation when speeds are nearly equal.
    """
    group_mean = F.try_divide("reading_sum", "readings")
    overall_mean = F.try_divide(F.sum("reading_sum"), F.sum("readings"))
    sum_of_squares = F.count(group_mean) * (
        F.covar_pop(group_mean, "reading_sum")
        - overall_mean * F.covar_pop(group_mean, "readings")
    )
    return F.greatest(sum_of_squares, F.lit(0.0))
