"""Per-driver features.

Each feature group is a list of aggregate expressions, so any combination needs one scan and one shuffle. All support
partial aggregation, which avoids skew: even a login with a third of all alarms shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.errors import require_columns
from fleetrisk.functions.alarms import (
    DEFAULT_WEIGHT,
    FATIGUE_RULE,
    SEVERITY_WEIGHTS,
    SPEEDING_RULE,
    is_fatigue_alarm,
    is_speeding_alarm,
    severity_weight,
)
from fleetrisk.functions.clock import hour_of_day, is_night
from fleetrisk.functions.routes import format_routes
from fleetrisk.operators.alarm_types import get_type_columns
from fleetrisk.operators.cleaning import get_existing_columns
from fleetrisk.scratch import materialize
from fleetrisk.sources.schemas import ORIGIN_COLUMNS

ENGINEERED_FEATURES = ("total_alarms", "severity_score", "speed_mean", "speed_std")
HOUR_COLUMNS = tuple(f"alarms_hour_{hour}" for hour in range(24))
FATIGUE_COLUMNS = (
    "driver",
    "mean_speed",
    "mean_duration",
    "fatigue_count",
    "night_share",
    "fatigue_risk",
)
SPEEDING_COLUMNS = (
    "driver",
    "avg_speed",
    "speed_std",
    "max_speed",
    "speeding_count",
    "speeding_risk",
)
TYPE_FEATURE_PREFIX = "type:"


def total_alarms_aggregate() -> Column:
    """Return the ``total_alarms`` aggregate: the row count, including duplicates."""
    return F.count("*").alias("total_alarms")


def severity_aggregate(
    weights: Mapping[str, float] = SEVERITY_WEIGHTS, default: float = DEFAULT_WEIGHT
) -> Column:
    """Return the ``severity_score`` aggregate: the sum of the alarm severity weights."""
    return (
        F.sum(severity_weight(F.col("alarm_type"), weights, default))
        .cast("double")
        .alias("severity_score")
    )


def distinct_lines_aggregate() -> Column:
    """Return an aggregate that collects a group's distinct operation lines into an array.

    With ``DISTINCT``, Spark first aggregates by group and line using codegen and collects only the deduplicated rows.
    ``collect_set`` would force a sort-based aggregation over every alarm, for all aggregates in the same step.
    """
    return F.expr("collect_list(DISTINCT operation_line)")


def routes_aggregate() -> Column:
    """Return the ``routes`` aggregate: the distinct operation lines formatted as a single string."""
    return format_routes(distinct_lines_aggregate()).alias("routes")


def speed_aggregates() -> list[Column]:
    """Return aggregates for the mean, sample standard deviation, max and min of non-null speeds, 0 if undefined."""
    agg_funcs = {
        "speed_mean": F.avg,
        "speed_std": F.stddev_samp,
        "speed_max": F.max,
        "speed_min": F.min,
    }
    return [
        F.zeroifnull(agg_func("speed_kmh")).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def hour_aggregates(hour_col: Column) -> list[Column]:
    """Return one count aggregate per hour of the day. Alarms with a null hour are not counted."""
    return [
        F.count_if(hour_col.eqNullSafe(hour)).alias(name)
        for hour, name in enumerate(HOUR_COLUMNS)
    ]


def fatigue_aggregates() -> list[Column]:
    """Return aggregates for the fatigue model's features, alarm count and label."""
    count = F.count_if(is_fatigue_alarm(F.col("alarm_type")))
    return [
        F.zeroifnull(F.avg("speed_kmh")).alias("mean_speed"),
        F.zeroifnull(F.avg("alarm_duration")).alias("mean_duration"),
        count.alias("fatigue_count"),
        F.avg(is_night(F.col("alarm_start_time")).cast("int")).alias("night_share"),
        FATIGUE_RULE.label(count).alias("fatigue_risk"),
    ]


def speeding_aggregates() -> list[Column]:
    """Return aggregates for the speeding model's features, alarm count and label."""
    count = F.count_if(is_speeding_alarm(F.col("alarm_type")))
    return [
        F.zeroifnull(F.avg("speed_kmh")).alias("avg_speed"),
        F.zeroifnull(F.stddev_samp("speed_kmh")).alias("speed_std"),
        F.zeroifnull(F.max("speed_kmh")).alias("max_speed"),
        count.alias("speeding_count"),
        SPEEDING_RULE.label(count).alias("speeding_risk"),
    ]


def add_alarm_flags(alarms: DataFrame) -> DataFrame:
    """Return each alarm with its hour, severity weight, and night, fatigue and speeding flags."""
    alarm_type = F.col("alarm_type")
    start_time = F.col("alarm_start_time")
    return alarms.select(
        *get_existing_columns(alarms, ORIGIN_COLUMNS),
        "driver",
        alarm_type,
        hour_of_day(start_time).alias("hour"),
        is_night(start_time).alias("is_night"),
        is_fatigue_alarm(alarm_type).alias("is_fatigue_alarm"),
        is_speeding_alarm(alarm_type).alias("is_speeding_alarm"),
        severity_weight(alarm_type).cast("double").alias("weight"),
    )


def count_alarms_per_driver(alarms: DataFrame) -> DataFrame:
    """Compute ``total_alarms`` per driver."""
    return alarms.groupBy("driver").agg(total_alarms_aggregate())


def compute_avg_speed_per_driver(alarms: DataFrame) -> DataFrame:
    """Compute ``avg_speed`` per driver. The result is null for drivers with no valid speed."""
    return alarms.groupBy("driver").agg(F.avg("speed_kmh").alias("avg_speed"))


def compute_speed_stats(alarms: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, maximum and minimum of speed per driver."""
    return alarms.groupBy("driver").agg(*speed_aggregates())


def severity_score(
    alarms: DataFrame,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    default_weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Compute ``severity_score`` per driver."""
    return alarms.groupBy("driver").agg(severity_aggregate(weights, default_weight))


def aggregate_routes_per_driver(alarms: DataFrame) -> DataFrame:
    """Aggregate each driver's distinct operation lines into the ``routes`` string."""
    return alarms.groupBy("driver").agg(routes_aggregate())


def build_hourly_alarm_profile(
    alarms: DataFrame, time_column: str = "logged_at"
) -> DataFrame:
    """Count each driver's alarms by the hour of day of ``time_column``, with one column per hour."""
    require_columns(alarms, "the alarm table", time_column)
    alarm_hours = alarms.select("driver", hour_of_day(F.col(time_column)).alias("hour"))
    return alarm_hours.groupBy("driver").agg(*hour_aggregates(F.col("hour")))


def build_fatigue_features(alarms: DataFrame) -> DataFrame:
    """Compute each driver's fatigue count and label, plus mean speed, mean duration and night share of all alarms."""
    require_columns(
        alarms,
        "the alarm table",
        "alarm_type",
        "speed_kmh",
        "alarm_duration",
        "alarm_start_time",
    )
    return alarms.groupBy("driver").agg(*fatigue_aggregates())


def build_speeding_features(alarms: DataFrame) -> DataFrame:
    """Compute each driver's speeding count and label, plus the mean, stddev and max of speed over all alarms."""
    require_columns(alarms, "the alarm table", "alarm_type", "speed_kmh")
    return alarms.groupBy("driver").agg(*speeding_aggregates())


def build_behaviour_features(alarms: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the columns of ``build_fatigue_features`` and ``build_speeding_features`` in a single pass."""
    require_columns(
        alarms,
        "the alarm table",
        "alarm_type",
        "speed_kmh",
        "alarm_duration",
        "alarm_start_time",
    )
    return alarms.groupBy("driver").agg(
        *fatigue_aggregates(), *speeding_aggregates(), *extra_aggregates
    )


def join_driver_features(base_df: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left-join tables with one row per driver onto ``base_df``. Unmatched drivers get nulls."""
    return reduce(lambda acc, df: acc.join(df, "driver", "left"), feature_dfs, base_df)


def get_feature_display_names(table: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return each column's report label: ``type:<alarm type>`` for type counts, otherwise the column name."""
    type_by_column = get_type_columns(table)
    return [
        TYPE_FEATURE_PREFIX + type_by_column[name] if name in type_by_column else name
        for name in columns
    ]


def compute_column_ranges(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per given numeric column, with its ``feature`` name, ``min_value`` and ``max_value``."""
    structs = (
        _feature_value_struct(F.lit(label), name)
        for label, name in zip(get_feature_display_names(table, columns), columns)
    )
    unpivoted = table.select(F.inline(F.array(*structs)))
    return unpivoted.groupBy("feature").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def rollup_by_driver_and_type(alarms: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by driver and alarm type, adding a subtotal row per driver with a null ``alarm_type``."""
    grouped = alarms.groupingSets(
        [["driver"], ["driver", "alarm_type"]], "driver", "alarm_type"
    )
    aggregated = grouped.agg(
        (F.grouping("alarm_type") == 1).alias("_all_types"), *aggregates
    )
    return aggregated.filter(
        F.col("_all_types") | F.col("alarm_type").isNotNull()
    ).drop("_all_types")


def feature_ranges(alarms: DataFrame) -> DataFrame:
    """Compute the minimum and maximum of every engineered feature across all drivers.

    Type counts stay in long format to support any number of types. A type's minimum is 0 unless every driver has it.
    """
    overall = [_feature_value_struct(F.lit(name), name) for name in ENGINEERED_FEATURES]
    per_type = _feature_value_struct(
        F.concat(F.lit(TYPE_FEATURE_PREFIX), "alarm_type"), "total_alarms"
    )
    ranges = materialize(
        rollup_by_driver_and_type(
            alarms, total_alarms_aggregate(), severity_aggregate(), *speed_aggregates()
        )
        .select(
            F.inline(
                F.when(F.col("alarm_type").isNull(), F.array(*overall)).otherwise(
                    F.array(per_type)
                )
            )
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("drivers"),
            F.min("value").alias("least"),
            F.max("value").alias("max_value"),
        )
    )
    covers_all_drivers = F.col("drivers") == ranges.agg(F.max("drivers")).scalar()
    min_value = F.when(covers_all_drivers, F.col("least")).otherwise(0.0)
    return ranges.select("feature", min_value.alias("min_value"), "max_value")


def _feature_value_struct(feature_name: Column, value_column: str) -> Column:
    return F.struct(
        feature_name.alias("feature"), F.col(value_column).cast("double").alias("value")
    )
