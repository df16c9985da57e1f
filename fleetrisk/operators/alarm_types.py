"""Alarm counts by type: fleet-wide, and per driver in long or wide format.

Types are matched exactly, so case and whitespace variants and the string ``nan`` are all distinct types.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.alarms import DEFAULT_WEIGHT, SEVERITY_WEIGHTS, severity_weight
from fleetrisk.operators.ranking import add_global_row_number
from fleetrisk.scratch import materialize

# Metadata key that holds a count column's alarm type. Spark preserves column metadata in Parquet files.
ALARM_TYPE_METADATA_KEY = "alarm_type"

# Number of alarm types whose counts the baseline model uses, taken in code point order.
DEFAULT_TYPE_LIMIT = 10


def count_alarms_by_type(alarms: DataFrame) -> DataFrame:
    """Count fleet-wide ``alarms`` per type, ranked so that ``place`` 1 is the most frequent."""
    counts = (
        _drop_null_alarm_types(alarms)
        .groupBy("alarm_type")
        .agg(F.count("*").alias("alarms"))
    )
    return add_global_row_number(counts, [F.desc("alarms"), "alarm_type"])


def get_distinct_alarm_types(alarms: DataFrame) -> DataFrame:
    """Return the distinct non-null alarm types in code point order."""
    return (
        _drop_null_alarm_types(alarms)
        .select("alarm_type")
        .distinct()
        .orderBy("alarm_type")
    )


def get_first_alarm_types(alarms: DataFrame, limit: int) -> list[str]:
    """Return the first ``limit`` types in code point order, or an empty list if there is no ``alarm_type`` column."""
    if "alarm_type" not in alarms.columns:
        return []
    return [row.alarm_type for row in get_distinct_alarm_types(alarms).take(limit)]


def count_alarms_by_driver_and_type(alarms: DataFrame) -> DataFrame:
    """Count ``alarms`` per driver and type. Combinations that never occur are omitted."""
    return (
        _drop_null_alarm_types(alarms)
        .groupBy("driver", "alarm_type")
        .agg(F.count("*").alias("alarms"))
    )


def filter_alarm_type(table: DataFrame, alarm_type: str | None) -> DataFrame:
    """Return the rows that exactly match ``alarm_type``, or all rows if it is ``None``."""
    return (
        table if alarm_type is None else table.filter(F.col("alarm_type") == alarm_type)
    )


def compute_severity_breakdown(
    alarms: DataFrame,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    default_weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Compute the weight, severity and share of the driver's severity score for each driver and alarm type."""
    weight = severity_weight(F.col("alarm_type"), weights, default_weight)
    weighted = count_alarms_by_driver_and_type(alarms).withColumns(
        {
            "weight": weight.cast("double"),
            "severity": (F.col("alarms") * weight).cast("double"),
        }
    )
    driver_severity = F.sum("severity").over(Window.partitionBy("driver"))
    return weighted.withColumn(
        "severity_share", F.try_divide("severity", driver_severity)
    )


def build_type_column_names(types: Sequence[str]) -> dict[str, str]:
    """Map each alarm type to a unique lower-case column name, such as ``alarm_harsh_braking``.

    On a collision, the canonical spelling (``harsh braking``) keeps the name and the others get ``_2``, ``_3`` and so
    on in code point order, so an unexpected variant never changes the meaning of the canonical column.
    """
    tokens = {name: re.findall(r"[^\W_]+", name.casefold()) for name in types}
    types_by_column: dict[str, str] = {}
    for name in sorted(tokens, key=lambda name: (name != " ".join(tokens[name]), name)):
        column = base_name = "_".join(["alarm", *(tokens[name] or ["unnamed"])])
        suffix = 1
        while column in types_by_column:
            suffix += 1
            column = f"{base_name}_{suffix}"
        types_by_column[column] = name
    columns_by_type = {name: column for column, name in types_by_column.items()}
    return {name: columns_by_type[name] for name in tokens}


def type_count_aggregates(types: Sequence[str]) -> list[Column]:
    """Build one count aggregate per alarm type, with the type stored in the column metadata."""
    return [
        F.count_if(F.col("alarm_type").eqNullSafe(name)).alias(
            column, metadata={ALARM_TYPE_METADATA_KEY: name}
        )
        for name, column in build_type_column_names(types).items()
    ]


def type_map_aggregate() -> Column:
    """Aggregate rows into ``type_counts``, a map from type to ``alarms``. Types must be unique within each group."""
    entry = F.when(F.col("alarm_type").isNotNull(), F.struct("alarm_type", "alarms"))
    return F.map_from_entries(F.collect_list(entry)).alias("type_counts")


def expand_type_counts(materialized_drivers: DataFrame) -> list[Column]:
    """Build a zero-filled count column for every type that any driver has, with the type in its metadata.

    Counts come from the type's existing count column if there is one, otherwise from the ``type_counts`` map.
    """
    counts = {
        name: F.col(column)
        for column, name in get_type_columns(materialized_drivers).items()
    }
    driver_types = F.concat(
        F.map_keys("type_counts"),
        F.array(*[F.when(count > 0, name) for name, count in counts.items()]),
    )
    distinct_types = _drop_null_alarm_types(
        materialized_drivers.select(F.explode(driver_types).alias("alarm_type"))
    ).distinct()

    def get_count(name: str) -> Column:
        return (
            counts[name]
            if name in counts
            else F.try_element_at("type_counts", F.lit(name))
        )

    return [
        F.zeroifnull(get_count(name)).alias(
            column, metadata={ALARM_TYPE_METADATA_KEY: name}
        )
        for name, column in build_type_column_names(
            sorted(distinct_types.toArrow()["alarm_type"].to_pylist())
        ).items()
    ]


def get_type_columns(table: DataFrame) -> dict[str, str]:
    """Map each type count column in the table to the alarm type that it counts."""
    return {
        field.name: field.metadata[ALARM_TYPE_METADATA_KEY]
        for field in table.schema
        if ALARM_TYPE_METADATA_KEY in field.metadata
    }


def pivot_alarm_types(
    alarms: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per driver with a zero-filled count for each of ``types``, by default all types in the data."""
    if types is None:
        driver_type_counts = alarms.groupBy("driver", "alarm_type").agg(
            F.count("*").alias("alarms")
        )
        drivers = materialize(
            driver_type_counts.groupBy("driver").agg(type_map_aggregate())
        )
        return drivers.select("driver", *expand_type_counts(drivers))
    counts = type_count_aggregates(types)
    return (
        alarms.groupBy("driver").agg(*counts)
        if counts
        else alarms.select("driver").distinct()
    )


def _drop_null_alarm_types(alarms: DataFrame) -> DataFrame:
    return alarms.filter(F.col("alarm_type").isNotNull())
