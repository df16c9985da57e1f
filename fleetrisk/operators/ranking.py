"""Leaderboards. Every sort order ends in a unique tiebreaker, so ranks do not depend on input partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numbers import stable
from fleetrisk.operators.cleaning import get_existing_columns
from fleetrisk.scratch import materialize

DRIVER_SORT_COLUMNS = ("total_alarms", "avg_speed")


def get_top_n_rows(
    table: DataFrame, order: Sequence[Column | str], places: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``places`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so no single task receives all rows of a large group.
    """
    if not by:
        table = table.orderBy(*order).limit(places)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return table.withColumn("place", row_number).filter(F.col("place") <= places)


def add_global_row_number(table: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``place``.

    An unpartitioned window would sort the whole table in one task. Instead, each range partition is numbered
    independently, and only the partition sizes (one row each) go through a single task to compute the offsets.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(table.orderBy(*order).withColumns(position_cols))
    stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_position").alias("last")
    )
    offsets = stats.select(
        "_range",
        (F.sum("rows").over(Window.orderBy("_range")) - F.col("last")).alias("_offset"),
    )
    row_number = (F.col("_position") + F.col("_offset")).cast("int")
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *table.columns, row_number.alias("place")
    )


def top_drivers(
    summary: DataFrame, sorted_by: Sequence[str] | None = None, places: int = 10
) -> DataFrame:
    """Return the top drivers per ``sorted_by`` column (default: alarms and speed), descending with nulls last."""
    output_columns = get_existing_columns(
        summary, ["driver", *DRIVER_SORT_COLUMNS, "has_accident"]
    )
    metric_structs = [
        F.struct(F.lit(name).alias("sorted_by"), stable(F.col(name)).alias("value"))
        for name in sorted_by or get_existing_columns(summary, DRIVER_SORT_COLUMNS)
    ]
    unpivoted = summary.select(*output_columns, F.inline(F.array(*metric_structs)))
    ranked = get_top_n_rows(
        unpivoted, [F.desc_nulls_last("value"), "driver"], places, ["sorted_by"]
    )
    return ranked.select("sorted_by", "place", *output_columns)
