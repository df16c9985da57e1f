"""Pseudorandom orders that need neither a table of positions nor a sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.scratch import materialize
from fleetrisk.session import SHUFFLE_PARTITIONS_SETTING

_SHUFFLE_ROUNDS = 64
_RANGES_PER_PARTITION = 4


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` to its position in a pseudorandom permutation of ``range(count)`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which is a bijection for any count: each round
    pairs up all positions, and a hash of each pair determines whether they are swapped.
    """

    def swap_or_not(position: Column, round_id: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_id), count) - position, count)
        return F.when(
            F.xxhash64(key, round_id, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def add_cumulative_offsets(
    table: DataFrame, length_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``length_col`` per group, sorted by the ``order`` hash column.

    The hash space is split into ranges that are summed independently, and only the range totals are combined, so large
    groups do not need to fit in one task. Hash ties are broken by the remaining columns.
    """
    num_partitions = table.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
    range_bits = (
        (_RANGES_PER_PARTITION * int(num_partitions)).bit_length()
        if num_partitions.isdigit()
        else 16
    )
    ranged_df = table.withColumn("_range", F.shiftright("order", 64 - range_bits))

    def sum_preceding(
        value_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    totals_df = ranged_df.groupBy(*by, "_range").agg(F.sum(length_col).alias("_total"))
    offsets_df = totals_df.select(
        *by, "_range", sum_preceding("_total", by, ["_range"]).alias("_offset")
    )
    start = F.col("_offset") + sum_preceding(
        length_col, [*by, "_range"], ["order", *table.columns]
    )
    return ranged_df.join(offsets_df.hint("merge"), [*by, "_range"]).select(
        *table.columns, start.alias("start")
    )


def salt_duplicate_rows(table: DataFrame) -> DataFrame:
    """Salt the ``order`` hash of rows that are identical except for their materialized ``row_id``.

    Without salting, duplicates would be adjacent and land in the same range and task. Each is rehashed with its index
    among the duplicates, so the resulting hashes do not depend on the row ids. Unique rows keep their hash.
    """
    content_cols = [name for name in table.columns if name != "row_id"]
    if table.groupBy("order").count().filter("count > 1").isEmpty():
        return table
    packed_df = table.select(
        "row_id",
        F.struct(*content_cols).alias("content"),
        F.xxhash64("row_id").alias("order"),
    )
    numbered_df = add_cumulative_offsets(
        packed_df.withColumn("one", F.lit(1)), "one", by=["content"]
    )
    salted_order = F.when(
        F.col("start") > 0, F.xxhash64("content.order", "start")
    ).otherwise(F.col("content.order"))
    salted_df = numbered_df.withColumn(
        "content", F.col("content").withField("order", salted_order)
    )
    return materialize(salted_df.select("row_id", "content.*"))
