"""Helpers for passing input rows through an operator without name collisions with its intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.scratch import new_scratch_path
from fleetrisk.sources.tables import sink_parquet


def pack_row(table: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the derived columns alongside it."""
    return table.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in derived_cols.items()],
    )


def unpack_row(table: DataFrame, **output_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and add the output columns, overwriting any columns with the same name."""
    row = F.col("row")
    for name, column in output_cols.items():
        row = row.withField(f"`{name}`", column)
    return table.select(row.alias("row")).select("row.*")


def row_digest() -> Column:
    """Return a hash of all columns in a row, regardless of their types."""
    return F.xxhash64(F.struct("*").cast("string"))


def materialize_with_row_ids(table: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and write to the shared scratch directory, so ids are stable across recomputation.

    Uses Parquet rather than a checkpoint so that downstream steps benefit from column pruning.
    """
    return sink_parquet(
        table.withColumn("row_id", F.monotonically_increasing_id()),
        new_scratch_path(table.sparkSession),
    )
