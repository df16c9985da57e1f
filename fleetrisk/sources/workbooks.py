"""Load uploaded workbooks with differing layouts into a single table of string columns.

Workbooks are not splittable, so parsing is parallelised by file. ``files_df`` always has the columns ``file_id``
(unique, of any type), ``file_name`` and ``file_bytes``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetrisk.operators.cleaning import get_existing_columns
from fleetrisk.operators.ranking import add_global_row_number
from fleetrisk.scratch import materialize
from fleetrisk.sources import schemas, xlsx
from fleetrisk.sources.files import find_empty_files
from fleetrisk.sources.literals import create_local_dataframe

cloudpickle.register_pickle_by_value(xlsx)

OK = "ok"
MISSING_KEY = "missing key"
UNREADABLE = "unreadable"
COPY = "copy"
COPY_REASON = "the same file was uploaded before"

# Size of the row number range reserved for each file; larger than the maximum row count of a sheet.
_ROWS_PER_FILE = 2**31


@dataclass(frozen=True)
class Layout:
    """The expected headers for a workbook type. Files without ``key_header`` are skipped."""

    kind: str
    key_header: str
    column_by_header: Mapping[str, str]


ALARM_LAYOUT = Layout("alarm", "driver", schemas.ALARM_HEADERS)
ACCIDENT_LAYOUT = Layout("accident", "employee no", schemas.ACCIDENT_HEADERS)


def scan_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.xlsx`` files under ``folder``, using each path as the ``file_id``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    empty_files = [(path, b"") for path in find_empty_files(spark, folder, ".xlsx")]
    files_df = (
        reader.load(folder)
        .select("path", "content")
        .union(create_local_dataframe(spark, empty_files, "path string, bytes binary"))
    )
    return files_df.select(
        F.col("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def content_digest() -> Column:
    """Return the SHA-256 of ``file_bytes`` (null for null input), to find duplicates without shuffling the files."""
    return F.sha2("file_bytes", 256)


def spread_files(files_df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Workbooks are compressed, so one split can take minutes to parse."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() >= parallelism
        else files_df.repartition(parallelism, "file_id")
    )


def parse_workbooks(
    files_df: DataFrame, layout: Layout, with_rows: bool = True
) -> DataFrame:
    """Parse each file once into the records used by ``get_file_statuses`` and ``extract_sheet_rows``."""
    schema = StructType(
        files_df.drop("file_bytes").schema.fields
        + from_arrow_schema(xlsx.RECORD_SCHEMA).fields
    )
    return files_df.mapInArrow(
        partial(xlsx.unpack_files, key_header=layout.key_header, with_rows=with_rows),
        schema,
    )


def get_file_statuses(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per file with its ``status``, its ``data_rows`` count and, if it was skipped, the ``reason``."""
    missing_key = ~F.array_contains("headers", layout.key_header)
    status = (
        F.when(F.col("error").isNotNull(), UNREADABLE)
        .when(missing_key, MISSING_KEY)
        .otherwise(OK)
    )
    reason = F.coalesce(
        "error",
        F.when(
            missing_key, f"row 1 of the first sheet has no '{layout.key_header}' header"
        ),
    )
    return (
        records_df.where(F.col("sheet_row").isNull())
        .withColumns({"status": status, "reason": reason})
        .drop("sheet_row", "cells", "headers", "error")
    )


def get_skipped_files(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the files skipped as unreadable or missing the key header, with the reason."""
    statuses_df = get_file_statuses(records_df, layout)
    return statuses_df.where(F.col("status") != OK).select(
        "file_id", "file_name", "status", "reason"
    )


def extract_sheet_rows(
    records_df: DataFrame, layout: Layout, keep_other_columns: bool = False
) -> DataFrame:
    """Return the data rows of all files, aligned by header. Missing columns and empty cells are null.

    ``keep_other_columns`` needs an extra pass to discover the headers, so materialise ``records_df`` when using it.
    """
    cells = F.col("cells")
    columns = {name: cells[header] for header, name in layout.column_by_header.items()}
    if keep_other_columns:
        columns |= _extra_columns(records_df, layout)
    rows_df = records_df.where(F.col("sheet_row").isNotNull())
    origin_columns = get_existing_columns(rows_df, schemas.ORIGIN_COLUMNS)
    return rows_df.select(
        *origin_columns, *(column.alias(name) for name, column in columns.items())
    )


def load_distinct_files(
    files_df: DataFrame, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate files by content. Return their rows with ``file_digest``, and the skipped or duplicate files."""
    digests_df = materialize(
        files_df.select("file_id", "file_name", content_digest().alias("file_digest"))
    )
    null_digest_key = F.when(F.col("file_digest").isNull(), F.col("file_id"))
    first_ids_df = digests_df.groupBy("file_digest", null_digest_key).agg(
        F.min("file_id").alias("file_id")
    )
    num_partitions = max(
        files_df.rdd.getNumPartitions(),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    distinct_df = files_df.join(
        first_ids_df.select("file_id", "file_digest"), "file_id"
    ).repartition(num_partitions, "file_id")
    records_df = materialize(parse_workbooks(distinct_df, layout))
    duplicates_df = digests_df.join(first_ids_df, "file_id", "anti").select(
        "file_id", "file_name", F.lit(COPY), F.lit(COPY_REASON)
    )
    return extract_sheet_rows(records_df, layout), get_skipped_files(
        records_df, layout
    ).union(duplicates_df)


def number_sheet_rows(rows_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add a unique, non-consecutive ``row_no`` ordered by (``file_id``, ``sheet_row``). Only file ids are sorted."""
    file_ranks_df = add_global_row_number(
        records_df.where(F.col("sheet_row").isNull()).select("file_id"), ["file_id"]
    )
    offsets_df = file_ranks_df.select(
        "file_id", ((F.col("place").cast("long") - 1) * _ROWS_PER_FILE).alias("row_no")
    )
    return rows_df.join(offsets_df, "file_id").withColumn(
        "row_no", F.col("row_no") + F.col("sheet_row")
    )


def _extra_columns(records_df: DataFrame, layout: Layout) -> dict[str, Column]:
    """Return a column for each header not in the layout, appending underscores to resolve name collisions."""
    extra_header = F.explode(
        F.array_except("headers", F.lit(list(layout.column_by_header)))
    ).alias("header")
    headers_df = (
        records_df.where(F.array_contains("headers", layout.key_header))
        .select(extra_header)
        .distinct()
    )
    reserved_names = {*schemas.ORIGIN_COLUMNS, *layout.column_by_header.values()}
    columns = {}
    for header in sorted(headers_df.toArrow()["header"].to_pylist()):
        name = header
        while name in reserved_names or name in columns:
            name += "_"
        columns[name] = F.col("cells")[header]
    return columns
