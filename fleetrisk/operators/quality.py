"""Data quality checks on raw input, run before cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.conversion import coerce_numeric, parse_timestamp
from fleetrisk.functions.text import (
    has_end_chars_in_range,
    is_placeholder,
    is_usable_id,
)
from fleetrisk.operators import cleaning
from fleetrisk.operators.joins import salted_join
from fleetrisk.scratch import materialize
from fleetrisk.sources import workbooks

PROFILED_COLUMNS = (
    "driver",
    "alarm_type",
    *cleaning.NUMERIC_COLUMNS,
    *cleaning.TIME_COLUMNS,
    "operation_line",
)
_QUALITY_CATEGORIES = ("null_rows", "placeholder_rows", "invalid_rows", "valid_rows")


def alarm_quality_profile(raw_alarms: DataFrame) -> DataFrame:
    """Count the null, placeholder, invalid and valid values in each column used by the analysis."""
    alarms = cleaning.stringify_columns(cleaning.normalize_headers(raw_alarms))
    column_names = cleaning.get_existing_columns(alarms, PROFILED_COLUMNS)
    unpivoted = alarms.select(
        F.posexplode(F.array(*column_names)).alias("position", "text")
    )
    counts = unpivoted.groupBy(
        "position", _classify_value(column_names).alias("class")
    ).count()

    def build_column_profile(position: int, name: str) -> Column:
        value_count = F.when(F.col("position") == position, F.col("count"))
        sums = (
            F.sum(F.when(F.col("class") == index, value_count))
            for index in range(len(_QUALITY_CATEGORIES))
        )
        category_counts = (
            F.zeroifnull(total).alias(category)
            for total, category in zip(sums, _QUALITY_CATEGORIES)
        )
        return F.struct(F.lit(name).alias("column_name"), *category_counts)

    profiles = F.array(
        *(
            build_column_profile(position, name)
            for position, name in enumerate(column_names)
        )
    )
    return counts.agg(profiles.alias("columns")).select(F.inline("columns"))


def audit_workbooks(files: DataFrame, layout: workbooks.Layout) -> DataFrame:
    """Return each file's ``status`` and ``data_rows``. For duplicates, ``copy_of`` is the first identical file."""
    hashed = workbooks.spread_files(files).select(
        "file_id", workbooks.content_digest().alias("digest"), "file_bytes"
    )
    records = workbooks.parse_workbooks(hashed, layout, with_rows=False)
    statuses = materialize(workbooks.get_file_statuses(records, layout))
    originals = statuses.groupBy("digest").agg(F.min("file_id").alias("original"))
    copy_of = F.when(F.col("original") < F.col("file_id"), F.col("original")).alias(
        "copy_of"
    )
    audited = salted_join(statuses, originals, ["digest"], "file_id")
    return audited.select(
        F.lit(layout.kind).alias("kind"), "file_id", "status", "data_rows", copy_of
    )


def _classify_value(column_names: list[str]) -> Column:
    """Return the index of the first ``_QUALITY_CATEGORIES`` entry matching ``text`` from the column at ``position``."""
    text = F.col("text")

    def is_from_columns(*columns: str) -> Column:
        return F.col("position").isin(
            [position for position, name in enumerate(column_names) if name in columns]
        )

    invalid = (
        F.when(is_from_columns("driver"), ~is_usable_id(text))
        .when(is_from_columns(*cleaning.NUMERIC_COLUMNS), coerce_numeric(text).isNull())
        .when(is_from_columns(*cleaning.TIME_COLUMNS), parse_timestamp(text).isNull())
    )
    placeholder = ~has_end_chars_in_range(text, "0", "9") & is_placeholder(text)
    return F.when(text.isNull(), 0).when(placeholder, 1).when(invalid, 2).otherwise(3)
