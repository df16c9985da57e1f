"""Clean raw exports into the typed alarm table and the accident register keyed by driver. No step here shuffles."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetrisk.errors import InputError, require_columns
from fleetrisk.functions.conversion import (
    TIME_PATTERNS,
    TIME_TYPES,
    format_as_string,
    coerce_numeric,
    parse_timestamp,
)
from fleetrisk.functions.text import (
    MISSING_TIME,
    MISSING_VALUE,
    is_usable_id,
    named,
    normalize_id,
)
from fleetrisk.sources.schemas import COLUMN_BY_HEADER, ORIGIN_COLUMNS

NUMERIC_COLUMNS = ("speed_kmh", "alarm_duration")
TIME_COLUMNS = ("alarm_start_time", "logged_at")


def normalize_headers(table: DataFrame) -> DataFrame:
    """Trim and lower-case column names, and map known export headers such as ``Speed(km/h)`` to canonical names."""
    headers = [name.strip().lower() for name in table.columns]
    names = [COLUMN_BY_HEADER.get(header, header) for header in headers]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InputError(
            f"several columns would be named {', '.join(duplicates)}: {table.columns}"
        )
    return table if names == table.columns else table.toDF(*names)


def stringify_columns(table: DataFrame, mark_missing: bool = False) -> DataFrame:
    """Convert data columns to strings. With ``mark_missing``, nulls become ``NaT`` in time columns, else ``nan``."""
    columns = {}
    for name in _data_columns(table):
        marker = (
            MISSING_TIME
            if isinstance(table.schema[name].dataType, TIME_TYPES)
            else MISSING_VALUE
        )
        columns[name] = (
            F.coalesce(_text(table, name), F.lit(marker))
            if mark_missing
            else _text(table, name)
        )
    return table.withColumns(columns)


def union_exports(*exports: DataFrame) -> DataFrame:
    """Union any number of exports by column name into one all-string table, keeping every row.

    The first export's values are unchanged if it is all strings. Every other export is converted to strings with nulls
    replaced by missing-value markers. Absent data columns are filled with ``nan``, and absent lineage columns with null.
    """
    if not exports:
        raise InputError("there is no export to merge")
    normalized_exports = [normalize_headers(export) for export in exports]
    names = list(
        dict.fromkeys(
            name for export in normalized_exports for name in _data_columns(export)
        )
    )

    def align_schema(index: int, export: DataFrame) -> DataFrame:
        if index > 0 or not all(
            _is_string_column(export, name) for name in _data_columns(export)
        ):
            export = stringify_columns(export, mark_missing=True)
        return export.withColumns(
            {name: F.lit(MISSING_VALUE) for name in names if name not in export.columns}
        )

    aligned_exports = [
        align_schema(index, export) for index, export in enumerate(normalized_exports)
    ]
    return reduce(
        lambda acc, export: acc.unionByName(export, allowMissingColumns=True),
        aligned_exports,
    )


def drop_blank_rows(table: DataFrame) -> DataFrame:
    """Drop rows that are null in every data column.

    This reads all columns, unless the only later filter is a not-null check on one of them: Spark then optimises it away.
    """
    not_null_checks = (named(name).isNotNull() for name in _data_columns(table))
    return table.filter(reduce(or_, not_null_checks, F.lit(False)))


def clean_alarms(
    raw_alarms: DataFrame, time_patterns: Sequence[str] = TIME_PATTERNS
) -> DataFrame:
    """Keep alarms with a valid driver id, normalise it, and parse numbers and timestamps; invalid values become null.

    Duplicates are kept and unknown columns pass through. Only ``driver`` is required. Each timestamp is parsed with
    the first matching pattern in ``time_patterns``. Also supports streaming DataFrames.
    """
    alarms = normalize_headers(raw_alarms)
    require_columns(alarms, "the alarm export", "driver")
    driver = _text(alarms, "driver")
    typed_columns = {"driver": normalize_id(driver)}
    for name in get_existing_columns(alarms, NUMERIC_COLUMNS):
        typed_columns[name] = coerce_numeric(_text(alarms, name))
    for name in get_existing_columns(alarms, TIME_COLUMNS):
        typed_columns[name] = parse_time_column(alarms, name, time_patterns)
    return alarms.filter(is_usable_id(driver)).withColumns(typed_columns)


def parse_time_column(table: DataFrame, name: str, patterns: Sequence[str]) -> Column:
    """Parse a column as wall-clock timestamps with the first matching pattern. Non-string columns use the defaults."""
    if isinstance(patterns, str) or not patterns:
        raise ValueError(
            f"time patterns must be a list of at least one, such as {list(TIME_PATTERNS)}"
        )
    effective_patterns = patterns if _is_string_column(table, name) else TIME_PATTERNS
    return F.coalesce(
        *[
            parse_timestamp(_text(table, name), pattern)
            for pattern in effective_patterns
        ]
    )


def clean_accidents(raw_accidents: DataFrame) -> DataFrame:
    """Drop blank rows and normalise the employee number into the ``driver`` join key.

    Rows with an invalid id are kept, since the accident did happen; they just match no driver. A register that has
    both columns is keyed by the employee number, and its original ``driver`` column is kept as ``driver_as_filed``.
    """
    accidents = normalize_headers(raw_accidents)
    if "employee_no" in accidents.columns:
        accidents = accidents.withColumnRenamed(
            "driver", "driver_as_filed"
        ).withColumnRenamed("employee_no", "driver")
    elif "driver" not in accidents.columns:
        require_columns(accidents, "the accident register", "employee_no", "driver")
    return drop_blank_rows(
        accidents.withColumn("driver", normalize_id(_text(accidents, "driver")))
    )


def head_sample(
    table: DataFrame, num_rows: int, order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the first ``num_rows`` rows of an export, for a trial run. Each task keeps only its local top N."""
    return table.orderBy(*order_by).limit(num_rows)


def get_existing_columns(table: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the column names that exist in the table, in the order given."""
    columns = set(table.columns)
    return [name for name in names if name in columns]


def select_existing_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns, skipping any that do not exist."""
    return table.select(*map(named, get_existing_columns(table, names)))


def fill_zero(table: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with 0 in the named numeric columns, or in all numeric columns by default."""
    return table.fillna(0, None if names is None else list(names))


def _data_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in ORIGIN_COLUMNS]


def _is_string_column(table: DataFrame, name: str) -> bool:
    return isinstance(table.schema[name].dataType, StringType)


def _text(table: DataFrame, name: str) -> Column:
    return format_as_string(named(name), table.schema[name].dataType)
