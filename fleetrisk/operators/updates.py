"""Incremental updates of stored tables with late-arriving data. Each step is idempotent and resumable."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetrisk.functions.conversion import parse_timestamp
from fleetrisk.functions.text import MISSING_VALUE, named
from fleetrisk.operators import summary
from fleetrisk.operators.cleaning import get_existing_columns
from fleetrisk.operators.joins import prefilter_by_keys
from fleetrisk.scratch import materialize
from fleetrisk.sources.batches import AppendTable, KeyedTable, compute_content_id
from fleetrisk.sources.files import create_marker
from fleetrisk.sources.tables import LOADED_MARKER, scan_parquet

# Cleaned alarms are duplicates if they match on all of these columns, using null-safe equality.
ALARM_DEDUP_KEY = (
    "driver",
    "alarm_type",
    "speed_kmh",
    "alarm_duration",
    "alarm_start_time",
    "operation_line",
)
CASE_COLUMNS = ("row_no", "driver", "accident_time", "entered_at", "case_status")
# Sort key that orders a case's versions from oldest to latest. Nulls sort first.
_VERSION_ORDER = ("entered_at", "upload_no", "row_no", "row_key")
_VERSION_COLUMNS = (*CASE_COLUMNS, "upload_no", "row_key")
_OPTIONAL_COLUMNS = (
    "case_no",
    "accident_time",
    "entered_at",
    "case_status",
    "file_id",
    "file_digest",
    "sheet_row",
)
_REGISTER_SCHEMA = (
    "row_key string, row_no bigint, file_id string, file_digest string, sheet_row int, case_no string, driver string, "
    "accident_time string, entered_at string, case_status string, narrative string, injury string"
)
_INITIAL_BATCH_ID = "first"


def find_new_alarms(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the deduplicated incoming alarms that are not already in ``existing``."""
    key_columns = get_existing_columns(existing, ALARM_DEDUP_KEY)
    dedup_key = F.struct(*key_columns).alias("_identity")
    # Deduplicate both sides first, so an alarm is joined only once however often it was resent.
    candidates = materialize(incoming.dropDuplicates(key_columns))
    existing_keys = (
        prefilter_by_keys(existing, candidates, key_columns)
        .select(*key_columns)
        .distinct()
        .select(dedup_key)
    )
    return (
        candidates.select("*", dedup_key)
        .join(existing_keys, "_identity", "left_anti")
        .drop("_identity")
    )


def append_new_alarms(
    spark: SparkSession, table_path: str, incoming: DataFrame
) -> DataFrame:
    """Append the incoming alarms not yet in the table, projected to its columns, and return the inserted rows.

    Existing files are never rewritten, so an interrupted run loses no data and a retry appends only the missing rows.
    """
    existing = scan_parquet(spark, table_path)
    inserted = materialize(
        find_new_alarms(existing, incoming.select(*map(named, existing.columns)))
    )
    create_marker(spark, f"{table_path}/{LOADED_MARKER}")
    inserted.write.mode("append").parquet(table_path)
    return inserted


def merge_into_summary(
    table: KeyedTable, alarms: DataFrame, accidents: DataFrame, export_id: str
) -> None:
    """Merge one export's alarms into a stored driver summary, unless the export has already been applied.

    The table stores partial aggregates alongside the summary columns, so earlier exports are not rescanned. Only the
    drivers in this export are rejoined to the accident register and upserted. ``first_export`` and ``last_export``
    record the first and latest export to affect each driver.
    """
    if table.has(export_id):
        return
    partials = summary.compute_partial_aggregates(alarms)
    first_export = F.lit(export_id)
    if table.commits():
        existing = (
            table.read()
            .join(partials, "driver", "left_semi")
            .select(*partials.columns, "first_export")
        )
        combined = partials.unionByName(existing, allowMissingColumns=True)
        partials = summary.merge_partial_aggregates(
            combined, F.max("first_export").alias("first_export")
        )
        first_export = F.coalesce("first_export", first_export)
    partials = partials.withColumns(
        {"first_export": first_export, "last_export": F.lit(export_id)}
    )
    table.upsert(summary.with_summary_columns(partials, accidents), export_id)


def with_change_type(stored_summary: DataFrame, export_id: str) -> DataFrame:
    """Return the summary with a ``change`` column: ``inserted``, ``updated`` or ``unchanged`` by the latest export."""
    change_type = (
        F.when(F.col("first_export") == export_id, "inserted")
        .when(F.col("last_export") == export_id, "updated")
        .otherwise("unchanged")
    )
    return stored_summary.select(
        *get_existing_columns(stored_summary, summary.SUMMARY_COLUMNS),
        change_type.alias("change"),
    )


def merge_case_versions(case_versions: DataFrame) -> DataFrame:
    """Return the latest row for each case, with ``versions`` summed over all of its rows."""
    latest = F.max_by(F.struct(*_VERSION_COLUMNS), F.struct(*_VERSION_ORDER)).alias(
        "latest"
    )
    cases = case_versions.groupBy("case_no").agg(
        latest, F.sum("versions").alias("versions")
    )
    return cases.select("case_no", "latest.*", "versions")


@dataclass(frozen=True)
class CaseRegister:
    """Tables holding each accident case's current row, its version history, and rows without a case number."""

    cases: KeyedTable
    versions: AppendTable
    unnumbered: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "CaseRegister":
        """Open a new or existing register in ``folder``."""
        return cls(
            KeyedTable(spark, f"{folder}/accident_cases", ["case_no"]),
            AppendTable(spark, f"{folder}/accident_case_versions"),
            AppendTable(spark, f"{folder}/accidents_without_case"),
        )

    def current(self) -> DataFrame:
        """Return each case's latest row by entry time, upload number and ``row_no``, with its ``versions`` count."""
        return self.cases.read().select("case_no", *CASE_COLUMNS, "versions")

    def apply(self, accidents: DataFrame) -> None:
        """Apply a batch of cleaned register rows. Batches may arrive out of order, overlap or be replayed.

        Workbook rows are keyed by file digest and sheet row, and all other rows by ``row_no``. Optional columns
        missing from the batch are treated as null.
        """
        batch_id = compute_content_id(accidents)
        missing_columns = {
            name: F.lit(None).cast("string")
            for name in _OPTIONAL_COLUMNS
            if name not in accidents.columns
        }
        rows = accidents.withColumns(missing_columns).withColumn("row_key", _row_key())

        has_case = F.col("case_no").isNotNull() & ~F.col("case_no").isin(
            "", MISSING_VALUE
        )
        parsed_timestamps = {
            name: parse_timestamp(F.col(name))
            for name in ("accident_time", "entered_at")
        }
        case_rows = rows.filter(has_case).withColumns(
            {**parsed_timestamps, "upload_no": F.col("file_id").try_cast("long")}
        )
        _append_new_rows(
            self.unnumbered, rows.filter(~has_case).drop(*missing_columns), batch_id
        )
        _append_new_rows(
            self.versions, case_rows.select("case_no", *_VERSION_COLUMNS), batch_id
        )
        for new_versions, pending_batch_id in _iter_pending_batches(
            self.cases, self.versions
        ):
            self._fold_in(new_versions, pending_batch_id)

    def _fold_in(self, new_versions: DataFrame, batch_id: str) -> None:
        """Merge new versions with their cases' current rows and upsert the result, without reading older versions."""
        updates = merge_case_versions(new_versions.withColumn("versions", F.lit(1)))
        if self.cases.commits():
            affected_keys = new_versions.select("case_no").distinct()
            existing = prefilter_by_keys(
                self.cases.read(), affected_keys, ["case_no"]
            ).join(affected_keys, "case_no", "left_semi")
            updates = merge_case_versions(updates.unionByName(existing))
        self.cases.upsert(updates, batch_id)


@dataclass(frozen=True)
class AccidentFlags:
    """A stored accident register and a driver summary whose flags and record counts are kept in sync with it."""

    summary: KeyedTable
    register: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "AccidentFlags":
        """Open new or existing tables in ``folder``."""
        summary_table = KeyedTable(
            spark, f"{folder}/flagged_driver_summary", ["driver"]
        )
        return cls(
            summary_table,
            AppendTable(spark, f"{folder}/accident_register", _REGISTER_SCHEMA),
        )

    def start(self, drivers: DataFrame, accidents: DataFrame) -> None:
        """Write the initial driver summary and the cleaned register that its flags were derived from."""
        self.register.append(self._as_stored(accidents), _INITIAL_BATCH_ID)
        drivers_with_counts = drivers.join(
            self.register.read().groupBy("driver").count(), "driver", "left"
        )
        counts = {
            "accident_records": F.zeroifnull("count"),
            "uploaded_records": F.lit(0).cast("long"),
        }
        self.summary.upsert(
            drivers_with_counts.withColumns(counts).drop("count"), _INITIAL_BATCH_ID
        )

    def add(self, uploaded: DataFrame) -> None:
        """Append new workbook rows to the register and upsert the summary rows of the affected drivers."""
        rows = self._as_stored(uploaded)
        _append_new_rows(
            self.register, rows, compute_content_id(rows.select("row_key"))
        )
        for new_rows, batch_id in _iter_pending_batches(self.summary, self.register):
            affected_drivers = self.summary.read().join(
                new_rows.groupBy("driver").count(), "driver"
            )
            counts = {
                name: F.col(name) + F.col("count")
                for name in ("accident_records", "uploaded_records")
            }
            self.summary.upsert(
                affected_drivers.withColumns({**counts, "has_accident": F.lit(1)}).drop(
                    "count"
                ),
                batch_id,
            )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(_REGISTER_SCHEMA)
        columns = [
            F.col(field.name) if field.name in rows.columns else F.lit(None)
            for field in schema
        ]
        aligned = rows.select(
            *[
                column.cast(field.dataType).alias(field.name)
                for column, field in zip(columns, schema)
            ]
        )
        return aligned.withColumn("row_key", _row_key())


def _row_key() -> Column:
    return F.coalesce(
        F.concat("file_digest", F.lit(":"), "sheet_row"), F.col("row_no").cast("string")
    )


def _iter_pending_batches(
    target: KeyedTable, source: AppendTable
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows and ID of each source batch not yet applied to ``target``, including those of interrupted runs."""
    applied_batch_ids = {commit.batch_id for commit in target.commits()}
    for commit in source.commits():
        if commit.batch_id not in applied_batch_ids:
            yield scan_parquet(source.spark, commit.path), commit.batch_id


def _append_new_rows(table: AppendTable, rows: DataFrame, batch_id: str) -> None:
    if table.has(batch_id):
        return
    new_rows = rows.groupBy("row_key").agg(
        F.min_by(F.struct("*"), F.struct("row_no")).alias("first")
    )
    if table.commits():
        existing_keys = prefilter_by_keys(
            table.read().select("row_key"), rows, ["row_key"]
        )
        new_rows = new_rows.join(existing_keys, "row_key", "left_anti")
    table.append(new_rows.select("first.*"), batch_id)
