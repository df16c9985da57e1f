"""Jobs that ingest, merge and clean the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.errors import InputError
from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import cleaning
from fleetrisk.plans.inputs import InputReader
from fleetrisk.scratch import materialize
from fleetrisk.sources import workbooks
from fleetrisk.sources.files import is_same_path
from fleetrisk.sources.tables import TableFolder


def ingest_alarm_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load alarm workbooks into ``alarms`` as strings, recording skipped files in ``skipped_alarm_workbooks``."""
    return _ingest(spark, data_dir, out_dir, workbooks.ALARM_LAYOUT)


def ingest_accident_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load accident workbooks into ``accidents`` as strings, recording skipped files in ``skipped_accident_workbooks``."""
    return _ingest(spark, data_dir, out_dir, workbooks.ACCIDENT_LAYOUT)


def merge_alarm_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exports: tuple[str, ...] = ("alarms", "late_alarms"),
) -> DataFrame:
    """Union alarm exports with different schemas into a single string-typed ``alarms`` table."""
    input_folder = TableFolder(spark, data_dir)
    store = TableFolder.for_output(spark, out_dir)
    if any(
        is_same_path(spark, input_folder.path(name), store.path("alarms"))
        for name in exports
    ):
        raise InputError(
            "the merged table would replace one of its own exports; choose another output folder"
        )
    return store.write(
        "alarms", cleaning.union_exports(*map(input_folder.read, exports))
    )


def clean_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Write ``clean_alarms``: alarms that have a driver ID, with IDs normalised and numbers and timestamps parsed."""
    alarms = InputReader(spark, data_dir, time_patterns).alarms()
    return TableFolder.for_output(spark, out_dir).write("clean_alarms", alarms)


def clean_accidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``clean_accidents``: the accident register without blank rows, using the same driver key as the alarms."""
    return TableFolder.for_output(spark, out_dir).write(
        "clean_accidents", InputReader(spark, data_dir).accidents()
    )


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: workbooks.Layout
) -> DataFrame:
    """Ingest workbooks, writing all columns and returning only the expected ones.

    ``row_no`` orders the written rows by file and sheet row. Row numbers restart with each upload, so ``file_digest``
    and ``sheet_row`` identify a row across uploads.
    """
    files = workbooks.spread_files(InputReader(spark, data_dir).workbooks(layout))
    files = files.withColumn("file_digest", workbooks.content_digest())
    records = materialize(workbooks.parse_workbooks(files, layout))
    sheet_rows = workbooks.extract_sheet_rows(records, layout, keep_other_columns=True)
    tables = {
        f"{layout.kind}s": workbooks.number_sheet_rows(sheet_rows, records),
        f"skipped_{layout.kind}_workbooks": workbooks.get_skipped_files(
            records, layout
        ),
    }
    written_tables = TableFolder.for_output(spark, out_dir).write_all(tables)
    return written_tables[f"{layout.kind}s"].select(
        "file_id", "sheet_row", *layout.column_by_header.values()
    )
