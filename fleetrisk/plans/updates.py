"""Incremental jobs for late-arriving data. Rerun with the same ``out_dir``, each job adds only new data."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.text import normalize_id
from fleetrisk.operators import updates
from fleetrisk.operators.cleaning import clean_alarms, select_existing_columns
from fleetrisk.operators.history import SummaryHistory, add_monthly_percentile_ranks
from fleetrisk.operators.summary import driver_summary
from fleetrisk.plans.inputs import InputReader, ResultReader
from fleetrisk.sources.batches import KeyedTable, compute_content_id
from fleetrisk.sources.tables import TableFolder
from fleetrisk.sources.workbooks import (
    ACCIDENT_LAYOUT,
    ALARM_LAYOUT,
    load_distinct_files,
)

FIRST_EXPORT = "first"


def append_late_alarms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the new alarms from an overlapping late export to ``clean_alarms`` and return the inserted rows."""
    inputs = InputReader(spark, data_dir)
    output = TableFolder.for_output(spark, out_dir)
    if not output.has_finished("clean_alarms"):
        output.write("clean_alarms", inputs.alarms())
    inserted_df = updates.append_new_alarms(
        spark, output.path("clean_alarms"), inputs.late_alarms()
    )
    return select_existing_columns(inserted_df, updates.ALARM_DEDUP_KEY)


def upsert_driver_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fold the late export into the stored ``running_driver_summary``, and show which drivers it changed."""
    inputs = InputReader(spark, data_dir)
    output = TableFolder.for_output(spark, out_dir)
    accidents_df = inputs.accidents()
    summary_table = KeyedTable(
        spark, output.path("running_driver_summary", extension=""), ["driver"]
    )
    updates.merge_into_summary(
        summary_table, inputs.alarms(), accidents_df, FIRST_EXPORT
    )
    late_batch_id = compute_content_id(inputs.folder.read("late_alarms"))
    updates.merge_into_summary(
        summary_table, inputs.late_alarms(), accidents_df, late_batch_id
    )
    return updates.with_change_type(summary_table.read(), late_batch_id)


def upsert_accident_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the register into the accident case table and return the current row for each case.

    The register is applied in ``batches`` consecutive ``row_no`` ranges, so an interrupted load keeps its
    progress. Rows without a case number are written to ``accidents_without_case``.
    """
    accidents_df = InputReader(spark, data_dir).accidents()
    register = updates.CaseRegister.at(
        spark, TableFolder.for_output(spark, out_dir).root
    )
    min_row_no, max_row_no = accidents_df.agg(
        F.zeroifnull(F.min("row_no")), F.zeroifnull(F.max("row_no"))
    ).first()
    bounds = [
        min_row_no + (max_row_no + 1 - min_row_no) * batch // batches
        for batch in range(batches + 1)
    ]
    for start, end in pairwise(bounds):
        register.apply(accidents_df.filter(F.col("row_no").between(start, end - 1)))
    return register.current()


def refresh_accident_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load uploaded register workbooks into ``accident_register`` and update the flags in ``flagged_driver_summary``.

    The first run initialises both tables from the summary and the register; later runs read no alarms. Files are
    deduplicated by content and applied in ``batches``, so an interrupted load keeps its progress.
    """
    results = ResultReader(spark, data_dir, also_in=out_dir)
    output = TableFolder.for_output(spark, out_dir)
    flags = updates.AccidentFlags.at(spark, output.root)
    if not flags.summary.commits():
        flags.start(results.detailed_summary(), results.accidents())
    rows_df, skipped_df = load_distinct_files(
        results.workbooks(ACCIDENT_LAYOUT), ACCIDENT_LAYOUT
    )
    output.write("skipped_accident_workbooks", skipped_df)
    uploaded_df = rows_df.withColumn("driver", normalize_id(F.col("employee_no")))
    for batch in range(batches):
        flags.add(
            uploaded_df.filter(
                F.pmod(F.xxhash64("file_digest"), F.lit(batches)) == batch
            )
        )
    is_newly_flagged = (F.col("has_accident") == 1) & (
        F.col("accident_records") == F.col("uploaded_records")
    )
    output_columns = (
        "driver",
        "total_alarms",
        "accident_records",
        "uploaded_records",
        "has_accident",
    )
    return flags.summary.read().select(
        *output_columns, is_newly_flagged.alias("newly_flagged")
    )


def month_over_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_month: str | None = None,
    workbook_month: str | None = None,
) -> DataFrame:
    """Load monthly summaries into ``summary_history`` and return each driver's fleet percentile rank and its change.

    The ``alarms`` table is loaded as ``export_month`` and the deduplicated alarm workbooks as ``workbook_month``, both
    in YYYY-MM format. Reloading a month overwrites it; a source whose month is not given is not read.
    """
    if export_month and export_month == workbook_month:
        raise ValueError(
            "the export and the workbooks must be of different months, or one would replace the other"
        )
    inputs = InputReader(spark, data_dir)
    output = TableFolder.for_output(spark, out_dir)
    history = SummaryHistory(spark, output.path("summary_history"))
    if export_month:
        history.store(export_month, driver_summary(inputs.alarms(), inputs.accidents()))
    if workbook_month:
        rows_df, skipped_df = load_distinct_files(
            inputs.workbooks(ALARM_LAYOUT), ALARM_LAYOUT
        )
        output.write("skipped_alarm_workbooks", skipped_df)
        history.store(
            workbook_month, driver_summary(clean_alarms(rows_df), inputs.accidents())
        )
    columns = "run_month", "driver", "total_alarms", "has_accident", "severity_score"
    return add_monthly_percentile_ranks(history.read().select(*columns)).select(
        *columns, "standing", "standing_change"
    )
