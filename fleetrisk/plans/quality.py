"""Data quality jobs for validating the input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import quality, time_formats
from fleetrisk.operators.accidents import unmatched_accidents
from fleetrisk.plans.inputs import InputReader
from fleetrisk.scratch import materialize
from fleetrisk.session import run_concurrently
from fleetrisk.sources.tables import TableFolder
from fleetrisk.sources.workbooks import ACCIDENT_LAYOUT, ALARM_LAYOUT


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded workbook's readability, key column presence, row count and the file it duplicates."""
    reader = InputReader(spark, data_dir)
    layouts = (ALARM_LAYOUT, ACCIDENT_LAYOUT)
    audit_jobs = [
        partial(quality.audit_workbooks, reader.workbooks(layout), layout)
        for layout in layouts
    ]
    alarm_audit, accident_audit = run_concurrently(spark, audit_jobs)
    return alarm_audit.union(accident_audit)


def alarm_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, placeholder, invalid and valid values in each raw alarm column that the analysis uses."""
    return quality.alarm_quality_profile(TableFolder(spark, data_dir).read("alarms"))


def recover_alarm_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Report timestamps recovered by fallback formats per driver; write unparseable counts to ``unreadable_times``."""
    recovery_stats = materialize(
        time_formats.recover_times(
            TableFolder(spark, data_dir).read("alarms"), time_patterns
        )
    )
    TableFolder.for_output(spark, out_dir).write(
        "unreadable_times", time_formats.unreadable_times(recovery_stats)
    )
    return recovery_stats.drop("unreadable")


def accident_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident records that match no driver in the summary, with the reason for each."""
    reader = InputReader(spark, data_dir)
    return unmatched_accidents(reader.alarms(), reader.accidents())
