"""Jobs that build the driver summary and its variants."""

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import cleaning, features, kpis, summary
from fleetrisk.operators.accidents import left_join_accidents
from fleetrisk.plans.inputs import InputReader
from fleetrisk.sources.tables import TableFolder


def driver_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Write ``driver_summary``: each driver's alarm total, accident flag, routes, severity and speed statistics.

    The stored table also includes each driver's alarm counts by type and by hour of day.
    """
    reader = InputReader(spark, data_dir, time_patterns)
    summary_df = summary.detailed_summary(reader.alarms(), reader.accidents())
    stored_summary = TableFolder.for_output(spark, out_dir).write(
        "driver_summary", summary_df
    )
    return cleaning.select_existing_columns(stored_summary, summary.SUMMARY_COLUMNS)


def sample_driver_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rows: int = 1000
) -> DataFrame:
    """Build the summary from the first rows of the raw export and write it separately to ``sample_driver_summary``."""
    reader = InputReader(spark, data_dir)
    summary_df = summary.driver_summary(reader.sample_alarms(rows), reader.accidents())
    return TableFolder.for_output(spark, out_dir).write(
        "sample_driver_summary", summary_df
    )


def driver_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join alarm totals to the accident register, repeating a driver for each matching accident record."""
    reader = InputReader(spark, data_dir)
    return left_join_accidents(
        features.count_alarms_per_driver(reader.alarms()), reader.accidents()
    )


def driver_summary_per_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the full driver summary to each of the driver's accident records, for case reviews."""
    reader = InputReader(spark, data_dir)
    accidents = reader.accidents()
    return left_join_accidents(
        summary.driver_summary(reader.alarms(), accidents).drop("has_accident"),
        accidents,
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's drivers, drivers with an accident, alarms and accident records, without fitting a model."""
    reader = InputReader(spark, data_dir)
    totals = kpis.build_run_summary(reader.summary(), reader.accidents())
    return totals.select(
        "total_drivers", "drivers_with_accident", "total_alarms", "accident_records"
    )
