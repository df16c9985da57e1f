"""Streaming jobs that process all currently available input and then stop.

Tables and checkpoints are written to ``out_dir``, so a later run with the same directory reads only new files.
``files_per_batch`` splits a backlog into smaller micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetrisk.operators.cleaning import clean_alarms
from fleetrisk.plans.inputs import InputReader
from fleetrisk.sources import schemas
from fleetrisk.sources.batches import AppendTable, KeyedTable
from fleetrisk.sources.tables import TableFolder
from fleetrisk.streaming import episodes, feeds, monitors, uploads, watchlist


def stream_distinct_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write deduplicated alarms to ``distinct_alarms`` and alarms without a start time to ``untimed_alarms``."""
    alarms = _read_alarm_stream(spark, data_dir, files_per_batch)
    root = TableFolder.for_output(spark, out_dir).root
    distinct_table = AppendTable(
        spark, f"{root}/distinct_alarms", monitors.DISTINCT_ALARM_SCHEMA
    )
    untimed_table = AppendTable(spark, f"{root}/untimed_alarms")
    _run_available_now(
        spark,
        root,
        distinct_alarms=monitors.build_distinct_alarm_writer(alarms, distinct_table),
        untimed_alarms=monitors.build_untimed_alarm_writer(alarms, untimed_table),
    )
    return distinct_table.read()


def stream_driver_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``live_driver_summary`` to match the summary of all alarms processed so far."""
    alarms = _read_alarm_stream(spark, data_dir, files_per_batch)
    root = TableFolder.for_output(spark, out_dir).root
    table = KeyedTable(
        spark, f"{root}/live_driver_summary", ["driver"], monitors.SUMMARY_SCHEMA
    )
    accidents = InputReader(spark, data_dir).accidents()
    _run_available_now(
        spark,
        root,
        live_driver_summary=monitors.build_driver_summary_writer(
            alarms, accidents, table
        ),
    )
    return table.read()


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert alarm counts per clock hour and type into ``hourly_counts``, updating past hours for late alarms."""
    alarms = _read_alarm_stream(spark, data_dir, files_per_batch)
    root = TableFolder.for_output(spark, out_dir).root
    table = KeyedTable(
        spark, f"{root}/hourly_counts", monitors.HOURLY_KEY, monitors.HOURLY_SCHEMA
    )
    _run_available_now(
        spark, root, hourly_counts=monitors.build_hourly_count_writer(alarms, table)
    )
    return table.read()


def stream_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one alert to ``risk_alerts`` when a driver first exceeds the fatigue or the speeding threshold."""
    alarms = _read_alarm_stream(spark, data_dir, files_per_batch)
    root = TableFolder.for_output(spark, out_dir).root
    alerts_table = AppendTable(spark, f"{root}/risk_alerts", watchlist.ALERT_SCHEMA)
    counts_table = KeyedTable(
        spark, f"{root}/risk_alert_counts", watchlist.COUNT_KEY, watchlist.COUNT_SCHEMA
    )
    _run_available_now(
        spark,
        root,
        risk_alerts=watchlist.build_watchlist_writer(
            alarms, alerts_table, counts_table
        ),
    )
    return alerts_table.read()


def stream_alarm_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each driver's alarms into ``alarm_episodes``, so that a burst is treated as one incident."""
    alarms = _read_alarm_stream(spark, data_dir, files_per_batch)
    root = TableFolder.for_output(spark, out_dir).root
    table = episodes.open_episode_table(spark, f"{root}/alarm_episodes")
    _run_available_now(
        spark, root, alarm_episodes=episodes.build_episode_writer(alarms, table)
    )
    return table.read().withColumn("severity", F.col("severity").cast("double"))


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each distinct uploaded workbook once into ``uploaded_alarms``; record skipped files in ``upload_log``."""
    path = TableFolder(spark, data_dir).path("alarm_workbooks")
    root = TableFolder.for_output(spark, out_dir).root
    files = feeds.read_parquet_stream(spark, path, schemas.WORKBOOKS, files_per_batch)
    alarms_table = AppendTable(spark, f"{root}/uploaded_alarms", uploads.ALARM_SCHEMA)
    upload_log = AppendTable(spark, f"{root}/upload_log")
    _run_available_now(
        spark,
        root,
        uploaded_alarms=uploads.build_workbook_alarm_writer(
            files, alarms_table, upload_log
        ),
    )
    return alarms_table.read().drop(*schemas.ORIGIN_COLUMNS)


def _read_alarm_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    path = TableFolder(spark, data_dir).path("alarms")
    return clean_alarms(
        feeds.read_parquet_stream(spark, path, schemas.ALARMS, files_per_batch)
    )


def _run_available_now(
    spark: SparkSession, root: str, **writers: DataStreamWriter
) -> None:
    feeds.run_available_now(
        spark,
        {f"{root}/checkpoints/{name}": writer for name, writer in writers.items()},
    )
