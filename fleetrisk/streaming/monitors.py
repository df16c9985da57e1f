"""Streaming aggregations over cleaned alarms, backed by Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetrisk.functions.clock import hour_start
from fleetrisk.operators import summary
from fleetrisk.operators.cleaning import select_existing_columns
from fleetrisk.sources.batches import AppendTable, KeyedTable
from fleetrisk.streaming.feeds import build_update_writer

# Vehicles resend unacknowledged alarms; these columns form the deduplication key.
RESEND_DEDUP_KEY = ("driver", "vehicle", "alarm_type", "alarm_start_time")
HOURLY_KEY = ("hour_start", "alarm_type")

DISTINCT_ALARM_SCHEMA = (
    "driver string, vehicle string, alarm_type string, alarm_start_time timestamp_ntz"
)
HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, alarm_type string, alarms bigint, max_speed double"
)
SUMMARY_SCHEMA = (
    "driver string, total_alarms bigint, has_accident int, avg_speed double, routes string, severity_score double, "
    "speed_mean double, speed_std double, speed_max double, speed_min double"
)


def build_distinct_alarm_writer(
    alarms: DataFrame, table: AppendTable
) -> DataStreamWriter:
    """Build a writer that deduplicates and appends alarms with a start time, however late a duplicate arrives.

    ``dropDuplicates`` would shuffle all duplicates of an alarm to one task, whereas an aggregation combines them before
    the shuffle. An alarm is new if and only if the first batch that contained it is also the latest.
    """
    timestamped = alarms.filter(F.col("alarm_start_time").isNotNull()).withColumn(
        "batch_time", F.current_timestamp()
    )
    deduplicated = timestamped.groupBy(*RESEND_DEDUP_KEY).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    new_alarms = deduplicated.filter("is_new").drop("is_new")
    return build_update_writer(
        new_alarms, table.append, reads_once=lambda batch_id: not table.has(batch_id)
    )


def build_untimed_alarm_writer(
    alarms: DataFrame, table: AppendTable
) -> DataStreamWriter:
    """Build a writer that appends alarms with a null start time, which cannot be deduplicated."""
    return alarms.filter(F.col("alarm_start_time").isNull()).writeStream.foreachBatch(
        table.append
    )


def build_hourly_count_writer(alarms: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts ``alarms`` and ``max_speed`` per event hour and type, including late alarms."""
    hour = hour_start(F.col("alarm_start_time")).alias("hour_start")
    grouped = alarms.filter(F.col("alarm_type").isNotNull()).groupBy(hour, "alarm_type")
    counts = grouped.agg(
        F.count("alarm_start_time").alias("alarms"),
        F.max("speed_kmh").alias("max_speed"),
    )
    return build_update_writer(counts.filter(F.col("alarms") > 0), table.upsert)


def build_driver_summary_writer(
    alarms: DataFrame, accidents: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that maintains a running alarm summary, upserting only the drivers changed by each batch."""

    def upsert_summaries(aggregates: DataFrame, batch_id: int) -> None:
        summaries = select_existing_columns(
            summary.with_summary_columns(aggregates, accidents), summary.SUMMARY_COLUMNS
        )
        table.upsert(summaries, batch_id)

    return build_update_writer(
        summary.compute_partial_aggregates(alarms), upsert_summaries
    )
