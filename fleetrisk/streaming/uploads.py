"""Streaming ingestion of uploaded alarm workbooks, deduplicated by file content."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetrisk.operators.cleaning import clean_alarms
from fleetrisk.sources import workbooks
from fleetrisk.sources.batches import AppendTable
from fleetrisk.sources.workbooks import COPY, COPY_REASON
from fleetrisk.streaming.feeds import cached

ALARM_SCHEMA = (
    "file_id bigint, sheet_row int, driver string, alarm_type string, speed_kmh double, alarm_duration double, "
    "alarm_start_time timestamp_ntz, operation_line string"
)


def build_workbook_alarm_writer(
    files: DataFrame, alarms: AppendTable, upload_log: AppendTable
) -> DataStreamWriter:
    """Build a writer that appends cleaned alarms from new files and logs each file's status and any skip reason."""
    return files.writeStream.foreachBatch(
        partial(load_uploads, alarms=alarms, upload_log=upload_log)
    )


def load_uploads(
    files: DataFrame, batch_id: int, alarms: AppendTable, upload_log: AppendTable
) -> None:
    """Ingest one micro-batch. The log is committed last, so a retried batch treats the same files as new."""
    if upload_log.has(batch_id):
        return
    layout = workbooks.ALARM_LAYOUT
    with cached(
        files.select("file_id", "file_name", workbooks.content_digest().alias("digest"))
    ) as uploads:
        new_files = files.select("file_id", "file_bytes").join(
            _deduplicate_uploads(uploads, upload_log), "file_id", "semi"
        )
        num_partitions = max(
            files.rdd.getNumPartitions(),
            files.sparkSession.sparkContext.defaultParallelism,
        )
        with cached(
            workbooks.parse_workbooks(
                new_files.repartition(num_partitions, "file_id"), layout
            )
        ) as records:
            alarms.append(
                clean_alarms(workbooks.extract_sheet_rows(records, layout)), batch_id
            )
            statuses = uploads.join(
                workbooks.get_file_statuses(records, layout), "file_id", "left"
            )
            reason = F.when(F.col("status").isNull(), COPY_REASON).otherwise(
                F.col("reason")
            )
            upload_log.append(
                statuses.withColumn("reason", reason).fillna({"status": COPY}), batch_id
            )


def _deduplicate_uploads(uploads: DataFrame, upload_log: AppendTable) -> DataFrame:
    """Return the ids of the files to parse. Deduplicating by digest avoids shuffling duplicate content to one task."""
    has_digest = F.col("digest").isNotNull()
    unique_files = (
        uploads.filter(has_digest)
        .groupBy("digest")
        .agg(F.min("file_id").alias("file_id"))
    )
    if upload_log.commits():
        unique_files = unique_files.join(
            upload_log.read().filter(F.col("status") != COPY), "digest", "left_anti"
        )
    return unique_files.select("file_id").union(
        uploads.filter(~has_digest).select("file_id")
    )
