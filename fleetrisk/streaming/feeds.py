"""Helpers for reading Parquet directories as streams and running streaming queries."""

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetrisk.sources.files import is_directory

# State grows with the fleet, so keep it on disk in RocksDB, checkpoint only the changelog, and skip the extra key
# lookups needed to track row counts. Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream. Files are processed in modification-time order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path if is_directory(spark, path) else re.sub(r"([^/]+)$", r"{\1}", path)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint. A checkpoint and its output tables must be kept together."""
    with _settings_lock:
        missing_conf = {
            key: value
            for key, value in STATE_STORE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        try:
            for key, value in missing_conf.items():
                spark.conf.set(key, value)
            return writer.option("checkpointLocation", checkpoint_path).start()
        finally:
            for key in missing_conf:
                spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the writers, keyed by checkpoint path, until all currently available input is processed."""
    queries = []
    try:
        for checkpoint_path, writer in writers.items():
            queries.append(
                start(spark, writer.trigger(availableNow=True), checkpoint_path)
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_update_writer(
    aggregated: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    reads_once: Callable[[int], bool] = lambda batch_id: False,
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``write_batch`` with each micro-batch's updated groups and batch id.

    The rows are cached first, unless ``reads_once`` reports that ``write_batch`` fully scans the batch exactly once.
    """

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        needs_cache = not reads_once(batch_id)
        with cached(updates, needs_cache):
            if needs_cache:
                # Spark commits state only for a fully computed batch, so materialize it even if it is already written.
                updates.count()
            write_batch(updates, batch_id)

    return aggregated.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def cached(table: DataFrame, needed: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame, if ``needed``, for one batch's writes. Partitions lost with an executor are recomputed."""
    try:
        yield table.persist() if needed else table
    finally:
        table.unpersist()
