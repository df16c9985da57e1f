"""Incrementally maintain a table of alarm episodes (sessions) per driver from out-of-order alarms.

Spark's session windows either require a watermark, which would drop late alarms, or rewrite every session in each
batch. Here the episode table serves as the state, and a batch rewrites only the episodes it extends or merges.
Episodes are stored in time order, so a batch scans only the dates its alarms can affect, however late they arrive.
"""

from datetime import date
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetrisk.functions.clock import wall_clock_seconds
from fleetrisk.operators.timelines import (
    EPISODE_GAP_SECONDS,
    build_alarm_spans,
    merge_spans,
    with_episode_start,
)
from fleetrisk.sources.batches import KeyedTable
from fleetrisk.streaming.feeds import cached

# Including both timestamps in the key lets filters on them be pushed down to the files of every stored batch.
EPISODE_KEY = ("driver", "first_alarm", "last_alarm")
EPISODE_SCHEMA = "driver string, first_alarm timestamp_ntz, last_alarm timestamp_ntz, alarms bigint, severity decimal(18,1)"

_MAX_PERIODS = 32


def open_episode_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the episode table at ``path``, which does not have to exist yet."""
    return KeyedTable(
        spark, path, EPISODE_KEY, EPISODE_SCHEMA, grows_along="first_alarm"
    )


def build_episode_writer(
    alarms: DataFrame, table: KeyedTable, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataStreamWriter:
    """Build a writer that maintains one row per episode, including open ones. Severity is an exact decimal."""
    return alarms.writeStream.foreachBatch(
        partial(extend_episodes, table=table, gap_seconds=gap_seconds)
    )


def extend_episodes(
    alarms: DataFrame, batch_id: int, table: KeyedTable, gap_seconds: int
) -> None:
    """Merge a micro-batch into the episode table, deleting episodes that are merged into longer ones."""
    spans = build_alarm_spans(alarms, gap_seconds)
    if not table.commits():
        table.upsert(merge_spans(with_episode_start(spans, gap_seconds)), batch_id)
        return
    with cached(spans):
        existing = find_candidate_episodes(table.read(), spans, gap_seconds)
        combined = spans.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )
        sessionized = with_episode_start(combined, gap_seconds)
        updates = (
            merge_spans(sessionized, F.bool_or("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        updated_keys = updates.select(
            "driver", F.col("first_alarm").alias("episode_start")
        )
        superseded = sessionized.filter(~F.col("is_new")).join(
            updated_keys, ["driver", "episode_start"], "semi"
        )
        table.upsert(updates, batch_id, removed=superseded)


def find_candidate_episodes(
    episodes: DataFrame, spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the episodes that the spans could extend or merge, matched by driver and time range."""
    episodes = episodes.filter(_date_pushdown_filter(spans, gap_seconds))
    first = wall_clock_seconds(F.col("first_alarm"))
    last = wall_clock_seconds(F.col("last_alarm"))
    bounds = spans.groupBy(F.col("driver").alias("batch_driver")).agg(
        (F.min(first) - gap_seconds).alias("reach_start"),
        (F.max(last) + gap_seconds).alias("reach_end"),
    )
    same_driver = F.col("driver") == F.col("batch_driver")
    return episodes.join(
        bounds,
        same_driver & (last >= F.col("reach_start")) & (first <= F.col("reach_end")),
        "semi",
    )


def _date_pushdown_filter(spans: DataFrame, gap_seconds: int) -> Column:
    """Build a date-range predicate for Parquet pushdown, merging the closest ranges if there are too many."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    first_day = F.greatest(
        (F.col("first_alarm") - gap).cast("date"), F.lit(str(date.min)).cast("date")
    )
    last_day = F.least(
        (F.col("last_alarm") + gap).cast("date"), F.lit(str(date.max)).cast("date")
    )
    days_df = spans.select(
        F.explode(F.sequence(first_day, F.greatest(first_day, last_day))).alias("day")
    ).distinct()
    days = sorted(days_df.toArrow()["day"].to_pylist())
    date_gaps = [pair for pair in pairwise(days) if (pair[1] - pair[0]).days > 1]
    date_gaps = sorted(
        sorted(date_gaps, key=lambda pair: pair[0] - pair[1])[: _MAX_PERIODS - 1]
    )
    boundaries = [*days[:1], *(day for pair in date_gaps for day in pair), *days[-1:]]

    def overlaps(start: date, end: date) -> Column:
        starts_by_end = F.col("first_alarm") <= F.lit(f"{end} 23:59:59.999999").cast(
            "timestamp_ntz"
        )
        return (
            starts_by_end
            if start == date.min
            else starts_by_end
            & (F.col("last_alarm") >= F.lit(str(start)).cast("timestamp_ntz"))
        )

    return reduce(or_, map(overlaps, boundaries[::2], boundaries[1::2]), F.lit(False))
