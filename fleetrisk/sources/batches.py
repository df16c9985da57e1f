"""Incrementally written Parquet tables for streaming and late-arriving data.

Each batch is written to its own directory and is committed only once Spark writes the ``_SUCCESS`` marker there.
Commits are therefore atomic for readers, committed data survives an interruption, and replayed batches are
detected by id. A table supports one writer at a time.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetrisk.errors import InputError
from fleetrisk.functions.text import named
from fleetrisk.sources.files import list_directory, path_exists
from fleetrisk.sources.literals import create_local_dataframe
from fleetrisk.sources.tables import SUCCESS_MARKER, Schema, sink_parquet

_FOLDER_NAME = re.compile(r"(\d+)-(rows|snapshot|changes)-([\w.-]+)")
_REMOVED, _SEQUENCE = "_removed", "_sequence"


class Commit(NamedTuple):
    """Metadata for a committed batch."""

    sequence: int
    kind: str
    batch_id: str
    path: str


def compute_content_id(batch_df: DataFrame) -> str:
    """Compute a batch id from a content hash, independent of row order, column order and source file."""
    columns = [named(name) for name in sorted(batch_df.columns)]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    row_count, hash_sum = batch_df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class _BatchTable:
    """Base class for tables stored as batch directories. Passing ``schema`` allows reads before the first commit."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._known: dict[str, Commit] = {}

    def commits(self) -> list[Commit]:
        """Return the committed batches, oldest first."""
        for name in list_directory(self.spark, self.path):
            match = _FOLDER_NAME.fullmatch(name)
            if (
                match
                and name not in self._known
                and path_exists(self.spark, f"{self.path}/{name}/{SUCCESS_MARKER}")
            ):
                self._known[name] = Commit(
                    int(match[1]), match[2], match[3], f"{self.path}/{name}"
                )
        return sorted(self._known.values())

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return any(commit.batch_id == str(batch_id) for commit in self.commits())

    def _next_sequence(self) -> int:
        return max((commit.sequence for commit in self.commits()), default=0) + 1

    def _commit(self, df: DataFrame, kind: str, batch_id: str | int) -> None:
        name = f"{self._next_sequence():08d}-{kind}-{batch_id}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a batch id may hold only letters, digits, '_', '.' and '-', unlike {batch_id!r}"
            )
        sink_parquet(df, f"{self.path}/{name}")
        if self.schema is None and kind != "changes":
            self.schema = df.schema

    def _scan(self, commits: Sequence[Commit], schema: Schema | None) -> DataFrame:
        if commits:
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            return reader.parquet(*(commit.path for commit in commits))
        if schema is None:
            raise InputError(f"nothing is stored at {self.path}")
        return create_local_dataframe(self.spark, [], schema)


class AppendTable(_BatchTable):
    """An append-only table that commits each batch exactly once."""

    def append(self, df: DataFrame, batch_id: str | int) -> None:
        """Append ``df`` unless the batch is already committed."""
        if not self.has(batch_id):
            self._commit(df, "rows", batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(self.commits(), self.schema)


class KeyedTable(_BatchTable):
    """A merge-on-read table with one current row per key. Key columns must not be null.

    A batch writes only the keys it changes. Every ``snapshot_every`` batches a full snapshot is written instead, which
    caps the versions of a key that a reader must merge. If ``grows_along`` names a time column, data is sorted by it to
    enable file skipping, and snapshots are also deferred until the batch count has doubled since the last one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: Schema | None = None,
        snapshot_every: int = 20,
        grows_along: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.grows_along = grows_along

    def upsert(
        self, df: DataFrame, batch_id: str | int, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete keys in ``removed`` but not in ``df``, unless the batch is already committed."""
        if self.has(batch_id):
            return
        live_commits = self._live_commits()
        if not live_commits:
            self._commit(df, "snapshot", batch_id)
            return
        changes_df = df.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*self.key, F.lit(True).alias(_REMOVED)), True
            )
        changes_df = changes_df.withColumn(
            _SEQUENCE, F.lit(self._next_sequence()).cast("long")
        )
        if len(live_commits) < max(
            self.snapshot_every, live_commits[0].sequence if self.grows_along else 0
        ):
            self._commit(changes_df, "changes", batch_id)
        else:
            self._commit(self._apply(self.read(), changes_df), "snapshot", batch_id)

    def read(self) -> DataFrame:
        """Read the current row for each key. Later commits do not affect the returned DataFrame."""
        live_commits = self._live_commits()
        snapshot_df = self._scan(live_commits[:1], self.schema)
        if len(live_commits) <= 1:
            return snapshot_df
        change_schema = (
            StructType(list(snapshot_df.schema))
            .add(_REMOVED, "boolean")
            .add(_SEQUENCE, "long")
        )
        return self._apply(snapshot_df, self._scan(live_commits[1:], change_schema))

    def superseded_folders(self) -> list[str]:
        """List directories whose Parquet files a retention job may delete. Markers must stay as the commit log."""
        live_commits = self._live_commits()
        return [commit.path for commit in self.commits() if commit not in live_commits]

    def _commit(self, df: DataFrame, kind: str, batch_id: str | int) -> None:
        super()._commit(
            df.orderBy(self.grows_along) if self.grows_along else df, kind, batch_id
        )

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        snapshot_index = max(
            (
                index
                for index, commit in enumerate(commits)
                if commit.kind == "snapshot"
            ),
            default=0,
        )
        return commits[snapshot_index:]

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(
            F.desc(_SEQUENCE), _REMOVED
        )
        latest_df = changes_df.withColumn(
            "_age", F.row_number().over(newest_first)
        ).filter(F.col("_age") == 1)
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        return unchanged_df.select(*base_df.columns).union(
            latest_df.filter(~F.col(_REMOVED)).select(*base_df.columns)
        )
