"""Read and write Parquet and CSV tables on any file system that Spark supports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetrisk import scratch
from fleetrisk.errors import InputError
from fleetrisk.session import run_concurrently
from fleetrisk.sources.files import path_exists
from fleetrisk.sources.literals import create_local_dataframe

log = logging.getLogger(__name__)

Schema = StructType | str

SUCCESS_MARKER = "_SUCCESS"
# Marks a table as fully written before an append. Appends may remove Spark's _SUCCESS marker, but not this one.
LOADED_MARKER = "_LOADED"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema if none is given."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(
            path
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"missing input: {path}") from error
        raise


def scan_optional(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or warn and return an empty DataFrame if it is missing. A corrupt table still fails."""
    if path_exists(spark, path):
        return scan_parquet(spark, path, schema)
    log.warning("%s is missing and is treated as empty", path)
    return create_local_dataframe(spark, [], schema)


def scan_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV table, failing if its header or values do not match the schema."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    # With a null sentinel absent from the data, only unquoted empty fields are null; quoted ones stay empty strings.
    return (
        spark.read.options(
            **_CSV_DIALECT, **strict_options, multiLine=True, nullValue="\0"
        )
        .schema(schema)
        .csv(path)
    )


def sink_parquet(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    table.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(path)
    return scan_parquet(table.sparkSession, path, table.schema)


def sink_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back."""
    table.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    return scan_csv(table.sparkSession, path, table.schema)


@dataclass(frozen=True)
class TableFolder:
    """A directory of ``NAME.parquet`` or ``NAME.csv`` tables. One job's output can be the next job's input."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> "TableFolder":
        """Return a ``TableFolder`` at ``root``, or at a new scratch path if ``root`` is None."""
        if root is None:
            root = scratch.new_scratch_path(spark)
            log.info("no output folder was given; writing to %s", root)
        return cls(spark, root)

    def path(self, name: str, extension: str = ".parquet") -> str:
        """Return the path of the named table or model."""
        return f"{self.root}/{name}{extension}"

    def has(self, name: str) -> bool:
        """Return whether the Parquet table exists."""
        return path_exists(self.spark, self.path(name))

    def has_finished(self, name: str) -> bool:
        """Return whether the Parquet table has a marker from a completed write."""
        return any(
            path_exists(self.spark, f"{self.path(name)}/{marker}")
            for marker in (SUCCESS_MARKER, LOADED_MARKER)
        )

    def require(self, *names: str) -> None:
        """Raise ``InputError`` unless all the named Parquet tables exist."""
        missing_paths = [self.path(name) for name in names if not self.has(name)]
        if missing_paths:
            raise InputError(f"missing input: {', '.join(missing_paths)}")

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read the named Parquet table."""
        return scan_parquet(self.spark, self.path(name), schema)

    def read_optional(self, name: str, schema: Schema) -> DataFrame:
        """Read the named Parquet table, or return an empty DataFrame if it is missing."""
        return scan_optional(self.spark, self.path(name), schema)

    def read_csv(self, name: str, schema: Schema) -> DataFrame:
        """Read the named CSV table."""
        return scan_csv(self.spark, self.path(name, ".csv"), schema)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        return sink_parquet(table, self.path(name))

    def write_csv(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a CSV table as a single file and read it back. Intended for small, human-readable tables."""
        return sink_csv(table.repartition(1), self.path(name, ".csv"))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several Parquet tables concurrently and read them back."""
        results = run_concurrently(
            self.spark,
            [partial(self.write, name, table) for name, table in tables.items()],
        )
        return dict(zip(tables, results))
