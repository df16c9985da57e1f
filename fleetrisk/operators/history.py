"""Monthly driver summary history and month-over-month changes in each driver's percentile rank."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.operators.joins import salted_join
from fleetrisk.sources.tables import scan_parquet, sink_parquet

HISTORY_SCHEMA = (
    "driver string, total_alarms bigint, has_accident int, avg_speed double, routes string, severity_score double, "
    "speed_mean double, speed_std double, speed_max double, speed_min double, run_month string"
)


@dataclass(frozen=True)
class SummaryHistory:
    """A Parquet table of driver summaries, partitioned by ``run_month``."""

    spark: SparkSession
    path: str

    def store(self, month: str, summary: DataFrame) -> None:
        """Write or overwrite one month's partition without reading or modifying any other."""
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"a month is written like 2024-03, unlike {month!r}")
        sink_parquet(summary, f"{self.path}/run_month={month}")

    def read(self) -> DataFrame:
        """Read all months. Features that could not be derived from a month's export are null."""
        return scan_parquet(self.spark, self.path, HISTORY_SCHEMA)


def add_monthly_percentile_ranks(history: DataFrame) -> DataFrame:
    """Add ``standing``, the fraction of the month's drivers with a lower severity, and its month-over-month change.

    Only each month's distinct severity scores are sorted. Their cardinality is low because the scores are multiples
    of 0.1 that sum to the month's total severity.
    """
    by_month = Window.partitionBy("run_month")
    counts = history.groupBy("run_month", "severity_score").agg(
        F.count("*").alias("drivers")
    )
    n_lower = F.sum("drivers").over(by_month.orderBy("severity_score")) - F.col(
        "drivers"
    )
    ranks = counts.select(
        "run_month",
        "severity_score",
        (n_lower / F.sum("drivers").over(by_month)).alias("standing"),
    )
    ranked = salted_join(history, ranks, ["run_month", "severity_score"], "driver")

    by_driver = Window.partitionBy("driver").orderBy("run_month")
    month_start = F.col("run_month").cast("date")
    has_prev_month = F.lag(month_start).over(by_driver) == F.add_months(month_start, -1)
    return ranked.withColumn(
        "standing_change",
        F.when(has_prev_month, F.col("standing") - F.lag("standing").over(by_driver)),
    )
