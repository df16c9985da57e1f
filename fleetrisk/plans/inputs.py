"""Readers that load and prepare job inputs from a data folder."""

import logging
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.errors import InputError
from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import cleaning, features, summary
from fleetrisk.operators.scores import RiskScores
from fleetrisk.sources import schemas, workbooks
from fleetrisk.sources.files import is_directory
from fleetrisk.sources.tables import TableFolder

log = logging.getLogger(__name__)

SCORE_TABLE_SCHEMAS = {
    "accident_risk": schemas.ACCIDENT_SCORES,
    "fatigue_risk": schemas.FATIGUE_SCORES,
    "speeding_risk": schemas.SPEEDING_SCORES,
}


class InputReader:
    """Reads the raw tables in ``data_dir``, parsing alarm timestamps with the first match in ``time_patterns``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        time_patterns: tuple[str, ...] = TIME_PATTERNS,
    ):
        self.spark = spark
        self.time_patterns = time_patterns
        self.folder = TableFolder(spark, data_dir)

    def alarms(self) -> DataFrame:
        """Return the cleaned alarms."""
        return cleaning.clean_alarms(self.folder.read("alarms"), self.time_patterns)

    def sample_alarms(self, num_rows: int) -> DataFrame:
        """Read and clean the first ``num_rows`` rows of the raw alarm export."""
        sample = cleaning.head_sample(
            cleaning.normalize_headers(self.folder.read("alarms")), num_rows
        )
        return cleaning.clean_alarms(sample, self.time_patterns)

    def accidents(self) -> DataFrame:
        """Return the cleaned accident register."""
        return cleaning.clean_accidents(self.folder.read("accidents"))

    def accident_times(self) -> DataFrame:
        """Return drivers and accident times from the cleaned register, without reading its large text columns."""
        raw_accidents = cleaning.normalize_headers(self.folder.read("accidents"))
        pruned_accidents = cleaning.select_existing_columns(
            raw_accidents, ["row_no", "employee_no", "driver", "accident_time"]
        )
        return cleaning.clean_accidents(pruned_accidents)

    def late_alarms(self) -> DataFrame:
        """Clean the late-arriving alarms as if they were part of the main export, from which only the schema is read."""
        empty_alarms = self.folder.read("alarms").filter("false")
        return cleaning.clean_alarms(
            cleaning.union_exports(empty_alarms, self.folder.read("late_alarms"))
        )

    def summary(self, *source_columns: str) -> DataFrame:
        """Return alarm totals and accident flags per driver, plus the features derived from ``source_columns``."""
        alarms = cleaning.select_existing_columns(
            self.alarms(), ["driver", *source_columns]
        )
        return _select_features_by_source(
            source_columns, summary.driver_summary(alarms, self.accidents())
        )

    def workbooks(self, layout: workbooks.Layout) -> DataFrame:
        """Uploads of one kind, from a table such as ``alarm_workbooks.parquet`` or a folder ``alarm_workbooks``."""
        name = f"{layout.kind}_workbooks"
        if self.folder.has(name):
            return self.folder.read(name, schemas.WORKBOOKS).drop("uploaded_at")
        workbook_dir = self.folder.path(name, extension="")
        if is_directory(self.spark, workbook_dir):
            return workbooks.scan_workbook_folder(self.spark, workbook_dir)
        raise InputError(
            f"there is neither a table {self.folder.path(name)} nor a folder {workbook_dir}"
        )

    def prior_scores(self, optional: bool = False) -> RiskScores:
        """Read a previous run's scores, one row per driver. If ``optional``, treat a missing table as empty."""
        read_table = self.folder.read_optional if optional else self.folder.read
        return RiskScores(
            _deduplicate_by_driver(
                read_table("prior_accident_scores", schemas.ACCIDENT_SCORES)
            ),
            read_table("prior_fatigue_scores", schemas.FATIGUE_SCORES),
            read_table("prior_speeding_scores", schemas.SPEEDING_SCORES),
        )

    def prior_accident_scores(self) -> DataFrame:
        """Read a previous run's accident scores, deduplicated by driver."""
        return _deduplicate_by_driver(
            self.folder.read("prior_accident_scores", schemas.ACCIDENT_SCORES)
        )

    def prior_predictions(self) -> DataFrame:
        """Read and deduplicate the hold-out predictions from previous runs."""
        return self.folder.read("prior_predictions", schemas.PREDICTIONS).distinct()


class ResultReader(InputReader):
    """Reads report inputs from completed job outputs, falling back to computing them from the raw tables.

    Stored tables are looked up in ``data_dir`` and then in ``also_in``. They may contain late-arriving data missing
    from the raw tables, so they take precedence and reports never overwrite them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        time_patterns: tuple[str, ...] = TIME_PATTERNS,
        also_in: str | None = None,
    ):
        super().__init__(spark, data_dir, time_patterns)
        self._folders = (
            [self.folder, TableFolder(spark, also_in)] if also_in else [self.folder]
        )

    def stored(self, name: str) -> DataFrame | None:
        """Read the named table if it is fully written or is a single file; otherwise return ``None``."""
        for folder in self._folders:
            if folder.has(name) and (
                folder.has_finished(name)
                or not is_directory(self.spark, folder.path(name))
            ):
                log.info("reading the stored table %s", folder.path(name))
                return folder.read(name)
        return None

    def alarms(self) -> DataFrame:
        """Return the cleaned alarms."""
        return self.stored("clean_alarms") or super().alarms()

    def accidents(self) -> DataFrame:
        """Return the cleaned accident register."""
        return self.stored("clean_accidents") or super().accidents()

    def accident_times(self) -> DataFrame:
        """Return the cleaned accident register with at least the driver and accident time columns."""
        return self.stored("clean_accidents") or super().accident_times()

    def summary(self, *source_columns: str) -> DataFrame:
        """Return alarm totals and accident flags per driver, plus the features derived from ``source_columns``."""
        stored_summary = self.stored("driver_summary")
        return (
            _select_features_by_source(source_columns, stored_summary)
            if stored_summary
            else super().summary(*source_columns)
        )

    def detailed_summary(self) -> DataFrame:
        """Return the full driver summary, including alarm counts by type and by hour."""
        return self.stored("driver_summary") or summary.detailed_summary(
            self.alarms(), self.accidents()
        )

    def alarm_totals(self) -> DataFrame:
        """Return ``total_alarms`` per driver. Does not require the accident register."""
        drivers = self.stored("driver_summary") or features.count_alarms_per_driver(
            self.alarms()
        )
        return drivers.select("driver", "total_alarms")

    def scores(self, optional: bool = False) -> RiskScores:
        """Read the scores a model stage wrote to ``data_dir``, falling back to a previous run's scores there."""
        has_stage_scores = any(map(self.folder.has_finished, SCORE_TABLE_SCHEMAS))
        return (
            self.own_scores(optional)
            if has_stage_scores
            else self.prior_scores(optional)
        )

    def own_scores(self, optional: bool = False) -> RiskScores:
        """Read the scores written by a model stage. If ``optional``, treat a missing table as empty."""
        read_table = self.folder.read_optional if optional else self.folder.read
        return RiskScores(
            *[read_table(name, schema) for name, schema in SCORE_TABLE_SCHEMAS.items()]
        )

    def accident_scores(self) -> DataFrame:
        """Read the model stage's accident scores, falling back to those from a previous run."""
        return (self.stored("accident_risk") or self.prior_accident_scores()).select(
            "driver", "risk_score"
        )


def _select_features_by_source(
    source_columns: Sequence[str], drivers: DataFrame
) -> DataFrame:
    excluded_features = [
        names
        for source, names in summary.FEATURES_BY_SOURCE.items()
        if source not in source_columns
    ]
    return cleaning.select_existing_columns(drivers, summary.SUMMARY_COLUMNS).drop(
        *chain.from_iterable(excluded_features)
    )


def _deduplicate_by_driver(accident_scores: DataFrame) -> DataFrame:
    """Deduplicate each driver's identical rows. Grouping by driver alone partitions them for downstream joins."""
    return accident_scores.groupBy("driver").agg(
        F.max("risk_score").alias("risk_score")
    )
