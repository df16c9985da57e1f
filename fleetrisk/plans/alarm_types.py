"""Jobs for alarm counts by type and their distribution across drivers."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.alarms import DEFAULT_WEIGHT, SEVERITY_WEIGHTS
from fleetrisk.operators import accidents, alarm_types, distributions
from fleetrisk.plans.inputs import ResultReader
from fleetrisk.scratch import materialize
from fleetrisk.sources.literals import create_local_dataframe
from fleetrisk.sources.tables import TableFolder

log = logging.getLogger(__name__)

WEIGHTED_TYPES = tuple(sorted(SEVERITY_WEIGHTS))
_BY_TYPE = ("alarm_type",)


def alarm_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fleet's alarms per type, most frequent first."""
    return alarm_types.count_alarms_by_type(ResultReader(spark, data_dir).alarms())


def distinct_alarm_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct alarm types in code point order."""
    return alarm_types.get_distinct_alarm_types(ResultReader(spark, data_dir).alarms())


def driver_type_counts(
    spark: SparkSession, data_dir: str, alarm_type: str | None = None
) -> DataFrame:
    """Count alarms per driver and type, optionally filtered to one type."""
    return alarm_types.filter_alarm_type(
        alarm_types.count_alarms_by_driver_and_type(
            ResultReader(spark, data_dir).alarms()
        ),
        alarm_type,
    )


def alarm_type_pivot(
    spark: SparkSession, data_dir: str, types: tuple[str, ...] = WEIGHTED_TYPES
) -> DataFrame:
    """Pivot each driver's alarm counts into one column per type in ``types``, by default the ten weighted types."""
    return alarm_types.pivot_alarm_types(ResultReader(spark, data_dir).alarms(), types)


def alarm_type_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each driver's alarm counts into one column per type in the data, keeping spelling variants separate."""
    return alarm_types.pivot_alarm_types(ResultReader(spark, data_dir).alarms())


def severity_breakdown(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    default_weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Break down each driver's severity score by alarm type."""
    return alarm_types.compute_severity_breakdown(
        ResultReader(spark, data_dir).alarms(), weights, default_weight
    )


def accident_rate_by_alarm_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accident rates of drivers with and without each alarm type, to help validate the severity weights."""
    reader = ResultReader(spark, data_dir)
    return accidents.accident_rate_by_alarm_type(reader.alarms(), reader.accidents())


def type_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of per-driver alarm counts for each type."""
    return distributions.compute_histogram(
        driver_type_counts(spark, data_dir), "alarms", _BY_TYPE
    )


def type_count_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate (KDE) of per-driver alarm counts for each type."""
    return distributions.compute_kde_curve(
        driver_type_counts(spark, data_dir), "alarms", _BY_TYPE
    )


def type_count_violin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violin plot profile and quartiles of per-driver alarm counts for each type."""
    return distributions.compute_violin_profile(
        driver_type_counts(spark, data_dir), "alarms", _BY_TYPE
    )


def type_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alarm type, find the drivers whose alarm count is an IQR outlier."""
    return distributions.find_iqr_outliers(
        driver_type_counts(spark, data_dir), "alarms", _BY_TYPE
    )


def alarm_type_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write box plot, histogram, density and violin tables of per-driver alarm counts for each type.

    Reads the stored ``clean_alarms`` from ``data_dir`` or ``out_dir``, including late-arriving alarms, and falls back
    to the raw alarms. Logs a warning and writes an empty report if the table or its ``alarm_type`` column is missing.
    Returns the box plot statistics.
    """
    reader = ResultReader(spark, data_dir, also_in=out_dir)
    alarms = (
        reader.alarms()
        if reader.folder.has("alarms")
        else reader.stored("clean_alarms")
    )
    return write_alarm_type_report(TableFolder.for_output(spark, out_dir), alarms)


def write_alarm_type_report(store: TableFolder, alarms: DataFrame | None) -> DataFrame:
    """Write the four report tables for the cleaned alarms, which may be None, and return the box plot statistics."""
    if alarms is None or "alarm_type" not in alarms.columns:
        reason = "is missing" if alarms is None else "has no alarm_type column"
        log.warning(
            "the cleaned alarm table %s, so the alarm type report is empty", reason
        )
        alarms = create_local_dataframe(
            store.spark, [], "driver string, alarm_type string"
        )
    counts = materialize(
        alarm_types.count_alarms_by_driver_and_type(alarms).drop("driver")
    )
    tables = {
        "alarm_type_report": distributions.compute_box_stats(
            counts, "alarms", _BY_TYPE
        ),
        "type_count_histogram": distributions.compute_histogram(
            counts, "alarms", _BY_TYPE
        ),
        "type_count_density": distributions.compute_kde_curve(
            counts, "alarms", _BY_TYPE
        ),
        "type_count_violin": distributions.compute_violin_profile(
            counts, "alarms", _BY_TYPE
        ),
    }
    return store.write_all(tables)["alarm_type_report"]
