"""Joins between drivers and the accident register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.clock import timestamp_ntz_literal
from fleetrisk.functions.conversion import parse_timestamp
from fleetrisk.functions.text import is_missing_id
from fleetrisk.operators.cleaning import select_existing_columns
from fleetrisk.operators.features import rollup_by_driver_and_type
from fleetrisk.operators.joins import salted_join
from fleetrisk.scratch import materialize


def flag_accidents(drivers: DataFrame, accidents: DataFrame) -> DataFrame:
    """Add ``has_accident``: 1 if the driver has any accident record, regardless of its date or status.

    ``drivers`` is already aggregated to at most a few rows per driver, so neither side of the join has a hot key.
    """
    accident_flags = (
        _drop_null_drivers(accidents)
        .select("driver")
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    return drivers.join(accident_flags, "driver", "left").select(
        *drivers.columns, F.zeroifnull("hit").alias("has_accident")
    )


def left_join_accidents(drivers: DataFrame, accidents: DataFrame) -> DataFrame:
    """Left join drivers to accidents: one row per match, or one with a null ``accident_row_no`` if there is none.

    Intended for looking up cases. Counting or training on the result would count a driver once per accident.
    """
    register = _drop_null_drivers(accidents).select(
        "driver", F.col("row_no").alias("accident_row_no")
    )
    joined = salted_join(register, drivers, ["driver"], "accident_row_no", how="right")
    has_accident = (
        F.col("accident_row_no").isNotNull().cast("int").alias("has_accident")
    )
    return joined.select(*drivers.columns, has_accident, "accident_row_no")


def accidents_with_valid_time(accidents: DataFrame) -> DataFrame:
    """Parse ``accident_time`` as a timestamp and drop the rows where it is missing or invalid."""
    accident_time = F.col("accident_time")
    return accidents.withColumn("accident_time", parse_timestamp(accident_time)).filter(
        accident_time.isNotNull()
    )


def accidents_since(accidents: DataFrame, start: str) -> DataFrame:
    """Return the accidents with a valid ``accident_time`` at or after ``start``."""
    return accidents_with_valid_time(accidents).filter(
        F.col("accident_time") >= timestamp_ntz_literal(start)
    )


def unmatched_accidents(alarms: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return the accidents that match no driver summary, with the ``reason``: ``no id`` or ``no alarms``."""
    register = select_existing_columns(accidents, ["row_no", "case_no", "driver"])
    alarm_drivers = (
        alarms.select("driver").distinct().withColumn("has_alarms", F.lit(True))
    )
    unmatched = salted_join(register, alarm_drivers, ["driver"], "row_no").filter(
        F.col("has_alarms").isNull()
    )
    reason = F.when(is_missing_id(F.col("driver")), "no id").otherwise("no alarms")
    return unmatched.select(*register.columns, reason.alias("reason"))


def accident_rate_by_alarm_type(alarms: DataFrame, accidents: DataFrame) -> DataFrame:
    """Compute the accident rates of drivers with and without each alarm type, and the relative risk."""
    by_type = flag_accidents(rollup_by_driver_and_type(alarms), accidents).groupBy(
        "alarm_type"
    )
    by_type = materialize(
        by_type.agg(
            F.count("*").alias("drivers"),
            F.sum("has_accident").alias("drivers_with_accident"),
        )
    )
    drivers = F.col("drivers")
    with_accident = F.col("drivers_with_accident")
    total_drivers, total_with_accident = by_type.filter(
        F.col("alarm_type").isNull()
    ).select(drivers, with_accident).first() or (0, 0)
    rates = {
        "rate_with": with_accident / drivers,
        "rate_without": F.try_divide(
            total_with_accident - with_accident, total_drivers - drivers
        ),
    }
    rates_by_type = by_type.filter(F.col("alarm_type").isNotNull()).withColumns(rates)
    return rates_by_type.withColumn(
        "relative_risk", F.try_divide("rate_with", "rate_without")
    )


def _drop_null_drivers(accidents: DataFrame) -> DataFrame:
    return accidents.filter(F.col("driver").isNotNull())
