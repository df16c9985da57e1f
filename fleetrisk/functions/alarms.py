"""Severity weights and fatigue and speeding classification by alarm type."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Severity weight by exact alarm type, in ascending order. Unlisted types use DEFAULT_WEIGHT.
SEVERITY_WEIGHTS = {
    "swaying": 0.8,
    "harsh acceleration": 1.0,
    "sharp cornering": 1.1,
    "harsh braking": 1.2,
    "headway monitoring alert": 1.3,
    "speeding": 1.5,
    "yawn": 1.5,
    "fatigue alert": 2.0,
    "forward collision warning": 2.5,
    "pedestrian collision alert": 3.0,
}
DEFAULT_WEIGHT = 1.0

# Spark sums decimals up to this precision as plain 64-bit integers.
_FAST_DECIMAL_DIGITS = 8


@dataclass(frozen=True)
class AlarmRule:
    """Flags drivers with more than ``threshold`` alarms whose type matches ``pattern`` (case-insensitive)."""

    name: str
    pattern: str
    threshold: int

    def matches(self, alarm_type: Column) -> Column:
        """Return whether the alarm type matches this rule; false for null."""
        return alarm_type.isNotNull() & alarm_type.rlike(f"(?i){self.pattern}")

    def label(self, alarm_count: Column) -> Column:
        """Return 1 (at risk) if the number of matching alarms exceeds the threshold, otherwise 0."""
        return threshold_label(alarm_count, self.threshold)


# Alarm type patterns and per-driver risk thresholds for fatigue and speeding.
FATIGUE_RULE = AlarmRule("fatigue", "fatigue|yawn", 5)
SPEEDING_RULE = AlarmRule("speeding", "speed", 3)


def is_fatigue_alarm(alarm_type: Column) -> Column:
    """Return whether the alarm type contains ``fatigue`` or ``yawn``, ignoring case."""
    return FATIGUE_RULE.matches(alarm_type)


def is_speeding_alarm(alarm_type: Column) -> Column:
    """Return whether the alarm type contains ``speed``, ignoring case."""
    return SPEEDING_RULE.matches(alarm_type)


def threshold_label(count: Column, threshold: int) -> Column:
    """Return 1 if ``count`` exceeds ``threshold``, otherwise 0."""
    return (count > threshold).cast("int")


def severity_weight(
    alarm_type: Column,
    weights: Mapping[str, float] = SEVERITY_WEIGHTS,
    default: float = DEFAULT_WEIGHT,
) -> Column:
    """Look up the severity weight by exact, case-sensitive alarm type; 0 for null.

    The result is a decimal, so sums do not depend on row order and equal severities tie exactly in rankings.
    """
    weight = F.when(alarm_type.isNull(), "0")
    for name, value in weights.items():
        weight = weight.when(alarm_type == name, str(value))
    # The optimiser constant-folds the cast into each branch, so no strings are parsed per row.
    return weight.otherwise(str(default)).cast(
        _decimal_type([default, *weights.values()])
    )


def _decimal_type(values: list[float]) -> DecimalType:
    decimals = [Decimal(str(value)) for value in values]
    scale = max(0, *(-value.as_tuple().exponent for value in decimals))
    integer_digits = max(1, *(value.adjusted() + 1 for value in decimals))
    return DecimalType(max(_FAST_DECIMAL_DIGITS, integer_digits + scale), scale)
