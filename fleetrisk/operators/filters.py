"""Filters for the driver report."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.errors import require_columns
from fleetrisk.functions.routes import is_on_any_route


class AccidentMode(StrEnum):
    """Options for the report's accident involvement filter."""

    ALL = "All Drivers"
    WITH = "With Accident"
    WITHOUT = "Without Accident"

    def passes(self) -> Column:
        """Return the predicate that selects summary rows matching this mode."""
        return (
            F.lit(True)
            if self is AccidentMode.ALL
            else F.col("has_accident") == int(self is AccidentMode.WITH)
        )


def filter_alarm_range(
    summary: DataFrame, min_alarms: int | None = None, max_alarms: int | None = None
) -> DataFrame:
    """Keep drivers whose ``total_alarms`` is within the inclusive bounds. A bound of ``None`` is ignored."""
    if min_alarms is not None:
        summary = summary.filter(F.col("total_alarms") >= min_alarms)
    if max_alarms is not None:
        summary = summary.filter(F.col("total_alarms") <= max_alarms)
    return summary


def filter_accident(summary: DataFrame, mode: str) -> DataFrame:
    """Filter drivers by accident involvement, where ``mode`` is an ``AccidentMode`` value."""
    return summary.filter(AccidentMode(mode).passes())


def filter_routes(
    summary: DataFrame, routes: Sequence[str], trim: bool = True
) -> DataFrame:
    """Keep drivers on any of the given routes, or all drivers if ``routes`` is empty.

    Without ``trim``, the space after each comma is retained when splitting, so only a driver's first route can match.
    """
    if not routes:
        return summary
    require_columns(summary, "the driver summary", "routes")
    return summary.filter(is_on_any_route(F.col("routes"), list(routes), trim))


def filter_risk_level(scores: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Keep rows whose ``risk_category`` is in ``levels``. Nulls never match, and empty ``levels`` returns no rows."""
    return scores.filter(F.col("risk_category").isin(list(levels)))
