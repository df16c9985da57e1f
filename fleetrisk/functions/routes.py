"""Format and parse a driver's routes as a comma-separated string, such as ``10, 2, 36A``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrisk.functions.text import strip

ROUTE_SEPARATOR = ", "


def format_routes(operation_lines: Column) -> Column:
    """Join an array of distinct operation lines in code point order. An empty array returns an empty string."""
    return F.array_join(F.sort_array(operation_lines), ROUTE_SEPARATOR)


def split_routes(routes: Column, trim: bool = True) -> Column:
    """Split a comma-separated string into distinct routes. An empty string returns ``['']``."""
    parts = F.split(routes, ",")
    return F.array_distinct(F.transform(parts, strip) if trim else parts)


def route_count(routes: Column) -> Column:
    """Count the comma-separated entries; 1 for an empty string and 0 for null."""
    return F.coalesce(F.array_size(F.split(routes, ",")), F.lit(0))


def is_on_any_route(
    routes: Column, selected_routes: list[str], trim: bool = True
) -> Column:
    """Return whether any route is in ``selected_routes``. With ``trim=False``, ``2`` does not match ``10, 2``."""
    return F.arrays_overlap(
        split_routes(routes, trim), F.lit(selected_routes).cast("array<string>")
    )
