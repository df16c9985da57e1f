"""Exceptions and validation for invalid input data."""

from pyspark.sql import DataFrame


class InputError(ValueError):
    """A required table or column is missing or ambiguous."""


class NotTrainableError(ValueError):
    """A label class has too few drivers to fit and test a model."""


def require_columns(table: DataFrame, description: str, *names: str) -> None:
    """Raise ``InputError`` unless ``table`` has all the named columns."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise InputError(
            f"{description} has no {' or '.join(missing)} column; it has {', '.join(table.columns)}"
        )
