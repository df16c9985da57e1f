"""Prepare training examples for a risk task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.errors import NotTrainableError
from fleetrisk.ml.sampling import stratified_folds, stratified_sample, stratified_split
from fleetrisk.ml.tasks import RiskTask
from fleetrisk.scratch import materialize

MIN_PER_CLASS = 2


class ClassSizes(NamedTuple):
    """The total number of drivers and the number with label 1."""

    drivers: int
    positives: int

    @property
    def smaller_class(self) -> int:
        """The size of the minority class."""
        return min(self.positives, self.drivers - self.positives)


def class_sizes(drivers: DataFrame, label_col: str) -> ClassSizes:
    """Count all drivers and those in the positive class."""
    return ClassSizes(
        *drivers.agg(F.count("*"), F.count_if(F.col(label_col) == 1)).first()
    )


def validate_class_sizes(
    drivers: DataFrame, tasks: Sequence[RiskTask], min_per_class: int = MIN_PER_CLASS
) -> list[ClassSizes]:
    """Compute class sizes for all tasks in one pass, and raise ``NotTrainableError`` if any class is too small."""
    count, *positive_counts = drivers.agg(
        F.count("*"), *[F.count_if(F.col(task.label) == 1) for task in tasks]
    ).first()
    all_sizes = [ClassSizes(count, num_positives) for num_positives in positive_counts]
    for task, sizes in zip(tasks, all_sizes):
        if sizes.smaller_class < min_per_class:
            raise NotTrainableError(
                f"{task.name} needs at least {min_per_class} drivers in each class, "
                f"but {sizes.positives} of {sizes.drivers} have {task.label} = 1"
            )
    return all_sizes


def downsample_examples(
    examples: DataFrame, task: RiskTask
) -> tuple[DataFrame, ClassSizes]:
    """Take a stratified sample of at most ``task.max_training_drivers`` examples, never dropping a whole class."""
    sizes = class_sizes(examples, task.label)
    max_rows = task.max_training_drivers
    if max_rows is None or sizes.drivers <= max_rows:
        return examples, sizes
    if max_rows < 2:
        raise ValueError("max_training_drivers must leave room for both classes")
    min_per_class = min(sizes.smaller_class, 1)
    num_positives = min(
        max(round(max_rows * sizes.positives / sizes.drivers), min_per_class),
        max_rows - min_per_class,
    )
    projected = examples.select("driver", task.label, *task.features)
    sample = stratified_sample(
        projected, task.label, max_rows - num_positives, num_positives
    )
    return materialize_deterministically(sample, max_rows), ClassSizes(
        max_rows, num_positives
    )


def prepare_examples(drivers: DataFrame, task: RiskTask) -> DataFrame:
    """Validate and materialize the drivers for training on the full dataset."""
    drivers, count = _validate_drivers(drivers, task, MIN_PER_CLASS)
    return materialize_deterministically(drivers, count)


def prepare_holdout_examples(drivers: DataFrame, task: RiskTask) -> DataFrame:
    """Validate and materialize the drivers, with ``is_test`` marking the holdout set."""
    drivers, count = _validate_drivers(drivers, task, MIN_PER_CLASS)
    return materialize_deterministically(stratified_split(drivers, task.label), count)


def prepare_pruned_holdout_examples(
    materialized_drivers: DataFrame, task: RiskTask
) -> DataFrame:
    """Like ``prepare_holdout_examples``, but for already materialized drivers, keeping only the training columns."""
    projected = materialized_drivers.select("driver", task.label, *task.features)
    return materialize_deterministically(
        stratified_split(projected, task.label),
        validate_class_sizes(projected, [task])[0].drivers,
    )


def prepare_fold_examples(
    drivers: DataFrame, task: RiskTask, num_folds: int
) -> DataFrame:
    """Validate and materialize the drivers, assigning each a cross-validation ``fold``."""
    drivers, count = _validate_drivers(drivers, task, num_folds)
    return materialize_deterministically(
        stratified_folds(drivers, task.label, num_folds), count
    )


def materialize_deterministically(drivers: DataFrame, row_count: int) -> DataFrame:
    """Materialize the drivers with partitioning and row order that depend only on the data.

    MLlib draws random numbers by partition and row, so a fixed layout makes training reproducible, even when a task
    is retried. Training makes hundreds of passes, each costing more with the task count and the largest partition's
    size, so the number of partitions scales with the square root of ``row_count``: 1,000 for a billion drivers.
    """
    num_partitions = max(1, math.isqrt(row_count // 1000))
    return materialize(
        drivers.repartition(num_partitions, "driver").sortWithinPartitions("driver")
    )


def _validate_drivers(
    drivers: DataFrame, task: RiskTask, min_per_class: int
) -> tuple[DataFrame, int]:
    drivers = materialize(drivers)
    return drivers, validate_class_sizes(drivers, [task], min_per_class)[0].drivers
