"""Baseline random forest for accident risk on the driver summary, and the trainability check run before any fit.

The label ignores dates, so an accident may precede the alarms: the score measures association and is not a forecast.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.risk import risk_band
from fleetrisk.functions.text import named
from fleetrisk.ml.classifiers import (
    fit_baseline_forest,
    model_features,
    score_probability,
)
from fleetrisk.ml.examples import MIN_PER_CLASS, materialize_deterministically
from fleetrisk.ml.sampling import stratified_split
from fleetrisk.ml.tasks import BASELINE, MAX_TRAINING_DRIVERS, RiskTask
from fleetrisk.operators.alarm_types import DEFAULT_TYPE_LIMIT, get_type_columns
from fleetrisk.operators.features import get_feature_display_names
from fleetrisk.scratch import materialize
from fleetrisk.sources.literals import create_local_dataframe

log = logging.getLogger(__name__)

# The baseline needs at least this many drivers and features.
MIN_DRIVERS = 101
MIN_FEATURES = 2

IMPORTANCE_SCHEMA = "place int, feature string, importance double"
SCORE_TYPES = {"is_test": "boolean", "risk_score": "double", "risk_category": "string"}


@dataclass(frozen=True)
class BaselineResult:
    """The summary with ``is_test``, ``risk_score`` and ``risk_category`` added, plus ranked feature importances.

    If no model was trained, those three columns are null and ``importances`` is empty.
    """

    trained: bool
    scored: DataFrame
    importances: DataFrame


def baseline_type_columns(summary: DataFrame) -> dict[str, str]:
    """Map the baseline's count columns to alarm types, taking the first types by code point order, not frequency."""
    return dict(
        sorted(get_type_columns(summary).items(), key=lambda item: item[1])[
            :DEFAULT_TYPE_LIMIT
        ]
    )


def baseline_task(summary: DataFrame) -> RiskTask:
    """Build the baseline task from the features available in the summary."""
    return BASELINE.with_features(baseline_type_columns(summary)).narrowed_to(summary)


def baseline_features(summary: DataFrame) -> DataFrame:
    """Select the baseline label and features, with type counts as ``type_1`` to ``type_10``; unused ones are null."""
    counts = [F.col(name) for name in baseline_type_columns(summary)]
    counts += [F.lit(None).cast("long")] * (DEFAULT_TYPE_LIMIT - len(counts))
    type_columns = (count.alias(f"type_{i}") for i, count in enumerate(counts, 1))
    return summary.select(
        "driver", BASELINE.label, *BASELINE.narrowed_to(summary).features, *type_columns
    )


def baseline_type_legend(summary: DataFrame) -> DataFrame:
    """Return a lookup table from each count column of ``baseline_features`` to its alarm type."""
    rows = [
        (f"type_{i}", alarm_type)
        for i, alarm_type in enumerate(baseline_type_columns(summary).values(), 1)
    ]
    return create_local_dataframe(
        summary.sparkSession, rows, "column_name string, alarm_type string"
    )


def check_trainability(drivers: DataFrame, *tasks: RiskTask) -> DataFrame:
    """Return one row per task with its driver, positive and feature counts, and whether they suffice for training."""
    count = F.count("*")
    checks = []
    for task in tasks:
        positives = F.count_if(F.col(task.label) == 1)
        trainable = F.least(positives, count - positives) >= MIN_PER_CLASS
        if task.name == BASELINE.name:
            trainable &= (count >= MIN_DRIVERS) & F.lit(
                len(task.features) >= MIN_FEATURES
            )
        stats = (
            count.alias("drivers"),
            positives.alias("positives"),
            F.lit(len(task.features)).alias("features"),
        )
        checks.append(
            F.struct(
                F.lit(task.name).alias("task"), *stats, trainable.alias("trainable")
            )
        )
    return drivers.agg(F.array(*checks).alias("tasks")).select(F.inline("tasks"))


def baseline_risk(
    summary: DataFrame, max_training_drivers: int | None = MAX_TRAINING_DRIVERS
) -> BaselineResult:
    """Fit the random forest on 70% of drivers, then assign every driver a risk score and category."""
    summary = materialize(summary)
    task = baseline_task(summary).bounded_to(max_training_drivers)
    trainability = check_trainability(summary, task).first()
    if not trainability.trainable:
        log.warning("too little data for the baseline model: %s", trainability.asDict())
        unscored = summary.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in SCORE_TYPES.items()}
        )
        return BaselineResult(
            False,
            unscored,
            create_local_dataframe(summary.sparkSession, [], IMPORTANCE_SCHEMA),
        )
    model_inputs = summary.select("driver", task.label, *map(named, task.features))
    examples = materialize_deterministically(
        stratified_split(model_inputs, task.label), trainability.drivers
    )
    model = fit_baseline_forest(examples.filter(~F.col("is_test")), task)
    scored = score_probability(model, examples, task.score).withColumn(
        "risk_category", risk_band(F.col(task.score))
    )
    scored = summary.join(scored.select("driver", *SCORE_TYPES), "driver")
    return BaselineResult(True, scored, feature_importance(model, summary))


def feature_importance(forest: PipelineModel, summary: DataFrame) -> DataFrame:
    """Rank features by their share of the forest's impurity reduction, with ``place`` 1 for the most important."""
    names = get_feature_display_names(summary, model_features(forest))
    importances = dict(
        zip(names, forest.stages[-1].featureImportances.toArray().tolist())
    )
    ranked = sorted(names, key=lambda name: (-importances[name], name))
    rows = [(rank, name, importances[name]) for rank, name in enumerate(ranked, 1)]
    return create_local_dataframe(summary.sparkSession, rows, IMPORTANCE_SCHEMA)
