"""Prediction task definitions: features, labels and training tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.alarms import FATIGUE_RULE, SPEEDING_RULE
from fleetrisk.functions.clock import timestamp_ntz_literal
from fleetrisk.functions.numbers import stable
from fleetrisk.functions.routes import route_count, format_routes
from fleetrisk.operators import features
from fleetrisk.operators.accidents import accidents_since, flag_accidents
from fleetrisk.operators.cleaning import get_existing_columns

MAX_TRAINING_DRIVERS = 50_000


@dataclass(frozen=True)
class RiskTask:
    """A task that predicts the binary column ``label`` from ``features`` and outputs the probability as ``score``.

    A random forest grows with its training set and is held on a single node, so it is trained on a seeded, stratified
    sample of at most ``max_training_drivers``, or on all drivers if that is ``None``. Every driver is still scored.
    """

    name: str
    features: tuple[str, ...]
    label: str
    score: str
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS

    def bounded_to(self, max_training_drivers: int | None) -> "RiskTask":
        """Return a copy with a different limit on the random forest's training set size."""
        return replace(self, max_training_drivers=max_training_drivers)

    def with_features(self, extra_features: Iterable[str]) -> "RiskTask":
        """Return a copy with the extra features appended."""
        return replace(self, features=(*self.features, *extra_features))

    def narrowed_to(self, drivers: DataFrame) -> "RiskTask":
        """Return a copy with only the features present in ``drivers``."""
        return replace(
            self, features=tuple(get_existing_columns(drivers, self.features))
        )


ACCIDENT = RiskTask(
    "Accident Risk",
    ("total_alarms", "avg_speed", "num_routes"),
    "has_accident",
    "risk_score",
)
FATIGUE = RiskTask(
    "Fatigue Risk",
    ("mean_speed", "mean_duration", "night_share"),
    "fatigue_risk",
    "fatigue_probability",
)
SPEEDING = RiskTask(
    "Speeding Risk",
    ("avg_speed", "speed_std", "max_speed"),
    "speeding_risk",
    "speeding_probability",
)
RISK_TASKS = (ACCIDENT, FATIGUE, SPEEDING)

# The baseline also uses the counts of some alarm types; which types depends on the data.
BASELINE = RiskTask(
    "Baseline", features.ENGINEERED_FEATURES, "has_accident", "risk_score"
)
LATER_ACCIDENT = replace(BASELINE, name="Later Accident")


def model_input(feature: str) -> Column:
    """Zero-fill a feature and remove floating-point noise, so drivers with equal features get equal scores."""
    return F.nanvl(F.zeroifnull(stable(F.col(feature))), F.lit(0.0))


def accident_drivers(summary: DataFrame) -> DataFrame:
    """Build the accident task's table from the driver summary, adding ``num_routes`` if it has a ``routes`` column."""
    return (
        summary.withColumn("num_routes", route_count(F.col("routes")))
        if "routes" in summary.columns
        else summary
    )


def task_drivers(alarms: DataFrame, accidents: DataFrame) -> DataFrame:
    """Build one row per driver with the features and labels of all three risk tasks, in one pass over the alarms."""
    num_routes = route_count(format_routes(features.distinct_lines_aggregate())).alias(
        "num_routes"
    )
    optional_aggs = [num_routes] if "operation_line" in alarms.columns else []
    return flag_accidents(
        features.build_behaviour_features(
            alarms, features.total_alarms_aggregate(), *optional_aggs
        ),
        accidents,
    )


def later_accident_drivers(
    alarms: DataFrame, accidents: DataFrame, cutoff: str
) -> DataFrame:
    """Build driver features from the alarms before ``cutoff``, labelled with the accidents at or after it."""
    prior_alarms = alarms.filter(
        F.col("alarm_start_time") < timestamp_ntz_literal(cutoff)
    ).groupBy("driver")
    drivers = prior_alarms.agg(
        features.total_alarms_aggregate(),
        features.severity_aggregate(),
        *features.speed_aggregates(),
    )
    return flag_accidents(drivers, accidents_since(accidents, cutoff))


def driver_labels(alarms: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return one row per driver with the labels of the three risk tasks."""
    labels = (
        rule.label(F.count_if(rule.matches(F.col("alarm_type")))).alias(task.label)
        for rule, task in ((FATIGUE_RULE, FATIGUE), (SPEEDING_RULE, SPEEDING))
    )
    return flag_accidents(alarms.groupBy("driver").agg(*labels), accidents)


def task_labels(alarms: DataFrame, accidents: DataFrame) -> DataFrame:
    """Unpivot the driver labels to one row per risk ``task`` and ``driver``, with its ``label``."""
    labels = [F.col(task.label).alias(task.name) for task in RISK_TASKS]
    return (
        driver_labels(alarms, accidents)
        .unpivot("driver", labels, "task", "label")
        .select("task", "driver", "label")
    )


def feature_values(drivers: DataFrame, *tasks: RiskTask) -> DataFrame:
    """Unpivot to one row per driver, ``task`` and ``feature``, with its ``value`` and the task's ``label``."""
    entries = [
        F.struct(
            F.lit(task.name).alias("task"),
            F.lit(feature).alias("feature"),
            model_input(feature).alias("value"),
            F.col(task.label).alias("label"),
        )
        for task in tasks
        for feature in task.narrowed_to(drivers).features
    ]
    return drivers.select(F.inline(F.array(*entries)))
