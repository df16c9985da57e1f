"""Classifier training and scoring. Each fitted pipeline includes its feature list, so saved models are self-contained.

Fitting scans the examples several times without caching them, so materialize them first, for example with
``materialize_deterministically``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.ml import grid_trees
from fleetrisk.ml.examples import ClassSizes, downsample_examples, class_sizes
from fleetrisk.ml.network import fit_network, is_plain_network, network_probability
from fleetrisk.ml.sampling import SEED, balanced_weight
from fleetrisk.ml.tasks import RiskTask, model_input

Fit = Callable[[DataFrame, RiskTask], PipelineModel]

TREES = 100
DEEPEST_MLLIB_TREE = 30
BASELINE_DEPTH = 10
# At or above this many drivers, trees and networks are trained by ``grid_trees`` and ``network`` with the same
# hyperparameters. Their passes have more startup overhead than MLlib's but a far lower cost per row.
MANY_DRIVERS = 20_000


def fit_logistic(
    examples: DataFrame, task: RiskTask, sizes: ClassSizes | None = None
) -> PipelineModel:
    """Fit a class-balanced logistic regression with an L2 penalty of half the squared unstandardised coefficients."""
    sizes = sizes or class_sizes(examples, task.label)
    # MLlib averages the loss over the weights, which sum to the number of drivers; the penalty is scaled to match.
    logistic = LogisticRegression(
        maxIter=1000,
        tol=1e-10,
        regParam=1 / sizes.drivers,
        standardization=False,
        weightCol="weight",
    )
    return _fit(examples, task, logistic, balance=sizes)


def fit_random_forest(
    examples: DataFrame, task: RiskTask, depth: int = DEEPEST_MLLIB_TREE
) -> PipelineModel:
    """Fit 100 class-balanced trees on at most ``task.max_training_drivers`` rows, at MLlib's max depth by default."""
    examples, sizes = downsample_examples(examples, task)
    forest = RandomForestClassifier(
        numTrees=TREES,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        # Cache node IDs to avoid sending the whole partial forest to every task at each tree level.
        cacheNodeIds=True,
        seed=SEED,
    )
    return _fit(examples, task, forest, balance=sizes)


def fit_baseline_forest(examples: DataFrame, task: RiskTask) -> PipelineModel:
    """Fit a class-balanced random forest with 100 trees of max depth 10."""
    return fit_random_forest(examples, task, depth=BASELINE_DEPTH)


def fit_gradient_boosting(examples: DataFrame, task: RiskTask) -> PipelineModel:
    """Fit unweighted gradient-boosted trees with 100 iterations, max depth 3 and learning rate 0.1."""
    return _fit(
        examples,
        task,
        GBTClassifier(maxIter=TREES, maxDepth=3, stepSize=0.1, seed=SEED),
    )


def fit_neural_network(examples: DataFrame, task: RiskTask) -> PipelineModel:
    """Fit an unweighted MLP with hidden layers of 64 and 32 units, standardising inputs to avoid sigmoid saturation."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    layers = [len(task.features), 64, 32, 2]
    network = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=layers, maxIter=300, seed=SEED
    )
    return _fit(examples, task, scaler, network)


# Candidate models evaluated on every task. AUC ties go to the first one listed.
CANDIDATES: dict[str, Fit] = {
    "Logistic Regression": fit_logistic,
    "Random Forest": fit_random_forest,
    "Gradient Boosting": fit_gradient_boosting,
    "Neural Network": fit_neural_network,
}


def model_features(model: PipelineModel) -> list[str]:
    """Return the input columns of a fitted or reloaded model, in order."""
    return model.stages[0].getInputCols()


def score_probability(
    model: PipelineModel, drivers: DataFrame, name: str = "probability"
) -> DataFrame:
    """Add or overwrite column ``name`` with the predicted probability of label 1, leaving other columns unchanged."""
    inputs = (model_input(feature).alias(feature) for feature in model_features(model))
    df = drivers.drop(name).select(F.struct("*").alias("_driver"), *inputs)
    if is_plain_network(model):
        probability = network_probability(model)
    elif len(model.stages) == 2 and isinstance(model.stages[-1], grid_trees.GridModel):
        probability = model.stages[-1].probability()
    else:
        df = model.transform(df)
        probability = vector_to_array(F.col("probability"))[1]
    return df.select("_driver.*", probability.alias(name))


def _fit(
    examples: DataFrame,
    task: RiskTask,
    *stages: Estimator,
    balance: ClassSizes | None = None,
) -> PipelineModel:
    label = F.col(task.label)
    # Declare two classes in the label metadata so MLlib skips the scan for the highest label.
    columns = [
        label.cast("double").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
    ]
    columns += [model_input(feature).alias(feature) for feature in task.features]
    if balance is not None:
        columns.append(
            balanced_weight(
                label, F.lit(balance.drivers), F.lit(balance.positives)
            ).alias("weight")
        )
    assembler = VectorAssembler(inputCols=list(task.features), outputCol="features")
    examples = examples.select(*columns)
    large_scale_trainer = _get_large_scale_trainer(stages[-1], list(task.features))
    if (
        large_scale_trainer is None
        or (balance.drivers if balance else examples.count()) < MANY_DRIVERS
    ):
        return Pipeline(stages=[assembler, *stages]).fit(examples)
    preprocessor = Pipeline(stages=[assembler, *stages[:-1]]).fit(examples)
    return PipelineModel(
        [*preprocessor.stages, large_scale_trainer(examples, preprocessor)]
    )


def _get_large_scale_trainer(
    estimator: Estimator, features: list[str]
) -> Callable[[DataFrame, PipelineModel], Model] | None:
    """Return a large-scale trainer that takes the examples and fitted preprocessing stages, or None to use MLlib."""
    if isinstance(estimator, MultilayerPerceptronClassifier):
        return partial(fit_network, estimator)
    if isinstance(estimator, GBTClassifier):
        fit = grid_trees.fit_boosting
    # A shallow forest is cheap in MLlib, which also provides the feature importances that the baseline reports.
    elif (
        isinstance(estimator, RandomForestClassifier)
        and estimator.getMaxDepth() > BASELINE_DEPTH
    ):
        fit = grid_trees.fit_forest
    else:
        return None
    within_cell_limit = estimator.getMaxBins() ** len(features) <= grid_trees.MAX_CELLS
    return (
        (lambda examples, _: fit(estimator, examples, features))
        if within_cell_limit
        else None
    )
