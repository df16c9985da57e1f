"""Train MLlib's multilayer perceptron on large datasets.

The initial weights, full-batch loss, optimizer (L-BFGS) and stopping criteria match MLlib's. Tasks compute partial
gradients with NumPy matrix products, on rows cached as packed arrays.

A full pass runs once per round of iterations. Within a round, the change in loss and gradient since that pass is
estimated from the data's ``moments``. The next pass validates the result, and a rejected round is retried with fewer
iterations or with a full pass for every step. A poor moment approximation therefore only increases the run time.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.ml import descent, kernels, moments
from fleetrisk.ml.descent import OptimizerState, Objective

cloudpickle.register_pickle_by_value(descent)
cloudpickle.register_pickle_by_value(kernels)

log = logging.getLogger(__name__)

# With fewer rows, task startup overhead exceeds the compute time.
_DRIVERS_PER_TASK = 200_000
_MIN_ROUND_ITERATIONS = 5
_MAX_ROUND_ITERATIONS = 20
# Fraction by which a round's actual loss reduction may differ from the predicted one, as in trust-region methods.
_ESTIMATE_TOLERANCE = 0.25
# A round's steps are too short for a Spark job each, so they run in one task using up to this many executor cores.
_ESTIMATE_THREADS = 4
_POINTS_PER_THREAD = 8000


def fit_network(
    network: MultilayerPerceptronClassifier,
    examples: DataFrame,
    preparation: PipelineModel,
) -> MultilayerPerceptronClassificationModel:
    """Train ``network`` on all examples, scaled by ``preparation``, and return a standard MLlib model."""
    num_rows = examples.count()
    layers = network.getLayers()
    num_tasks = min(
        math.ceil(num_rows / _DRIVERS_PER_TASK),
        examples.sparkSession.sparkContext.defaultParallelism,
    )
    feature_cols = (
        col.cast("float").alias(f"input_{i}")
        for i, col in enumerate(_input_columns(*preparation.stages))
    )
    inputs = examples.select(*feature_cols, "label")
    packed = _pack_partitions(inputs).coalesce(num_tasks)

    def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        partial_sums = packed.mapValues(
            partial(kernels.network_sums, weights, layers)
        ).collectAsMap()
        # Sum in a fixed order for reproducibility; the optimization path is sensitive to any rounding difference.
        means = (
            sum(partial_sums[partition_id] for partition_id in sorted(partial_sums))
            / num_rows
        )
        return means[0], means[1:]

    # With maxIter=0, fit() only wraps the initial weights in a model, so any input row works.
    untrained = network.copy({network.maxIter: 0})
    dummy_row = preparation.transform(examples.limit(1))
    initial_weights = untrained.fit(dummy_row).weights.toArray()
    packed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        surrogate = _estimated_loss(inputs, packed, layers, num_rows)
        state = descent.init_optimizer(mean_loss, initial_weights, network.getTol())
        weights = _minimise(
            packed.context, mean_loss, surrogate, state, network.getMaxIter()
        ).point
    finally:
        packed.unpersist()
    return untrained.setInitialWeights(Vectors.dense(weights)).fit(dummy_row)


def is_plain_network(model: PipelineModel) -> bool:
    """Return whether ``model`` only chains a feature assembler, optional standard scalers and a network."""
    assembler, *scalers, network = model.stages
    if not isinstance(network, MultilayerPerceptronClassificationModel):
        return False
    if not all(isinstance(scaler, StandardScalerModel) for scaler in scalers):
        return False
    output_cols = [stage.getOutputCol() for stage in (assembler, *scalers)]
    return output_cols == [
        *(scaler.getInputCol() for scaler in scalers),
        network.getFeaturesCol(),
    ]


def network_probability(model: PipelineModel) -> Column:
    """Compute a plain network's positive-class probability in batches; MLlib rebuilds its matrices for every row."""
    *preparation, network = model.stages
    predict_proba = partial(
        kernels.network_chances, network.weights.toArray(), network.getLayers()
    )

    @F.arrow_udf("double")
    def score(*inputs: pa.Array) -> pa.Array:
        return pa.array(
            predict_proba(np.stack([values.to_numpy() for values in inputs]))
        )

    return score(*_input_columns(*preparation))


def _input_columns(
    assembler: Transformer, *scalers: StandardScalerModel
) -> list[Column]:
    """Return columns bitwise identical to these stages' output vector, without building a vector for every row."""
    inputs = [F.col(feature) for feature in assembler.getInputCols()]
    for scaler in scalers:
        if scaler.getWithMean():
            inputs = [
                col - float(mean) for col, mean in zip(inputs, scaler.mean.toArray())
            ]
        if scaler.getWithStd():
            inputs = [
                col * (1 / float(std) if std else 0.0)
                for col, std in zip(inputs, scaler.std.toArray())
            ]
    return inputs


def _pack_partitions(inputs: DataFrame) -> RDD:
    """Pack each partition into a (partition id, array) pair; each array row holds the features and then the label."""
    num_cols = len(inputs.columns)

    def serialize_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"values": [batch["values"].flatten().to_numpy().tobytes()]}
            )

    def concat_batches(partition_id, rows):
        yield partition_id, np.frombuffer(
            b"".join(row.values for row in rows), np.float32
        ).reshape(-1, num_cols)

    values = F.array(*(F.col(name).cast("float") for name in inputs.columns))
    return (
        inputs.select(values.alias("values"))
        .mapInArrow(serialize_batches, "values binary")
        .rdd.mapPartitionsWithIndex(concat_batches)
    )


def _estimated_loss(
    inputs: DataFrame, packed: RDD, layers: list[int], num_rows: int
) -> Objective:
    """Build a moment-based surrogate for the mean loss and gradient, whose cost does not grow with the row count."""
    features = inputs.columns[:-1]
    points, counts = moments.cell_points(
        inputs, features, moments.cell_edges(packed, len(features))
    )
    cores = int(
        packed.context.getConf().get("spark.executor.cores")
        or packed.context.defaultParallelism
    )
    threads = min(cores, _ESTIMATE_THREADS, math.ceil(len(points) / _POINTS_PER_THREAD))

    def estimate_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            kernels.network_sums(weights, layers, points, counts, threads) / num_rows
        )
        return means[0], means[1:]

    return estimate_loss


def _minimise(
    sc: SparkContext,
    objective: Objective,
    surrogate: Objective,
    state: OptimizerState,
    iterations: int,
) -> OptimizerState:
    """Optimize ``surrogate`` in rounds validated against ``objective``. Only ``objective`` can trigger an early stop."""
    round_size = _MAX_ROUND_ITERATIONS
    while iterations and not state.finished:
        steps = min(round_size, iterations)
        (trial,) = (
            sc.parallelize([steps], 1)
            .map(partial(descent.advance_by_estimate, surrogate, state))
            .collect()
        )
        loss, gradient = objective(trial.point)
        if not trial.finished and abs(loss - trial.loss) < _ESTIMATE_TOLERANCE * (
            state.loss - trial.loss
        ):
            state = trial._replace(loss=loss, gradient=gradient)
            round_size = min(2 * round_size, _MAX_ROUND_ITERATIONS)
        elif round_size > _MIN_ROUND_ITERATIONS:
            steps, round_size = 0, round_size // 2
        else:
            steps = min(2 * round_size, iterations)
            log.info(
                "the estimate was not confirmed; the next %d iterations pass over all drivers",
                steps,
            )
            state = descent.run_optimizer(objective, state, steps)
        iterations -= steps
    return state
