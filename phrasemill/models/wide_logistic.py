"""Fit binary logistic regressions over a wide vocabulary without sending gradients through the driver.

Spark ML's optimizer runs on the driver, which therefore receives a vocabulary-sized gradient for every model in every
iteration. Here each model's L-BFGS optimizer is a cached record on an executor. In each *pass*, one shuffle sends all
trial weights to the cached example partitions, and another sends the partial gradients back to the optimizers. The
driver collects only the convergence flags and, once, each model's final weights.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, lit

from phrasemill.functions import vectors
from phrasemill.operators.partitioning import cores
from phrasemill.shipping import ship_package

# Sentinel label for an example that is excluded from a regression's training set.
LEFT_OUT = -1

# A partition shuffles two values per term and model in every pass, so it should hold this many examples per term.
EXAMPLES_PER_TERM = 4

# Target number of weights, summed across models, for each optimizer task.
WEIGHTS_PER_TASK = 2**20

PASSES_PER_JOB = 4

# Shuffle the optimizers too at this interval; otherwise the lineage serialized with each task grows without bound.
PASSES_PER_LINEAGE = 32

_REMEMBERED_STEPS = 8
_SUFFICIENT_DECREASE = 1e-4

# Damping added to each term's curvature, because the rare terms of a long text all shift its margin together.
_SHARED_CURVATURE = 0.01


@dataclass(frozen=True)
class RegressionSpec:
    """A model to fit. Both classes must have examples; ``binary`` uses term presence instead of counts."""

    trues: int
    examples: int
    binary: bool
    penalty: float
    tolerance: float


class _TrialPoint(NamedTuple):
    model_no: int
    weights: np.ndarray
    binary: bool
    is_first: bool


class _LbfgsOptimizer:
    """L-BFGS with backtracking line search. The last weight is the intercept; ``trial`` is the next point to evaluate."""

    def __init__(self, spec: RegressionSpec, size: int):
        self.regression = spec
        self.trial = np.zeros(size + 1, np.float32)
        self.trial[-1] = np.log(spec.trues / (spec.examples - spec.trues))
        self.weights = self._objective = self._gradient = self._means = (
            self._curvature
        ) = None
        self._steps = []
        self.converged = False

    def advance(self, loss: float, sums: np.ndarray) -> None:
        """Update the optimizer with the total loss and gradient at ``trial``.

        On the first call, ``sums`` also holds each feature's sum and sum of squares.
        """
        spec = self.regression
        penalized_weights = np.append(self.trial[:-1].astype(np.float64), 0)
        loss_gradient, *moments = sums / spec.examples
        objective = loss / spec.examples + spec.penalty / 2 * (
            penalized_weights @ penalized_weights
        )
        gradient = loss_gradient + spec.penalty * penalized_weights
        if self.weights is None:
            self._means, mean_squares = (moment[:-1] for moment in moments)
            positive_rate = spec.trues / spec.examples
            label_variance = positive_rate * (1 - positive_rate)
            variances = np.maximum(mean_squares - self._means**2, 0)
            self._curvature = np.append(
                label_variance * variances + spec.penalty + _SHARED_CURVATURE,
                label_variance,
            )
        else:
            step = self.trial.astype(np.float64) - self.weights
            grad_diff = gradient - self._gradient
            expected_decrease = -(self._gradient @ step)
            decrease = self._objective - objective
            if decrease < _SUFFICIENT_DECREASE * expected_decrease:
                return self._try(
                    step
                    * np.clip(
                        expected_decrease / (2 * (expected_decrease - decrease)),
                        0.1,
                        0.4,
                    )
                )
            if step @ grad_diff > 0:
                correction = (
                    step.astype(np.float32),
                    grad_diff.astype(np.float32),
                    step @ grad_diff,
                )
                self._steps = [*self._steps, correction][-_REMEMBERED_STEPS:]
        self.weights, self._objective, self._gradient = self.trial, objective, gradient
        self.converged = np.linalg.norm(gradient) <= spec.tolerance * objective
        if not self.converged:
            self._try(self._direction())

    def _try(self, step: np.ndarray) -> None:
        """Set the next trial point. Weights are shuffled as float32; a step that changes none counts as convergence."""
        self.trial = (self.weights + step).astype(np.float32)
        self.converged = np.array_equal(self.trial, self.weights)

    def _direction(self) -> np.ndarray:
        """Compute the search direction with the L-BFGS two-loop recursion."""
        direction, alphas = -self._gradient, []
        for step, grad_diff, step_curvature in reversed(self._steps):
            alphas.append(step @ direction / step_curvature)
            direction -= alphas[-1] * grad_diff
        direction = self._over_curvature(direction)
        if self._steps:
            _, grad_diff, step_curvature = self._steps[-1]
            direction *= step_curvature / (grad_diff @ self._over_curvature(grad_diff))
        for (step, grad_diff, step_curvature), alpha in zip(
            self._steps, reversed(alphas)
        ):
            direction += (alpha - grad_diff @ direction / step_curvature) * step
        return direction

    def _over_curvature(self, gradient: np.ndarray) -> np.ndarray:
        """Precondition with an approximate inverse Hessian that treats the centered features as independent."""
        scaled = (
            np.append(gradient[:-1] - self._means * gradient[-1], gradient[-1])
            / self._curvature
        )
        scaled[-1] -= self._means @ scaled[:-1]
        return scaled


def fit_regressions(
    examples: DataFrame, size: int, specs: Sequence[RegressionSpec], max_passes: int
) -> list[np.ndarray]:
    """Fit each regression and return its ``size`` term weights followed by its intercept.

    ``examples`` has a count ``vector`` and an array of ``labels``: 1, 0 or ``LEFT_OUT`` for each regression.
    """
    spark = examples.sparkSession
    ship_package(spark)
    max_examples = max(spec.examples for spec in specs)
    data_partitions = max(
        min(ceil(max_examples / (EXAMPLES_PER_TERM * size)), cores(spark)), 2
    )
    optimizer_partitions = min(ceil(len(specs) * size / WEIGHTS_PER_TASK), len(specs))
    indexed_specs = spark.sparkContext.parallelize(enumerate(specs), 1).partitionBy(
        optimizer_partitions
    )
    optimizer_rdds = [indexed_specs.mapValues(partial(_LbfgsOptimizer, size=size))]
    blocks = (
        _build_example_blocks(examples, size)
        .partitionBy(data_partitions)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        for pass_no in range(1, max_passes + 1):
            # A union of co-partitioned RDDs concatenates their matching partitions, in the order given.
            trials = (
                optimizer_rdds[-1]
                .flatMap(partial(_replicate_trial_point, parts=data_partitions))
                .partitionBy(data_partitions)
            )
            partial_sums = trials.union(blocks).mapPartitionsWithIndex(
                _evaluate_partition
            )
            if pass_no % PASSES_PER_LINEAGE:
                combined = partial_sums.partitionBy(optimizer_partitions).union(
                    optimizer_rdds[-1]
                )
            else:
                combined = partial_sums.union(optimizer_rdds[-1]).partitionBy(
                    optimizer_partitions
                )
            updated = combined.mapPartitions(
                _advance_optimizers, preservesPartitioning=True
            )
            optimizer_rdds.append(updated.persist(StorageLevel.MEMORY_AND_DISK))
            if pass_no % PASSES_PER_JOB == 0 or pass_no == max_passes:
                if all(
                    updated.values()
                    .map(lambda optimizer: optimizer.converged)
                    .collect()
                ):
                    weights = updated.mapValues(
                        lambda optimizer: optimizer.weights
                    ).collectAsMap()
                    return [
                        weights[model_no].astype(np.float64)
                        for model_no in range(len(specs))
                    ]
                while len(optimizer_rdds) > 1:
                    optimizer_rdds.pop(0).unpersist()
        raise RuntimeError(f"one of {specs} has not converged in {max_passes} passes")
    finally:
        for cached_rdd in (blocks, *optimizer_rdds):
            cached_rdd.unpersist()


def _build_example_blocks(examples: DataFrame, size: int) -> RDD:
    """Serialize examples into indexed blocks of pickled arrays, adding the intercept to each example as an extra term."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms, counts, labels = (
                column.flatten().to_numpy() for column in batch.columns
            )
            lengths = batch["terms"].value_lengths().to_numpy()
            counts = counts.astype(np.min_scalar_type(counts.max()))
            block = (
                lengths,
                terms,
                counts,
                labels.reshape(len(batch), -1).T.astype(np.int8),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    blocks = examples.select(
        array_append(vectors.indices("vector"), size).alias("terms"),
        array_append(vectors.counts("vector"), lit(1).cast("bigint")).alias("counts"),
        "labels",
    ).mapInArrow(serialize_batches, "block binary")
    return blocks.rdd.mapPartitionsWithIndex(
        lambda index, rows: enumerate((row.block for row in rows), index)
    )


def _replicate_trial_point(
    numbered: tuple[int, _LbfgsOptimizer], parts: int
) -> list[tuple[int, _TrialPoint]]:
    model_no, optimizer = numbered
    trial = _TrialPoint(
        model_no,
        optimizer.trial,
        optimizer.regression.binary,
        optimizer.weights is None,
    )
    return [] if optimizer.converged else [(part, trial) for part in range(parts)]


def _evaluate_partition(
    part: int, records: Iterator[tuple[int, _TrialPoint | bytes]]
) -> Iterator[tuple[int, tuple]]:
    """Compute a partition's loss and sums for :meth:`_LbfgsOptimizer.advance`. Trial points must precede blocks."""
    trials, losses, sums = [], defaultdict(float), {}
    for _, record in records:
        if isinstance(record, _TrialPoint):
            trials.append(record._replace(weights=record.weights.astype(np.float64)))
            sums[record.model_no] = np.zeros(
                (3 if record.is_first else 1, len(record.weights))
            )
            continue
        lengths, terms, counts, labels = pickle.loads(record)
        offsets = np.cumsum(lengths) - lengths
        terms = terms.astype(np.intp)
        counts = counts.astype(np.float64)
        # Reuse one buffer with a value per entry across all models, since allocating it costs more than filling it.
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        buffer = np.empty(len(terms))
        for model_no, weights, binary, _ in trials:
            weights.take(terms, out=buffer, mode="clip")
            if not binary:
                buffer *= counts
            margins = np.add.reduceat(buffer, offsets)
            label = labels[model_no]
            softplus = np.logaddexp(0, margins)
            mask = (label != LEFT_OUT).astype(np.float64)
            losses[model_no] += (softplus - label * margins) @ mask
            errors = (np.exp(margins - softplus) - label) * mask
            for totals, factors, power in zip(
                sums[model_no], (errors, mask, mask), (1, 1, 2)
            ):
                factors.take(row_indices, out=buffer, mode="clip")
                for _ in range(0 if binary else power):
                    buffer *= counts
                np.add.at(totals, terms, buffer)
    return (
        (model_no, (part, loss, sums[model_no].astype(np.float32)))
        for model_no, loss in losses.items()
    )


def _advance_optimizers(
    records: Iterator[tuple[int, _LbfgsOptimizer | tuple]],
) -> Iterator[tuple[int, _LbfgsOptimizer]]:
    """Advance each optimizer with its partial sums, added in partition order so task retries are deterministic."""
    optimizers = {}
    partials_by_model = defaultdict(list)
    for model_no, record in records:
        if isinstance(record, _LbfgsOptimizer):
            optimizers[model_no] = record
        else:
            partials_by_model[model_no].append(record)
    for model_no, partials in partials_by_model.items():
        _, losses, sums = zip(*sorted(partials, key=lambda result: result[0]))
        optimizers[model_no].advance(
            sum(losses), sum(partial_sum.astype(np.float64) for partial_sum in sums)
        )
    return iter(optimizers.items())
