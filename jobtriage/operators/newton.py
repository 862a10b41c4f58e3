"""Class-balanced multinomial logistic regression using Newton's method, for large datasets.

Jobs are packed once into compact blocks and cached. In each pass, tasks aggregate the loss, gradient
and Hessian over their blocks, and only these aggregates are sent to the driver. The fit converges in
about ten passes, which are shared by models trained on different feature subsets.

The Hessian dominates the cost. Late steps change the logits of only a few jobs, such as those with a
flag that almost determines their class, so late passes update the Hessian incrementally for those jobs.
The loss and gradient, which alone define the optimum, are recomputed over all jobs in every pass.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from jobtriage.sources.storage import cached_rows

log = logging.getLogger(__name__)

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fit has converged once the next step's expected decrease is below this fraction of the objective.
TOLERANCE = 1e-9
# Below this relative expected decrease, the Hessian is updated incrementally instead of recomputed.
_SMALL_GAIN = 5e-4
# A job's Hessian term is updated once the log odds between any two classes change by more than this.
_MAX_DRIFT = 0.2
# A step counts as repeated if it differs from the previous one by less than this fraction of its norm.
_REPEATED = 0.2
# Candidate step sizes for the line search along a repeated step.
_STEP_SIZES = np.arange(1, 16, 0.25)
# Small enough for an unpacked block to fit in the CPU cache.
_BLOCK_ROWS = 1024
_BLOCK_FIELDS = ("targets", "is_small", "small", "others")

# Row count and per-feature mean, sum of squared deviations, minimum and maximum.
Moments = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Loss, gradient and one Hessian term per pair of classes.
Sums = tuple[float, np.ndarray, np.ndarray]
# Feature indices, candidate weights for the centred features, and optional anchor weights (see `_NewtonState`).
Proposal = tuple[Sequence[int], np.ndarray, np.ndarray | None]


def packed(jobs: DataFrame, inputs: Sequence[str]) -> AbstractContextManager[RDD]:
    """Pack the `target` and `inputs` columns into cached blocks. Inputs must be non-null doubles."""
    # Spark converts a single array column to Arrow several times faster than separate columns.
    examples_df = jobs.selectExpr(
        f"array({', '.join(['double(target)', *inputs])}) AS example"
    )
    return cached_rows(
        examples_df.mapInArrow(
            _pack_blocks, ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
        )
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise batches into blocks, using int8 where lossless, as most features are flags or small counts."""
    for batch in batches:
        examples = batch[0].flatten().to_numpy().reshape(batch.num_rows, -1)
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            targets, values = np.split(
                examples[start : start + _BLOCK_ROWS].T.copy(), [1]
            )
            fits_int8 = (values == values.clip(-128, 127).round()).all(axis=1)
            fields = (
                targets.astype(np.int8),
                fits_int8,
                values[fits_int8].astype(np.int8),
                values[~fits_int8],
            )
            yield pa.record_batch(
                [[field.tobytes()] for field in fields], names=_BLOCK_FIELDS
            )


def _unpack_block(block: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's targets and design matrix: an intercept row of ones, then one row per feature."""
    targets, fits_int8, int8_values, float_values = map(
        np.frombuffer, block, (np.int8, bool, np.int8, np.float64)
    )
    design = np.empty((1 + len(fits_int8), len(targets)))
    design[0] = 1.0
    design[1:][fits_int8] = int8_values.reshape(-1, len(targets))
    design[1:][~fits_int8] = float_values.reshape(-1, len(targets))
    return targets, design


def compute_feature_stats(blocks: RDD) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and population standard deviation (exactly 0 for a constant feature)."""
    count, means, m2, minima, maxima = blocks.map(_block_moments).reduce(_merge_moments)
    has_variance = minima < maxima
    return np.where(has_variance, means, minima), np.where(
        has_variance, np.sqrt(m2 / count), 0.0
    )


def _block_moments(block: Sequence[bytes]) -> Moments:
    targets, design = _unpack_block(block)
    count, values = len(targets), design[1:]
    return (
        count,
        values.mean(axis=1),
        values.var(axis=1) * count,
        values.min(axis=1),
        values.max(axis=1),
    )


def _merge_moments(first: Moments, second: Moments) -> Moments:
    counts, means, m2, minima, maxima = zip(first, second)
    fraction = counts[1] / sum(counts)
    delta = means[1] - means[0]
    merged_m2 = sum(m2) + delta**2 * counts[0] * fraction
    return (
        sum(counts),
        means[0] + delta * fraction,
        merged_m2,
        np.minimum(*minima),
        np.maximum(*maxima),
    )


def fit_blocks(
    blocks: RDD,
    means: np.ndarray,
    deviations: np.ndarray,
    sizes: Mapping[int, int],
    feature_subsets: Sequence[Sequence[int]],
    c: float,
    max_passes: int,
) -> list[np.ndarray]:
    """Fit one model per feature subset and return its per-class intercepts and standardised coefficients.

    `sizes` maps each target to its job count, in ascending target order. Each model is initialised at
    zero, is fitted on all jobs, and takes the same steps as it would if fitted separately.
    """
    scale_factors = np.array([1 / std if std else 0.0 for std in deviations])
    states = [
        _NewtonState(len(sizes), subset, scale_factors, c) for subset in feature_subsets
    ]
    for _ in range(max_passes):
        active_states = [state for state in states if not state.is_done]
        if not active_states:
            break
        aggregate_block = partial(
            _block_sums, means, sizes, [state.proposal for state in active_states]
        )
        for state, sums in zip(
            active_states, blocks.map(aggregate_block).treeReduce(_add_sums)
        ):
            state.advance(*sums)
    if not all(state.is_done for state in states):
        log.warning("the fit has not converged in %d passes", max_passes)
    return [state.weights for state in states]


def _block_sums(
    means: np.ndarray,
    sizes: Mapping[int, int],
    proposals: Sequence[Proposal],
    block: Sequence[bytes],
) -> list[Sums]:
    targets, full_design = _unpack_block(block)
    labels = np.searchsorted(list(sizes), targets)
    sample_indices = np.arange(len(targets))
    class_counts = np.array(list(sizes.values()))
    sample_weights = (class_counts.mean() / class_counts)[labels]
    full_design[1:] -= means[:, None]

    sums = []
    for subset, weights, anchor_weights in proposals:
        row_indices = [0, *(1 + feature for feature in subset)]
        design = (
            full_design
            if row_indices == list(range(len(full_design)))
            else full_design[row_indices]
        )
        log_probs = _log_probabilities(weights, design)
        residuals = np.exp(log_probs) * sample_weights
        residuals[labels, sample_indices] -= sample_weights
        if anchor_weights is None:
            hessian_terms = _weighted_gram_matrices(
                design, _pair_products(log_probs) * sample_weights
            )
        else:
            anchor_log_probs = _log_probabilities(anchor_weights, design)
            drifted = np.flatnonzero(
                np.ptp(log_probs - anchor_log_probs, axis=0) > _MAX_DRIFT
            )
            changes = _pair_products(log_probs[:, drifted]) - _pair_products(
                anchor_log_probs[:, drifted]
            )
            hessian_terms = _corrections(
                design.take(drifted, axis=1), changes * sample_weights[drifted]
            )
        sums.append(
            (
                -sample_weights @ log_probs[labels, sample_indices],
                residuals @ design.T,
                hessian_terms,
            )
        )
    return sums


def _log_probabilities(weights: np.ndarray, design: np.ndarray) -> np.ndarray:
    logits = weights @ design
    logits -= logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def _pair_products(log_probs: np.ndarray) -> np.ndarray:
    """Return the product of each job's two probabilities for every pair of classes."""
    return np.exp([first + second for first, second in combinations(log_probs, 2)])


def _weighted_gram_matrices(design: np.ndarray, pair_weights: np.ndarray) -> np.ndarray:
    """Return one weighted Gram matrix of `design` per row of non-negative `pair_weights`."""
    weighted_design = np.empty_like(design)
    gram_matrices = []
    for sqrt_weights in np.sqrt(pair_weights):
        np.multiply(design, sqrt_weights, out=weighted_design)
        gram_matrices.append(weighted_design @ weighted_design.T)
    return np.array(gram_matrices)


def _corrections(design: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Compute Hessian updates like `_weighted_gram_matrices`, but allowing negative weights."""
    return (changes[:, None] * design) @ design.T


def _add_sums(first: Sequence[Sums], second: Sequence[Sums]) -> list[Sums]:
    return [tuple(map(np.add, *model_sums)) for model_sums in zip(first, second)]


class _NewtonState:
    """Solver state for one model: its best standardised weights so far and the step to try in the next pass.

    The anchor is where the Hessian was last fully computed. While steps are small, passes return the delta from it.
    """

    def __init__(
        self,
        num_classes: int,
        subset: Sequence[int],
        scale_factors: np.ndarray,
        c: float,
    ) -> None:
        self.weights = np.zeros((num_classes, 1 + len(subset)))
        self.is_done = False
        self._subset = subset
        self._factors = np.array([1.0, *scale_factors[list(subset)]])
        self._penalty = np.array([0.0, *[1 / c] * len(subset)])
        self._step = np.zeros_like(self.weights)
        self._objective = np.inf
        self._is_close = False
        self._anchor = self._anchor_curvatures = None

    @property
    def proposal(self) -> Proposal:
        anchor_weights = self._anchor * self._factors if self._is_close else None
        return self._subset, (self.weights - self._step) * self._factors, anchor_weights

    def advance(
        self, loss: float, gradient: np.ndarray, hessian_terms: np.ndarray
    ) -> None:
        """Accept the evaluated proposal and compute the next step, or halve the step if the objective increased."""
        candidate = self.weights - self._step
        objective = loss + (self._penalty * candidate**2).sum() / 2
        if not np.isfinite(objective):
            raise ValueError("the features hold values that are not finite")
        if objective > self._objective:
            self._step /= 2
            return
        self.weights, self._objective = candidate, objective
        if self._is_close:
            hessian_terms = self._anchor_curvatures + hessian_terms
        else:
            self._anchor, self._anchor_curvatures = candidate, hessian_terms
        gradient = gradient * self._factors + self._penalty * candidate
        hessian = self._hessian(hessian_terms * np.outer(self._factors, self._factors))
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(candidate.shape)
        step -= step.mean(axis=0)
        decrease = np.vdot(gradient, step) / 2
        self._is_close, self.is_done = (
            decrease <= _SMALL_GAIN * objective,
            decrease <= TOLERANCE * objective,
        )
        is_repeated = np.linalg.norm(step - self._step) < _REPEATED * np.linalg.norm(
            step
        )
        self._step = (
            step * self._stride(gradient, step)
            if self._is_close and is_repeated
            else step
        )

    def _stride(self, gradient: np.ndarray, step: np.ndarray) -> float:
        """Choose the step size for a Newton step that repeats the previous one.

        When a flag determines the class, the loss decays exponentially. Newton's method then repeats the same
        step until the penalty dominates, which takes more passes on larger datasets. This line search minimises
        the penalty plus an exponential approximation that matches the slope and curvature of the loss.
        """
        slope = np.vdot(gradient - self._penalty * self.weights, step)
        curvature = np.vdot(gradient - self._penalty * step, step)
        if min(slope, curvature) <= 0:
            return 1.0
        losses = slope**2 / curvature * np.expm1(-curvature / slope * _STEP_SIZES)
        penalties = [
            (self._penalty * (self.weights - step_size * step) ** 2).sum() / 2
            for step_size in _STEP_SIZES
        ]
        return _STEP_SIZES[np.argmin(losses + penalties)]

    def _hessian(self, hessian_terms: np.ndarray) -> np.ndarray:
        identity = np.eye(len(self.weights))
        hessian = np.kron(identity, np.diag(self._penalty))
        # Shifting all intercepts equally has no effect. Add curvature in that direction to make the step unique.
        hessian += np.kron(np.ones_like(identity), np.diag(self._penalty == 0))
        for (first, second), term in zip(combinations(identity, 2), hessian_terms):
            hessian += np.kron(np.outer(first - second, first - second), term)
        return hessian
