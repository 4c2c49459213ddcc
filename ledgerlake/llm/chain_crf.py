"""A linear-chain conditional random field (CRF) with negative (0) and positive (1) states, trained on Spark.

A position's emission score depends on its own features and on those of its two neighbours, and
each pair of adjacent states has a transition weight (Lafferty, McCallum and Pereira, ICML 2001). The
weights are stored in one vector: three blocks of feature weights, then the four transition weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REG_PARAM = 1.0
MAX_PASSES = 25

_CHAIN_BATCH_SIZE = 1000


def positive_marginals(
    weights: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each position's marginal probability of state 1. ``features`` holds the chains' concatenated rows."""
    forward, backward, _ = _forward_backward(weights, features, lengths)
    log_beliefs = forward + backward
    return np.exp(log_beliefs[:, 1] - np.logaddexp(*log_beliefs.T))


def loss_and_gradient(
    weights: np.ndarray, features: np.ndarray, states: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a vector holding the negative log-likelihood of ``states``, followed by its gradient."""
    forward, backward, log_potentials = _forward_backward(weights, features, lengths)
    log_normalizers = np.logaddexp(*forward[np.cumsum(lengths) - 1].T)
    backward = backward - np.repeat(log_normalizers, lengths)[:, None]
    edge_ends = np.flatnonzero(_chain_positions(lengths))
    edge_marginals = np.exp(
        forward[edge_ends - 1, :, None]
        + log_potentials[edge_ends]
        + backward[edge_ends, None, :]
    )
    transition_counts = np.bincount(
        2 * states[edge_ends - 1] + states[edge_ends], minlength=4
    )
    expected = np.append(
        _feature_sums(np.exp(forward + backward)[:, 1], features, lengths),
        edge_marginals.sum(axis=0),
    )
    observed = np.append(_feature_sums(states, features, lengths), transition_counts)
    return np.append(log_normalizers.sum() - weights @ observed, expected - observed)


def fit(
    chains: DataFrame,
    num_features: int,
    reg_param: float = REG_PARAM,
    max_passes: int = MAX_PASSES,
) -> np.ndarray:
    """Fit weights to rows of ``states`` and flattened ``features``, with L2 regularization (a Gaussian prior).

    Each pass is one Spark job and collects only an aggregate about the size of the weight vector to
    the driver. The optimizer is BFGS, initialized with a Hessian estimated from the features so that it
    converges in few passes. Empty input returns all-zero weights.
    """
    dim = 3 * num_features + 4

    def estimate_hessian(
        features: np.ndarray, _: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        design_matrix = _add_neighbour_features(features, lengths)
        hessian = np.eye(dim) * len(features)
        hessian[:-4, :-4] = design_matrix.T @ design_matrix
        return hessian.ravel() / 16

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _sum_over_chains(
            chains, lambda *batch: loss_and_gradient(weights, *batch), dim + 1
        )
        return (
            sums[0] + reg_param * weights @ weights / 2,
            sums[1:] + reg_param * weights,
        )

    inv_hessian = np.linalg.inv(
        _sum_over_chains(chains, estimate_hessian, dim * dim).reshape(dim, dim)
        + reg_param * np.eye(dim)
    )
    weights, step_size = np.zeros(dim), 1.0
    loss, gradient = objective(weights)
    for _ in range(max_passes):
        step = -step_size * inv_hessian @ gradient
        if -step @ gradient <= 1e-5 * loss:
            break
        next_loss, next_gradient = objective(weights + step)
        if next_loss > loss:
            step_size /= 4
            continue
        gradient_delta = next_gradient - gradient
        projection = np.eye(dim) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ gradient_delta
        )
        weights, loss, gradient, step_size = (
            weights + step,
            next_loss,
            next_gradient,
            min(1.0, 4 * step_size),
        )
    return weights


def _sum_over_chains(
    chains: DataFrame, statistic_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply ``statistic_fn(features, states, lengths)`` to each batch of chains and sum the resulting vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, batch.num_rows, _CHAIN_BATCH_SIZE):
                features, states = batch.slice(start, _CHAIN_BATCH_SIZE).columns
                lengths = states.value_lengths().to_numpy()
                feature_matrix = (
                    features.flatten().to_numpy().reshape(lengths.sum(), -1)
                )
                total += statistic_fn(
                    feature_matrix, states.flatten().to_numpy(), lengths
                )
        yield pa.record_batch({"place": np.arange(size), "part": total})

    partial_sums = chains.select("features", "states").mapInArrow(
        sum_partition, "place long, part double"
    )
    sums = dict(partial_sums.groupBy("place").agg(F.sum("part")).collect())
    return np.array([sums.get(index, 0.0) for index in range(size)])


def _chain_positions(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next rows' features to each row, zero-padding at chain boundaries."""
    prev_rows = np.roll(features, 1, axis=0)
    next_rows = np.roll(features, -1, axis=0)
    ends = np.cumsum(lengths)
    prev_rows[ends - lengths], next_rows[ends - 1] = 0, 0
    return np.hstack([features, prev_rows, next_rows], dtype=np.float64)


def _feature_sums(
    positive_probs: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the current, previous and next positions' features separately, weighted by ``positive_probs``."""
    current_probs, prev_probs, next_probs = _add_neighbour_features(
        positive_probs[:, None], lengths
    ).T
    return np.stack([current_probs, next_probs, prev_probs]) @ features


def _forward_backward(
    weights: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward and backward log-messages by state, and the log-potentials by previous and current state."""
    positions = _chain_positions(lengths)
    remaining = np.repeat(lengths, lengths) - 1 - positions
    log_potentials = np.where(
        (positions > 0)[:, None, None], weights[-4:].reshape(2, 2), 0.0
    )
    # Each position's contribution to the emission scores of the current, next and previous positions.
    scores = sum(map(np.outer, features.T, weights[:-4].reshape(3, -1).T))
    log_potentials[:, :, 1] += (
        _add_neighbour_features(scores, lengths)
        .reshape(-1, 3, 3)
        .trace(axis1=1, axis2=2)[:, None]
    )
    next_potentials = np.where(
        (remaining > 0)[:, None, None],
        np.roll(log_potentials, -1, axis=0).transpose(0, 2, 1),
        0.0,
    )
    return (
        _log_prefix_products(log_potentials, positions),
        _log_prefix_products(next_potentials[::-1], remaining[::-1])[::-1],
        log_potentials,
    )


def _log_prefix_products(
    log_potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the first row of each chain's cumulative matrix products in log space, using O(log n) scan steps."""
    products, stride = log_potentials.copy(), 1
    while len(rows := np.flatnonzero(positions >= stride)):
        left = products[rows - stride]
        right = products[rows]
        products[rows] = np.logaddexp(
            left[:, :, :1] + right[:, :1, :], left[:, :, 1:] + right[:, 1:, :]
        )
        stride *= 2
    return products[:, 0, :]
