"""Laplace approximations to documents' topic mixtures under a logistic-normal prior (Wang and Blei 2013).

A mixture is the softmax of K - 1 normally distributed log weights and a fixed zero. A document's posterior is
approximated by a normal distribution centred at its mode, with the full inverse Hessian at the mode as its covariance.
Newton steps are vectorized over batches of documents: ``counts`` has one row per document, and ``beta`` has one row of
P(term | topic) for each cell of ``counts``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_STEPS = 200
MAX_HALVINGS = 40
# Maximum change to any log weight in one step.
MAX_STEP_SIZE = 4.0
# Approximate number of cells, or Hessian rows, in each batch of documents.
ROWS_PER_BATCH = 16_000
# Triangular matrices are processed in strips of this many rows or columns, which skips most of the unused half.
STRIP_SIZE = 11
# Number of Hessian entries computed and transposed at a time, chosen to fit in the CPU cache.
ENTRIES_PER_BLOCK = 40_000


@dataclass(frozen=True)
class Normal:
    """The distribution of ln(theta_k / theta_K) for k < K."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of_log_weights(cls, mean: np.ndarray, covariance: np.ndarray) -> "Normal":
        """Build the distribution from the mean and covariance of all K log weights. Invariant to a common shift."""
        contrasts = np.eye(len(mean))[:-1] - np.eye(len(mean))[-1]
        return cls(contrasts @ mean, contrasts @ covariance @ contrasts.T)

    def log_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and covariance of all K log weights, centred so that no topic acts as the reference."""
        centring = (np.eye(len(self.mean) + 1) - 1 / (len(self.mean) + 1))[:, :-1]
        return centring @ self.mean, centring @ self.covariance @ centring.T

    @cached_property
    def precision(self) -> np.ndarray:
        """The inverse of the covariance."""
        return np.linalg.inv(self.covariance)


@dataclass(frozen=True)
class Posteriors:
    """Posterior ``modes`` and lower-triangular Cholesky ``factors`` of the Hessians for a batch of documents.

    Documents are on the last axis of ``factors``.
    """

    modes: np.ndarray
    factors: np.ndarray

    def moments(self) -> np.ndarray:
        """Return the document count, the sum of the log weights, and the expected sum of their outer products."""
        inv_factors = self._inverse_factors()
        second_moments = self.modes.T @ self.modes + (
            inv_factors @ inv_factors.transpose(0, 2, 1)
        ).sum(axis=0)
        return np.concatenate(
            [[len(self.modes)], self.modes.sum(axis=0), second_moments.ravel()]
        )

    def standard_errors(self) -> np.ndarray:
        """Return the standard error of each P(topic | document), using the delta method."""
        theta = softmax(self.modes).T
        inv_factors = np.pad(self._inverse_factors(), ((0, 0), (0, 1), (0, 0)))
        return (
            theta
            * np.linalg.norm(
                inv_factors - np.einsum("ikd,kd->id", inv_factors, theta)[:, None],
                axis=0,
            )
        ).T

    def _inverse_factors(self) -> np.ndarray:
        inv_factors = np.zeros(self.factors.shape)
        for row, factor in enumerate(self.factors):
            inv_factors[row, row] = 1 / factor[row]
            scaled = factor[:row] * -inv_factors[row, row]
            for start in range(0, row, STRIP_SIZE):
                strip = slice(start, min(start + STRIP_SIZE, row))
                inv_factors[row, strip] = np.einsum(
                    "kd,kjd->jd", scaled[start:], inv_factors[start:row, strip]
                )
        return inv_factors


def softmax(log_weights: np.ndarray) -> np.ndarray:
    """Convert each row of K - 1 log weights to a mixture of K topics."""
    padded = np.hstack([log_weights, np.zeros((len(log_weights), 1))])
    weights = np.exp(padded - padded.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def find_posteriors(
    counts: np.ndarray,
    beta: np.ndarray,
    prior: Normal,
    initial_modes: np.ndarray | None,
    tolerance: float,
) -> Posteriors:
    """Find a local maximum of each document's posterior, starting from ``initial_modes`` or else the prior mean.

    A document has converged when its Hessian is definite and no partial derivative exceeds ``tolerance`` times the
    square root of its length, which is the scale of their sampling noise. Converged documents are not updated again,
    so each result is independent of the other documents.
    """
    doc_indices, batches = zip(
        *iter_posterior_batches(counts, beta, prior, initial_modes, tolerance)
    )
    if len(batches) == 1:
        return batches[0]
    order = np.argsort(np.concatenate(doc_indices))
    factors = np.concatenate([batch.factors for batch in batches], axis=2)
    return Posteriors(
        np.vstack([batch.modes for batch in batches])[order],
        factors.take(order, axis=2),
    )


def iter_posterior_batches(
    counts: np.ndarray,
    beta: np.ndarray,
    prior: Normal,
    initial_modes: np.ndarray | None,
    tolerance: float,
) -> Iterator[tuple[np.ndarray, Posteriors]]:
    """Yield the results of `find_posteriors` as documents converge, in batches of sorted indices and their posteriors.

    Most documents converge within one step, while a few need many. The remaining documents from all batches are
    rebatched after each step, because a step on a handful of documents costs a large fraction of a full batch.
    """
    modes = (
        np.tile(prior.mean, (len(counts), 1))
        if initial_modes is None
        else initial_modes.copy()
    )
    batch_size = max(ROWS_PER_BATCH // max(beta.shape[1], min(beta.shape[2], 32)), 1)
    active = np.arange(len(counts))
    finished = []
    factors = []
    for steps_left in range(MAX_STEPS, -1, -1):
        next_active = []
        for batch in np.array_split(active, -(-len(active) // batch_size)):
            if sum(map(len, finished)) >= batch_size:
                yield _build_posterior_batch(modes, finished, factors)
                finished, factors = [], []
            batch_counts, batch_beta = (
                (counts, beta)
                if len(batch) == len(counts)
                else (counts[batch], beta[batch])
            )
            gradient, hessian = _gradient_and_hessian(
                batch_counts, batch_beta, prior, modes[batch]
            )
            is_modified_pivot = _modified_cholesky(hessian, prior)
            exceeds_tolerance = np.abs(gradient).max(
                axis=1, initial=0
            ) > tolerance * np.sqrt(batch_counts.sum(axis=1))
            needs_step = (exceeds_tolerance | is_modified_pivot.any(axis=0)) & (
                steps_left > 0
            )
            finished.append(batch[~needs_step])
            factors.append(hessian.compress(~needs_step, axis=2))
            if needs_step.any():
                steps = _newton_steps(hessian, is_modified_pivot, gradient)[needs_step]
                next_active.append(to_update := batch[needs_step])
                modes[to_update] += _backtracking_line_search(
                    batch_counts[needs_step],
                    batch_beta[needs_step],
                    prior,
                    modes[to_update],
                    steps,
                )
        if not next_active:
            break
        active = np.concatenate(next_active)
    yield _build_posterior_batch(modes, finished, factors)


def _build_posterior_batch(
    modes: np.ndarray, finished: list[np.ndarray], factors: list[np.ndarray]
) -> tuple[np.ndarray, Posteriors]:
    doc_indices = np.concatenate(finished)
    order = np.argsort(doc_indices)
    sorted_factors = np.empty((*factors[0].shape[:2], len(doc_indices)))
    for row, factor in enumerate(sorted_factors):
        np.hstack([chunk[row, : row + 1] for chunk in factors]).take(
            order, 1, factor[: row + 1], "clip"
        )
    return doc_indices[order], Posteriors(modes[doc_indices[order]], sorted_factors)


def _log_posterior(
    counts: np.ndarray, beta: np.ndarray, prior: Normal, log_weights: np.ndarray
) -> np.ndarray:
    term_probs = (beta @ softmax(log_weights)[:, :, None])[:, :, 0]
    deviations = log_weights - prior.mean
    return (counts * np.log(term_probs)).sum(axis=1) - (
        deviations @ prior.precision * deviations
    ).sum(axis=1) / 2


def _gradient_and_hessian(
    counts: np.ndarray, beta: np.ndarray, prior: Normal, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of `_log_posterior` and the lower triangle of its negative Hessian (documents on the last axis)."""
    theta = softmax(log_weights)[:, None]
    # Topic responsibilities for each cell, followed by the mixture itself, which is weighted by minus the document length.
    responsibilities = np.concatenate(
        [beta * theta / (beta @ theta.transpose(0, 2, 1)), theta], axis=1
    )[:, :, :-1]
    weighted = (
        responsibilities
        * np.hstack([counts, -counts.sum(axis=1, keepdims=True)])[:, :, None]
    )
    likelihood_grad = weighted.sum(axis=1)
    diagonal = np.arange(len(prior.mean))
    hessian = np.empty((*prior.precision.shape, len(counts)))
    strips = [
        np.s_[row : row + STRIP_SIZE, : row + STRIP_SIZE]
        for row in diagonal[::STRIP_SIZE]
    ]
    block_size = ENTRIES_PER_BLOCK // beta.shape[2] ** 2 + 1
    for block in (
        slice(start, start + block_size) for start in range(0, len(counts), block_size)
    ):
        products = weighted[block].transpose(0, 2, 1) @ responsibilities[block]
        products += prior.precision
        for rows, columns in strips:
            hessian[rows, columns, block] = products[:, rows, columns].transpose(
                1, 2, 0
            )
    hessian[diagonal, diagonal] -= likelihood_grad.T
    return likelihood_grad - (log_weights - prior.mean) @ prior.precision, hessian


def _modified_cholesky(hessian: np.ndarray, prior: Normal) -> np.ndarray:
    """Cholesky-factorize the lower triangles in place and return a mask of the non-positive pivots that were replaced.

    Unlike NumPy's routine, this does not fail where a posterior is not concave, which is common for short documents.
    """
    is_modified_pivot = np.empty(hessian.shape[1:], bool)
    for column, min_pivot in enumerate(1e-9 * np.diag(prior.precision)):
        subcolumn = hessian[column:, column]
        subcolumn -= np.einsum(
            "ikd,kd->id", hessian[column:, :column], hessian[column, :column]
        )
        if np.count_nonzero(
            np.less_equal(subcolumn[0], 0, out=is_modified_pivot[column])
        ):
            # Make the replacement pivot large enough to keep later columns numerically stable.
            subcolumn[0] = np.where(
                is_modified_pivot[column],
                np.abs(subcolumn).sum(axis=0) + min_pivot,
                subcolumn[0],
            )
        subcolumn /= np.sqrt(subcolumn[0])
    return is_modified_pivot


def _newton_steps(
    factors: np.ndarray, is_modified_pivot: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Return ascent steps, enlarged along non-concave directions to escape saddle points."""
    steps = np.ascontiguousarray(gradient.T)
    for row, factor in enumerate(factors):
        steps[row] = (
            steps[row] - np.einsum("kd,kd->d", factor[:row], steps[:row])
        ) / factor[row]
    steps += np.copysign(is_modified_pivot * 0.5, steps)
    for row in reversed(range(len(steps))):
        steps[row] /= factors[row, row]
        steps[:row] -= factors[row, :row] * steps[row]
    return (steps / np.maximum(np.abs(steps).max(axis=0) / MAX_STEP_SIZE, 1)).T


def _backtracking_line_search(
    counts: np.ndarray,
    beta: np.ndarray,
    prior: Normal,
    log_weights: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Halve each step until it no longer decreases the log posterior by more than rounding error."""
    thresholds = _log_posterior(counts, beta, prior, log_weights) * (1 + 1e-13)
    active = np.arange(len(log_weights))
    for _ in range(MAX_HALVINGS):
        is_lower = (
            _log_posterior(counts, beta, prior, log_weights[active] + steps[active])
            < thresholds[active]
        )
        if not is_lower.any():
            break
        active = active[is_lower]
        counts = counts[is_lower]
        beta = beta[is_lower]
        steps[active] /= 2
    return steps
