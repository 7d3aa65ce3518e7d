"""Priors on a document's topic mixture, each with its own E-step.

A prior runs inference on a tile's documents given the topics ``beta``, the aggregated topic counts of the split
documents (``split_counts``), and the previous pass's state for the unsplit documents (``kept``). It learns its own
parameters from ``moments``: sufficient statistics summed over all documents in one pass and used in the next.

An iterative E-step cannot iterate on a split document, because no single task has all its words. Such a document
instead takes one step per pass towards the same optimum.
"""

import math
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np

from shelfmine.topics.laplace import (
    Normal,
    iter_posterior_batches,
    find_posteriors,
    softmax,
)
from shelfmine.topics.tiles import Tile

INITIAL_CONCENTRATION = 5.0
# Pseudo-count added to every term in every topic.
TERM_SMOOTHING = 0.1
EMPTY_MOMENTS = np.empty(0)
# Evaluate long expressions on about this many counts at a time to keep intermediate arrays small.
COUNTS_PER_BATCH = 16_000
# Posterior modes are optimized in batches of documents holding up to this fraction of a tile's cells.
CLIMBING_SHARE = 1 / 16

_SERIES_SHIFT = 6


class InferenceResult(NamedTuple):
    """The result of an E-step. Each matrix has one row per document.

    ``mixtures`` are P(topic | document). Occurrences are allocated to topics in proportion to ``weights`` times
    P(term | topic). The objective is the sum of the log normalizers of those products plus ``prior_part``. ``memory``
    is carried over to the next pass in place of the topic counts. A Dirichlet prior sets its parameter ``alpha`` and
    may set ``posteriors``.
    """

    mixtures: np.ndarray
    weights: np.ndarray
    moments: np.ndarray
    prior_part: float = 0.0
    memory: np.ndarray | None = None
    alpha: float = 0.0
    posteriors: np.ndarray | None = None


@dataclass(frozen=True)
class Dirichlet:
    """Latent Dirichlet allocation, fitted by maximum a posteriori EM (Asuncion et al. 2009).

    ``concentration`` is the total pseudo-count per document, spread evenly over its topics. If omitted, it is estimated
    with the fixed-point update of Minka (2000).
    """

    concentration: float | None = None
    term_smoothing: ClassVar[float] = TERM_SMOOTHING

    def __post_init__(self) -> None:
        if self.concentration is not None and self.concentration <= 0:
            raise ValueError(
                f"A concentration must be positive, but {self.concentration} was asked for."
            )

    def infer(
        self,
        tile: Tile,
        beta: np.ndarray,
        split_counts: np.ndarray,
        kept: np.ndarray,
        moments: np.ndarray,
    ) -> InferenceResult:
        """Estimate each document's topic mixture by smoothing its topic counts."""
        concentration = (
            moments[0] / moments[1]
            if len(moments)
            else self.concentration or INITIAL_CONCENTRATION
        )
        counts = np.vstack([split_counts, kept])
        alpha = concentration / tile.topics
        theta = _normalize_rows(counts + alpha)
        new_moments = (
            EMPTY_MOMENTS
            if self.concentration
            else concentration_moments(counts[tile.owned_documents], alpha)
        )
        return InferenceResult(theta, theta, new_moments, alpha=alpha)


def concentration_moments(counts: np.ndarray, pseudo_count: float) -> np.ndarray:
    """Return the numerator and denominator of the fixed-point concentration update, summed over documents."""
    concentration = pseudo_count * counts.shape[1]
    zero_count_digamma = digamma(pseudo_count)
    batches = np.array_split(counts, counts.size // COUNTS_PER_BATCH + 1)
    by_topic = sum(
        (digamma(batch + pseudo_count) - zero_count_digamma).sum() for batch in batches
    )
    by_document = digamma(counts.sum(axis=1) + concentration) - digamma(concentration)
    return np.array([pseudo_count * by_topic, by_document.sum()])


@dataclass(frozen=True)
class VariationalDirichlet:
    """Latent Dirichlet allocation, fitted by variational EM (Blei, Ng and Jordan 2003).

    Each document's Dirichlet posterior is updated until no parameter changes by more than ``tolerance`` times their
    sum. The symmetric prior and the unsmoothed topics are optimal for those posteriors, so the objective, the
    variational lower bound on the log-likelihood, never decreases.
    """

    initial_concentration: float = 50.0
    tolerance: float = 1e-3
    max_steps: int = 200
    # Only prevents division by zero for an empty topic.
    term_smoothing: ClassVar[float] = 1e-100

    def infer(
        self,
        tile: Tile,
        beta: np.ndarray,
        split_counts: np.ndarray,
        kept: np.ndarray,
        moments: np.ndarray,
    ) -> InferenceResult:
        """Fit each document's posterior, warm-starting from the previous pass."""
        topics = tile.topics
        can_estimate_alpha = len(moments) and tile.topics > 1
        alpha = (
            solve_alpha(moments[1] / moments[0], topics)
            if can_estimate_alpha
            else self.initial_concentration / topics
        )
        posteriors = np.vstack([split_counts, kept]) + alpha
        for documents, counts, term_probs in tile.whole_documents(beta):
            for _ in range(self.max_steps):
                weights = np.exp(_expected_logs(previous := posteriors[documents]))
                scale = counts / (term_probs @ weights[:, :, None])[:, :, 0]
                posteriors[documents] = updated = (
                    alpha + weights * (scale[:, None] @ term_probs)[:, 0]
                )
                unconverged = np.abs(updated - previous).max(
                    axis=1
                ) > self.tolerance * updated.sum(axis=1)
                if not unconverged.any():
                    break
                documents = documents[unconverged]
                counts = counts[unconverged]
                term_probs = term_probs[unconverged]
        log_theta = _expected_logs(posteriors)
        owned_posteriors = posteriors[tile.owned_documents]
        owned_log_theta = log_theta[tile.owned_documents]
        prior_part = len(owned_posteriors) * (
            math.lgamma(topics * alpha) - topics * math.lgamma(alpha)
        )
        prior_part += (
            (alpha - owned_posteriors) * owned_log_theta + log_gamma(owned_posteriors)
        ).sum() - log_gamma(owned_posteriors.sum(axis=1)).sum()
        moments = np.array([owned_posteriors.size, owned_log_theta.sum()])
        return InferenceResult(
            _normalize_rows(posteriors),
            np.exp(log_theta),
            moments,
            prior_part,
            alpha=alpha,
            posteriors=posteriors,
        )


def solve_alpha(mean_log: float, topics: int) -> float:
    """Use bisection to find the symmetric Dirichlet parameter whose expected log topic proportion is ``mean_log``."""
    low, high = 1e-9, 1e9
    for _ in range(60):
        middle = math.sqrt(low * high)
        low, high = (
            (middle, high)
            if digamma(middle) - digamma(topics * middle) < mean_log
            else (low, middle)
        )
    return middle


@dataclass(frozen=True)
class LogisticNormal:
    """The correlated topic model (Blei and Lafferty 2007), fitted by EM with the approximations in `laplace`.

    A mixture is the softmax of a normal vector whose mean and full covariance are learned. The topic assignments of a
    split document are treated as observed. The variance this ignores is negligible for documents that long.
    """

    initial_variance: float = 10.0
    tolerance: float = 0.02
    term_smoothing: ClassVar[float] = TERM_SMOOTHING

    def infer(
        self,
        tile: Tile,
        beta: np.ndarray,
        split_counts: np.ndarray,
        kept: np.ndarray,
        moments: np.ndarray,
    ) -> InferenceResult:
        """Find each document's posterior mode and inverse Hessian, warm-starting from its previous mode, if any."""
        prior = self.normal(moments, tile.topics)
        num_dims = tile.topics - 1
        modes = np.empty((len(tile.lengths), num_dims))
        new_moments = np.zeros(1 + num_dims + num_dims**2)
        for documents, counts, term_probs in tile.whole_documents(beta, CLIMBING_SHARE):
            initial_modes = kept[documents - tile.split] if len(moments) else None
            for converged, posteriors in iter_posterior_batches(
                counts, term_probs, prior, initial_modes, self.tolerance
            ):
                modes[documents[converged]] = posteriors.modes
                new_moments += posteriors.moments()
        for document, counts in enumerate(split_counts):
            posteriors = find_posteriors(
                counts[None], np.eye(tile.topics)[None], prior, None, self.tolerance**2
            )
            modes[document] = posteriors.modes[0]
            new_moments += posteriors.moments() * tile.owned[document]
        theta = softmax(modes)
        return InferenceResult(theta, theta, new_moments, memory=modes[tile.split :])

    def normal(self, moments: np.ndarray, topics: int) -> Normal:
        """Estimate the normal prior from the count and the summed first and second moments of the posteriors."""
        if not len(moments):
            return Normal.of_log_weights(
                np.zeros(topics), np.eye(topics) * self.initial_variance
            )
        mean, second_moment = np.split(moments[1:] / moments[0], [topics - 1])
        return Normal(
            mean, second_moment.reshape(topics - 1, topics - 1) - np.outer(mean, mean)
        )


Prior = Dirichlet | VariationalDirichlet | LogisticNormal


def digamma(x: np.ndarray | float) -> np.ndarray:
    """Compute the derivative of ln Γ(x) for positive x, shifting x to where the asymptotic series is accurate."""
    z = x + _SERIES_SHIFT
    inverse_square = 1 / z**2
    shifted = (
        np.log(z)
        - 1 / (2 * z)
        - inverse_square * (1 / 12 - inverse_square * (1 / 120 - inverse_square / 252))
    )
    return shifted - sum(1 / (x + step) for step in range(_SERIES_SHIFT))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute ln Γ(x) for positive x using Stirling's series, whose derivative is `digamma`."""
    z = x + _SERIES_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z**2)) / z**2) / z
    shifted = (z - 0.5) * np.log(z) - z + math.log(2 * math.pi) / 2 + series
    return shifted - np.log(math.prod(x + step for step in range(_SERIES_SHIFT)))


def _expected_logs(posteriors: np.ndarray) -> np.ndarray:
    return digamma(posteriors) - digamma(posteriors.sum(axis=1, keepdims=True))


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
