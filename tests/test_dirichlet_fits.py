"""Compare the smoothed and variational LDA fits with dense NumPy reference implementations."""

import math

import numpy as np
import pytest
from shelfmine.topics import em, passes, priors, tiles
from shelfmine.topics.model import TopicModel, extract_model_vectors, with_model_id
from shelfmine.workspace import materialize
from tests.support import COUNT_SCHEMA, make_df
from tests.test_topic_fitting import vectors

RNG = np.random.default_rng(7)
# The first document contains every term, so it is split whenever there are multiple tiles.
DOC_TERM_MATRIX = np.vstack(
    [RNG.integers(1, 9, 60), RNG.multinomial(15, RNG.dirichlet([0.1] * 60, 40))]
)
TERM_TOPIC_PROPORTIONS = RNG.dirichlet([1] * 3, 60)
ITERATIONS = 3

log_gamma = np.vectorize(math.lgamma)


def digamma(x):
    return (log_gamma(x * (1 + 1e-5)) - log_gamma(x * (1 - 1e-5))) / (2e-5 * x)


def expected_logs(posteriors):
    return digamma(posteriors) - digamma(posteriors.sum(axis=-1, keepdims=True))


def allocate_counts(counts, weights, beta):
    joint = weights[..., None, :] * beta
    return counts[..., None] * joint / joint.sum(axis=-1, keepdims=True)


def initial_counts():
    return (
        np.outer(DOC_TERM_MATRIX.sum(axis=1), [1 / 3] * 3),
        TERM_TOPIC_PROPORTIONS * DOC_TERM_MATRIX.sum(axis=0)[:, None],
    )


def fit_model_matrices(spark, prior):
    cells = [
        (f"{document:02}", f"{term:02}", int(n))
        for (document, term), n in np.ndenumerate(DOC_TERM_MATRIX)
        if n
    ]
    proportions = TERM_TOPIC_PROPORTIONS
    start_from = em.start_from

    def init_tile(tile, _):
        term_ids = list(map(int, tile.extras["names"].to_pylist()))
        return start_from(
            tile, proportions[term_ids] * np.bincount(tile.terms, tile.counts)[:, None]
        )

    with tiles.build_grid(make_df(spark, COUNT_SCHEMA, cells)).for_models([3]) as grid:
        initial_state = passes.run_pass(
            grid, None, init_tile, names=grid.tiles.term_names
        )
        state = em.fit(grid, initial_state, em.TrainingPhase(prior, ITERATIONS, 0))
        model = TopicModel(
            materialize(
                with_model_id(extract_model_vectors(grid, state, prior), "topics")
            ),
            prior,
        )
    return lambda matrix: np.array(
        [vector for _, vector in sorted(vectors(model, matrix).items())]
    )


@pytest.fixture(params=[False, True], ids=["one tile", "many tiles"])
def is_split(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(tiles, "CELLS_PER_TILE", 40)
    return request.param


def test_smoothed_fit_matches_dense_reference(spark, monkeypatch, is_split):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    (doc_topic, term_topic), alpha, trace = initial_counts(), 5 / 3, []
    for _ in range(ITERATIONS + 1):
        theta = (doc_topic + alpha) / (doc_topic + alpha).sum(axis=1, keepdims=True)
        beta = (term_topic + 0.1) / (term_topic + 0.1).sum(axis=0)
        trace.append(np.sum(DOC_TERM_MATRIX * np.log(theta @ beta.T)))
        numerator = (digamma(doc_topic + alpha) - digamma(alpha)).sum()
        alpha *= (
            numerator
            / 3
            / (
                digamma(DOC_TERM_MATRIX.sum(axis=1) + 3 * alpha) - digamma(3 * alpha)
            ).sum()
        )
        doc_topic, term_topic = (
            allocate_counts(DOC_TERM_MATRIX, theta, beta).sum(axis=axis)
            for axis in (1, 0)
        )
    get_matrix = fit_model_matrices(spark, priors.Dirichlet())
    for matrix, expected in dict(gamma=theta, beta=beta, trace=[trace]).items():
        assert get_matrix(matrix) == pytest.approx(np.array(expected), rel=1e-8)


def test_variational_fit_matches_dense_reference(spark, is_split):
    (doc_topic, term_topic), alpha, trace = initial_counts(), 50 / 3, []
    for iteration in range(ITERATIONS + 1):
        if iteration:
            alpha = priors.solve_alpha(e_log_theta.mean(), 3)
            assert digamma(alpha) - digamma(3 * alpha) == pytest.approx(
                e_log_theta.mean(), rel=1e-8
            )
        beta = term_topic / term_topic.sum(axis=0)
        posteriors = doc_topic + alpha
        for counts, posterior in list(zip(DOC_TERM_MATRIX, posteriors))[is_split:]:
            delta = np.inf
            while np.abs(delta).max() > 1e-3 * posterior.sum():
                delta = (
                    alpha
                    + allocate_counts(
                        counts, np.exp(expected_logs(posterior)), beta
                    ).sum(axis=0)
                    - posterior
                )
                posterior += delta
        e_log_theta = expected_logs(posteriors)
        phi = allocate_counts(np.ones_like(DOC_TERM_MATRIX), np.exp(e_log_theta), beta)
        word_elbo = np.sum(
            DOC_TERM_MATRIX[:, :, None]
            * phi
            * (e_log_theta[:, None] + np.log(beta) - np.log(phi))
        )
        prior_elbo = (
            len(DOC_TERM_MATRIX) * (math.lgamma(3 * alpha) - 3 * math.lgamma(alpha))
            + (alpha - 1) * e_log_theta.sum()
        )
        entropy = (
            np.sum(log_gamma(posteriors) - (posteriors - 1) * e_log_theta)
            - log_gamma(posteriors.sum(axis=1)).sum()
        )
        trace.append(word_elbo + prior_elbo + entropy)
        doc_topic, term_topic = (
            (DOC_TERM_MATRIX[:, :, None] * phi).sum(axis=axis) for axis in (1, 0)
        )
    get_matrix = fit_model_matrices(spark, priors.VariationalDirichlet())
    assert trace == sorted(trace)
    for matrix, expected in dict(
        posterior=posteriors, beta=beta, trace=[trace], prior=[[alpha] * 3]
    ).items():
        assert get_matrix(matrix) == pytest.approx(np.array(expected), rel=1e-6)
