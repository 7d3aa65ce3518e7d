"""Test anchor word selection and topic recovery against a dense co-occurrence matrix."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from shelfmine.topics import em, spectral, tiles
from shelfmine.topics.fitting import anchor_topics, fit_correlated_topics
from tests.support import COUNT_SCHEMA, make_df, collect_rows
from tests.test_topic_fitting import CELLS, THEMES, match_topics_to_themes, vectors


def compute_cooccurrences(cells):
    """Return the terms, their dense co-occurrence matrix and a mask of the anchor candidates."""
    documents = defaultdict(Counter)
    for document, term, n in cells:
        documents[document][term] = n
    valid_docs = [
        term_counts for term_counts in documents.values() if term_counts.total() > 1
    ]
    terms = sorted(set().union(*valid_docs))
    term_index = dict(zip(terms, range(len(terms))))
    cooccurrences = np.zeros((len(terms),) * 2)
    doc_freq = np.zeros(len(terms))
    for term_counts in valid_docs:
        rows = [term_index[term] for term in term_counts]
        n = np.array(list(term_counts.values()))
        cooccurrences[np.ix_(rows, rows)] += (np.outer(n, n) - np.diag(n)) / (
            n.sum() * (n.sum() - 1)
        )
        doc_freq[rows] += 1
    return terms, cooccurrences, doc_freq >= max(10, len(valid_docs) / 1000)


def reference_convex_weights(gram, inner_products):
    """Solve sum-to-one least squares on every subset of the vectors and return the best non-negative weights."""
    best_weights = np.zeros_like(inner_products)
    best_loss = np.full(len(inner_products), np.inf)
    for support in (
        list(subset)
        for size in range(len(gram))
        for subset in combinations(range(len(gram)), size + 1)
    ):
        ones = np.ones((len(support), 1))
        weights = np.zeros_like(inner_products)
        kkt_matrix = np.block([[gram[np.ix_(support, support)], ones], [ones.T, 0]])
        weights[:, support] = (
            np.column_stack([inner_products[:, support], np.ones(len(inner_products))])
            @ np.linalg.inv(kkt_matrix)
        )[:, :-1]
        loss = ((weights @ gram - 2 * inner_products) * weights).sum(axis=1)
        improved = (loss < best_loss) & (weights >= 0).all(axis=1)
        best_weights[improved], best_loss[improved] = weights[improved], loss[improved]
    return best_weights


def assert_anchor_topics(topics_df, cells, n_topics):
    terms, cooccurrences, is_candidate = compute_cooccurrences(cells)
    row_sums = cooccurrences.sum(axis=1, keepdims=True)
    rows = collect_rows(topics_df)
    anchors = [
        terms.index(anchor)
        for _, anchor in sorted({(topic, anchor) for topic, _, anchor, _ in rows})
    ]
    assert [row[:2] for row in rows] == [
        (topic + 1, term) for topic in range(len(anchors)) for term in terms
    ]
    profiles = cooccurrences / row_sums
    candidates = np.flatnonzero(is_candidate).tolist()
    residuals = profiles[candidates]
    for anchor in map(candidates.index, anchors):
        distances = np.linalg.norm(residuals, axis=1)
        assert (
            distances[anchor] == pytest.approx(distances.max())
            and distances[anchor] > 1e-6
        )
        residuals = (
            residuals
            - np.outer(residuals @ residuals[anchor], residuals[anchor])
            / distances[anchor] ** 2
        )
    assert len(anchors) == n_topics or np.linalg.norm(residuals, axis=1).max() <= 1e-6
    joint = row_sums * reference_convex_weights(
        profiles[anchors] @ profiles[anchors].T, profiles @ profiles[anchors].T
    )
    beta = np.array([row[3] for row in rows]).reshape(len(anchors), -1).T
    assert np.abs(beta - joint / joint.sum(axis=0)).sum(axis=0).max() < 1e-4


def test_anchor_topics_with_many_tiles_split_document_and_small_candidate_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 400)
    monkeypatch.setattr(spectral, "LEADERS", 25)
    cells = [
        *CELLS,
        ("single", "alone", 1),
        *(("long", f"a{i}", 1 + i % 3) for i in range(500)),
    ]
    assert_anchor_topics(
        anchor_topics(make_df(spark, COUNT_SCHEMA, cells), 4), cells, 4
    )


def test_anchor_count_is_limited_by_rank_and_candidates(spark):
    low_rank_cells = [
        (f"{word}{i}", term, 1)
        for word in ("sea", "sky")
        for i in range(12)
        for term in (word, "blue")
    ]
    assert_anchor_topics(
        anchor_topics(make_df(spark, COUNT_SCHEMA, low_rank_cells), 5),
        low_rank_cells,
        5,
    )
    for cells in (low_rank_cells[:6], []):
        assert anchor_topics(make_df(spark, COUNT_SCHEMA, cells), 5).collect() == []


def test_convex_weights_match_reference_for_nearly_collinear_vectors():
    rng = np.random.default_rng(1)
    anchors = 1 + rng.normal(size=(5, 30)) * np.geomspace(0.01, 1, 5)[:, None]
    points = 1 + rng.normal(size=(200, 30))
    solver_args = anchors @ anchors.T, points @ anchors.T
    assert spectral.solve_convex_weights(*solver_args) == pytest.approx(
        reference_convex_weights(*solver_args), abs=1e-3
    )


def test_correlated_fit_initializes_from_anchors_without_warmup_fit(spark, monkeypatch):
    phases, original_fit = [], em.fit
    monkeypatch.setattr(
        em, "fit", lambda *args: phases.append(args[2]) or original_fit(*args)
    )
    model = fit_correlated_topics(
        make_df(spark, COUNT_SCHEMA, CELLS), 3, seed=1, iterations=1
    )
    assert len(phases) == 1 and sorted(match_topics_to_themes(model)) == list(THEMES)


@pytest.mark.parametrize("topics", [1, 3])
def test_correlated_fit_succeeds_without_anchors(spark, topics):
    model = fit_correlated_topics(
        make_df(spark, COUNT_SCHEMA, [("x", "sea", 1), ("y", "sky", 1)]), topics, seed=1
    )
    assert sum(vectors(model, "beta").values()) == pytest.approx(np.ones(topics))


def test_candidate_columns_are_not_materialized(spark, monkeypatch):
    stored_bytes, original_store = [], spectral.store

    def store_and_record_size(state):
        stored_bytes.append(
            (state := original_store(state))
            .selectExpr("sum(length(`values`))")
            .first()[0]
        )
        return state

    monkeypatch.setattr(spectral, "store", store_and_record_size)
    assert_anchor_topics(
        anchor_topics(make_df(spark, COUNT_SCHEMA, CELLS), 3), CELLS, 3
    )
    # Only three statistics per term are stored, not a value per (term, candidate) pair.
    assert sum(stored_bytes) < 4 * 8 * len({term for _, term, _ in CELLS})
