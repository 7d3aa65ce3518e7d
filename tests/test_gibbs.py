"""Reference helpers for Gibbs sampling, and a test of tile sizing for topic-count sweeps."""

import math
from dataclasses import replace

import numpy as np
import pytest
from shelfmine.plans.topic_reports import topic_count_curve
from shelfmine.topics import passes, tiles
from tests.support import COUNT_SCHEMA, make_df
from tests.test_topic_fitting import CELLS


def log_multinomial_beta(counts, prior):
    """Return the log probability of a sequence with these per-column ``counts`` under a symmetric Dirichlet prior."""
    prior_sum = prior * len(counts)
    normalizers = sum(
        math.lgamma(prior_sum) - math.lgamma(n + prior_sum) for n in counts.sum(axis=0)
    )
    return normalizers + sum(
        math.lgamma(n + prior) - math.lgamma(prior) for n in counts.ravel()
    )


def count_topic_assignments(labels, topics, num_topics, weights=None):
    indices = np.unique(labels, return_inverse=True)[1]
    return indices, np.bincount(
        indices * num_topics + topics, weights, (indices.max() + 1) * num_topics
    ).reshape(-1, num_topics)


def reduce_partial_sums(partial_sums, finalize=lambda total: total):
    """Merge the ``partial_sums`` of a pass and return each tile's slice of the result."""
    total = finalize(passes._merge_sums(dict(enumerate(partial_sums))))
    row_indices = (
        np.searchsorted(total.members, part.members) for part in partial_sums
    )
    return [
        replace(part, values=total.values[indices], totals=total.totals)
        for part, indices in zip(partial_sums, row_indices)
    ]


def test_topic_count_sweep_uses_fewer_larger_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "CELLS_PER_SMALL_TILE", 100)
    counts = make_df(spark, COUNT_SCHEMA, CELLS)
    assert [
        tiles.build_grid(counts, spread=spread).most_tiles for spread in (True, False)
    ] == [12, 3]
