"""Spectral topic recovery from word co-occurrence, with one anchor word per topic (Arora et al. 2013).

A document of n > 1 words adds 1 / (n (n - 1)) to the co-occurrence matrix Q(term, other) for every ordered pair of its
positions. A term's *profile* is its row of Q normalized to sum to 1. Anchors are selected greedily as the frequent
terms whose profiles are furthest from the span of the previous anchors. Every other profile is approximated as a convex
combination of the anchor profiles.

Q is vocabulary by vocabulary and is never materialized. Multiplying it by a narrow matrix takes a pass over the tiles,
linear in their cell count regardless of document length. Three such products are needed: a random projection to
shortlist anchor candidates, the shortlist's exact columns to select the anchors, and the anchor profiles to compute
their inner products with every term.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.topics.em import (
    build_tile_sums,
    random_topic_shares,
    start_from,
    term_hashes,
)
from shelfmine.topics.passes import (
    Finalizer,
    TileSums,
    as_lists,
    map_tiles,
    store,
    get_state_totals,
    run_pass,
)
from shelfmine.topics.tiles import Grid, Tile
from shelfmine.workspace import stage

# Minimum document frequency of an anchor candidate, as a count and as a fraction of all documents.
MIN_DOCUMENTS = 10
MIN_DOCUMENT_FRACTION = 1 / 1000
# If fewer than this many terms per topic reach `MIN_DOCUMENTS`, model initialization falls back to rarer terms.
MIN_CANDIDATES_PER_TOPIC = 3
# A profile within this distance of the anchors' span is treated as linearly dependent on them.
MIN_DISTANCE = 1e-6
# Each hash supplies 64 random signs for the projection. This many hashes preserve distances to within about 4%.
PROJECTION_HASHES = 4
SHORTLIST_PER_TOPIC = 3
SHORTLIST_MARGIN = 32
# Maximum number of projected profiles collected to the driver at a time.
LEADERS = 2000
COLUMNS_PER_BLOCK = 64
MIXTURES_PER_BATCH = 1024

# Columns of a tile's per-term statistics: row sum of Q, frequency in multi-word documents, and occurrence count.
MASS, DOCUMENTS, OCCURRENCES = range(3)


@dataclass(frozen=True)
class AnchorTopics:
    """The ``anchors`` of a single-model grid, with the Gram matrix of their profiles in ``gram``.

    ``state`` holds the product of Q and those profiles. There may be fewer anchors than topics, or none.
    """

    grid: Grid
    anchors: list[str]
    gram: np.ndarray
    state: DataFrame

    def terms(self) -> DataFrame:
        """Return ``topic, term, anchor, beta`` for each anchor and each term with co-occurrences. Topics start at 1."""
        gram = self.gram

        def compute_joint_weights(tile: Tile, sums: TileSums) -> TileSums:
            values = _compute_anchor_weights(tile, sums, gram) * sums.own[0][:, [MASS]]
            return TileSums(
                sums.members[:0], values[:0], {"sizes": values.sum(axis=0)}, [values]
            )

        def build_beta_table(tile: Tile, sums: TileSums) -> pa.Table:
            has_weight = sums.own[0].any(axis=1)
            beta = sums.own[0][has_weight] / sums.totals["sizes"]
            return pa.table(
                {
                    "term": tile.extras["names"].filter(has_weight),
                    "beta": as_lists(beta),
                }
            )

        state = run_pass(self.grid, self.state, compute_joint_weights)
        beta_df = map_tiles(
            self.grid,
            state,
            build_beta_table,
            "term string, beta array<double>",
            names=F.col("term_names"),
        )
        exploded_df = beta_df.select(
            "term", F.posexplode("beta").alias("place", "beta")
        )
        anchor = F.get(F.lit(self.anchors).cast("array<string>"), "place").alias(
            "anchor"
        )
        return exploded_df.select(
            (F.col("place") + 1).alias("topic"), "term", anchor, "beta"
        )

    def start(self, seed: int) -> DataFrame:
        """Build an initial EM state from each term's anchor weights. Topics without an anchor are seeded randomly."""
        gram = self.gram

        def init_term_counts(tile: Tile, sums: TileSums) -> TileSums:
            shares = random_topic_shares(tile.extras["hashes"].to_numpy(), tile.topics)
            anchor_weights = _compute_anchor_weights(tile, sums, gram)
            has_weight = anchor_weights.any(axis=1)
            shares[has_weight, : len(gram)] = (
                anchor_weights * shares[:, : len(gram)].sum(axis=1, keepdims=True)
            )[has_weight]
            return start_from(
                tile, shares * (sums.own[0][:, OCCURRENCES] * tile.owned_terms)[:, None]
            )

        state = run_pass(
            self.grid, self.state, init_term_counts, hashes=term_hashes(seed)
        )
        return (
            run_pass(self.grid, state, _allocate_counts_by_term)
            if self.grid.has_split_documents
            else state
        )


def find_anchor_topics(
    grid: Grid, topics: int, seed: int = 0, num_candidates: int | None = None
) -> AnchorTopics:
    """Select up to ``topics`` anchors for a single-model grid. ``seed`` only affects the random projection.

    By default, candidates are the terms that reach `MIN_DOCUMENTS` and `MIN_DOCUMENT_FRACTION`. With
    ``num_candidates``, they are the top terms by document frequency, including ties. Rare terms have noisier profiles
    and their topics are more likely to collapse during fitting, so `MIN_DOCUMENTS` still applies as long as it leaves
    enough candidates.
    """
    term_stats_df = store(run_pass(grid, None, _compute_term_stats))
    profiles_df = _project_profiles(
        grid,
        term_stats_df,
        seed,
        _get_min_document_frequency(grid, term_stats_df, topics, num_candidates),
    )
    shortlist = pa.array(_shortlist_candidates(profiles_df, topics), pa.string())

    def one_hot_encode(tile: Tile, _: TileSums) -> np.ndarray:
        indices = (
            pc.index_in(tile.extras["names"], value_set=shortlist)
            .fill_null(-1)
            .to_numpy()
        )
        return indices[:, None] == np.arange(len(shortlist))

    def compute_inner_products(_: int, sums: TileSums) -> TileSums:
        rows = sums.values
        return TileSums(
            sums.members,
            rows[:, :0],
            {"mass": rows.sum(axis=0), "gram": (rows.T @ rows).ravel()},
        )

    def extract_totals(tile: Tile, sums: TileSums) -> TileSums:
        return TileSums(
            sums.members[:0], sums.values[:0], sums.totals if tile.number == 0 else {}
        )

    # Compute inner products in the reducers: recomputing the selected columns is cheaper than shuffling them all back.
    multiply_shortlist = partial(
        _multiply_cooccurrence,
        grid,
        term_stats_df,
        one_hot_encode,
        names=F.col("term_names"),
    )
    totals_df = get_state_totals(
        run_pass(
            grid, multiply_shortlist(finish=compute_inner_products), extract_totals
        )
    )
    totals = {row.name: row.total for row in totals_df.collect()}
    mass = np.array(totals.get("mass", []))
    gram = np.reshape(totals.get("gram", []), (len(mass), len(mass))) / np.outer(
        mass, mass
    )
    selected = _select_furthest_vectors(gram, topics)
    state = _multiply_cooccurrence(
        grid,
        multiply_shortlist(columns=selected),
        lambda _, sums: sums.values / mass[selected],
    )
    return AnchorTopics(
        grid,
        shortlist.take(selected).to_pylist(),
        gram[np.ix_(selected, selected)],
        state,
    )


def solve_convex_weights(
    gram: np.ndarray,
    inner_products: np.ndarray,
    tolerance: float = 1e-7,
    max_steps: int = 20_000,
) -> np.ndarray:
    """For each point, return the weights of the nearest convex combination of a set of vectors.

    ``gram`` is the Gram matrix of the vectors, and each row of ``inner_products`` holds one point's inner products with
    them. The alternating direction method of multipliers (ADMM) alternates between fitting weights that sum to 1 and
    clipping them at 0.
    """
    penalty = np.sqrt(np.diag(gram) / np.diag(np.linalg.inv(gram)))
    ones = np.ones((len(gram), 1))
    kkt_inverse = np.linalg.inv(
        np.block([[gram + np.diag(penalty), ones], [ones.T, 0]])
    )[:, :-1]
    fitted = inner_products @ kkt_inverse[:-1] + kkt_inverse[-1]
    update_matrix = penalty[:, None] * kkt_inverse[:-1]
    # The positive part of `current` holds the weights, and the negative part the multipliers of their bounds.
    current = fitted.copy()
    unconverged = np.arange(len(inner_products))
    for _ in range(max_steps):
        previous = current[unconverged]
        current[unconverged] = updated = (
            fitted[unconverged]
            + np.abs(previous) @ update_matrix
            + np.minimum(previous, 0)
        )
        unconverged = unconverged[np.abs(updated - previous).max(axis=1) > tolerance]
        if not len(unconverged):
            break
    return np.maximum(current, 0) / np.maximum(current, 0).sum(axis=1, keepdims=True)


def _allocate_counts_by_term(tile: Tile, sums: TileSums) -> TileSums:
    """Allocate occurrences by their term's topic shares, as split documents converge slowly from a uniform mixture."""
    by_document, by_term, _ = tile.expect(
        np.ones((len(tile.lengths), tile.topics)), sums.values[tile.split :]
    )
    return build_tile_sums(tile, by_document, by_term)


def _compute_term_stats(tile: Tile, _: None) -> TileSums:
    lengths = tile.lengths[tile.documents]
    cell_stats = (tile.counts / lengths * (lengths > 1), lengths > 1, tile.counts)
    values = np.column_stack(
        [np.bincount(tile.terms, stat) for stat in cell_stats]
    ).astype(float)
    return TileSums(
        tile.members[tile.split :],
        values,
        {"documents": [np.sum(tile.owned_documents & (tile.lengths > 1))]},
    )


def _get_min_document_frequency(
    grid: Grid, term_stats_df: DataFrame, topics: int, num_candidates: int | None
) -> float:
    """Return the minimum document frequency for a term to be an anchor candidate."""
    if num_candidates is None:
        return max(
            MIN_DOCUMENTS,
            sum(row.total[0] for row in get_state_totals(term_stats_df).collect())
            * MIN_DOCUMENT_FRACTION,
        )

    def get_top_frequencies(tile: Tile, sums: TileSums) -> pa.Table:
        return pa.table(
            {
                "documents": np.sort(sums.values[tile.owned_terms, DOCUMENTS])[
                    -num_candidates:
                ]
            }
        )

    frequencies_df = map_tiles(
        grid, term_stats_df, get_top_frequencies, "documents double"
    ).orderBy(F.desc("documents"))
    aggregations = F.min("documents"), F.count_if(F.col("documents") >= MIN_DOCUMENTS)
    min_frequency, num_frequent = (
        frequencies_df.limit(num_candidates).agg(*aggregations).first()
    )
    return max(
        min_frequency or 1,
        MIN_DOCUMENTS if num_frequent >= MIN_CANDIDATES_PER_TOPIC * topics else 1,
    )


def _multiply_cooccurrence(
    grid: Grid,
    state: DataFrame,
    factor: Callable[[Tile, TileSums], np.ndarray],
    min_documents: float = 0,
    columns: np.ndarray | slice = slice(None),
    finish: Finalizer = None,
    **extras: Column,
) -> DataFrame:
    """Compute Q X for terms in at least ``min_documents`` documents, where ``factor`` returns each tile's rows of X.

    With count matrix H and pair weights W, this is H' W H X minus the pairs of each position with itself. Split
    documents need an extra pass to aggregate their rows of H X. Only the given ``columns`` are shuffled.
    """

    def get_column_blocks(matrix: np.ndarray) -> list[slice]:
        return [
            slice(start, start + COLUMNS_PER_BLOCK)
            for start in range(0, matrix.shape[1], COLUMNS_PER_BLOCK)
        ]

    def aggregate_by_document(tile: Tile, sums: TileSums) -> TileSums:
        matrix = factor(tile, sums)
        counts = tile.counts.astype(float)
        values = np.zeros((tile.split, matrix.shape[1]))
        for block in get_column_blocks(matrix) if tile.split else []:
            values[:, block] = tile.sum_by_document(
                matrix[:, block].astype(float, order="C"), counts
            )[: tile.split]
        return TileSums(
            tile.members[: tile.split],
            values,
            own=[sums.own[0] if sums.own else sums.values, matrix],
        )

    def aggregate_by_term(tile: Tile, sums: TileSums) -> TileSums:
        (term_stats, matrix), counts, lengths = (
            sums.own,
            tile.counts.astype(float),
            tile.lengths[tile.documents],
        )
        is_frequent = term_stats[:, DOCUMENTS] >= min_documents
        weights = counts * (lengths > 1) / lengths / np.maximum(lengths - 1, 1)
        self_pair_weights = np.bincount(tile.terms, weights)[:, None]
        values = np.empty((is_frequent.sum(), matrix.shape[1]))
        for block in get_column_blocks(matrix):
            rows = matrix[:, block].astype(float, order="C")
            document_sums = tile.sum_by_document(rows, counts)
            document_sums[: tile.split] = sums.values[:, block]
            values[:, block] = (
                tile.sum_by_term(document_sums, weights) - self_pair_weights * rows
            )[is_frequent]
        return TileSums(
            tile.members[tile.split :][is_frequent],
            values[:, columns],
            own=[term_stats],
        )

    if grid.has_split_documents:
        return run_pass(
            grid,
            run_pass(grid, state, aggregate_by_document, **extras),
            aggregate_by_term,
            finish,
        )
    return run_pass(
        grid,
        state,
        lambda tile, sums: aggregate_by_term(tile, aggregate_by_document(tile, sums)),
        finish,
        **extras,
    )


def _project_profiles(
    grid: Grid, term_stats_df: DataFrame, seed: int, min_documents: float
) -> DataFrame:
    """Randomly project every candidate's profile and return the materialized ``term, profile`` rows."""

    def hash_term(term: Column) -> Column:
        return F.array(
            *(
                F.xxhash64(F.lit(seed), F.lit(index), term)
                for index in range(PROJECTION_HASHES)
            )
        )

    def build_sign_matrix(tile: Tile, _: TileSums) -> np.ndarray:
        bits = np.unpackbits(tile.extras["hashes"].to_numpy().view(np.uint8)).view(
            np.int8
        )
        return 2 * bits.reshape(-1, 64 * PROJECTION_HASHES) - 1

    def build_profile_table(tile: Tile, sums: TileSums) -> pa.Table:
        is_candidate = sums.own[0][:, DOCUMENTS] >= min_documents
        profiles = (
            sums.values
            / sums.own[0][is_candidate][:, [MASS]]
            / np.sqrt(sums.values.shape[1])
        )
        names = tile.extras["names"].filter(is_candidate & tile.owned_terms)
        return pa.table(
            {
                "term": names,
                "profile": as_lists(profiles[tile.owned_terms[is_candidate]]),
            }
        )

    projected_df = _multiply_cooccurrence(
        grid,
        term_stats_df,
        build_sign_matrix,
        min_documents,
        hashes=F.flatten(F.transform("term_names", hash_term)),
    )
    return stage(
        map_tiles(
            grid,
            projected_df,
            build_profile_table,
            "term string, profile array<double>",
            names=F.col("term_names"),
        )
    )


def _shortlist_candidates(candidates_df: DataFrame, topics: int) -> list[str]:
    """Return the terms that come closest to being picked at any step of greedy selection on the projected profiles.

    Spark collects the top `LEADERS` candidates by distance from the current span. Distances never increase, so
    selection can continue on the driver until the largest distance falls below the batch's initial minimum.
    """
    basis, scores = np.empty((0, 64 * PROJECTION_HASHES)), {}
    while len(basis) < topics:
        top_candidates = (
            candidates_df.orderBy(_distance_from_span(basis).desc(), "term")
            .limit(LEADERS)
            .toArrow()
        )
        terms, residuals = top_candidates["term"].to_pylist(), _orthogonal_residuals(
            basis, top_candidates["profile"]
        )
        distances = np.linalg.norm(residuals, axis=1)
        if distances.max(initial=0) <= MIN_DISTANCE / 2:
            break
        cutoff = distances.min() if len(terms) == LEADERS else 0
        while len(basis) < topics and distances.max() >= max(cutoff, MIN_DISTANCE / 2):
            scores |= {
                term: max(x, scores.get(term, 0))
                for term, x in zip(terms, distances / distances.max())
            }
            basis = np.vstack([basis, residuals[distances.argmax()] / distances.max()])
            residuals -= np.outer(residuals @ basis[-1], basis[-1])
            distances = np.linalg.norm(residuals, axis=1)
    ranked = sorted(scores, key=lambda term: (-round(scores[term], 9), term))
    return sorted(ranked[: SHORTLIST_PER_TOPIC * topics + SHORTLIST_MARGIN])


def _orthogonal_residuals(
    basis: np.ndarray, profiles: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the component of each profile that is orthogonal to the orthonormal ``basis``."""
    vectors = pc.list_flatten(profiles).to_numpy().reshape(-1, basis.shape[1])
    return vectors - vectors @ basis.T @ basis


def _distance_from_span(basis: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def distance(profiles: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(_orthogonal_residuals(basis, profiles), axis=1))

    return distance("profile")


def _select_furthest_vectors(gram: np.ndarray, max_vectors: int) -> np.ndarray:
    """Greedily select up to ``max_vectors`` vectors by distance from the current span. Ties go to the lowest index."""
    residual, selected = gram.copy(), []
    while (
        len(selected) < max_vectors
        and (max_squared_distance := np.diag(residual).max(initial=0)) > MIN_DISTANCE**2
    ):
        selected.append(
            pivot := np.argmax(np.diag(residual) > max_squared_distance * (1 - 1e-9))
        )
        residual -= np.outer(residual[pivot], residual[pivot]) / residual[pivot, pivot]
    return np.array(selected, np.int64)


def _compute_anchor_weights(tile: Tile, sums: TileSums, gram: np.ndarray) -> np.ndarray:
    """Return each term's anchor weights, or zeros if the tile does not own the term or the term has no profile."""
    mass = sums.own[0][:, [MASS]]
    weights = np.zeros_like(sums.values)
    terms = np.flatnonzero(tile.owned_terms & (mass[:, 0] > 0))
    for batch in (
        np.array_split(terms, len(terms) // MIXTURES_PER_BATCH + 1) if len(gram) else []
    ):
        weights[batch] = solve_convex_weights(gram, sums.values[batch] / mass[batch])
    return weights
