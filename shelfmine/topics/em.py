"""Expectation-maximisation (EM) implemented as `passes` over tiles.

Each pass aggregates the expected topic counts of terms and split documents. State for unsplit documents stays local to
their tile. Nothing is rounded or dropped, so the result is independent of the grid up to floating-point error.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.sources.versions import VersionStore
from shelfmine.topics.passes import TileSums, run_pass
from shelfmine.topics.priors import EMPTY_MOMENTS, InferenceResult, Prior
from shelfmine.topics.teams import iterate
from shelfmine.topics.tiles import Grid, Tile

# Keys of a state's totals: the topic sizes followed by the vocabulary size; the prior's moments; a flag set when
# `SERIES` already includes the metrics for the current counts.
SIZES = "sizes"
MOMENTS = "moments"
MEASURED = "measured"
# Metric history for the initial state and each iteration: the objective, the total count and the Dirichlet parameter.
SERIES = TRACE, ASSIGNED, ALPHA = "trace", "assigned", "alpha"


@dataclass(frozen=True)
class TrainingPhase:
    """A sequence of EM passes with one ``prior``, on either raw or `Tile.levelled` counts.

    The phase stops when the relative change in the objective falls below ``tolerance``, or after ``iterations``.
    """

    prior: Prior
    iterations: int
    tolerance: float
    min_iterations: int = 5
    levelled: bool = False

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("A fit needs at least one iteration.")

    def ends(self, trace: np.ndarray) -> bool:
        """Return whether ``trace`` has converged or reached the iteration limit."""
        return len(trace) > self.iterations or _relative_change(trace) < self.tolerance

    def may_end(self, trace: np.ndarray) -> bool:
        """Return whether the next iteration may be the last. Growing changes mean the topics are still separating."""
        is_converging = _relative_change(trace) < self.tolerance and _relative_change(
            trace
        ) <= _relative_change(trace[:-1])
        return len(trace) >= (
            min(self.min_iterations, self.iterations)
            if is_converging
            else self.iterations
        )


def term_probabilities(tile: Tile, sums: TileSums, smoothing: float) -> np.ndarray:
    """Return P(term | topic) for a tile's terms, adding a pseudocount of ``smoothing`` per term and topic."""
    sizes = sums.totals[SIZES]
    beta = sums.values[tile.split :] + smoothing
    beta /= sizes[:-1] + smoothing * sizes[-1]
    return beta


def infer(
    prior: Prior, tile: Tile, sums: TileSums
) -> tuple[np.ndarray, InferenceResult]:
    """Return a state's `term_probabilities` and the result of document inference under ``prior``."""
    beta = term_probabilities(tile, sums, prior.term_smoothing)
    return beta, prior.infer(
        tile,
        beta,
        sums.values[: tile.split],
        sums.own[0],
        sums.totals.get(MOMENTS, EMPTY_MOMENTS),
    )


def build_tile_sums(
    tile: Tile, by_document: np.ndarray, by_term: np.ndarray
) -> TileSums:
    """Build a tile's partial state from its per-document and per-term topic counts."""
    values = np.vstack([by_document[: tile.split], by_term]) if tile.split else by_term
    sizes = [*by_term.sum(axis=0), tile.owned_terms.sum()]
    return TileSums(
        tile.members, values, {SIZES: np.array(sizes)}, [by_document[tile.split :]]
    )


def start_from(tile: Tile, by_term: np.ndarray) -> TileSums:
    """Build a tile's initial partial state, with a uniform topic distribution for every document."""
    doc_lengths = np.bincount(tile.documents, tile.counts)
    return build_tile_sums(
        tile, np.outer(doc_lengths / tile.topics, np.ones(tile.topics)), by_term
    )


def term_hashes(seed: int) -> Column:
    """Return a seeded hash of each term name in a tile."""
    return F.transform("term_names", lambda name: F.xxhash64(F.lit(seed), name))


def random_topic_shares(hashes: np.ndarray, topics: int) -> np.ndarray:
    """Return each term's topic proportions, using normalised exponential noise determined only by its hash."""
    odd_multipliers = (
        np.random.default_rng(0).integers(2**63, size=topics, dtype=np.uint64) * 2 + 1
    )
    weights = (
        ((odd_multipliers * hashes.view(np.uint64)[:, None]) >> 44) + 0.5
    ) / 2**20
    weights /= np.log(weights, out=weights).sum(axis=1, keepdims=True)
    return weights


def split_at_random(tile: Tile, _: None = None) -> TileSums:
    """Build a tile's partial state for `init_random_state`. Requires `term_hashes` in ``tile.extras["hashes"]``."""
    shares = random_topic_shares(tile.extras["hashes"].to_numpy(), tile.topics)
    return start_from(tile, shares * np.bincount(tile.terms, tile.counts)[:, None])


def init_random_state(grid: Grid, seed: int) -> DataFrame:
    """Initialise the state of every model in the grid, distributing term counts by `random_topic_shares`."""
    return run_pass(grid, None, split_at_random, hashes=term_hashes(seed))


def reset_for_next_phase(state: DataFrame) -> DataFrame:
    """Reset a finished state so that it can initialise another phase."""
    return state.withColumns(
        {
            "totals": F.map_filter("totals", lambda name, _: name == SIZES),
            "done": F.lit(False),
        }
    )


def fit(
    grid: Grid,
    state: DataFrame | None,
    phase: TrainingPhase,
    progress: VersionStore | None = None,
    on_state: Callable[[DataFrame], object] | None = None,
    passes_per_state: int | None = None,
) -> DataFrame:
    """Run `iterate` until ``phase`` has finished for every model in ``state``, and return the final state."""
    return iterate(
        grid, state, partial(step, phase), None, progress, on_state, passes_per_state
    )


def fit_phases(grid: Grid, seed: int, *phases: TrainingPhase) -> DataFrame:
    """Return the state after running ``phases`` from `init_random_state`, with no write or shuffle between phases."""
    return iterate(
        grid, init_random_state(grid, seed), partial(_step_current_phase, phases)
    )


def fit_single_tile(tile: Tile, *phases: TrainingPhase) -> TileSums:
    """Run ``phases`` in order on a single-tile corpus initialised by `split_at_random`, and return the final sums."""
    sums = split_at_random(tile)
    for phase in phases:
        sums = replace(sums, totals={SIZES: sums.totals[SIZES]}, done=False)
        while not sums.done:
            sums = step(phase, tile, sums)
    return sums


def step(phase: TrainingPhase, tile: Tile, old: TileSums) -> TileSums:
    """Compute a tile's next partial state. Values replicated across tiles are contributed by only one of them.

    A pass evaluates the objective on the old counts while computing new ones. If training may stop, it keeps the old
    counts instead, so that the final model is exactly the one that was last evaluated.
    """
    totals, trace = {
        name: total * (tile.number == 0) for name, total in old.totals.items()
    }, old.totals.get(TRACE, [])

    def keep_old_counts(done: bool) -> TileSums:
        return replace(
            old, values=old.values * tile.owned[:, None], totals=totals, done=done
        )

    if old.done or (MEASURED in totals and phase.ends(trace)):
        return keep_old_counts(done=True)
    beta, inference = infer(phase.prior, tile, old)
    by_document, by_term, log_likelihood = (
        tile.levelled if phase.levelled else tile
    ).expect(inference.weights, beta)
    if totals.pop(MEASURED, None) is None:
        assigned_count = old.values[tile.split :].sum(axis=1) @ tile.owned_terms
        metrics = (
            log_likelihood + inference.prior_part,
            assigned_count,
            inference.alpha * (tile.number == 0),
        )
        totals |= {
            name: np.append(totals.get(name, []), value)
            for name, value in zip(SERIES, metrics)
        }
        if phase.may_end(trace):
            totals[MEASURED] = np.ones(1)
            return keep_old_counts(done=len(trace) >= phase.iterations)
    new = build_tile_sums(tile, by_document, by_term)
    local_state = new.own if inference.memory is None else [inference.memory]
    return replace(
        new, totals=totals | new.totals | {MOMENTS: inference.moments}, own=local_state
    )


def _step_current_phase(
    phases: Sequence[TrainingPhase], tile: Tile, old: TileSums
) -> TileSums:
    """Run one `step` of the model's current phase, whose index is stored in ``iteration``."""
    new = replace(step(phases[old.iteration], tile, old), iteration=old.iteration)
    if new.done and new.iteration + 1 < len(phases):
        return replace(
            new,
            totals={SIZES: new.totals[SIZES]},
            done=False,
            iteration=new.iteration + 1,
        )
    return new


def _relative_change(trace: np.ndarray) -> float:
    """Return the relative change in the objective over the last iteration, ignoring the initial value."""
    return (
        abs(float(trace[-1] / trace[-2]) - 1)
        if len(trace) > 2 and trace[-2]
        else np.inf
    )
