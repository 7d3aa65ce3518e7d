"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003).

A state represents a history of recent tokens. Each n-gram seen in training is an arc from the state of its history. If
a token has no arc, the failure arc applies the backoff weight and moves to the history without its oldest token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmine.llm.arrays import (
    Words,
    hash_strings,
    factorize,
    splitmix64,
    stable_argsort,
)

END_TOKEN = 0
ROOT_STATE = 0
TOKENS_PER_LANE = 16


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams of one order in a batch of texts, sorted by ``history`` and final ``label``.

    ``history`` and ``suffix`` are the indices of an n-gram's first and last n - 1 tokens among the (n - 1)-grams.
    ``keys`` are 64-bit hashes, consistent across tasks. ``ending_at`` is the index of the n-gram that ends at each
    token, or -1 if there is none.
    """

    history: np.ndarray
    suffix: np.ndarray
    label: np.ndarray
    keys: np.ndarray
    ending_at: np.ndarray


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode the lowercased words of all texts as labels; return the labels and the hash of each distinct label.

    `END_TOKEN` terminates each text and also serves as the start token of the next.
    """
    words = Words.of(pc.ascii_lower(texts))
    # A space is never a word, so its hash can be reserved for the end token.
    hashes = np.append(hash_strings(pa.array([" "])), hash_strings(words.vocabulary))
    return np.insert(words.codes + 1, words.bounds[1:], END_TOKEN), hashes


def extract_ngrams(order: int, labels: np.ndarray, hashes: np.ndarray) -> list[Ngrams]:
    """Return the n-grams of each length up to ``order``. No n-gram starts before its text's leading `END_TOKEN`."""
    zeros = np.zeros(len(hashes), np.int64)
    label_bits = len(hashes).bit_length()
    levels = [
        Ngrams(zeros, zeros, np.arange(len(hashes)), hashes, labels.astype(np.int64))
    ]
    for n in range(2, order + 1):
        prev_level = levels[-1]
        prefix = np.roll(
            (
                prev_level.ending_at
                if n == 2
                else np.where(labels == END_TOKEN, -1, prev_level.ending_at)
            ),
            1,
        )
        end_positions = np.flatnonzero(prefix >= 0)
        packed = (prefix << label_bits | labels)[end_positions]
        ending_at = np.full(len(labels), -1)
        first_indices, ending_at[end_positions] = factorize(packed)
        packed = packed[first_indices]
        history = packed >> label_bits
        label = packed & (1 << label_bits) - 1
        keys = splitmix64(prev_level.keys)[history] + hashes[label]
        levels.append(
            Ngrams(
                history,
                prev_level.ending_at[end_positions][first_indices],
                label,
                keys,
                ending_at,
            )
        )
    return levels


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolated n-gram smoothing. With a prior of ``m = strength * c(h) ** growth`` tokens,

        P(w | h) = (c(h w) + m * P(w | h without its oldest token)) / (c(h) + m),

    recursing down to add-one unigram probabilities. This is Witten-Bell smoothing with a power of the history's count
    in place of its number of distinct continuations, so only counts are needed. For any history, the probabilities
    sum to one over the training vocabulary plus one unknown token.
    """

    strength: float = 20.0
    growth: float = 0.7

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight for each history count: the probability mass left to the lower-order model."""
        prior = self.strength * np.maximum(history_counts, 1) ** self.growth
        return prior / (history_counts + prior)


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton with log10 weights.

    Arcs are sorted by ``source * n_labels + label``. The root state has an arc for every label.
    """

    n_labels: int
    history: int
    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def over(
        cls,
        levels: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        unigram_total: int,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the part of a model's automaton that is reachable from texts with the given n-grams.

        ``counts`` are the n-grams' training counts. ``unigram_total`` is the denominator for add-one smoothing.
        """
        n_labels = len(levels[0].label)
        arcs, failure_arcs = [], [([ROOT_STATE], [0.0])]
        # States are numbered by increasing n-gram order, so the arcs are generated already sorted.
        prev_offset = ROOT_STATE
        level_offset = ROOT_STATE + 1
        probs = np.array([1 / unigram_total])
        count_weight = np.array([1 / unigram_total])
        backoff = np.ones(1)
        for level, level_counts in zip(levels, counts):
            probs = (
                level_counts * count_weight[level.history]
                + backoff[level.history] * probs[level.suffix]
            )
            target = prev_offset + level.suffix
            if level is not levels[-1]:
                backoff = smoothing.backoff(level_counts)
                count_weight = (1 - backoff) / np.maximum(level_counts, 1)
                failure_arcs.append((target, np.log10(backoff)))
                target = level_offset + np.arange(len(level_counts))
            # Reset the history at text boundaries: the next text starts with only the end token as context.
            target[level.label == END_TOKEN] = (
                ROOT_STATE + 1 + END_TOKEN if len(levels) > 1 else ROOT_STATE
            )
            has_arc = np.flatnonzero((level_counts > 0) | (level is levels[0]))
            arc_keys = (prev_offset + level.history) * n_labels + level.label
            arcs.append((arc_keys[has_arc], target[has_arc], np.log10(probs[has_arc])))
            prev_offset = level_offset
            level_offset = level_offset + len(level_counts)
        return cls(
            n_labels,
            len(levels) - 1,
            *map(np.concatenate, [*zip(*arcs), *zip(*failure_arcs)])
        )

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single stateful left-to-right pass.

        A state depends only on the last ``history`` tokens, so the input is split into lanes that advance in lockstep.
        Each lane initializes its state by first reading the ``history`` tokens that precede it.
        """
        padded = np.pad(
            labels,
            (self.history, -len(labels) % TOKENS_PER_LANE),
            constant_values=END_TOKEN,
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, self.history + TOKENS_PER_LANE
        )[::TOKENS_PER_LANE]
        state = np.full(len(lanes), ROOT_STATE)
        scores = np.zeros(lanes.T.shape)
        for label, score in zip(lanes.T.copy(), scores):
            # The binary search for arcs is much faster when the lookup keys are sorted.
            pending = stable_argsort(state * self.n_labels + label)
            while len(pending):
                lookup_keys = state[pending] * self.n_labels + label[pending]
                arc_idx = np.searchsorted(self.arcs, lookup_keys, side="right") - 1
                found = self.arcs[arc_idx] == lookup_keys
                matched, pending = pending[found], pending[~found]
                score[matched] += self.weights[arc_idx[found]]
                state[matched] = self.targets[arc_idx[found]]
                score[pending] += self.failure_weights[state[pending]]
                state[pending] = self.failure_targets[state[pending]]
        return scores[self.history :].T.ravel()[: len(labels)]
