"""Partition terms into frequency bands, each assigned to a subset of a corpus's teams (groups of tiles).

Rare terms make up most of the vocabulary but few of the nonzero cells. With partitioning by document alone, they are
spread across all teams and dominate each pass's shuffle. Co-locating them in one or two teams avoids most of that, at
the cost of splitting every document once per band. Long documents therefore use several bands, and lines only one.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.workspace import materialize

# Terms are binned by document frequency on a log scale (the ``grade`` column), with this many bins per doubling.
BINS_PER_DOUBLING = 8
# Maximum distance of a band boundary from an even split, as a fraction of one team's cells.
MAX_IMBALANCE = 0.25
# Maximum number of values a band may require a team to hold: one per topic for each of its terms and documents.
MAX_TEAM_VALUES = 30_000_000


def term_bands(
    counts: DataFrame, corpus_shapes: DataFrame, topics: int
) -> DataFrame | None:
    """Return ``corpus, term, frequency, first_team, band_teams`` for corpora that benefit from banding, or None.

    ``corpus_shapes`` has ``corpus, corpus_documents, teams`` for the few corpora in ``counts`` that need several tiles.
    """
    terms = counts.join(F.broadcast(corpus_shapes), "corpus", "left_semi").groupBy(
        "corpus", "term"
    )
    terms = terms.agg(F.count("*").alias("frequency"))
    terms = materialize(
        terms.withColumn("grade", F.floor(F.log2("frequency") * BINS_PER_DOUBLING))
    )
    bins_by_corpus, bands = defaultdict(list), []
    for corpus, *bin_stats in (
        terms.groupBy("corpus", "grade").agg(F.count("*"), F.sum("frequency")).collect()
    ):
        bins_by_corpus[corpus].append(bin_stats)
    for corpus, documents, teams in (
        corpus_shapes.select("corpus", "corpus_documents", "teams").dropna().collect()
    ):
        # Single-document terms need no shuffle, so group them with the most frequent terms, whose teams have capacity.
        bin_ids, term_counts, cell_counts = np.array(
            sorted(bins_by_corpus[corpus], key=lambda stats: (stats[0] > 0, -stats[0]))
        ).T
        if (
            len(
                boundaries := find_band_boundaries(
                    term_counts, cell_counts, documents, teams, topics
                )
            )
            > 2
        ):
            bands += [
                {
                    "corpus": corpus,
                    "grade": bin_id,
                    "first_team": first_team,
                    "band_teams": end_team - first_team,
                }
                for (first_bin, first_team), (end_bin, end_team) in pairwise(boundaries)
                for bin_id in bin_ids[first_bin:end_bin].tolist()
            ]
    if not bands:
        return None
    bands_df = counts.sparkSession.createDataFrame(pa.Table.from_pylist(bands))
    return terms.join(F.broadcast(bands_df), ["corpus", "grade"]).drop("grade")


def find_band_boundaries(
    terms: np.ndarray, cell_counts: np.ndarray, documents: int, teams: int, topics: int
) -> list[tuple]:
    """Return the (bin index, team) at the start of each band and the end of the last, given term counts per bin.

    The boundaries minimise the total number of terms and documents held across all teams.
    """
    cumulative_load = np.append(0, np.cumsum(cell_counts)) / cell_counts.sum() * teams
    nearest = [
        (int(np.abs(cumulative_load - team).argmin()), team)
        for team in range(teams + 1)
    ]
    candidates = [
        (bin_index, team)
        for bin_index, team in nearest
        if abs(cumulative_load[bin_index] - team) <= MAX_IMBALANCE
    ]

    def estimate_band_cost(start: tuple[int, int], end: tuple[int, int]) -> float:
        band = slice(start[0], end[0])
        num_teams = end[1] - start[1]
        teams_per_term = num_teams * (
            1 - (1 - 1 / num_teams) ** (cell_counts[band] / terms[band])
        )
        cost = min(documents, cell_counts[band].sum()) + terms[band] @ teams_per_term
        return (
            cost
            if num_teams == teams or cost / num_teams * topics <= MAX_TEAM_VALUES
            else np.inf
        )

    best_paths = [(0.0, candidates[:1])]
    for boundary in candidates[1:]:
        best_paths.append(
            min(
                (cost + estimate_band_cost(path[-1], boundary), [*path, boundary])
                for cost, path in best_paths
            )
        )
    return best_paths[-1][1]
