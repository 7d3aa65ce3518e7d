"""Tests that topic models fitted on themed text are complete, normalised, and outperform a baseline."""

import itertools
import json
import math
import shutil
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from shelfmine.cli import get_standalone_commands, main
from shelfmine.corpora_sql import LINE_CTES
from shelfmine.plans import topic_reports, topic_reports_sql
from shelfmine.plans.matrices_sql import PREPARED_LINE_CORPUS
from shelfmine.sources.results import get_latest_run
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows, write_table

CHAPTER_COUNTS_SQL = (
    f"{LINE_CTES} SELECT document, word, count(*) FROM chapter_words GROUP BY ALL"
)
LINE_COUNTS_SQL = (
    f"SELECT book_id || '_' || line_no, term, n FROM ({PREPARED_LINE_CORPUS})"
)


@pytest.fixture(params=["sample_dir", "themed_dir"])
def library(request):
    return request.getfixturevalue(request.param)


def term_totals(cells):
    totals = Counter()
    for _, term, n in cells:
        totals[term] += n
    return totals


def assert_good_model(probabilities, num_topics, cells):
    matrices = {"beta": defaultdict(list), "gamma": defaultdict(list)}
    for matrix, _, item, probability in collect_rows(probabilities):
        matrices[matrix][item].append(probability)
    beta = matrices["beta"]
    gamma = matrices["gamma"]
    totals = term_totals(cells)
    assert set(beta) == set(totals) and set(gamma) == {
        document for document, *_ in cells
    }
    assert np.min([*beta.values(), *gamma.values()]) >= 0
    assert np.sum(list(beta.values()), axis=0) == pytest.approx(
        np.ones(num_topics), abs=1e-9
    )
    assert np.sum(list(gamma.values()), axis=1) == pytest.approx(
        np.ones(len(gamma)), abs=1e-9
    )
    num_tokens = totals.total()
    log_lift = sum(
        n * math.log(np.dot(gamma[document], beta[term]) * num_tokens / totals[term])
        for document, term, n in cells
    )
    assert log_lift / num_tokens > 0.3


def single_topic_score(cells):
    totals = term_totals(cells)
    normalizer = math.lgamma(0.1 * len(totals)) - math.lgamma(
        totals.total() + 0.1 * len(totals)
    )
    return normalizer + sum(
        math.lgamma(n + 0.1) - math.lgamma(0.1) for n in totals.values()
    )


@pytest.mark.parametrize(
    "name", ["top_topic_terms", "topic_correlations", "topic_top_documents"]
)
def test_single_table_reports_do_not_require_other_model_table(
    spark, odd_dir, tmp_path, name
):
    table = "model_terms" if name == "top_topic_terms" else "model_documents"
    shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path)
    assert not get_standalone_commands()[name](spark, str(tmp_path)).isEmpty()


def test_topic_map_matches_classical_mds(spark, odd_dir):
    distances = fetch_sql_rows(odd_dir, topic_reports_sql.TOPIC_DISTANCES)
    for model_id, points in itertools.groupby(
        collect_rows(topic_reports.topic_map(spark, odd_dir)), key=lambda row: row[0]
    ):
        axes = np.array([point[2:4] for point in points]).T
        gram = np.zeros((axes.shape[1],) * 2)
        for _, a, b, divergence, *_ in (row for row in distances if row[0] == model_id):
            gram[a - 1, b - 1] = gram[b - 1, a - 1] = -(divergence**2) / 2
        gram = gram - gram.mean(axis=0) - gram.mean(axis=1, keepdims=True) + gram.mean()
        for axis, eigenvalue in zip(axes, np.linalg.eigvalsh(gram)[::-1]):
            assert gram @ axis == pytest.approx(eigenvalue * axis, abs=1e-12)
            assert axis @ axis == pytest.approx(max(eigenvalue, 0), abs=1e-12)
            assert axis[np.abs(axis).argmax()] >= 0


def test_topic_browser_export_writes_consistent_bundles(spark, odd_dir, tmp_path):
    rankings_df = topic_reports.topic_browser_export(spark, odd_dir, tmp_path)
    relevance_rows = collect_rows(
        rankings_df.filter("blend = 0.6"),
        "model_id",
        "topic",
        "place",
        "term",
        "relevance",
        "lift",
    )
    assert_same_rows(
        relevance_rows, fetch_sql_rows(odd_dir, topic_reports_sql.TERM_RELEVANCE)
    )

    (bundle_path,) = Path(get_latest_run(spark, tmp_path).path("bundles")).glob(
        "model_id=1/*.json"
    )
    bundle = json.loads(bundle_path.read_text())
    assert [topic["topic"] for topic in bundle["topics"]] == [1, 2, 3, 4, 5]
    assert len({entry["blend"] for entry in bundle["relevant_terms"]}) == 11
    displayed_terms = {
        entry["term"] for entry in bundle["relevant_terms"] + bundle["salient_terms"]
    }
    assert displayed_terms == {entry["term"] for entry in bundle["term_topics"]}
    ((num_tokens,),) = fetch_sql_rows(
        odd_dir,
        "SELECT sum(doc_length)::INT FROM model_documents WHERE model_id = 1 AND topic = 1",
    )
    assert sum(entry["frequency"] for entry in bundle["term_topics"]) == pytest.approx(
        num_tokens
    )
