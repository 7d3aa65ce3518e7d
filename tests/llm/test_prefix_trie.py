"""Test the prefix trie on synthetic turns against a brute-force enumeration of all prefixes."""

import random
from collections import defaultdict

import pytest

from shelfmine.llm import conversations, prefix_trie, queries
from shelfmine.llm.prefix_trie import build_prefix_trie
from tests.llm.chats import EDGE_CASE_TURNS, group_by_conversation, ids, sha256, turns
from tests.llm.corpus import add_conflicting_columns
from tests.support import sort_rows, collect_rows, fetch_sql_rows


def reference_trie(rows, conv_ids=()):
    """Return the expected rows of `PrefixTrie.nodes`, `last_nodes` and `end_checksums`."""
    members = defaultdict(list)
    children = defaultdict(set)
    ids_by_end_node = defaultdict(list)
    for conv_id, group in sorted(group_by_conversation(rows, conv_ids).items()):
        path = tuple(row[1:] for row in group)
        ids_by_end_node[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]] |= set(path[depth : depth + 1])

    def count_chars(node):
        return len(node[-1][1]) if node else 0

    nodes = []
    for node, group in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        saved_chars = sum(
            (len(members[other]) - 1) * count_chars(other) for other in subtree
        )
        parent_id = members[node[:-1]][0] if node else None
        n_leaves = sum(not children[other] for other in subtree)
        nodes.append(
            (
                group[0],
                len(node),
                parent_id,
                len(group),
                len(children[node]),
                n_leaves,
                saved_chars,
                count_chars(node),
            )
        )
    last_nodes = [
        (conv_id, members[node][0], len(node))
        for node, group in ids_by_end_node.items()
        for conv_id in group
    ]
    checksums = [
        (members[node][0], len(node), sha256(",".join(map(str, group))))
        for node, group in ids_by_end_node.items()
    ]
    return sort_rows(nodes), sort_rows(last_nodes), sort_rows(checksums)


def outcome(trie):
    return (
        collect_rows(trie.nodes()),
        collect_rows(trie.last_nodes()),
        collect_rows(trie.end_checksums()),
    )


def random_branching_conversations(seed, count, max_new_turns):
    """Generate conversations with random IDs, each extending a prefix of an earlier conversation."""
    rng, paths = random.Random(seed), [[]]
    messages = [("user", "Hi."), ("user", "Hello."), ("assistant", "Hi.")]
    for _ in range(count):
        base_path = rng.choice(paths)
        prefix = base_path[
            : rng.choice([len(base_path), rng.randint(0, len(base_path))])
        ]
        paths.append(prefix + rng.choices(messages, k=rng.randint(0, max_new_turns)))
    paths_with_ids = zip(rng.sample(range(90, 90 + 10 * count), count), paths[1:])
    return [
        (conv_id, 3 * turn, *row)
        for conv_id, path in paths_with_ids
        for turn, row in enumerate(path)
    ]


def test_trie_matches_hand_computed_example(spark):
    texts = {
        7: ["Hello", "Bye"],
        10: ["Hello", "Bye"],
        9: ["Hello", "So"],
        8: ["Hello"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in texts
        for turn, text in enumerate(texts[conv_id])
    ]
    nodes, _, checksums = outcome(
        build_prefix_trie(turns(spark, rows), ids(spark, [3]))
    )
    root = (3, 0, None, 5, 1, 2, 18, 0)
    hello_node = (7, 1, 3, 4, 2, 2, 18, 5)
    assert nodes == [
        root,
        hello_node,
        (7, 2, 7, 2, 0, 1, 3, 3),
        (9, 2, 7, 1, 0, 1, 0, 2),
    ]
    assert checksums == [
        (3, 0, sha256("3")),
        (7, 1, sha256("8")),
        (7, 2, sha256("7,10")),
        (9, 2, sha256("9")),
    ]


def test_edge_case_conversations_match_reference(spark):
    rows = EDGE_CASE_TURNS + random_branching_conversations(1, 60, 3)
    conv_ids = [1, 50, 50, None]
    turns_df = add_conflicting_columns(
        turns(spark, rows), "turns", "path", "digest", "chars", "depth"
    )
    assert outcome(build_prefix_trie(turns_df, ids(spark, conv_ids))) == reference_trie(
        rows, conv_ids
    )


def test_large_duplicate_group_is_contracted_incrementally(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 4)
    row_counts, original_stage = [], prefix_trie.stage

    def stage_and_count(df):
        staged_df = original_stage(df)
        if "is_open" in staged_df.columns:
            row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(prefix_trie, "stage", stage_and_count)
    rows = [
        (conv_id, turn, "user", "Same.") for conv_id in range(2000) for turn in range(2)
    ]
    assert outcome(build_prefix_trie(turns(spark, rows))) == reference_trie(rows)
    assert 2000 / 80 <= row_counts[0] < 30 and row_counts[1:] == [1]


def test_empty_input(spark):
    assert outcome(build_prefix_trie(turns(spark, []))) == ([], [], [])


def test_sample_conversations_match_reference(spark, sample_dir):
    expected = reference_trie(
        fetch_sql_rows(
            sample_dir, "SELECT conv_id, turn, role, text FROM conversations"
        )
    )[0]
    assert collect_rows(queries.conversation_prefixes(spark, sample_dir)) == expected
