"""Build trie branches from a sorted run of paths, using union-find over the common prefixes of adjacent paths.

Adjacent paths are merged in descending order of common prefix length, and each union creates the node where they
diverge. A node that covers the first or last path of the run may have more members in other runs, so it stays *open*.
Its completed subtrees are aggregated into its weights, and it is emitted as a path to be merged with the open nodes
of the other runs.
"""

import hashlib
from dataclasses import dataclass
from itertools import accumulate, pairwise

from shelfmine.llm.conversations import DIGEST_BYTES

WEIGHT_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_below")


@dataclass
class Node:
    """A trie node identified by a ``path`` of digests, whose first digest represents a node at ``first_depth``.

    ``chars`` holds the text length for each digest. The `WEIGHT_COLUMNS` aggregate the members and children counted so
    far: ``conv_id`` is the minimum member ID, and ``saved_below`` is the total savings of the child subtrees.
    """

    path: bytes
    chars: list[int]
    first_depth: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_below: int = 0
    is_open: bool = False

    def ancestor(self, length: int) -> "Node":
        """Return the node for the first ``length`` digests, with empty weights."""
        return Node(
            self.path[: length * DIGEST_BYTES], self.chars[:length], self.first_depth
        )

    def count(
        self,
        conv_id: int | None,
        n_convs: int,
        n_children: int,
        n_leaves: int,
        saved_below: int,
    ) -> None:
        """Accumulate the given values into this node's `WEIGHT_COLUMNS`."""
        if n_convs and (not self.n_convs or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_below += saved_below


def build_forest(run: list[Node], is_only_run: bool) -> list[dict]:
    """Return one row per completed branch of a sorted ``run``, and one per node that stays open.

    A branch is a chain of nodes with the same members. Its row holds the weights and path hash (``node``) of its
    deepest node, the path hash of the branch's ``parent``, and each node's ``chars`` and ``saved`` tokens starting at
    ``first_depth``.
    """
    run[0].is_open = run[-1].is_open = not is_only_run
    roots = list(range(len(run)))
    top_nodes = list(run)
    rows = []

    def find(index: int) -> int:
        while roots[index] != index:
            roots[index] = index = roots[roots[index]]
        return index

    prefix_lengths = [
        _common_prefix_length(left.path, right.path) for left, right in pairwise(run)
    ]
    for i in sorted(
        range(len(prefix_lengths)), key=prefix_lengths.__getitem__, reverse=True
    ):
        left_root = find(i)
        right_root = find(i + 1)
        parent = run[i].ancestor(prefix_lengths[i])
        rows += _attach_node(top_nodes[left_root], parent) + _attach_node(
            top_nodes[right_root], parent
        )
        roots[right_root], top_nodes[left_root] = left_root, parent
    return rows + _attach_node(top_nodes[find(0)], run[0].ancestor(0))


def _attach_node(node: Node, parent: Node) -> list[dict]:
    """Attach a component's top ``node`` to ``parent``, merging them if their paths match. Return any rows to emit."""
    parent.is_open |= node.is_open
    if len(node.path) == len(parent.path):
        parent.count(
            node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved_below
        )
        return []
    if node.is_open:
        return [vars(node)] if node.n_convs else []
    chars = node.chars[len(parent.chars) :]
    n_leaves = node.n_leaves if node.n_children else 1
    saved = [
        node.saved_below + (node.n_convs - 1) * suffix_chars
        for suffix_chars in accumulate(reversed(chars))
    ][::-1]
    parent.count(node.conv_id, node.n_convs, 1, n_leaves, saved[0])
    branch = {
        "first_depth": node.first_depth + len(parent.chars),
        "chars": chars,
        "saved": saved,
        "n_leaves": n_leaves,
    }
    return [
        vars(node)
        | branch
        | {
            "path": None,
            "node": _hash_path(node.path),
            "parent": _hash_path(parent.path),
        }
    ]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the number of leading digests that two paths share."""
    size = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    ).bit_length()
    return (8 * size - differing_bits) // (8 * DIGEST_BYTES)


def _hash_path(path: bytes) -> bytes | None:
    return hashlib.sha256(path).digest()[:DIGEST_BYTES] if path else None
