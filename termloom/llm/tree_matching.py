"""Exact alignment of two ordered trees of any depth or width, using simple tree matching (Yang, 1991).

Scores are memoized for identical subtrees, sibling sequences are aligned in linear space (Hirschberg, 1975),
and the trees are traversed with explicit stacks.
"""

from collections.abc import Mapping, Sequence

import numpy as np

NodePair = tuple[int, int]


class Tree:
    """An outline parsed into per-node ``labels``, ``tags``, ``parents`` and ``children``. Node 0 is the root.

    An outline lists each node as ``depth:label`` in document order. The tag is the label up to its first dot.
    """

    def __init__(self, outline: str):
        self.labels: list[str] = []
        self.parents: list[int] = []
        self.children: list[list[int]] = []
        path: list[int] = []
        for node, entry in enumerate(outline.split()):
            depth, label = entry.split(":")
            del path[int(depth) :]
            self.labels.append(label)
            self.parents.append(path[-1] if path else -1)
            self.children.append([])
            if path:
                self.children[path[-1]].append(node)
            path.append(node)
        self.tags = [label.partition(".")[0] for label in self.labels]


def match_trees(left: Tree, right: Tree) -> tuple[int, list[NodePair]]:
    """Return the score and node pairs of the optimal alignment that preserves ancestry and sibling order.

    Nodes match if their tags are equal, and score double if their full labels are equal.
    """
    matcher = _SubtreeMatcher()
    left_ids = matcher.of(left)
    right_ids = matcher.of(right)
    score = matcher.score(left_ids[0], right_ids[0])
    pairs = [(0, 0)] if score else []
    for a, b in pairs:
        pairs += (
            (left.children[a][i], right.children[b][j])
            for i, j in matcher.pairings[left_ids[a], right_ids[b]]
        )
    return score, pairs


class _SubtreeMatcher:
    """Assigns ids to distinct subtrees and memoizes the score and child alignment of each pair."""

    def __init__(self):
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self._scores: dict[NodePair, int] = {}
        self.pairings: dict[NodePair, list[NodePair]] = {}

    def of(self, tree: Tree) -> list[int]:
        subtree_ids = [0] * len(tree.labels)
        for node in reversed(range(len(subtree_ids))):
            key = tree.labels[node], tuple(
                subtree_ids[child] for child in tree.children[node]
            )
            subtree_ids[node] = self._numbers.setdefault(key, len(self._numbers))
        return subtree_ids

    def score(self, *root_ids: int) -> int:
        subtrees, stack = list(self._numbers), [root_ids]
        while stack:
            if (pair := stack.pop()) in self._scores:
                continue
            (left_label, left_ids), (right_label, right_ids) = (
                subtrees[subtree_id] for subtree_id in pair
            )
            if left_label.partition(".")[0] != right_label.partition(".")[0]:
                self._scores[pair] = 0
                continue

            # Identical subtrees are an optimal match, so pair the children's common prefix and suffix directly.
            prefix_len = _common_prefix_length(left_ids, right_ids)
            suffix_len = _common_prefix_length(
                left_ids[prefix_len:][::-1], right_ids[prefix_len:][::-1]
            )
            outer_pairs = [(i, i) for i in range(prefix_len)] + [
                (len(left_ids) - i, len(right_ids) - i)
                for i in range(1, suffix_len + 1)
            ]
            rows, columns = (
                children[prefix_len : len(children) - suffix_len]
                for children in (left_ids, right_ids)
            )
            dependencies = {(left_ids[i], right_ids[j]) for i, j in outer_pairs} | {
                (a, b) for a in set(rows) for b in set(columns)
            }
            if unscored := [
                child_pair
                for child_pair in dependencies
                if child_pair not in self._scores
            ]:
                stack += [pair, *unscored]
                continue
            inner_pairs = [
                (prefix_len + i, prefix_len + j)
                for i, j in _align(rows, columns, self._scores)
            ]
            self.pairings[pair] = outer_pairs + inner_pairs
            children_score = sum(
                self._scores[left_ids[i], right_ids[j]] for i, j in self.pairings[pair]
            )
            self._scores[pair] = children_score + 1 + (left_label == right_label)
        return self._scores[root_ids]


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _align(
    rows: Sequence[int], columns: Sequence[int], scores: Mapping[NodePair, int]
) -> list[NodePair]:
    """Return the index pairs of the order-preserving alignment with the highest total score."""
    if not rows or not columns:
        return []
    if len(rows) == 1:
        best_idx = max(range(len(columns)), key=lambda j: scores[rows[0], columns[j]])
        return [(0, best_idx)] if scores[rows[0], columns[best_idx]] else []
    mid = len(rows) // 2
    forward = _prefix_alignment_scores(rows[:mid], columns, scores)
    backward = _prefix_alignment_scores(rows[mid:][::-1], columns[::-1], scores)
    split = int((forward + backward[::-1]).argmax())
    tail_pairs = _align(rows[mid:], columns[split:], scores)
    return _align(rows[:mid], columns[:split], scores) + [
        (mid + i, split + j) for i, j in tail_pairs
    ]


def _prefix_alignment_scores(
    rows: Sequence[int], columns: Sequence[int], scores: Mapping[NodePair, int]
) -> np.ndarray:
    """Return the best score for aligning all ``rows`` with each prefix of ``columns``."""
    match_scores = {
        row: np.array([scores[row, column] for column in columns]) for row in set(rows)
    }
    totals = np.zeros(len(columns) + 1, np.int64)
    for row in rows:
        np.maximum.accumulate(
            np.maximum(totals[1:], totals[:-1] + match_scores[row]), out=totals[1:]
        )
    return totals
