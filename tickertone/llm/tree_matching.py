"""Simple tree matching (Yang, 1991) for trees of any depth and width."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from os.path import commonprefix

import numpy as np

from tickertone.llm.page_tree import Node

Pair = tuple[int, int]


class SubtreeIndex:
    """Assigns an id to each distinct subtree. A subtree's id is always greater than the ids of its children."""

    def __init__(self, *roots: Node):
        self.of: dict[Node, int] = {}
        subtree_ids = {}
        for node in reversed([node for root in roots for node in root.walk()]):
            self.of[node] = subtree_ids.setdefault(
                (node.label, tuple(map(self.of.get, node.children))), len(subtree_ids)
            )
        self.labels, self.children = zip(*subtree_ids)
        self.sizes: list[int] = []
        for children in self.children:
            self.sizes.append(1 + sum(self.sizes[child] for child in children))


def simple_tree_matching(left_root: Node, right_root: Node) -> dict[Node, Node]:
    """Return the maximum matching between two trees that preserves labels, parents and sibling order.

    Each pair of distinct subtrees is matched once, bottom-up. Identical subtrees are matched without a search.
    """
    if left_root.label != right_root.label:
        return {}
    subtrees = SubtreeIndex(left_root, right_root)
    child_pairs = {}
    stack = [(subtrees.of[left_root], subtrees.of[right_root])]
    while stack:
        if (pair := stack.pop()) not in child_pairs:
            child_pairs[pair] = (
                [] if pair[0] == pair[1] else _same_label_child_pairs(subtrees, *pair)
            )
            stack += child_pairs[pair]

    match_sizes, alignments = {}, {}
    for left, right in sorted(child_pairs):
        left_ids, right_ids, weights = (
            subtrees.children[left],
            subtrees.children[right],
            defaultdict(dict),
        )
        for pair in child_pairs[left, right]:
            weights[pair[0]][pair[1]] = match_sizes[pair]
        alignments[left, right] = _align_siblings(left_ids, right_ids, weights)
        child_match_sizes = (
            match_sizes[left_ids[row], right_ids[column]]
            for row, column in alignments[left, right]
        )
        match_sizes[left, right] = (
            subtrees.sizes[left] if left == right else 1 + sum(child_match_sizes)
        )

    matching, stack = {}, [(left_root, right_root)]
    while stack:
        left, right = stack.pop()
        matching[left], pair = right, (subtrees.of[left], subtrees.of[right])
        if pair[0] == pair[1]:
            stack += zip(left.children, right.children)
        else:
            stack += (
                (left.children[row], right.children[column])
                for row, column in alignments[pair]
            )
    return matching


def _same_label_child_pairs(
    subtrees: SubtreeIndex, left: int, right: int
) -> list[Pair]:
    by_label = defaultdict(list)
    for child in set(subtrees.children[right]):
        by_label[subtrees.labels[child]].append(child)
    return [
        (child, candidate)
        for child in set(subtrees.children[left])
        for candidate in by_label[subtrees.labels[child]]
    ]


def _align_siblings(
    left: Sequence[int], right: Sequence[int], weights: Mapping[int, Mapping]
) -> list[Pair]:
    """Return the index pairs of a maximum-weight sequence alignment. The common prefix and suffix are paired directly."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    middle = _max_weight_alignment(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
        weights,
    )
    return [
        *((idx, idx) for idx in range(prefix_len)),
        *((prefix_len + row, prefix_len + column) for row, column in middle),
        *(
            (len(left) - offset, len(right) - offset)
            for offset in range(1, suffix_len + 1)
        ),
    ]


def _max_weight_alignment(
    left: Sequence[int], right: Sequence[int], weights: Mapping[int, Mapping]
) -> Iterator[Pair]:
    """Align two sequences with Hirschberg's algorithm, which stores only two rows of the dynamic programming table."""
    if not left or not right:
        return
    unique_ids, codes = np.unique(right, return_inverse=True)

    def get_weights(subtree_id: int, columns: np.ndarray) -> np.ndarray:
        by_code = np.zeros(len(unique_ids) + 1, np.int64)
        by_code[
            [code_by_id.get(candidate, -1) for candidate in weights[subtree_id]]
        ] = list(weights[subtree_id].values())
        return by_code[columns]

    def compute_last_row(rows: Sequence[int], columns: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(columns) + 1, np.int64)
        for row in rows:
            scores[1:] = np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + get_weights(left[row], columns))
            )
        return scores

    code_by_id = {
        subtree_id: code for code, subtree_id in enumerate(unique_ids.tolist())
    }
    stack = [
        (
            [row for row, subtree_id in enumerate(left) if subtree_id in weights],
            0,
            len(right),
        )
    ]
    while stack:
        rows, start, end = stack.pop()
        columns, mid = codes[start:end], len(rows) // 2
        if (
            len(rows) == 1
            and (row_weights := get_weights(left[rows[0]], columns)).any()
        ):
            yield rows[0], start + int(row_weights.argmax())
        elif mid and start < end:
            scores = (
                compute_last_row(rows[:mid], columns)
                + compute_last_row(rows[mid:][::-1], columns[::-1])[::-1]
            )
            split = start + int(scores.argmax())
            stack += (rows[:mid], start, split), (rows[mid:], split, end)
