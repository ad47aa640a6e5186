"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree holds the rank of the pair that starts at symbol i, with i in the low bits.
Each internal node holds the minimum of its children, so the root identifies the leftmost pair with
the lowest rank. A merge updates three leaves and their ancestors, so a word of n symbols costs
O(n log n). Words of similar length are batched, one tree per row, and merged with vectorized
operations; the last few are finished in a scalar loop.
"""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from homefeed.llm.batches import concat_ranges, lengths_to_offsets

_NO_PAIR = np.iinfo(np.int64).max
_POSITION_BITS = 32
_TOMBSTONE = -1
# One vectorized step costs about as much as this many scalar merges.
_SMALL_BATCH_WORDS = 16


class Merges(NamedTuple):
    """BPE merge rules, sorted by the packed keys in `pairs` (left id * 2^32 + right id)."""

    pairs: np.ndarray
    ranks: np.ndarray
    result_of_rank: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the lookup table from (left, right, merged) ids, highest priority first."""
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = (left << 32) + right
        order = np.argsort(pairs)
        # Append a sentinel that matches no pair so binary search results stay in bounds.
        return cls(np.append(pairs[order], _NO_PAIR), np.append(order, 0), merged)

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = (left << 32) + right
        indices = np.searchsorted(self.pairs, pairs)
        has_rule = (self.pairs[indices] == pairs) & (right != _TOMBSTONE)
        return np.where(
            has_rule, (self.ranks[indices] << _POSITION_BITS) + positions, _NO_PAIR
        )


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge within each word until no rule applies. Takes and returns flat symbols and lengths."""
    symbols = symbols.astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        word_indices = np.flatnonzero((heights == height) & (lengths > 1))
        # Each row is wider than its word, so padding always follows the last symbol.
        is_symbol = np.arange(1 << height) < lengths[word_indices, None]
        positions = concat_ranges(offsets[word_indices], lengths[word_indices])
        padded = np.full(is_symbol.shape, _TOMBSTONE, np.int64)
        padded[is_symbol] = symbols[positions]
        _merge_rows(padded, height, merges)
        symbols[positions] = padded[is_symbol]
    is_live = symbols != _TOMBSTONE
    return symbols[is_live].astype(np.int32), np.diff(
        lengths_to_offsets(is_live)[offsets]
    )


def _merge_rows(padded: np.ndarray, height: int, merges: Merges) -> None:
    """Apply merges in place to each row of `padded`, writing each result at the left position."""
    n_words, width = padded.shape
    positions = np.arange(width)
    trees = np.full((n_words, 2 * width), _NO_PAIR)
    trees[:, width:-1] = merges.leaves(padded[:, :-1], padded[:, 1:], positions[:-1])
    for level in reversed(range(height)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    # Each word is a circular doubly linked list, with the last padding cell as its sentinel.
    next_pos = np.tile((positions + 1) % width, n_words)
    prev_pos = np.tile((positions - 1) % width, n_words)
    symbols = padded.reshape(-1)
    nodes = trees.reshape(-1)
    rows = np.arange(n_words)
    while (
        len(rows := rows[nodes[rows * 2 * width + 1] != _NO_PAIR]) > _SMALL_BATCH_WORDS
    ):
        offset = rows * width
        tree_offset = rows * 2 * width
        rank, left = np.divmod(nodes[tree_offset + 1], 1 << _POSITION_BITS)
        before = prev_pos[offset + left]
        right = next_pos[offset + left]
        after = next_pos[offset + right]
        symbols[offset + left], symbols[offset + right] = (
            merges.result_of_rank[rank],
            _TOMBSTONE,
        )
        next_pos[offset + left], prev_pos[offset + after] = after, left

        changed = np.array([before, left, right])
        neighbours = np.array([left, after, right])
        path = changed + width
        nodes[tree_offset + path] = merges.leaves(
            symbols[offset + changed], symbols[offset + neighbours], changed
        )
        for _ in range(height):
            min_key = np.minimum(
                nodes[tree_offset + path], nodes[tree_offset + (path ^ 1)]
            )
            path >>= 1
            nodes[tree_offset + path] = min_key

    arrays = (
        padded,
        trees,
        next_pos.reshape(padded.shape),
        prev_pos.reshape(padded.shape),
    )
    for row in rows.tolist():
        _finish_word(*(memoryview(array[row]) for array in arrays), merges)


def _finish_word(
    symbols: memoryview,
    nodes: memoryview,
    next_pos: memoryview,
    prev_pos: memoryview,
    merges: Merges,
) -> None:
    """Apply the remaining merges to one word. Tree updates stop at the first unchanged node."""
    pairs, ranks, result_of_rank = map(memoryview, merges)
    width = len(symbols)

    def update_tree(position: int, neighbour: int) -> None:
        pair = (symbols[position] << 32) + symbols[neighbour]
        index = bisect_left(pairs, pair)
        has_rule = pairs[index] == pair and symbols[neighbour] != _TOMBSTONE
        min_key = (ranks[index] << _POSITION_BITS) + position if has_rule else _NO_PAIR
        node = position + width
        while node and nodes[node] != min_key:
            nodes[node] = min_key
            min_key = min(min_key, nodes[node ^ 1])
            node >>= 1

    while nodes[1] != _NO_PAIR:
        rank, left = divmod(nodes[1], 1 << _POSITION_BITS)
        before, right = prev_pos[left], next_pos[left]
        after = next_pos[right]
        symbols[left], symbols[right] = result_of_rank[rank], _TOMBSTONE
        next_pos[left], prev_pos[after] = after, left
        update_tree(before, left)
        update_tree(right, right)
        update_tree(left, after)
