"""Random-hyperplane sketches and per-tile comparisons for locality-sensitive hashing (LSH).

A random hyperplane separates two vectors with probability equal to their angle over pi; see
Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). A sketch stores a
vector's sign bits for 256 hyperplanes, and each hash table is keyed by its own random subset of
those bits.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SKETCH_WORDS = 4
_PLANES = 64 * SKETCH_WORDS


class LshConfig(NamedTuple):
    """LSH parameters. `masks` has one row per table, selecting the sketch bits that form its key.
    Pairs of sketches with a Hamming distance above `max_differing` are rejected."""

    threshold: float
    seed: int
    masks: np.ndarray
    max_differing: int


def build_lsh_config(
    threshold: float, key_bits: int, miss_chance: float, seed: int
) -> LshConfig:
    """Configure enough tables to keep the false negative rate at `threshold` within `miss_chance`."""
    p_flip = math.acos(threshold) / math.pi
    distances = range(_PLANES + 1)
    p_distance = np.array(
        [
            math.comb(_PLANES, d) * p_flip**d * (1 - p_flip) ** (_PLANES - d)
            for d in distances
        ]
    )
    p_collision = np.array(
        [
            math.comb(_PLANES - d, key_bits) / math.comb(_PLANES, key_bits)
            for d in distances
        ]
    )
    max_differing = next(
        d for d in distances if p_distance[d + 1 :].sum() <= miss_chance / 100
    )
    p_collision[max_differing + 1 :] = 0
    n_tables = next(
        n for n in count(1) if p_distance @ (1 - p_collision) ** n <= miss_chance
    )
    rng = np.random.default_rng(seed)
    masks = np.array([rng.permutation(_PLANES) < key_bits for _ in range(n_tables)])
    return LshConfig(threshold, seed, _pack_bits(masks), max_differing)


def sketch(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Add the `sketch` of each `vector`. All tasks use the same hyperplanes for a given dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in dimensions.unique().to_pylist():
            subset = batch.filter(pc.equal(dimensions, dimension))
            planes = np.random.default_rng([seed, dimension]).standard_normal(
                (dimension, _PLANES)
            )
            words = _pack_bits(_rescale_vectors(subset["vector"]) @ planes > 0).ravel()
            sketches = pa.FixedSizeListArray.from_arrays(words, SKETCH_WORDS)
            yield subset.append_column("sketch", sketches.cast(pa.list_(pa.int64())))


def suspects(tile: pa.RecordBatch, scheme: LshConfig) -> pa.RecordBatch | None:
    """Return the rows of a tile that belong to a candidate pair, or None if there are none."""
    left, right = _candidate_pairs(tile, scheme)
    return tile.take(np.union1d(left, right)) if len(left) else None


def verify_links(tile: pa.RecordBatch, scheme: LshConfig) -> pa.RecordBatch:
    """Verify candidate pairs by exact cosine similarity. Return each linked `node` with its count of
    linked vectors (`n_links`) and its component's representative (`other`) within this tile.
    """
    left, right = _candidate_pairs(tile, scheme)
    vectors = _rescale_vectors(tile["vector"])
    dot_products = vectors @ vectors.T
    squared_norms = dot_products.diagonal()
    cosines = dot_products[left, right] / np.sqrt(
        squared_norms[left] * squared_norms[right]
    )
    is_link = cosines >= scheme.threshold
    src = np.concatenate([left[is_link], right[is_link]])
    dst = np.concatenate([right[is_link], left[is_link]])

    nodes = tile["node"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, tile["copies"].to_numpy()[dst])
    representatives = nodes[_component_labels(len(tile), src, dst)]
    links = pa.record_batch(
        {"node": nodes, "other": representatives, "n_links": n_links}
    )
    return links.filter(n_links > 0)


def _candidate_pairs(
    tile: pa.RecordBatch, scheme: LshConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs with similar sketches that this tile must compare.

    A tile holds one or two blocks; with two, only cross-block pairs are considered. Each pair is
    assigned to the first table in which it shares a key, so no link is counted twice. Pairs within
    a core are skipped because they are known to be linked.
    """
    sketches = (
        tile["sketch"].flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
    )
    hamming_distances = np.zeros((len(tile), len(tile)), np.uint16)
    for word in np.ascontiguousarray(sketches.T):
        hamming_distances += np.bitwise_count(word[:, None] ^ word)
    left, right = np.nonzero(hamming_distances <= scheme.max_differing)

    cores = tile["core"].to_numpy()
    sides = tile["side"].to_numpy()
    is_candidate = (left < right) & (cores[left] != cores[right])
    is_candidate &= sides[left] == -sides[right]
    left = left[is_candidate]
    right = right[is_candidate]
    for mask in scheme.masks[: tile["table"][0].as_py()].view(np.uint64):
        if not len(left):
            break
        keys_differ = ((sketches[left] ^ sketches[right]) & mask).any(axis=1)
        left = left[keys_differ]
        right = right[keys_differ]
    return left, right


def _component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum index. Links must be given in both directions."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to rows of doubles whose squares do not overflow or underflow.

    Each vector is scaled by a power of two, which leaves cosine similarities exactly unchanged.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)
