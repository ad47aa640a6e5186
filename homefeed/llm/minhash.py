"""MinHash signatures of word shingles, with per-task candidate generation and verification.

See Broder, "On the Resemblance and Containment of Documents" (1997), and Dietzfelbinger,
"Universal Hashing and k-Wise Independent Random Variables via Integer Arithmetic without Primes"
(1996) for the multiply-add hash functions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from homefeed.llm.batches import (
    blocks,
    concat_ranges,
    splitmix64,
    split_words,
    lengths_to_offsets,
)

_SHINGLES_IN_CACHE = 32_768


class MinHashConfig(NamedTuple):
    """MinHash and LSH banding parameters. Each MinHash value is stored as two bytes."""

    shingle_words: int
    percent: int
    bands: int
    band_rows: int
    min_agreeing: int

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows


def build_minhash_config(
    shingle_words: int, percent: int, miss_chance: float, band_rows: int = 5
) -> MinHashConfig:
    """Choose the band count and signature match threshold so each has a false negative rate of at
    most `miss_chance` at exactly `percent` similarity. The rate drops sharply above that.
    """
    if shingle_words < 1 or not 50 <= percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 50 to 100 percent"
        )
    similarity = min(percent / 100, 0.99)
    bands = math.ceil(math.log(miss_chance) / math.log(1 - similarity**band_rows))
    n_hashes = bands * band_rows
    log_pmf = (
        math.log(math.comb(n_hashes, n_matches))
        + n_matches * math.log(similarity)
        + (n_hashes - n_matches) * math.log(1 - similarity)
        for n_matches in range(n_hashes + 1)
    )
    cdf = accumulate(map(math.exp, log_pmf))
    min_matches = next(
        count for count, probability in enumerate(cdf) if probability > miss_chance
    )
    return MinHashConfig(shingle_words, percent, bands, band_rows, min_matches)


def sketch(
    batches: Iterable[pa.RecordBatch], scheme: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `n_shingles`, `set_digest` and `signature` (last two null if empty)."""
    coefficients = splitmix64(np.arange(1, 2 * scheme.hashes + 1, dtype=np.uint64))
    multipliers = coefficients[::2] | np.uint64(1)
    addends = coefficients[1::2]
    for batch in blocks(batches):
        sets = _hashed_shingle_sets(batch["text"], scheme.shingle_words)
        signatures = iter(
            _compute_signatures(
                [hashes for hashes in sets if len(hashes)], multipliers, addends
            )
        )
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_digest": pa.array(
                (
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in sets
                ),
                pa.binary(),
            ),
            "signature": pa.array(
                (
                    next(signatures).tobytes() if len(hashes) else None
                    for hashes in sets
                ),
                pa.binary(),
            ),
        }
        retained = batch.drop_columns(["text"])
        yield pa.record_batch(
            {**dict(zip(retained.column_names, retained.columns)), **columns}
        )


def hash_shingle_batches(
    batches: Iterable[pa.RecordBatch], scheme: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `shingles`, the 64-bit hashes of its distinct shingles."""
    for batch in blocks(batches):
        sets = _hashed_shingle_sets(batch["text"], scheme.shingle_words)
        shingles = pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )
        yield batch.drop_columns(["text"]).append_column("shingles", shingles)


def meets_jaccard_threshold(overlap, size_sum, scheme: MinHashConfig):
    """Check whether `overlap` meets the Jaccard threshold. Accepts scalars, arrays or columns."""
    return 100 * overlap >= scheme.percent * (size_sum - overlap)


def _hashed_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    vocab, indices, counts = split_words(pc.ascii_lower(texts))
    word_bytes = vocab.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Pad each text so that one shorter than `shingle_words` still produces a shingle.
    offsets = lengths_to_offsets(counts + shingle_words)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes[indices]
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])

    sets = []
    for start, count in zip(offsets.tolist(), counts.tolist()):
        hashes = np.sort(
            shingles[start : start + max(count - shingle_words + 1, min(count, 1))]
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _compute_signatures(
    sets: Sequence[np.ndarray], multipliers: np.ndarray, addends: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash signature, keeping 16 bits of each hash function's minimum."""
    min_hashes = np.empty((len(multipliers), len(sets)), np.uint64)
    offsets = lengths_to_offsets(np.array([len(hashes) for hashes in sets], np.int64))
    chunk_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _SHINGLES_IN_CACHE, prepend=-1)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(sets)]):
        values = np.concatenate(sets[start:end])
        set_offsets = offsets[start:end] - offsets[start]
        hashed = np.empty_like(values)
        for row, (multiplier, addend) in enumerate(zip(multipliers, addends)):
            np.multiply(values, multiplier, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, set_offsets, out=min_hashes[row, start:end])
    return (min_hashes.T >> np.uint64(16)).astype(np.uint16, order="C")


def shingle_set(text: str, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    if len(words) < shingle_words:
        return {tuple(words)} if words else set()
    return set(zip(*(words[shift:] for shift in range(shingle_words))))


class TileMember(NamedTuple):
    """A document in a comparison tile. Each `left` member is compared with each `right` member.

    `reach` is an upper bound on its shingle overlap with any document that it was not paired with
    in an earlier tile.
    """

    tile: int
    band: int
    node: int
    component: int
    left: bool
    right: bool
    reach: int
    n_shingles: int
    signature: bytes
    text: str | None = None


def iter_candidates(
    tile: Sequence[TileMember], scheme: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left member's index and the indices of right members that pass the signature test.

    Skips pairs in the same component, and pairs that also collide in an earlier band, since that
    band's tile handles them.
    """
    signatures = np.frombuffer(b"".join(member.signature for member in tile), np.uint16)
    signatures = signatures.reshape(len(tile), scheme.hashes)
    _, band, _, components, is_left, is_right, bounds, sizes = map(
        np.array, list(zip(*tile))[:8]
    )
    indices = np.arange(len(tile))
    for i in np.flatnonzero(is_left).tolist():
        is_eligible = is_right & (components != components[i])
        if is_right[i]:
            is_eligible &= ~is_left | (indices > i)
        can_match = meets_jaccard_threshold(
            np.minimum(bounds, bounds[i]), sizes + sizes[i], scheme
        )
        candidates = np.flatnonzero(is_eligible & can_match)
        hash_matches = signatures[candidates] == signatures[i]
        is_similar = hash_matches.sum(axis=1) >= scheme.min_agreeing
        if is_similar.any():
            matches_by_band = hash_matches[is_similar].reshape(
                -1, scheme.bands, scheme.band_rows
            )
            in_earlier_band = matches_by_band[:, : band[0]].all(axis=2).any(axis=1)
            if not in_earlier_band.all():
                yield i, candidates[is_similar][~in_earlier_band]


def suspects(tile: Sequence[TileMember], scheme: MinHashConfig) -> list[TileMember]:
    """Return the tile members that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for i, candidates in iter_candidates(tile, scheme):
        is_candidate[i] = is_candidate[candidates] = True
    return [tile[i] for i in np.flatnonzero(is_candidate)]


def verify_links(
    tile: Sequence[TileMember], scheme: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between components, verified by exact Jaccard similarity."""
    sets = [shingle_set(member.text, scheme.shingle_words) for member in tile]
    labels = np.array([member.component for member in tile])
    for i, candidates in iter_candidates(tile, scheme):
        for j in candidates[labels[candidates] != labels[i]].tolist():
            if labels[j] == labels[i]:
                continue
            overlap = len(sets[i] & sets[j])
            if overlap and meets_jaccard_threshold(
                overlap, len(sets[i]) + len(sets[j]), scheme
            ):
                labels[labels == labels[j]] = labels[i]
                yield tile[i].component, tile[j].component
