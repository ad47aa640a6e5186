"""Helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 1024 * 1024


def blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `block_bytes` of `column` data each, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        block_ids = lengths_to_offsets(sizes + 1)[:-1] // block_bytes
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def iter_group_slices(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by `key` (must be non-null), yielding a slice iterator per group."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            yield from (
                batch.slice(start, end - start) for start, end in pairwise([0, *ends])
            )

    return (
        group for _, group in groupby(iter_slices(), lambda part: part[key][0].as_py())
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group from `iter_group_slices` as a single batch."""
    for slices in map(list, iter_group_slices(batches, key)):
        yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets (prefix sums), followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's dictionary index, and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(parts.flatten())
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[indices] > 0
    word_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    ]
    return encoded.dictionary, indices[is_word], np.diff(word_offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the standard SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
