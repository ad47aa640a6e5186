"""Shuffle-free BPE encoding and decoding of documents.

Each task splits its texts at guaranteed token boundaries and encodes each distinct chunk once.
The merge algorithm is implemented in `merge_tree`.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.llm.batches import blocks, concat_ranges, lengths_to_offsets
from homefeed.llm.merge_tree import merge_words
from homefeed.llm.text import sanitise_text
from homefeed.llm.vocabulary import Vocabulary

_CACHED_CHUNKS = 400_000
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# (flattened token ids, length of each sequence)
_RaggedArray = tuple[np.ndarray, np.ndarray]


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    keys: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Encode each row, returning its `keys` and `token_ids`, plus `decoded` if `decode` is set.

    The ids match the `tokenizers` library's output with no special tokens added or escaped, no
    truncation and no padding. Null or empty text produces no ids and decodes to an empty string.
    There is no length limit. Rows are encoded independently, so null keys and duplicate rows pass
    through and empty input produces empty output. Executors need no access to `tokenizer_file`.
    """
    vocabulary = Vocabulary.load(tokenizer_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)
        for block in blocks(batches):
            ids = encoder.encode(block["text"])
            columns = {"keys": block["keys"], "token_ids": ids}
            yield pa.record_batch(
                columns | ({"decoded": decoder.decode(ids)} if decode else {})
            )

    texts = docs.select(F.struct(*keys).alias("keys"), sanitise_text().alias("text"))
    extra_fields_ddl = "token_ids array<int>" + (", decoded binary" if decode else "")
    encoded = texts.mapInArrow(
        encode_batches, _schema_with_keys(texts, extra_fields_ddl)
    )
    return encoded.select("keys.*", "token_ids", *([_decoded_text()] if decode else []))


def decode_documents(
    encoded: DataFrame, tokenizer_file: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids`, returning its `keys` and the `decoded` text.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list decodes
    to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary.load(tokenizer_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                yield pa.record_batch(
                    {"keys": rows["keys"], "decoded": decoder.decode(rows["ids"])}
                )

    valid_ids = F.filter(
        "token_ids", lambda token: token.between(0, len(vocabulary.spellings) - 1)
    )
    ids = encoded.select(
        F.struct(*keys).alias("keys"),
        F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids"),
    )
    decoded = ids.mapInArrow(decode_batches, _schema_with_keys(ids, "decoded binary"))
    return decoded.select("keys.*", _decoded_text())


def _schema_with_keys(rows: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([rows.schema["keys"], *StructType.fromDDL(extra_fields_ddl)])


def _decoded_text():
    return F.make_valid_utf8(F.col("decoded").cast("string")).alias("decoded")


def _gather(sequences: _RaggedArray, indices: np.ndarray) -> _RaggedArray:
    ids, lengths = sequences
    return (
        ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
        lengths[indices],
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = vocabulary.word_splitter()
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        byte_values = np.arange(256)
        is_non_special = ~np.isin(byte_values, list("".join(special_tokens).encode()))
        self._is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
        self._is_space = (
            np.isin(byte_values, list(string.whitespace.encode())) & is_non_special
        )
        self._ends_word = (byte_values < 0x80) & ~self._is_letter & is_non_special
        self._starts_word = byte_values > 0x20
        self._starts_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in special_tokens),
            ]
        ] = False
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = self._chunks(texts)
        if len(self._known) > _CACHED_CHUNKS:
            self._forget()
        cache_indices = self._learn(chunks.dictionary)
        tokens, lengths = _gather(
            self._known_ids, cache_indices[chunks.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[chunk_offsets].astype(np.int32), tokens
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = np.empty(0, np.int32), np.empty(0, np.int64)

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into chunks, returning the chunks and the index of each text's first chunk.

        Splits occur before the whitespace that precedes a word, and between an ASCII letter and an
        ASCII non-letter. Special tokens are never split.
        """
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        byte_values = np.frombuffer(data, np.uint8)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        candidates = np.flatnonzero(self._ends_word[byte_values[:-1]])
        precedes_word = (
            self._is_space[byte_values[candidates]]
            & self._starts_word[byte_values[candidates + 1]]
        )
        is_boundary[candidates] = (
            precedes_word | self._is_letter[byte_values[candidates - 1]]
        )
        # A trailing space must not be treated as preceding the next text's first word.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        return pc.dictionary_encode(chunks), np.searchsorted(boundaries, text_offsets)

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, and return each distinct chunk's cache index."""
        cache_indices = (
            pc.index_in(chunks, self._known).fill_null(-1).to_numpy().astype(np.int64)
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_single_word, words = self._vocabulary.lone_words(chunks.take(misses))
        insert_order = np.concatenate([misses[is_single_word], misses[~is_single_word]])
        cache_indices[insert_order] = len(self._known) + np.arange(len(insert_order))

        sequences = (
            self._known_ids,
            self._word_ids(words),
            self._chunk_ids(chunks.take(misses[~is_single_word])),
        )
        self._known_ids = tuple(map(np.concatenate, zip(*sequences)))
        self._known = pa.concat_arrays([self._known, chunks.take(insert_order)])
        return cache_indices

    def _word_ids(self, words: pa.Array) -> _RaggedArray:
        encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
        lengths = pc.binary_length(encoded.dictionary).to_numpy()
        byte_values = np.frombuffer(
            encoded.dictionary.buffers()[2], np.uint8, lengths.sum()
        )
        is_word_end = np.zeros(len(byte_values), np.int8)
        is_word_end[lengths_to_offsets(lengths)[1:] - 1] = 1
        symbols = self._vocabulary.byte_ids[is_word_end, byte_values]
        merged = merge_words(symbols, lengths, self._vocabulary.merges)
        return _gather(merged, encoded.indices.to_numpy())

    def _chunk_ids(self, chunks: pa.Array) -> _RaggedArray:
        word_lists = [self._words(chunk) for chunk in chunks.to_pylist()]
        words = [word for chunk_words in word_lists for word in chunk_words]
        special_ids = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        # Use a one-byte placeholder word for each special token.
        for index in special_ids:
            words[index] = b"?"
        tokens, token_counts = self._word_ids(pa.array(words, pa.large_binary()))
        token_offsets = lengths_to_offsets(token_counts)
        tokens[token_offsets[list(special_ids)]] = list(special_ids.values())
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, word_lists), np.int64, len(word_lists))
        )
        return tokens, np.diff(token_offsets[word_offsets])

    def _words(self, chunk: str) -> list[bytes | int]:
        """Split a chunk into words, replacing each special token with its id."""
        if not self._specials.search(chunk):
            return self._split(chunk)
        words: list[bytes | int] = []
        for index, part in enumerate(self._specials.split(chunk)):
            words += (
                [self._vocabulary.special_ids[part]] if index % 2 else self._split(part)
            )
        return words


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._spellings = pa.array(vocabulary.spellings, pa.binary())
        self._joiner = pa.scalar(vocabulary.joiner, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy()).astype(
            np.int32
        )
        token_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten())
        )
        return pc.binary_join(token_bytes, self._joiner)
