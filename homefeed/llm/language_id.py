"""Word-level language identification with support for code-switching.

A conditional random field (CRF) scores each word from its affixes, character n-grams and lexicon
membership, and learns transition weights between languages. Forward-backward computes per-word
marginals, and each document is assigned the language with the highest mean probability.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.llm import crf
from homefeed.llm.batches import (
    BLOCK_BYTES,
    blocks,
    concat_ranges,
    splitmix64,
    split_words,
    lengths_to_offsets,
)
from homefeed.llm.text import sanitise_text
from homefeed.operators.grouping import top_per_key
from homefeed.operators.joins import join_lookup
from homefeed.storage import materialize

UNDETERMINED = "und"
_FEATURE_BITS = 17
# Feature 0 is reserved as the sole feature of words with no letters.
_FEATURE_COUNT = 1 + (1 << _FEATURE_BITS)
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
# The inference block size shrinks at each multiple of this many languages.
_LANGUAGES_IN_FULL_BLOCK = 8
_MEAN_SPAN_WORDS = 12
_SPANS_PER_CHAIN = 4
_CHAINS_PER_BATCH = 48
_TRAINING_BATCHES = 150
_RESULT_SCHEMA = (
    "lang_pred string, score double,"
    " spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


class Lexicon(NamedTuple):
    """Sorted hashes of known words, each with a hash of the set of languages that use it."""

    words: np.ndarray
    languages: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    lexicon: Lexicon
    weights: crf.Weights
    transitions: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = 2000,
    sample_chars: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train on a stratified sample of `text` and `lang`, collecting only the sample to the driver.

    The sample contains up to `sample_documents` distinct texts, split evenly across languages, each
    cut to an excerpt of at most `sample_chars`. If there are more languages than `sample_documents`,
    the most frequent get one text each. Weights use at most 17 MB regardless of language count.

    Labels are per document, so spans from several documents are concatenated to simulate
    code-switching. Rows with a null language or no letters are ignored. Training is deterministic
    for the same rows and `seed`.
    """
    sample = _collect_sample(labelled_docs, sample_documents, sample_chars, seed)
    languages = sorted({lang for lang, _ in sample})
    vocab, word_ids, word_counts = split_words(
        pc.utf8_lower(pa.array([text for _, text in sample], pa.string()))
    )
    lang_to_id = {lang: lang_id for lang_id, lang in enumerate(languages)}
    labels = np.array([lang_to_id[lang] for lang, _ in sample], np.int64)
    spelling = _Spelling.of(vocab)
    lexicon = _learn_lexicon(spelling.word_hashes()[word_ids], word_counts, labels)
    features = spelling.features(lexicon)
    rng = np.random.default_rng(seed)
    batches = (
        _build_mixed_language_sequences(features, word_ids, word_counts, labels, rng)
        for _ in range(_TRAINING_BATCHES if sample else 0)
    )
    return LanguageModel(
        languages, lexicon, *crf.train(batches, len(languages), _FEATURE_COUNT)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row with `doc_id`, `lang_pred`, `score` (mean word probability) and
    `spans`, the single-language word ranges (`lang`, zero-based `first_word`, `n_words`).

    Each text is labelled as one sequence, regardless of length. The result is `und` with score 0
    and no spans if the text is null or has no letters, or if the model has no languages. Ties are
    broken alphabetically. Rows are processed independently, so null ids and duplicates are kept.
    """
    block_bytes = (
        BLOCK_BYTES // (1 + len(model.languages) // _LANGUAGES_IN_FULL_BLOCK) + 1
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=block_bytes):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], **_predict_languages(block["text"], model)}
            )

    texts = docs.select("doc_id", sanitise_text().alias("text"))
    return texts.mapInArrow(
        predict_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def _collect_sample(
    labelled_docs: DataFrame, max_docs: int, max_chars: int, seed: int
) -> list[tuple[str, str]]:
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull())
    top_langs = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_docs)
    )
    valid_docs = valid_docs.filter(F.col("lang").isin([row.lang for row in top_langs]))
    sample_hash = F.xxhash64(F.lit(seed), "text")
    start = (
        F.pmod(sample_hash, F.greatest(F.length("text") - max_chars, F.lit(0)) + 1) + 1
    )
    excerpt = F.substr(sanitise_text(), start.cast("int"), F.lit(max_chars))
    excerpts = valid_docs.select(
        "lang", sample_hash.alias("draw"), excerpt.alias("text")
    )
    # Deduplicate by hash so that copies of one text can't dominate the sample.
    hashes = (
        excerpts.filter(F.col("text").rlike(r"\p{L}")).select("lang", "draw").distinct()
    )
    sample_keys = _bottom_k_per_language(
        materialize(hashes, "draws"), max_docs // max(1, len(top_langs))
    )
    sample = excerpts.join(F.broadcast(sample_keys), ["lang", "draw"]).groupBy(
        "lang", "draw"
    )
    return sorted(
        (row.lang, row.text)
        for row in sample.agg(F.min("text").alias("text")).collect()
    )


def _bottom_k_per_language(hashes: DataFrame, k: int) -> DataFrame:
    """Return the `k` smallest hashes per language.

    Hashes are uniform, so rows are prefiltered by expected rank to avoid a full sort.
    """
    lang_counts = hashes.groupBy("lang").agg(F.count("*").alias("size"))
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("size")
    candidates = join_lookup(hashes, lang_counts, ["lang"], "draw").filter(
        expected_rank < 2 * k + 50
    )
    return top_per_key(candidates, ["lang"], ["draw"], k)


class _Spelling(NamedTuple):
    """Words encoded as letter and combining-mark code points, each space-padded on both sides."""

    codes: np.ndarray
    lengths: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Spelling":
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        alphabet = np.flatnonzero(np.bincount(codes))
        characters = pa.array(map(chr, alphabet.tolist()), pa.string())
        type_by_code = np.zeros(alphabet[-1] + 1 if len(alphabet) else 0, np.int8)
        is_mark = pc.match_substring_regex(characters, r"\p{M}").to_numpy(
            zero_copy_only=False
        )
        type_by_code[alphabet] = np.where(
            [chr(code).isalpha() for code in alphabet.tolist()], 2, is_mark
        )
        char_types = type_by_code[codes]
        lengths = np.diff(lengths_to_offsets(char_types > 0)[word_offsets])
        padded = np.full(int(lengths.sum()) + 2 * len(lengths), ord(" "), np.uint64)
        padded[concat_ranges(lengths_to_offsets(lengths + 2)[:-1] + 1, lengths)] = (
            codes[char_types > 0]
        )
        return cls(
            padded,
            lengths + 2,
            np.diff(lengths_to_offsets(char_types == 2)[word_offsets]) > 0,
        )

    def word_hashes(self) -> np.ndarray:
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths).astype(
            np.uint64
        )
        char_hashes = splitmix64(self.codes + (positions << np.uint64(32)))
        return np.add.reduceat(char_hashes, lengths_to_offsets(self.lengths)[:-1])

    def features(self, lexicon: Lexicon) -> crf.Features:
        """Extract hashed features per word: identity, lexicon membership, affixes and n-grams."""
        offsets = lengths_to_offsets(self.lengths)
        n_chars = len(self.codes)
        codes = np.append(self.codes, np.zeros(_LONGEST_AFFIX + 1, np.uint64))
        ngrams = [splitmix64(codes[:n_chars])]
        for step in range(1, _LONGEST_AFFIX + 1):
            ngrams.append(splitmix64(ngrams[-1] + codes[step : step + n_chars]))

        hashes = self.word_hashes()
        positions = np.searchsorted(lexicon.words[:-1], hashes)
        membership = np.where(
            lexicon.words[positions] == hashes,
            lexicon.languages[positions],
            np.uint64(1),
        )
        columns = [(hashes, self.has_letter), (splitmix64(membership), self.has_letter)]
        for affix_len in range(1, _LONGEST_AFFIX + 1):
            mask = self.has_letter & (self.lengths - 2 >= affix_len)
            suffix_starts = np.maximum(offsets[1:] - affix_len - 1, 0)
            columns += [
                (ngrams[affix_len][offsets[:-1]], mask),
                (ngrams[affix_len][suffix_starts], mask),
            ]

        ngram_counts = [
            np.maximum(self.lengths - 2 - step, 0) * self.has_letter
            for step in range(_LONGEST_GRAM)
        ]
        feature_counts = np.maximum(
            sum(mask.astype(np.int64) for _, mask in columns) + sum(ngram_counts), 1
        )
        feature_ids = np.zeros(feature_counts.sum(), np.int32)
        write_offsets = lengths_to_offsets(feature_counts)[:-1]
        for values, mask in columns:
            feature_ids[write_offsets[mask]] = _feature_indices(values[mask])
            write_offsets += mask
        for ngram, counts in zip(ngrams, ngram_counts):
            feature_ids[concat_ranges(write_offsets, counts)] = _feature_indices(
                ngram[concat_ranges(offsets[:-1] + 1, counts)]
            )
            write_offsets += counts
        return crf.Features(feature_ids, feature_counts)


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)) + np.uint64(1)


def _learn_lexicon(
    word_hashes: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
) -> Lexicon:
    """Build each language's lexicon from words that occur in at least three of its documents.

    Without this threshold, nearly every training word would appear in its own language's lexicon
    and the model would overfit to that feature.
    """
    word_doc_pairs = set(
        zip(
            word_hashes.tolist(),
            np.repeat(np.arange(len(word_counts)), word_counts).tolist(),
        )
    )
    doc_frequencies = Counter(
        (word, int(labels[doc_index])) for word, doc_index in word_doc_pairs
    )
    lang_hashes = splitmix64(np.arange(2, len(labels) + 2, dtype=np.uint64)).tolist()
    lang_set_hashes: dict[int, int] = {}
    for (word, label), count in doc_frequencies.items():
        if count >= 3:
            lang_set_hashes[word] = lang_set_hashes.get(word, 0) ^ lang_hashes[label]
    # Append a sentinel so that binary search results are always in bounds.
    entries = np.array([*sorted(lang_set_hashes.items()), (0, 1)], np.uint64)
    return Lexicon(entries[:, 0].copy(), entries[:, 1].copy())


def _build_mixed_language_sequences(
    features: crf.Features,
    word_ids: np.ndarray,
    word_counts: np.ndarray,
    labels: np.ndarray,
    rng,
) -> crf.LabelledSequences:
    """Build training sequences by concatenating spans from random documents in any language."""
    doc_indices = rng.integers(
        len(word_counts), size=_CHAINS_PER_BATCH * _SPANS_PER_CHAIN
    )
    span_lengths = np.minimum(
        rng.geometric(1 / _MEAN_SPAN_WORDS, len(doc_indices)), word_counts[doc_indices]
    )
    span_starts = lengths_to_offsets(word_counts)[doc_indices] + rng.integers(
        word_counts[doc_indices] - span_lengths + 1
    )
    return crf.LabelledSequences(
        features.of(word_ids[concat_ranges(span_starts, span_lengths)]),
        np.repeat(labels[doc_indices], span_lengths),
        span_lengths.reshape(-1, _SPANS_PER_CHAIN).sum(axis=1),
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> dict[str, pa.Array]:
    vocab, word_ids, word_counts = split_words(pc.utf8_lower(texts))
    lang_names = pa.array([*model.languages, UNDETERMINED])
    doc_offsets = lengths_to_offsets(word_counts)
    word_to_doc = np.repeat(np.arange(len(word_counts)), word_counts)
    prob_sums = np.zeros((len(lang_names), len(word_counts)))
    word_labels = np.zeros(len(word_ids), np.int64)
    if model.languages and len(word_ids):
        spelling = _Spelling.of(vocab)
        scores = (
            spelling.features(model.lexicon).scores(model.weights) * spelling.has_letter
        )
        marginals = crf.word_marginals(
            scores.take(word_ids, axis=1), word_counts, model.transitions
        )
        masked_marginals = marginals * spelling.has_letter[word_ids]
        prob_sums[:-1, word_counts > 0] = np.add.reduceat(
            masked_marginals, doc_offsets[:-1][word_counts > 0], 1, np.float64
        )
        word_labels = marginals.argmax(axis=0)

    totals = prob_sums.sum(axis=0)
    has_prediction = totals > 0
    is_span_start = np.ones(len(word_ids), bool)
    is_span_start[1:] = (word_labels[1:] != word_labels[:-1]) | (
        word_to_doc[1:] != word_to_doc[:-1]
    )
    span_starts = np.flatnonzero(is_span_start)
    span_lengths = np.diff(span_starts, append=len(word_ids))
    is_valid_span = has_prediction[word_to_doc[span_starts]]
    span_starts = span_starts[is_valid_span]
    span_lengths = span_lengths[is_valid_span]
    spans = pa.StructArray.from_arrays(
        [
            lang_names.take(word_labels[span_starts]),
            span_starts - doc_offsets[word_to_doc[span_starts]],
            span_lengths,
        ],
        ["lang", "first_word", "n_words"],
    )
    return {
        "lang_pred": lang_names.take(
            np.where(has_prediction, prob_sums.argmax(axis=0), len(lang_names) - 1)
        ),
        "score": pa.array(prob_sums.max(axis=0) / np.where(has_prediction, totals, 1)),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(span_starts, doc_offsets).astype(np.int32), spans
        ),
    }
