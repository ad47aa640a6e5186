import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from homefeed.llm import crf, language_id, queries
from homefeed.llm.language_id import fit_language_model, identify_languages
from homefeed.llm.text import is_held_out
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text, split_words


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    scores = rng.normal(size=(3, 12))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        path_weights = np.exp(
            [
                scores[path, positions].sum()
                + sum(transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[path, positions] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    actual = crf.forward_backward(scores, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )
    assert np.allclose(crf.word_marginals(scores, lengths, transitions), marginals)


@pytest.mark.parametrize(("evidence", "stickiness"), [(1.0, 3), (0.0, 12), (0.01, 8)])
def test_long_text_marginals_match_full_sequence_inference(evidence, stickiness):
    """With weak emissions and strong self-transitions, the first word still affects the last."""
    lengths = np.array([5_000, 1, 257, 256])
    scores = evidence * np.random.default_rng(1).normal(size=(3, lengths.sum()))
    scores[0, 0] = scores[1, 4_999] = 5
    expected, _ = crf.forward_backward(scores, lengths, stickiness * np.eye(3))
    lengths_with_empty = np.insert(lengths, [0, 2, 4], 0)
    actual = crf.word_marginals(scores, lengths_with_empty, stickiness * np.eye(3))
    assert np.allclose(actual, expected, rtol=1e-9, atol=0)


def test_language_count_exceeds_sample_size(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_TRAINING_BATCHES", 5)
    train_rows = [
        (n, generate_text(n, 1), f"made-up-{n:04d}", None)
        for n in [*range(2_001), 2_000]
    ]
    model = fit_language_model(documents(spark, train_rows))
    assert model.languages == [row[2] for row in train_rows[:-1] if row[0] != 1_999]
    assert model.weights.table.nbytes < 17 * 2**20
    actual = identify_languages(documents(spark, train_rows), model).collect()
    assert len(actual) == len(train_rows) and {row.lang_pred for row in actual} <= set(
        model.languages
    )


def test_query_accuracy_on_held_out_documents(spark, small_tables):
    docs_df = queries.read_documents(spark, small_tables)
    rows = (
        queries.document_languages(spark, small_tables)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_word_level_accuracy_on_code_switched_texts(spark, small_tables):
    docs_df = queries.read_documents(spark, small_tables)
    held_out = is_held_out(F.col("doc_id"))
    model = fit_language_model(docs_df.filter(~held_out))
    held_out_rows = docs_df.filter(held_out & (F.col("n_chars") > 500)).collect()
    labelled_words = [
        [
            (word, row.lang)
            for row in held_out_rows[start : start + 5]
            for word in split_words(row.text)[20:35]
        ]
        for start in range(0, len(held_out_rows), 5)
    ]
    texts = [
        (i, " ".join(word for word, _ in pairs))
        for i, pairs in enumerate(labelled_words)
    ]
    is_correct = []
    for row in identify_languages(documents(spark, texts), model).collect():
        labels = [span.lang for span in row.spans for _ in range(span.n_words)]
        is_correct += [
            label == lang
            for label, (_, lang) in zip(labels, labelled_words[row.doc_id], strict=True)
        ]
    assert np.mean(is_correct) >= 0.96


def test_edge_case_rows(spark, no_broadcasts):
    latin, greek = "abcdefgh", "αβγδεζηθ"
    train_rows = [(i, generate_text(i, 60, latin), "la", None) for i in range(9)]
    train_rows += [(i, generate_text(i, 60, greek), "el", None) for i in range(9)]
    train_rows += [
        (1, None, "xx", None),
        (2, "123", "yy", None),
        (None, generate_text(3, 60, greek), None, None),
    ]
    model = fit_language_model(documents(spark, train_rows))
    assert model.languages == ["el", "la"]

    mixed_text = (
        f"{generate_text(20, 20_000, latin)} {generate_text(21, 30_000, greek)}"
    )
    rows = [(1, None), (2, ""), (3, "12 ?! ́"), (4, "BAD, CAFE!"), (4, "BAD, CAFE!")]
    rows += [(None, "δε"), (5, mixed_text), (6, "β" * 100_000)]
    result_df = identify_languages(documents(spark, rows), model)
    expected = ["und", "und", "und", "la", "la", "el", "el", "el"]
    assert_rows(
        result_df.select("doc_id", "lang_pred"), zip((row[0] for row in rows), expected)
    )
    mixed_row = result_df.filter("doc_id = 5").first()
    assert mixed_row.score == pytest.approx(0.6, abs=0.01)
    assert list(map(tuple, mixed_row.spans)) == [
        ("la", 0, 20_000),
        ("el", 20_000, 30_000),
    ]
    assert_rows(
        identify_languages(documents(spark, [(1, "?")]), model), [(1, "und", 0.0, [])]
    )


def test_training_sample_is_deduplicated(spark):
    train_rows = [(i, generate_text(i % 5), "la", None) for i in range(200)]
    model = fit_language_model(documents(spark, train_rows), sample_documents=5)
    deduplicated_model = fit_language_model(
        documents(spark, train_rows[:5]), sample_documents=5
    )
    assert np.array_equal(model.weights.table, deduplicated_model.weights.table)


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), model),
        [(1, "und", 0.0, [])],
    )
