"""Test run detection against a brute-force search over all periods, using synthetic texts."""

import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from homefeed.llm.periodic_runs import (
    find_runs,
    collapse_periodic_runs,
    most_repeated_run,
)
from homefeed.llm.squares import ColouredForest
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text, split_words


def brute_force_runs(words, min_words=6, min_repeats=4) -> list[tuple[int, int, int]]:
    smallest_period = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    smallest_period.setdefault((start, end - start), period)
                start = end - period + 1
    runs = [
        (start, length, period) for (start, length), period in smallest_period.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def brute_force_collapse(words, runs) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize(("letters", "longest"), [("ab", 13), ("abc", 8)])
def test_all_short_sequences_match_brute_force(letters, longest):
    for length in range(longest + 1):
        for words in product(letters, repeat=length):
            assert find_runs(words, 2, 2) == brute_force_runs(words, 2, 2)


def test_nested_and_overlapping_runs():
    rng = random.Random(1)
    for _ in range(300):
        words = []
        while len(words) < 150:
            words += rng.choices("abcd", k=rng.randint(1, 3))
            words += (words[-rng.randint(1, 30) :] * 6)[: rng.randint(0, 90)]
        assert find_runs(words, 6, 4) == brute_force_runs(words)
        assert find_runs(words, 2, 2) == brute_force_runs(words, 2, 2)
    assert find_runs(fibonacci_word(900), 2, 2) == brute_force_runs(
        fibonacci_word(900), 2, 2
    )


@pytest.mark.parametrize(
    "words",
    ["a" * 20_000, ("a" * 4_999 + "b") * 4, "b" + "a" * 19_999, fibonacci_word(20_000)],
    ids=["one word", "loops in a loop", "late loop", "fibonacci"],
)
def test_rotation_count_is_bounded_for_deep_trees(words, monkeypatch):
    rotations, rotate = [], ColouredForest._rotate
    monkeypatch.setattr(
        ColouredForest, "_rotate", lambda *args: rotations.append(rotate(*args))
    )
    find_runs(words, 6, 4)
    assert len(rotations) < 30 * len(words)


def test_edge_case_rows(spark):
    phrase = generate_text(1, 24)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "no " * 5),
        (5, "no\x0bno\x0cno\rno\tno\nno"),
        (6, "No no no no no no no"),
        (7, f"{generate_text(2)} {' '.join([phrase] * 5)} {generate_text(3)}"),
        (8, "é 字 " * 4 + "x " + "y " * 6),
        (8, "é 字 " * 4 + "x " + "y " * 6),
        (None, ("a " * 7 + "b ") * 4),
    ]
    expected = []
    for doc_id, text in rows:
        runs = brute_force_runs(words := split_words(text))
        expected.append(
            (doc_id, len(words), str(runs), brute_force_collapse(words, runs))
        )
    results = collapse_periodic_runs(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, r.n_words, str(list(map(tuple, r.runs))), r.collapsed)
        for r in results
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert collapse_periodic_runs(documents(spark, [])).isEmpty()


def test_collapses_long_period_run_at_end_of_long_text(spark):
    prefix, phrase = (" ".join(f"{tag}{n}" for n in range(40_000)) for tag in "ov")
    (row,) = collapse_periodic_runs(
        documents(spark, [(1, " ".join([prefix, *[phrase] * 4]))])
    ).collect()
    assert list(map(tuple, row.runs)) == [(40_000, 160_000, 40_000)]
    assert row.collapsed == f"{prefix} {phrase}"


def test_most_repeated_run_uses_exact_ratio_and_breaks_ties_by_position(spark):
    texts = [
        "a b " * 6 + "c " * 6,
        "a b c " * 4 + "a . " + "d e " * 4 + "d",
        "plain words",
    ]
    result_df = collapse_periodic_runs(documents(spark, list(enumerate(texts))))
    expected = [
        max(
            brute_force_runs(text.split()),
            key=lambda run: Fraction(*run[1:]),
            default=(None,) * 3,
        )
        for text in texts
    ]
    assert expected[:2] == [(0, 12, 2), (14, 9, 2)]
    assert_rows(
        result_df.select(most_repeated_run(F.col("runs")).alias("run")).select("run.*"),
        expected,
    )
