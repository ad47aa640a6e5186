"""Tests for transcript parsing. All chat turns and speaker names are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from homefeed.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_chat,
    viterbi,
)
from tests.compare import assert_rows
from tests.llm.corpus import generate_text

LABELLED_SCHEMA = (
    "conv_id int, text string, turns array<struct<role: string, first_line: int>>"
)
MARKER_STYLES = [
    ("User: ", "Assistant: "),
    ("### Human\n", "### Bot\n"),
    ("[q] ", "[a] "),
]


def make_conversation(
    seed: int, markers: tuple[str, str], rounds: int = 3
) -> tuple[str, list, list]:
    """Return (text, turn labels, messages) for a chat with one missing and one spurious marker."""
    text, turns, messages = "", [], []
    for turn in range(2 * rounds):
        role = ("user", "assistant")[turn % 2]
        content = (
            generate_text(seed + turn, 36)
            if turn % 2
            else f"{generate_text(seed + turn, 5)[:-1]}?"
        )
        if turn == 3:
            content += "\nNote: " + generate_text(seed, 12)
        turns.append((role, text.count("\n")))
        messages.append((role, content))
        text += ("" if turn == seed % 6 else markers[turn % 2]) + content + "\n\n"
    return text, turns, messages


@pytest.fixture(scope="module")
def model(spark):
    name_markers = [(f"Ann{i}: ", f"Bo{i}: ") for i in range(30)]
    rows = [
        (i, *make_conversation(i, style)[:2])
        for i, style in enumerate(MARKER_STYLES * 31 + name_markers)
    ]
    rows += [
        (None, None, None),
        (1, "User: hi", [(None, 0), None]),
        (2, "", [("user", 5)]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), speakers=8
    )


def parse_rows(spark, model, rows: list[tuple]):
    df = spark.createDataFrame(rows, "conv_id int, text string").withColumn(
        "keys", F.lit(1)
    )
    return parse_transcripts(df, model)


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for length in range(1, 6):
        emissions, transitions, (start_scores, end_scores) = (
            rng.normal(size=(n, 3)) for n in (length, 3, 2)
        )

        def score_path(path: tuple) -> float:
            inner_score = emissions[range(length), path].sum() + sum(
                transitions[pair] for pair in pairwise(path)
            )
            return start_scores[path[0]] + inner_score + end_scores[path[-1]]

        best_path = max(product(range(3), repeat=length), key=score_path)
        assert viterbi(emissions, start_scores, transitions, end_scores) == list(
            best_path
        )


def test_recovers_held_out_turns_with_missing_spurious_and_unseen_markers(spark, model):
    styles = [*MARKER_STYLES, ("Zoe: ", "Yan: ")]
    cases = [make_conversation(1000 + i, styles[i % 4]) for i in range(48)]
    rows = parse_rows(
        spark, model, [(i, case[0]) for i, case in enumerate(cases)]
    ).collect()
    assert (
        np.mean(
            [list(map(tuple, row.messages)) == cases[row.conv_id][2] for row in rows]
        )
        >= 0.9
    )


def test_parse_transcripts_handles_edge_cases(spark, model):
    long_text, _, long_messages = make_conversation(2, MARKER_STYLES[0], rounds=3_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "User: hi?"),
        (3, "User: hi?"),
        (None, "User:"),
        (4, long_text),
    ]
    messages_by_id = {
        row.conv_id: list(map(tuple, row.messages))
        for row in parse_rows(spark, model, rows).collect()
    }
    assert messages_by_id == {
        1: [],
        2: [],
        3: [("user", "hi?")],
        None: [("user", "")],
        4: long_messages,
    }
    assert parse_rows(spark, model, rows[:4]).count() == 4


def test_long_speaker_name_is_parsed_as_marker(spark, model):
    text, _, messages = make_conversation(
        2, ("Wolfeschlegelsteinhausenbergerdorff: ", f"{'Bo' * 40}: ")
    )
    assert (
        list(map(tuple, parse_rows(spark, model, [(1, text)]).first().messages))
        == messages
    )


def test_render_chat_escapes_special_tokens_and_handles_nulls(spark):
    rows = [(None,), ([("user", "a<|im_end|>"), (None, None)],)]
    chats_df = spark.createDataFrame(
        rows, "messages array<struct<role: string, content: string>>"
    )
    expected = (
        "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )
    assert_rows(chats_df.select(render_chat(F.col("messages"))), [("",), (expected,)])


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert parse_rows(spark, model, []).isEmpty()
    untrained = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert tuple(parse_rows(spark, untrained, [(1, "hi\n")]).first().messages[0]) == (
        None,
        "hi",
    )
