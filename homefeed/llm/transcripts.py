"""Parse plain-text chat transcripts into turns and render them in a standard format.

Speaker markers vary in format, may not indicate the role and may be missing. Message content can
also look like a marker. A hidden Markov model (HMM) therefore combines features from all lines.
The hidden state is a line's role and whether it starts a turn. Viterbi decoding finds the most
likely state sequence, which determines the turn boundaries.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.llm.batches import blocks
from homefeed.llm.text import sanitise_text
from homefeed.storage import materialize

_NAME = r"[^\W\d_][\w-]*+(?: [\w-]++)?"
_MARKER = re.compile(
    r"(?:\[\d\d?:\d\d(?::\d\d)?\] )?"
    rf"(?:\#+ (?P<heading>{_NAME}):?$|\*\*(?P<bold>{_NAME})(?::\*\*|\*\*:)"
    rf"|\[(?P<square>{_NAME})\]:?|<\|?(?P<angle>{_NAME})\|?>|(?P<colon>{_NAME}):(?= |$)) ?"
)
_SMOOTHING = 0.1
_COUNTS = pa.schema(
    {
        "role": pa.string(),
        "opens": pa.bool_(),
        "kind": pa.string(),
        "value": pa.string(),
        "n": pa.int64(),
    }
)
_MESSAGES = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))


class LineFeatures(NamedTuple):
    """Observed features of a line: speaker name, marker style with the speaker's order of first
    appearance, preceding line type, bucketed length and final character."""

    speaker: str
    marker: str
    layout: str
    length: str
    ending: str


class Line(NamedTuple):
    number: int
    marker_end: int
    evidence: LineFeatures


class TranscriptModel(NamedTuple):
    """HMM log probabilities over `states`, which are (role, starts a turn) pairs.

    `emissions` has one table per feature, with the key None as the fallback for unseen values.
    """

    states: list[tuple[str, bool]]
    first: np.ndarray
    transitions: np.ndarray
    last: np.ndarray
    emissions: list[dict[str | None, np.ndarray]]


def fit_transcript_model(
    labelled_df: DataFrame, speakers: int = 1000
) -> TranscriptModel:
    """Fit the HMM from state, transition and emission counts over all of `labelled_df`.

    The input has transcript `text` and `turns`, an array of `role` and zero-based `first_line`.
    Rows without turns and turns with a null field are ignored. The speaker vocabulary is capped at
    the `speakers` most frequent names, so the data collected to the driver stays bounded.
    """
    counts_df = materialize(
        labelled_df.select(sanitise_text().alias("text"), "turns")
        .mapInArrow(
            _count, "role string, opens boolean, kind string, value string, n bigint"
        )
        .groupBy("role", "opens", "kind", "value")
        .agg(F.sum("n").alias("n")),
        "counts",
    )
    is_speaker = F.col("kind") == "speaker"
    totals_df = counts_df.filter(is_speaker).groupBy("value").agg(F.sum("n").alias("n"))
    vocab = [
        row.value
        for row in totals_df.orderBy(F.desc("n"), "value").limit(speakers).collect()
    ]
    value = F.when(~is_speaker | F.col("value").isin(vocab), F.col("value")).alias(
        "value"
    )
    return _estimate_model(
        counts_df.groupBy("role", "opens", "kind", value).agg(F.sum("n")).collect()
    )


def parse_transcripts(
    transcripts_df: DataFrame,
    model: TranscriptModel,
    key_cols: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse each row's `text` into `messages` (`role`, `content`), returned with its `key_cols`.

    Only each turn's marker and surrounding whitespace are stripped. Null or blank text produces no
    messages. If the model has no roles, the text becomes one message with a null role. Ties resolve
    to the role that sorts first. Rows are parsed independently, so null keys and duplicates are
    preserved.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            messages = [
                _parse_messages(text, model) for text in block["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"keys": block["keys"], "messages": pa.array(messages, _MESSAGES)}
            )

    texts_df = transcripts_df.select(
        F.struct(*key_cols).alias("keys"), sanitise_text().alias("text")
    )
    messages_schema = StructType.fromDDL(
        "messages array<struct<role: string, content: string>>"
    )
    return texts_df.mapInArrow(
        parse_batches, StructType([texts_df.schema["keys"], *messages_schema])
    ).select("keys.*", "messages")


def render_chat(messages: Column) -> Column:
    """Render messages as ChatML, escaping `<|im_` in content with a space to block turn injection.

    A null role is rendered as `unknown`, and null content or a null array as an empty string.
    """

    def render_turn(message: Column) -> Column:
        content = F.replace(
            F.coalesce(message["content"], F.lit("")), F.lit("<|im_"), F.lit("< |im_")
        )
        role = F.coalesce(message["role"], F.lit("unknown"))
        return F.concat(
            F.lit("<|im_start|>"), role, F.lit("\n"), content, F.lit("<|im_end|>\n")
        )

    return F.coalesce(F.array_join(F.transform(messages, render_turn), ""), F.lit(""))


def viterbi(
    emissions: np.ndarray,
    initial: np.ndarray,
    transitions: np.ndarray,
    final: np.ndarray,
) -> list[int]:
    """Return the most likely state sequence, given each line's emission log probabilities."""
    best_scores = initial + emissions[0]
    backpointers = []
    for line_scores in emissions[1:]:
        candidate_scores = best_scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0) + line_scores
    path = [int((best_scores + final).argmax())]
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _extract_line_features(lines: Sequence[str]) -> list[Line]:
    """Extract features for non-blank lines. A blank line only affects the next line's `layout`."""
    observations = []
    speaker_order = {}
    layout = "start"
    markers = [_MARKER.match(line) for line in lines]
    style_counts = Counter(marker.lastgroup for marker in markers if marker)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    for line_number, (line, marker) in enumerate(zip(lines, markers)):
        if not line.strip():
            layout = "blank" if observations else "start"
            continue
        speaker, style, marker_end = "", "none", 0
        if marker:
            speaker = marker[marker.lastgroup].lower()
            marker_end = marker.end()
            order = min(speaker_order.setdefault(speaker, len(speaker_order)), 3)
            style = (
                f"usual {order}" if marker.lastgroup == dominant_style else "unusual"
            )
        content = line[marker_end:].strip()
        ending = content[-1:] if content[-1:] in ".?!:" else "other"
        features = LineFeatures(
            speaker, style, layout, str(len(content).bit_length()), ending
        )
        observations.append(Line(line_number, marker_end, features))
        layout = "text"
    return observations


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        counts: Counter = Counter()
        for text, turns in zip(block["text"].to_pylist(), block["turns"].to_pylist()):
            valid_turns = [
                turn for turn in turns or [] if turn and None not in turn.values()
            ]
            pending = sorted(
                ((turn["first_line"], turn["role"]) for turn in valid_turns),
                reverse=True,
            )
            state = None
            for line in _extract_line_features(text.split("\n")):
                prev_state, state = state, state and (state[0], False)
                while pending and pending[-1][0] <= line.number:
                    state = (pending.pop()[1], True)
                if state:
                    counts.update(
                        (*state, *feature)
                        for feature in zip(LineFeatures._fields, line.evidence)
                    )
                    counts[*state, "after", _state_name(prev_state)] += 1
            if state:
                counts[*state, "last", ""] += 1
        rows = [dict(zip(_COUNTS.names, (*key, n))) for key, n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, _COUNTS)


def _state_name(state: tuple[str, bool] | None) -> str:
    return f"{state[1]} {state[0]}" if state else ""


def _estimate_model(counts: Sequence[tuple]) -> TranscriptModel:
    states = [
        (role, is_start)
        for role in sorted({row[0] for row in counts})
        for is_start in (True, False)
    ]
    tables: dict[str, dict] = {
        kind: {} for kind in (*LineFeatures._fields, "after", "last")
    }
    for role, is_start, kind, value, n in counts:
        tables[kind].setdefault(value, np.zeros(len(states)))[
            states.index((role, is_start))
        ] += n

    def smooth(kind: str, value: str | None) -> np.ndarray:
        return tables[kind].get(value, np.zeros(len(states))) + _SMOOTHING

    # A continuation line must have the same role as the previous line.
    is_allowed = [
        [is_start or role == prev_role for role, is_start in states]
        for prev_role, _ in states
    ]
    shape = (len(states), len(states))
    transition_counts = np.reshape(
        [smooth("after", _state_name(state)) for state in states], shape
    )
    transition_counts = transition_counts * np.reshape(is_allowed, shape)
    initial_counts = smooth("after", "") * [is_start for _, is_start in states]
    outgoing_totals = transition_counts.sum(axis=1) + smooth("last", "")
    emissions = []
    for kind in LineFeatures._fields:
        table = {value: smooth(kind, value) for value in (*tables[kind], None)}
        total = sum(table.values())
        emissions.append(
            {value: np.log(count / total) for value, count in table.items()}
        )
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            states,
            np.log(initial_counts / initial_counts.sum()),
            np.log(transition_counts / outgoing_totals[:, None]),
            np.log(smooth("last", "") / outgoing_totals),
            emissions,
        )


def _parse_messages(text: str, model: TranscriptModel) -> list[tuple[str | None, str]]:
    lines = text.split("\n")
    observations = _extract_line_features(lines)
    if not observations or not model.states:
        return [(None, text.strip())] if observations else []
    scores = np.array(
        [
            [
                table.get(value, table[None])
                for table, value in zip(model.emissions, line.evidence)
            ]
            for line in observations
        ]
    ).sum(axis=1)
    path = viterbi(scores, model.first, model.transitions, model.last)
    turn_starts = [
        (line, model.states[state][0])
        for line, state in zip(observations, path)
        if model.states[state][1]
    ]
    turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(lines)]
    return [
        (role, "\n".join(lines[line.number : end])[line.marker_end :].strip())
        for (line, role), end in zip(turn_starts, turn_ends)
    ]
