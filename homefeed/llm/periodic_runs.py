"""Detect and collapse periodic runs: consecutive repetitions of a word sequence.

Faulty scrapers and text generators produce these repetitions, and models trained on them learn to
repeat themselves. Periods range from one word to thousands, so a fixed window can't find them all.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.llm.batches import blocks
from homefeed.llm.squares import find_leading_squares
from homefeed.llm.text import text_hash, sanitise_text

_RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


class Run(NamedTuple):
    """A periodic span of `length` words beginning at the zero-based word index `start`."""

    start: int
    length: int
    period: int


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find the periodic runs in each text and collapse each run to its first period.

    A run is a maximal span of words with smallest period `period`. It must cover at least
    `min_words` words and `min_repeats` periods. Words are compared exactly.

    Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `runs` (sorted by start, then
    period) and `collapsed`, the remaining words joined with single spaces. Runs may overlap or be
    nested within another run's period.

    Null or blank texts have no runs and collapse to an empty string. Duplicate rows and rows with
    null ids are processed normally, and empty input gives empty output. Each text is processed in
    full, using memory linear in its length. No shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    run_type = pa.struct([(name, pa.int64()) for name in Run._fields])

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            word_counts, runs_per_text, collapsed = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = text.split()
                runs = find_runs(words, min_words, min_repeats)
                word_counts.append(len(words))
                runs_per_text.append(runs)
                collapsed.append(b" ".join(drop_repeated_words(words, runs)))
            yield (
                batch.drop_columns(["text"])
                .append_column("n_words", pa.array(word_counts, pa.int64()))
                .append_column("runs", pa.array(runs_per_text, pa.list_(run_type)))
                .append_column("collapsed", pa.array(collapsed, pa.string()))
            )

    texts = docs.select("doc_id", text_hash(), sanitise_text().alias("text"))
    new_fields = f"n_words bigint, runs array<{_RUN_TYPE}>, collapsed string"
    return texts.mapInArrow(
        process_partition, f"{texts.drop('text').schema.toDDL()}, {new_fields}"
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio, keeping the first on ties."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    return F.aggregate(runs, F.lit(None).cast(_RUN_TYPE), pick_more_repeated)


def find_runs(words: Sequence[Hashable], min_words: int, min_repeats: int) -> list[Run]:
    """Find runs by extending each leading square (tandem repeat) right while its period holds."""
    runs = []
    for start, period in sorted(find_leading_squares(words)):
        end = start + 2 * period
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        if end - start >= max(min_words, min_repeats * period):
            runs.append(Run(start, end - start, period))
    return runs


def drop_repeated_words(words: Sequence[bytes], runs: Iterable[Run]) -> Iterator[bytes]:
    """Return `words` with all but the first period of each run removed."""
    keep_mask = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return compress(words, keep_mask)
