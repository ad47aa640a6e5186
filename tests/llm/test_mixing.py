from collections import Counter

import pytest
from pyspark.sql import functions as F

from homefeed.llm import queries
from homefeed.llm.mixing import assemble_block_texts, mix_sources
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text, split_words


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped: dict = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_standard_mix(rows: list, inputs: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in inputs:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in inputs
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5001
        for source, target in targets.items()
    )


def test_query_meets_targets_and_is_deterministic(spark, small_tables):
    docs_df = queries.read_documents(spark, small_tables)
    rows = queries.source_mix(spark, small_tables).collect()
    assert_standard_mix(rows, docs_df.select("doc_id", "text", "source").collect())
    assert_rows(
        queries.standard_mix(docs_df.repartition(7)).documents.select(
            *rows[0].asDict()
        ),
        rows,
    )


def test_edge_case_rows(spark, joins):
    inputs = [
        *[
            (1, None, "blank"),
            (2, " ", "blank"),
            (3, generate_text(3, 50_000), "Z"),
            (4, generate_text(4), None),
        ],
        *[
            (5, generate_text(5), "é"),
            (5, generate_text(5), "é"),
            (None, generate_text(6), "a"),
            (7, "one", ""),
        ],
        *((10 + i, generate_text(i, 900), "b") for i in range(40)),
    ]
    docs_df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in inputs]
    )
    assert_standard_mix(queries.standard_mix(docs_df).documents.collect(), inputs)


def test_every_prefix_of_mix_follows_source_weights(spark):
    rows = [
        (i, " ".join([source] * (5 + i % 40)), "en", source)
        for i, source in enumerate("abcd" * 60)
    ]
    docs_df = documents(spark, rows)
    mix = mix_sources(
        docs_df, {"a": 5, "b": 2, "c": 1}, volume=0.5, max_epochs=2, block_words=16
    )
    blocks = [
        split_words(row.text)
        for row in assemble_block_texts(docs_df, mix.pieces).orderBy("slot").collect()
    ]
    assert all(len(set(block)) == 1 for block in blocks)
    assert sum(len(block) != 16 for block in blocks) <= 3
    block_sources = [block[0] for block in blocks]
    for end in range(len(block_sources)):
        counts = Counter(block_sources[:end])
        assert all(
            abs(counts[name] - end * weight / 8) < 4
            for name, weight in zip("abcd", (5, 2, 1, 0))
        )


def test_slots_and_word_counts_match_reference_schedule(spark):
    rows = [
        (n, generate_text(n, 3 + n * 7 % 50), "en", "abc"[n % 3]) for n in range(90)
    ]
    docs_df, block_words = documents(spark, rows), 32
    shuffled_df = docs_df.select(
        F.explode(F.lit([0, 1])).alias("epoch"), "doc_id", "text"
    ).orderBy("epoch", F.xxhash64(F.lit(0), "epoch", "doc_id", F.xxhash64("text")))
    streams = {source: [] for source in "abc"}
    for row in shuffled_df.collect():
        streams[rows[row.doc_id][3]] += [row.doc_id] * len(split_words(row.text))
    targets = compute_expected_targets(
        {source: len(ids) // 2 for source, ids in streams.items()}
    )
    blocks = {}
    for source, ids in streams.items():
        sampled = ids[: int(targets[source] + 0.5)]
        blocks[source] = [
            sampled[n : n + block_words] for n in range(0, len(sampled), block_words)
        ]

    block_sources = [source for source in "abc" for _ in blocks[source]]
    bits = (len(block_sources) - 1).bit_length()
    slots_by_doc = {n: [] for n in range(90)}
    for slot in range(1 << bits):
        if (reversed_slot := int(f"{slot:0{bits}b}"[::-1], 2)) < len(block_sources):
            for doc_id in blocks[block_sources[reversed_slot]].pop(0):
                slots_by_doc[doc_id].append(slot)
    mix = mix_sources(
        docs_df, (5, 2, 1), volume=1.5, max_epochs=2, block_words=block_words
    )
    assert_rows(
        mix.documents.select("doc_id", "taken", "slots"),
        [
            (doc_id, len(slots), sorted(set(slots)))
            for doc_id, slots in slots_by_doc.items()
        ],
    )


def test_empty_input(spark):
    mix = queries.standard_mix(documents(spark, []))
    assert mix.documents.isEmpty() and mix.pieces.isEmpty()
