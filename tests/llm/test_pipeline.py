from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from homefeed.llm.queries import default_tokenizer
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text

CLEAN_DOCS = [(i, generate_text(i, 200), "en", "abc"[i % 3]) for i in range(60)]
EDGE_CASE_DOCS = [
    (None, generate_text(90, 200), None, None),
    (91, generate_text(91, 30_000), "en", "c"),
]


def count_retained_rows(spark, stage, rows: list[tuple]) -> Counter:
    result = stage(spark, documents(spark, rows), "")
    assert tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    return Counter(row[:4] for row in result.collect())


def test_quality_stage_drops_only_low_quality_documents(spark):
    valid_rows = [*CLEAN_DOCS, *EDGE_CASE_DOCS, CLEAN_DOCS[0]]
    low_quality_rows = [
        (100, None),
        (None, ""),
        (1, "too short"),
        (101, generate_text(101).replace(" ", "### ")),
    ]
    assert count_retained_rows(
        spark, corpus_pipeline.drop_poor_documents, valid_rows + low_quality_rows
    ) == Counter(valid_rows)


def test_exact_dedup_stage_keeps_one_row_per_text(spark, joins):
    originals = [*CLEAN_DOCS, *EDGE_CASE_DOCS, (100, None, "en", "a")]
    duplicates = [
        CLEAN_DOCS[0],
        EDGE_CASE_DOCS[0],
        (101, ""),
        (102, CLEAN_DOCS[1][1].replace(" ", "\t ")),
        (None, CLEAN_DOCS[2][1]),
    ]
    assert count_retained_rows(
        spark, corpus_pipeline.drop_exact_copies, originals + duplicates
    ) == Counter(originals)


def test_near_dedup_stage_keeps_one_document_per_cluster(spark):
    originals = [
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
        (100, None, "en", "a"),
        (101, "", "en", "a"),
    ]
    duplicates = [
        CLEAN_DOCS[0],
        (102, CLEAN_DOCS[1][1].upper() + " more"),
        (103, EDGE_CASE_DOCS[1][1][500:]),
    ]
    assert count_retained_rows(
        spark, corpus_pipeline.drop_near_copies, originals + duplicates
    ) == Counter(originals)


def test_mixing_stage_upsamples_and_downsamples_whole_documents(spark):
    row_counts = count_retained_rows(
        spark, corpus_pipeline.mix_to_weights, [*CLEAN_DOCS, (100, None, "en", "a")]
    )
    assert set(row_counts) <= set(CLEAN_DOCS) and max(row_counts.values()) == 2
    # Source a is capped at twice its 20 documents; b and c split the remaining 50 in a 2:1 ratio.
    assert Counter(row[3] for row in row_counts.elements()) == {
        "a": 40,
        "b": 33,
        "c": 17,
    }


def test_mixing_stage_counts_duplicate_rows_and_null_ids(spark):
    rows = (
        [CLEAN_DOCS[0]] * 5
        + [(None, *CLEAN_DOCS[3][1:])] * 3
        + [(None, *CLEAN_DOCS[n][1:]) for n in (6, 9)]
    )
    row_counts = count_retained_rows(spark, corpus_pipeline.mix_to_weights, rows)
    assert row_counts.total() == 15
    assert all(
        count <= row_counts[row] <= 2 * count for row, count in Counter(rows).items()
    )


def test_every_prefix_of_tokenised_mix_matches_target_shares(spark, folder):
    docs_df = documents(
        spark, [(n, generate_text(n, 500), "en", "abc"[n % 3]) for n in range(600)]
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs_df, "")
    mixed_df.write.option("maxRecordsPerFile", 70).parquet(f"{folder}/mix")
    tokenised_df = corpus_pipeline.tokenise(
        spark, spark.read.parquet(f"{folder}/mix"), ""
    )
    slots, doc_ids, sources = zip(
        *sorted(tokenised_df.select("slot", "doc_id", "source").collect())
    )
    assert list(slots) == list(range(900))
    assert list(doc_ids) == [row.doc_id for row in mixed_df.collect()]
    source_counts = Counter()
    for source in sources:
        source_counts[source] += 1
        for name, share in {"a": 12 / 27, "b": 10 / 27, "c": 5 / 27}.items():
            deviation_in_blocks = (
                abs(source_counts[name] - share * source_counts.total()) * 500 / 2048
            )
            assert deviation_in_blocks < 4


def test_tokenise_stage_matches_reference_tokenizer(spark):
    rows = [
        CLEAN_DOCS[0][:2],
        CLEAN_DOCS[0][:2],
        (None, "Ünïcode 😀"),
        (1, None),
        (2, ""),
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for slot, (doc_id, text) in enumerate(rows):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                "en",
                "web",
                slot,
                len(token_ids),
                token_ids,
                sha256(decoded).hexdigest(),
            )
        )
    assert_rows(corpus_pipeline.tokenise(spark, documents(spark, rows), ""), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *CLEAN_DOCS,
            *EDGE_CASE_DOCS,
            *CLEAN_DOCS[:5],
            (100, None),
            (101, CLEAN_DOCS[7][1] + " x"),
        ],
    ],
)
def test_pipeline_runs_end_to_end(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).collect()
    assert bool(result) == bool(rows)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)
    assert {row.doc_id for row in result} <= {
        row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS
    }
    assert all(count <= 2 for count in Counter(row.doc_id for row in result).values())
