from collections import Counter

from homefeed.llm import exact_duplicates as grace
from homefeed.llm import queries, sql
from tests.compare import assert_rows
from tests.llm.corpus import assert_query_matches, documents, generate_text

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, small_tables):
    result_df = queries.exact_duplicate_groups(spark, small_tables)
    assert_query_matches(
        result_df, small_tables, "documents", sql.EXACT_DUPLICATE_GROUPS
    )


def test_edge_case_rows(spark):
    rows = [
        *[(5, "a  b\t\r\nc"), (2, "a b c"), (2, "a b c"), (None, "a\vb\fc")],
        *[(3, " a b c"), (4, "a b c"), (8, None), (7, ""), (None, "alone")],
    ]
    assert_rows(
        grace.find_exact_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS),
        [
            *[(5, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (None, 2, 4, False)],
            *[(3, 3, 1, True), (4, 4, 1, True), (8, 7, 2, False), (7, 7, 2, True)],
            (None, None, 1, True),
        ],
    )


def test_oversized_buckets_are_split_recursively(spark, monkeypatch):
    depths = []
    original_settle = grace._settle

    def settle_spy(records, bucket_bytes, depth):
        depths.append(depth)
        return original_settle(records, bucket_bytes, depth)

    monkeypatch.setattr(grace, "_settle", settle_spy)
    texts = [
        "flood " * 100 if i % 3 == 0 else generate_text(i % 170, 10) for i in range(900)
    ]
    texts += [generate_text(1, 30_000)] * 3
    result_df = grace.find_exact_duplicates(
        documents(spark, list(enumerate(texts))), bucket_bytes=4096
    )
    counts = Counter(texts)
    expected = [
        (i, texts.index(t), counts[t], texts.index(t) == i) for i, t in enumerate(texts)
    ]
    assert_rows(result_df.select(*RESULT_COLUMNS), expected)
    assert max(depths) >= 2


def test_hash_collisions_do_not_merge_distinct_content():
    assert grace.first_occurrence_indices([b"a", b"b", b"a", b"c", b"b"], [-1] * 5) == [
        0,
        1,
        0,
        3,
        1,
    ]


def test_empty_input(spark):
    assert grace.find_exact_duplicates(documents(spark, [])).isEmpty()
