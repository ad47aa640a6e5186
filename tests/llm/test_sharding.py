import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from homefeed.llm import queries
from homefeed.llm.hilbert import hilbert_index
from homefeed.llm.sharding import assign_hilbert_shards, shard_ranges, write_shards
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text


def assert_curve_order(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert indices == sorted(indices)


@pytest.mark.parametrize(("count", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, count, bits):
    grid_df = spark.createDataFrame(
        product(range(1 << bits), repeat=count), list("abcde"[:count])
    )
    index = hilbert_index([F.col(name) for name in grid_df.columns], bits)
    path = sorted(map(tuple, grid_df.select(index, "*").collect()))
    assert [cell[0] for cell in path] == list(range(1 << count * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in pairwise(path)
    )


def test_document_shards_distributes_all_documents_evenly(spark, small_tables):
    rows = queries.document_shards(spark, small_tables).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_documents(spark, small_tables).collect()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert_curve_order(rows)


def test_selective_filter_on_either_column_prunes_most_shards(spark, folder):
    points_df = spark.range(4096).select(
        (F.col("id") % 64).alias("x"), F.exp(F.floor(F.col("id") / 64)).alias("y")
    )
    sharded_df = assign_hilbert_shards(points_df, ["x", "y"], 16)
    ranges = shard_ranges(sharded_df, ["x", "y"]).collect()
    assert sum(row.least.x <= 20 <= row.greatest.x for row in ranges) == 4
    assert sum(row.least.y <= 50 <= row.greatest.y for row in ranges) == 4
    write_shards(sharded_df, f"{folder}/shards")
    assert len(list(Path(folder, "shards").glob("shard=*"))) == 16
    assert spark.read.parquet(f"{folder}/shards").count() == 4096


def test_weighted_sharding_handles_edge_cases(spark):
    rows = [(None, None, None, "x", "y")] * 30 + [("same", 1.0, 10, "x", "y")] * 300
    rows += [
        ("é" * 50_000, float("nan"), -5, "x", "y"),
        *((f"k{i}", i / 3, i, "x", "y") for i in range(40)),
    ]
    df = spark.createDataFrame(
        rows, "`a.b` string, load double, row int, shard string, place string"
    )
    sharded_rows = assign_hilbert_shards(df, ["a.b", "load"], 5, weight="row").collect()
    assert Counter(repr((*row[:3], row.place)) for row in sharded_rows) == Counter(
        repr((*row[:3], row[4])) for row in rows
    )
    assert_curve_order(sharded_rows)
    weights = Counter()
    for row in sharded_rows:
        weights[row.shard] += max(row.row or 0, 0)
    assert all(abs(weights[shard] - weights.total() / 5) <= 39 for shard in range(5))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_hilbert_shards(spark.range(count), ["id"], 8).collect()
    assert len({row.shard for row in rows}) == len(rows) == count


def test_document_shards_matches_reference_hilbert_sort(spark, folder, no_broadcasts):
    rows = [
        (n, generate_text(n, n % 17), ("en", "de", None)[n % 3], f"s{n % 5}")
        for n in range(80)
    ]
    rows += [(100, None, None, None), (101, "😀", "en", "s0"), rows[7]]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    contents = [(text or "").encode() for _, text, _, _ in rows]
    axes = [
        *([row[column] or "" for row in rows] for column in (2, 3)),
        list(map(len, contents)),
    ]

    def compute_rank_bucket(axis: list, value) -> int:
        n_smaller = sum(other < value for other in axis)
        return (2 * n_smaller + axis.count(value)) * 1024 // (2 * len(axis))

    cells = [
        [compute_rank_bucket(axis, axis[n]) for axis in axes] for n in range(len(rows))
    ]
    grid_df = spark.createDataFrame(cells, list("xyz"))
    index = hilbert_index(list(map(F.col, grid_df.columns)), 10)
    indices = [row[0] for row in grid_df.select(index).collect()]
    sorted_rows = sorted(
        zip(indices, map(zlib.crc32, contents), (row[0] for row in rows), axes[2])
    )
    shards = [(2 * rank + 1) * 8 // (2 * len(rows)) for rank in range(len(rows))]
    assert_rows(
        queries.document_shards(spark, folder),
        [
            (
                doc_id,
                size + 1,
                crc,
                "rows",
                shards[n],
                n - shards.index(shards[n]),
                None,
                index,
            )
            for n, (index, crc, doc_id, size) in enumerate(sorted_rows)
        ],
    )
