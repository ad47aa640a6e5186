"""Test embedding deduplication against all-pairs cosine similarity, using synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homefeed.llm import embedding_duplicates as operator
from homefeed.llm import hyperplanes
from homefeed.llm.embedding_duplicates import find_embedding_duplicates
from homefeed.llm.queries import embedding_duplicate_groups
from tests.compare import assert_rows

CONFLICTING_COLUMNS = (
    "node",
    "vector",
    "content",
    "copies",
    "bucket",
    "kept",
    "n_links",
    "_salt",
)


def table(spark, rows, element_type="double"):
    records = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    vectors_df = spark.createDataFrame(
        records, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors_df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS}
    )


def brute_force_groups(vectors: np.ndarray, threshold: float = 0.95) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    labels = np.arange(len(normalized))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(normalized)).min(axis=1), labels
    ):
        labels = min_labels
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (n, degrees[n], label, n == label) for n, label in enumerate(labels.tolist())
    ]


def swarm(rng, size: int, noise_scale: float, dimension: int = 32) -> np.ndarray:
    centre = rng.standard_normal(dimension)
    noise = noise_scale * rng.standard_normal((size, dimension))
    return centre * math.sqrt(dimension) / np.linalg.norm(centre) + noise


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(normalized.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * normalized + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    ("joins", "bucket_rows"), [("shuffled", 8), ("broadcast", 128)], indirect=["joins"]
)
def test_link_counts_and_groups_match_brute_force(spark, joins, bucket_rows):
    rng = np.random.default_rng(1)
    isolated = rng.standard_normal((300, 32))
    cluster = swarm(rng, 150, 0.05)
    chain = [swarm(rng, 1, 0)]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    parts = [
        isolated,
        cluster,
        *chain,
        make_vectors_at_cosine(rng, cluster[:20], 0.953),
        swarm(rng, 120, 0.22),
        make_vectors_at_cosine(rng, isolated[:40], 0.950001),
        make_vectors_at_cosine(rng, isolated[40:80], 0.949999),
        3 * isolated[80:90],
        np.repeat(np.concatenate([isolated[:2], cluster[:2]]), 30, axis=0),
    ]
    vectors = rng.permutation(np.concatenate(parts))
    result_df = find_embedding_duplicates(
        table(spark, enumerate(vectors)), 0.95, 1e-7, bucket_rows
    )
    assert_rows(result_df, brute_force_groups(vectors))


@pytest.mark.parametrize("size", [700, 5_000])
def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch, size):
    rng = np.random.default_rng(2)
    link_counts = []
    original_links_within = operator._links_within

    def links_within_spy(*args):
        links_df = original_links_within(*args)
        link_counts.append(links_df.agg(F.zeroifnull(F.sum("n_links"))).first()[0])
        return links_df

    monkeypatch.setattr(operator, "_links_within", links_within_spy)
    vectors = np.concatenate(
        [swarm(rng, size, 0.06), rng.standard_normal((10_000, 32))]
    )
    result_df = find_embedding_duplicates(table(spark, enumerate(vectors), "float"))
    assert_rows(
        result_df.groupBy("n_links", "kept").count(),
        [(size - 1, True, 1), (size - 1, False, size - 1), (0, True, 10_000)],
    )
    assert link_counts == [0]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
    ]
    expected += [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False)]
    rows += [
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 0.0]),
        (-5, [1.0, 1.0, -0.0]),
        (3, [-1.0, -1.0]),
    ]
    expected += [
        (None, 0, None, True),
        (4, 1, -5, False),
        (-5, 1, -5, True),
        (3, 0, 3, True),
    ]
    assert_rows(find_embedding_duplicates(table(spark, rows)), expected)
    assert find_embedding_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize("key_bits", [4, 16, 28])
def test_recall_at_threshold_across_key_lengths(key_bits):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((5_000, 64))
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.95)]
    )
    (sketches,) = hyperplanes.sketch(
        [pa.record_batch({"vector": vectors.tolist()})], seed=0
    )
    diff_bits = np.bitwise_xor(
        *np.array(sketches["sketch"].to_pylist()).reshape(2, 5_000, -1)
    )
    config = hyperplanes.build_lsh_config(0.95, key_bits, miss_chance=0.01, seed=0)
    shares_key = (~(diff_bits[:, None] & config.masks).any(axis=2)).any(axis=1)
    is_close = (
        np.bitwise_count(diff_bits.view(np.uint64)).sum(axis=1) <= config.max_differing
    )
    assert (shares_key & is_close).mean() >= 0.98


def test_query_matches_brute_force(spark, small_tables):
    rows = (
        spark.read.parquet(f"{small_tables}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    groups = brute_force_groups(np.array([row.embedding for row in rows]))
    assert_rows(
        embedding_duplicate_groups(spark, small_tables),
        [
            (rows[n].vec_id, n_links, rows[label].vec_id, kept)
            for n, n_links, label, kept in groups
        ],
    )
