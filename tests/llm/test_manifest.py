"""Test the manifest against list-based Merkle trees, using synthetic documents and edits."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from homefeed.llm import manifest as manifests
from homefeed.llm.manifest import (
    FIELDS,
    build_manifest,
    read_manifest,
    verify_documents,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc: dict) -> str:
    values = (doc[name] for name in FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_levels(nodes: list[str], fan_out: int) -> list[list[str]]:
    levels = [nodes]
    while len(level := levels[-1]) > 1:
        levels.append(
            [digest(*level[n : n + fan_out]) for n in range(0, len(level), fan_out)]
        )
    return levels


def build_merkle_proof(
    levels, index: int, node_hash: str, fan_out: int
) -> tuple[list[str], str]:
    proof = []
    for level in levels[:-1]:
        start = index - index % fan_out
        left = level[start:index]
        right = level[index + 1 : start + fan_out]
        proof = proof + left + right
        node_hash = digest(*left, node_hash, *right)
        index //= fan_out
    return proof, node_hash


def compute_expected_proofs(
    originals: list[dict], candidates: list[dict], fan_out: int = 8
) -> list[tuple]:
    def nulls_first(value):
        return value is not None, value.encode() if isinstance(value, str) else value

    trees, leaves_by_id = [], {}
    for lang in sorted({doc["lang"] for doc in originals}, key=nulls_first):
        leaves = [
            (doc["doc_id"], hash_leaf(doc)) for doc in originals if doc["lang"] == lang
        ]
        leaves.sort(key=lambda leaf: (nulls_first(leaf[0]), leaf[1]))
        for index, (doc_id, leaf) in enumerate(leaves):
            leaves_by_id.setdefault(doc_id, []).append((leaf, len(trees), index))
        trees.append(build_merkle_levels([leaf for _, leaf in leaves], fan_out))
    top_tree = build_merkle_levels([levels[-1][0] for levels in trees], fan_out)

    rows = []
    for doc in candidates:
        if doc["doc_id"] not in leaves_by_id:
            rows.append((doc["doc_id"], None, None, None, None, None, False))
            continue
        doc_hash = hash_leaf(doc)
        leaf, tree_index, index = min(
            leaves_by_id[doc["doc_id"]], key=lambda entry: entry[0] != doc_hash
        )
        subtree_proof, node_hash = build_merkle_proof(
            trees[tree_index], index, doc_hash, fan_out
        )
        top_proof, node_hash = build_merkle_proof(
            top_tree, tree_index, node_hash, fan_out
        )
        subroot = top_tree[0][tree_index]
        root = top_tree[-1][0]
        rows.append(
            (
                doc["doc_id"],
                leaf,
                subroot,
                root,
                subtree_proof + top_proof,
                node_hash,
                node_hash == root,
            )
        )
    return rows


def assert_proofs(original_df, candidate_df, manifest, fan_out=8):
    doc_lists = (
        [row.asDict() for row in df.collect()] for df in (original_df, candidate_df)
    )
    assert_rows(
        verify_documents(candidate_df, manifest),
        compute_expected_proofs(*doc_lists, fan_out),
    )


@pytest.mark.parametrize(
    ("joins", "fan_out"), [("shuffled", 3), ("broadcast", 8)], indirect=["joins"]
)
def test_proofs_across_tree_shapes_and_edge_case_rows(
    spark, monkeypatch, joins, fan_out
):
    monkeypatch.setattr(manifests, "_SLICE_LEAVES", 4)
    monkeypatch.setattr(manifests, "_SLICES_AT_ONCE", 5)
    doc_counts = {
        None: 3,
        "": 1,
        "Z": 8,
        "de": 9,
        "en": 65,
        "é": 2,
        "￿": 1,
        "😀": 1,
        "z": 64,
    }
    langs = [lang for lang, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n * 37 % 1009 - 500, generate_text(n, 5), lang, "web")
        for n, lang in enumerate(langs)
    ]
    rows += [
        (2000, None, "en", None),
        (2001, "", "en", ""),
        (2002, "字" * 500_000, "en", "-"),
    ]
    rows += [(2003, "twice", "de", "web")] * 2 + [(2003, "same id", "de", "web")]
    rows += [(None, "no id", "en", "web"), (None, "nor this", "de", "web")]
    original_df = documents(spark, rows)
    edited_text = F.when(F.col("doc_id") % 5 == 0, F.lit("edited")).otherwise(
        F.col("text")
    )
    candidate_df = documents(
        spark, [*rows, (3001, "new", "en", "web"), (2003, "forged", "de", "web")]
    )
    manifest = build_manifest(original_df, fan_out=fan_out)
    assert_proofs(
        original_df, candidate_df.withColumn("text", edited_text), manifest, fan_out
    )


@pytest.mark.parametrize("size", [0, 1, 9])
def test_empty_or_single_language_manifest_round_trips(spark, folder, size):
    docs_df = documents(spark, [(n, generate_text(n, 3)) for n in range(size)])
    build_manifest(docs_df, f"{folder}/manifest")
    loaded_manifest = read_manifest(spark, f"{folder}/manifest")
    levels = build_merkle_levels(
        [hash_leaf(row.asDict()) for row in docs_df.collect()], 8
    )
    assert loaded_manifest.root() == (levels[-1][0] if size else None)
    assert_proofs(docs_df, docs_df, loaded_manifest)


def test_verification_is_unaffected_by_cte_recursion_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "10")
    docs_df = documents(session, [(n, "text") for n in range(300)])
    assert (
        verify_documents(docs_df, build_manifest(docs_df)).filter("verified").count()
        == 300
    )
