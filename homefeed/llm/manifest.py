"""A Merkle manifest of a corpus, with one root hash and a compact inclusion proof per document.

Each language has its own tree of documents, and a top-level tree combines their roots (subroots).
Given a trusted root, a document can be verified without access to any other. Levels are built
bottom-up and stored as rows with parent pointers, which a recursive CTE traverses.

Hashes are SHA-256 in lowercase hex. A leaf hashes its fields, each serialised as '-' if null and as
'<byte count>:<value>' otherwise. An internal node hashes its children's concatenated hex digests.
Tables store digests as 32 raw bytes, which halves their shuffle size.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.numbers import floor_div
from homefeed.operators.joins import join_lookup, join_salted
from homefeed.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates_by_rank,
)
from homefeed.sinks.tables import empty_table, write_table
from homefeed.storage import ScratchTable, exists, materialize, resolve_output_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE = -1

_DIGEST_BYTES = 32
_SLICE_LEAVES = 64
_SLICES_AT_ONCE = 1 << 15
_ADDRESS_TYPE = "struct<tree: bigint, level: int, index: bigint>"
_NODE_SCHEMA = (
    f"node {_ADDRESS_TYPE}, parent {_ADDRESS_TYPE}, place int, digest binary, is_subroot boolean, "
    "first_leaf bigint, last_leaf bigint, children binary"
)

# Each step emits one row with that level's siblings. Accumulating the full list instead would
# reshuffle the lowest siblings at every level. LIMIT ALL disables Spark's recursive CTE row limit.
_MERKLE_PROOF_SQL = f"""
WITH RECURSIVE climb (record, slice, step, parent, place, siblings, folded, subroot, root) AS (
  SELECT record, slice, 0, parent, place, X'', presented,
         IF(is_subroot, digest, NULL), IF(parent IS NULL, digest, NULL)
  FROM {{starts}}
  UNION ALL
  SELECT /*+ MERGE(above) */ climb.record, climb.slice, climb.step + 1, above.parent, above.place,
         overlay(above.children, X'', {_DIGEST_BYTES} * climb.place + 1, {_DIGEST_BYTES}),
         unhex(sha2(lower(hex(
           overlay(above.children, climb.folded, {_DIGEST_BYTES} * climb.place + 1))), 256)),
         IF(above.is_subroot, above.digest, NULL), IF(above.parent IS NULL, above.digest, NULL)
  FROM climb JOIN {{nodes}} AS above ON above.node = climb.parent AND above.slice = climb.slice
)
SELECT record, step, siblings, subroot, root, IF(parent IS NULL, folded, NULL) AS folded_root
FROM climb LIMIT ALL
"""


class Manifest(NamedTuple):
    """Persisted Merkle trees. Each row has a `node` address, `digest`, `parent` address (null for
    the root), child index within that parent (`place`), and the range of leaves it covers.

    `leaves` also store `doc_id`, and internal `nodes` store the digests of their `children`.
    """

    leaves: DataFrame
    nodes: DataFrame

    def root(self) -> str | None:
        """Return the Merkle root as hex, or None if the corpus is empty."""
        all_nodes = self.leaves.unionByName(self.nodes, allowMissingColumns=True)
        root_row = (
            all_nodes.filter(F.col("parent").isNull()).select(_hex("digest")).first()
        )
        return root_row[0] if root_row else None


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = FIELDS,
    fan_out: int = 8,
) -> Manifest:
    """Hash each row's `fields` and write the trees to a new folder at `path` or to scratch storage.

    Leaves are sorted by `doc_id` within each language. Consecutive groups of `fan_out` nodes get a
    parent until one node remains; a trailing partial group gets one too, even if it has only one
    node. Subroots are combined the same way, in byte order of `lang`.

    Null languages and ids sort first. Ties on id are broken by digest, and duplicate rows each get
    a leaf. Null and empty fields hash differently. Texts are hashed in full and never shuffled.
    Empty input produces a manifest with no root. No single task sorts an entire language.
    """
    if fan_out < 2:
        raise ValueError("a node needs room for at least two children")
    folder = resolve_output_folder(docs.sparkSession, path)
    hashed_docs = ScratchTable(
        docs.select(
            F.struct("lang").alias("group"),
            "doc_id",
            _leaf_digest(fields).alias("digest"),
            F.monotonically_increasing_id().alias("record"),
        ),
        "hashed",
    )
    leaf_counts = hashed_docs.rows.groupBy("group").agg(F.count("*").alias("width"))
    running_aggs = {"tree": count_before(), "leaves_before": sum_before(F.col("width"))}
    trees = materialize(
        with_running_aggregates_by_rank(
            leaf_counts, [], ["group", "width"], running_aggs
        ),
        "trees",
    )
    n_trees, max_width = trees.agg(F.count("*"), F.zeroifnull(F.max("width"))).first()

    ranked = with_running_aggregates_by_rank(
        hashed_docs.rows,
        ["group"],
        ["doc_id", "digest", "record"],
        {"index": count_before()},
    )
    global_index = F.col("leaves_before") + F.col("index")
    leaves = join_lookup(ranked, trees, ["group"], "index").select(
        _address(F.col("tree"), F.lit(0), F.col("index")).alias("node"),
        "width",
        "digest",
        global_index.alias("first_leaf"),
        global_index.alias("last_leaf"),
        "doc_id",
    )
    level = write_table(
        _with_parent_address(leaves, fan_out, n_trees), f"{folder}/leaves"
    )
    hashed_docs.release()

    level_counter = count(1)

    def write_parent_level(children: DataFrame) -> DataFrame:
        parents = _with_parent_address(
            _build_parent_nodes(children, fan_out), fan_out, n_trees
        )
        return write_table(parents, f"{folder}/nodes/{next(level_counter)}")

    subroots = level.filter("is_subroot")
    for _ in range(_tree_height(max_width, fan_out)):
        level = write_parent_level(level.filter(~F.col("is_subroot")))
        subroots = subroots.unionByName(
            level.filter("is_subroot"), allowMissingColumns=True
        )
    level = subroots.withColumn("width", F.lit(n_trees))
    for _ in range(_tree_height(n_trees, fan_out)):
        level = write_parent_level(level)
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest that `build_manifest` wrote to `path`."""
    leaves = spark.read.parquet(f"{path}/leaves")
    if not exists(spark, f"{path}/nodes"):
        return Manifest(leaves, empty_table(spark, _NODE_SCHEMA))
    nodes = spark.read.schema(_NODE_SCHEMA).parquet(
        f"{path}/nodes", recursiveFileLookup=True
    )
    return Manifest(leaves, nodes)


def verify_documents(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify each document against the manifest using a Merkle inclusion proof.

    Returns one row per input row. `leaf`, `subroot`, `root` and `proof` are the manifest's values
    for that `doc_id`; the proof lists sibling digests by level, left to right. `folded_root` is the
    root recomputed from the current row and the proof, and `verified` is true if it equals `root`.

    If several leaves share the row's id (including null), the first with matching content is used,
    falling back to the first with that id. Ids missing from the manifest yield nulls and fail
    verification. Empty input gives empty output.
    """
    doc_leaves = materialize(_with_leaves(docs, manifest.leaves, fields), "starts")
    proof_steps = docs.sparkSession.sql(
        _MERKLE_PROOF_SQL,
        starts=doc_leaves.filter(F.col("digest").isNotNull()),
        nodes=materialize(_replicate_per_slice(manifest.nodes), "sliced-nodes"),
    )
    siblings = F.sort_array(F.collect_list(F.struct("step", "siblings")))["siblings"]
    root_aggs = (F.max(name).alias(name) for name in ("subroot", "root", "folded_root"))
    proofs = proof_steps.groupBy("record").agg(
        _concat_bytes(siblings).alias("proof"), *root_aggs
    )
    return doc_leaves.join(proofs, "record", "left").select(
        "doc_id",
        _hex("digest").alias("leaf"),
        _hex("subroot").alias("subroot"),
        _hex("root").alias("root"),
        F.regexp_extract_all(
            _hex("proof"), F.lit(f".{{{2 * _DIGEST_BYTES}}}"), 0
        ).alias("proof"),
        _hex("folded_root").alias("folded_root"),
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias(
            "verified"
        ),
    )


def _hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _concat_bytes(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))


def _leaf_digest(fields: Sequence[str]) -> Column:
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _digest(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed))
    )


def _address(tree: Column, level: Column, index: Column) -> Column:
    return F.struct(tree, level, index).cast(_ADDRESS_TYPE)


def _tree_height(n_leaves: int, fan_out: int) -> int:
    return next(height for height in count() if fan_out**height >= n_leaves)


def _with_parent_address(nodes: DataFrame, fan_out: int, n_trees: int) -> DataFrame:
    """Add `parent` and the child index `place`. `width` is the node count at that tree level."""
    tree, level, index = (F.col("node")[field] for field in ("tree", "level", "index"))
    is_subroot = (F.col("width") == 1) & (tree != TOP_TREE)
    same_tree_parent = _address(tree, level + 1, floor_div(index, fan_out))
    top_tree_parent = _address(F.lit(TOP_TREE), F.lit(1), floor_div(tree, fan_out))
    parent = F.when(F.col("width") > 1, same_tree_parent).when(
        is_subroot & (n_trees > 1), top_tree_parent
    )
    child_index = F.when(is_subroot, tree).otherwise(index) % fan_out
    return nodes.withColumns(
        {"parent": parent, "place": child_index.cast("int"), "is_subroot": is_subroot}
    )


def _build_parent_nodes(children: DataFrame, fan_out: int) -> DataFrame:
    ordered_digests = F.sort_array(F.collect_list(F.struct("place", "digest")))[
        "digest"
    ]
    parents = children.groupBy(F.col("parent").alias("node")).agg(
        floor_div(F.max("width") + fan_out - 1, fan_out).alias("width"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
        _concat_bytes(ordered_digests).alias("children"),
    )
    return parents.withColumn("digest", _digest(_hex("children")))


def _replicate_per_slice(nodes: DataFrame) -> DataFrame:
    """Replicate each node once per `slice` of the leaves it covers to avoid join skew.

    Every proof path ends at the root, so salting by slice limits each join key to one slice's rows.
    The explode runs in two stages so that the root's replicas aren't all generated by one task.
    """
    first_slice, last_slice = (
        floor_div(F.col(bound), _SLICE_LEAVES) for bound in ("first_leaf", "last_leaf")
    )
    chunks = nodes.withColumn(
        "from", F.explode(F.sequence(first_slice, last_slice, F.lit(_SLICES_AT_ONCE)))
    )
    slices = F.sequence(
        "from", F.least(F.col("from") + _SLICES_AT_ONCE - 1, last_slice)
    )
    replicas = chunks.repartition("node", "from").withColumn("slice", F.explode(slices))
    return replicas.drop("from", "first_leaf", "last_leaf")


def _with_leaves(
    docs: DataFrame, leaves: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Join each row to its leaf, adding a unique `record` id and current digest (`presented`)."""
    join_key = F.struct("doc_id").alias("id")
    records = materialize(
        docs.select(
            join_key,
            _leaf_digest(fields).alias("presented"),
            F.monotonically_increasing_id().alias("record"),
        ),
        "presented",
    )
    first_leaf = F.min(
        F.struct("first_leaf", "digest", "parent", "place", "is_subroot")
    )
    leaves_by_content = leaves.groupBy(
        join_key, F.col("digest").alias("presented")
    ).agg(first_leaf.alias("same"))
    leaves_by_id = leaves.groupBy(join_key).agg(first_leaf.alias("first"))
    with_content_match = join_salted(
        records, leaves_by_content, ["id", "presented"], "record", "left"
    )
    with_id_match = join_salted(
        with_content_match, leaves_by_id, ["id"], "record", "left"
    )
    resolved = with_id_match.withColumn("leaf", F.coalesce("same", "first"))
    return resolved.select("record", "id.doc_id", "presented", "leaf.*").withColumn(
        "slice", floor_div(F.col("first_leaf"), _SLICE_LEAVES)
    )
