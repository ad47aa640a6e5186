"""Near-duplicate detection with MinHash LSH, without materializing all pairs in a bucket.

1. Deduplicate documents with identical shingle sets into a single node.
2. Bucket together nodes whose signatures match in a band.
3. Compare each node with the pivot (minimum node id) of each of its buckets. This linear pass
   connects nearly all duplicates, regardless of cluster size.
4. Shared boilerplate creates hot buckets of dissimilar texts. Re-bucket those nodes by their rarest
   shingles (prefix filtering), which preserves every matching pair, and repeat the pivot pass.
5. Exhaustively search buckets that still contain multiple components, so no edge is lost: compare
   the nodes outside a bucket's largest component with all nodes in the bucket.

Comparisons run in tiles of bounded size, first on signatures and then on the full shingle sets.
Each tile emits only a spanning forest; large-star/small-star connected components merges them.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.llm import minhash
from homefeed.llm.batches import iter_rows
from homefeed.llm.text import text_hash, sanitise_text
from homefeed.operators.components import connected_components
from homefeed.operators.joins import broadcast_if_small, join_lookup
from homefeed.storage import ScratchTable, materialize

BLOCK_SHINGLES = 200_000
# Fixed memory and time overhead of a node in a tile, added to its shingle count.
_NODE_WEIGHT = 1000
# Exhaustive search is cheap if at most this many nodes are outside a bucket's largest component.
_SMALL_OUTSIDER_COUNT = 16
_POSTINGS_PER_BLOCK = 1024
_MEMBER_SCHEMA = (
    "tile bigint, band int, node bigint, component bigint, left boolean, right boolean"
)
_SKETCH_SCHEMA = "reach bigint, n_shingles bigint, signature binary"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_chance: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents transitively connected by at least `percent` Jaccard similarity.

    Returns one row per input row: `doc_id` (an integer), `n_shingles`, `component_id` (the minimum
    id in its cluster), `kept` (whether `component_id` equals `doc_id`) and `text_hash`.

    Shingles are the distinct n-grams of `shingle_words` words after ASCII lowercasing. A shorter
    text forms a single shingle. Null or blank texts have no shingles and never match; rows with
    null ids never match either. Rows sharing an id are treated as one document with the edges of
    all its texts. Texts are never truncated. Empty input gives empty output.

    Sets are considered equal if all their 64-bit shingle hashes match; every other edge is verified
    on the actual words. The false negative rate for a pair exactly at the threshold is about
    `miss_chance`. Each tile holds texts totalling about twice `block_shingles` shingles.
    """
    scheme = minhash.build_minhash_config(shingle_words, percent, miss_chance)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_hash(), sanitise_text().alias("text")
    )
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: minhash.sketch(batches, scheme),
            "doc_id bigint, text_hash bigint,"
            " n_shingles bigint, set_digest binary, signature binary",
        ),
        "sketches",
    )
    # Equal digests imply equal signatures, so grouping by both gives the same groups.
    distinct_sets = materialize(
        sketches.dropna(subset=["doc_id", "set_digest"])
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")),
        "classes",
    )
    nodes = distinct_sets.select("node", "n_shingles", "signature")
    members = _bucket_members(nodes, scheme)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _links_within(tiles, nodes, texts, scheme)

    duplicates = distinct_sets.filter(F.col("copies") > 1).select(
        "set_digest", F.col("node").alias("other")
    )
    exact_matches = join_lookup(
        sketches.dropna(subset=["doc_id"]), duplicates, ["set_digest"], "doc_id"
    )
    initial_edges = find_edges(_pivot_tiles(members, block_shingles)).unionByName(
        exact_matches.select(F.col("doc_id").alias("node"), "other")
    )
    components = materialize(connected_components(initial_edges), "components")
    unresolved = _unresolved_bucket_members(members, components)
    is_hot_bucket = F.col("outsiders") > _SMALL_OUTSIDER_COUNT
    if not unresolved.filter(is_hot_bucket).isEmpty():
        hot_nodes = (
            unresolved.filter(is_hot_bucket).select("node", "component").distinct()
        )
        rebucketed = _rare_shingle_members(
            materialize(hot_nodes, "crowd"), texts, scheme
        )
        prefix_edges = find_edges(_pivot_tiles(rebucketed, block_shingles))
        if not prefix_edges.isEmpty():
            all_edges = prefix_edges.union(components)
            components = materialize(connected_components(all_edges), "components")
        members = (
            unresolved.filter(~is_hot_bucket)
            .select(rebucketed.columns)
            .union(rebucketed)
        )
        unresolved = _unresolved_bucket_members(members, components)
    remaining_edges = find_edges(_remaining_tiles(unresolved, block_shingles))
    merged = connected_components(remaining_edges).toDF("component", "merged")

    rows = sketches.select(
        "doc_id", "n_shingles", "text_hash", F.col("doc_id").alias("node")
    )
    labelled = join_lookup(
        _with_component(rows, components), merged, ["component"], "node", "left"
    )
    component = F.coalesce("merged", "component")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _bucket_members(nodes: DataFrame, scheme: minhash.MinHashConfig) -> DataFrame:
    """Return one row per LSH bucket and node, excluding the bucket's `pivot` (minimum node id)."""
    band_bytes = 2 * scheme.band_rows
    bucket_keys = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(scheme.bands)
    )
    banded = nodes.select(
        "node",
        (F.col("n_shingles") + _NODE_WEIGHT).alias("weight"),
        F.col("n_shingles").alias("reach"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1), "buckets")
    joined = join_lookup(banded, shared_buckets, ["bucket"], "node")
    return materialize(joined.filter(F.col("node") != F.col("pivot")), "members")


def _rare_shingle_members(
    hot_nodes: DataFrame, texts: DataFrame, scheme: minhash.MinHashConfig
) -> DataFrame:
    """Re-bucket `hot_nodes` by prefix filtering, so every cross-component match shares a bucket.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by each set's
    suffix length from their first common shingle (`reach`). A node therefore only needs buckets for
    shingles whose bound can meet the threshold (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008), which prunes boilerplate. Shingles with identical posting lists
    share a bucket. Each bucket's `pivot` is its shortest text, which is the easiest to match.
    """
    postings = ScratchTable(_postings_by_block(hot_nodes, texts, scheme), "holders")
    shingle_stats = postings.rows.groupBy("shingle").agg(
        F.sum(F.size("texts")).alias("holders"),
        F.bit_xor("mark").alias("bucket"),
        (F.min("least") < F.max("greatest")).alias("is_shared"),
    )
    shared_shingles = ScratchTable(
        shingle_stats.filter("is_shared").drop("is_shared"), "shared"
    )
    shared_postings = join_lookup(
        postings.rows, shared_shingles.rows, ["shingle"], "block"
    )
    shingle_counts = shared_postings.groupBy(
        "block", "holders", "bucket", "texts"
    ).count()
    prefixes = materialize(
        _filter_by_overlap_bound(shingle_counts, scheme.percent), "rare"
    )
    postings.release()
    shared_shingles.release()

    size = F.col("n_shingles")
    overlap_bound = F.col("reach")
    pivots = prefixes.groupBy("bucket").agg(
        F.min(F.struct("n_shingles", "node")).alias("shortest")
    )
    joined = join_lookup(prefixes, materialize(pivots, "pivots"), ["bucket"], "node")
    members = joined.filter(
        minhash.meets_jaccard_threshold(
            overlap_bound, size + F.col("shortest.n_shingles"), scheme
        )
    )
    non_pivots = members.filter(F.col("node") != F.col("shortest.node")).select(
        "bucket",
        "node",
        "reach",
        (size + _NODE_WEIGHT).alias("weight"),
        F.lit(0).alias("band"),
        F.col("shortest.node").alias("pivot"),
    )
    return materialize(non_pivots, "members")


def _filter_by_overlap_bound(shingle_counts: DataFrame, percent: int) -> DataFrame:
    """Keep each text's buckets where its overlap bound (`reach`) is at least `percent` of its size.

    Each row of `shingle_counts` gives the `count` of shingles that some `texts` in a block have in
    a bucket. Rows are streamed in descending frequency order, with a running count for each text in
    the block. Boilerplate only increments those counts, and is never shuffled or sorted per text.
    """
    names = ["bucket", "node", "n_shingles", "reach"]

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_pylist() for column in batch.columns[:3]), batch["texts"]
            )
        )
        for _, block_rows in groupby(rows, lambda row: row[0]):
            bounds = Counter()
            for _, bucket, count, texts in block_rows:
                fields = (field.to_pylist() for field in texts.values.flatten())
                for node, text_key, size in zip(*fields):
                    overlap_bound = bounds[node, text_key] = (
                        bounds[node, text_key] + count
                    )
                    if 100 * overlap_bound >= percent * size:
                        yield bucket, node, size, overlap_bound

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = iter_members(batches)
        while rows := list(islice(members, 10_000)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], names
            )

    ordered = shingle_counts.repartition("block").sortWithinPartitions(
        "block", F.desc("holders"), "bucket"
    )
    schema = ", ".join(f"{name} bigint" for name in names)
    return ordered.select("block", "bucket", "count", "texts").mapInArrow(
        process_partition, schema
    )


def _postings_by_block(
    hot_nodes: DataFrame, texts: DataFrame, scheme: minhash.MinHashConfig
) -> DataFrame:
    """Build an inverted index from `shingle` to `texts` for each bounded `block` of `hot_nodes`.

    A boilerplate shingle then takes one row per block instead of one per text. `mark` is a hash of
    the posting list's nodes; `least` and `greatest` are their minimum and maximum component ids.
    """
    node_texts = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(hot_nodes), "node"
    )
    shingle_sets = node_texts.mapInArrow(
        lambda batches: minhash.hash_shingle_batches(batches, scheme),
        "node bigint, text_hash bigint, component bigint, shingles array<bigint>",
    )
    posting = F.struct(
        "node", "text_hash", F.size("shingles").cast("bigint").alias("n_shingles")
    )
    block_id = F.pmod(
        F.xxhash64("node"), F.lit(hot_nodes.count() // _POSTINGS_PER_BLOCK + 1)
    )
    postings = shingle_sets.withColumns({"text": posting, "block": block_id}).select(
        "text", "block", "component", F.explode("shingles").alias("shingle")
    )
    return postings.groupBy("shingle", "block").agg(
        F.sort_array(F.collect_set("text")).alias("texts"),
        F.bit_xor(F.xxhash64("text.node")).alias("mark"),
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
    )


def _block_id(weight: str, block_shingles: int) -> Column:
    """Hash-partition nodes into blocks of bounded weight, given their total in column `weight`."""
    return F.pmod(F.xxhash64("node"), _block_count(weight, block_shingles))


def _block_count(weight: str, block_shingles: int) -> Column:
    return F.ceil(F.col(weight) / block_shingles)


def _pivot_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that each compare a pivot with one block of the other nodes in its buckets."""
    pairs = materialize(members.select("pivot", "node", "weight").distinct(), "pairs")
    totals = materialize(
        pairs.groupBy("pivot").agg(F.sum("weight").alias("total")), "totals"
    )

    def build_side(rows: DataFrame, node_col: str, is_pivot: bool) -> DataFrame:
        return rows.select(
            F.xxhash64("pivot", "block").alias("tile"),
            F.lit(0).alias("band"),
            F.col(node_col).alias("node"),
            F.col(node_col).alias("component"),
            F.lit(is_pivot).alias("left"),
            F.lit(not is_pivot).alias("right"),
            F.lit(None).cast("bigint").alias("reach"),
        )

    non_pivots = join_lookup(pairs, totals, ["pivot"], "node")
    non_pivots = non_pivots.withColumn("block", _block_id("total", block_shingles))
    pivots = totals.withColumn(
        "block", _explode_range(_block_count("total", block_shingles))
    )
    return build_side(pivots, "pivot", True).unionByName(
        build_side(non_pivots, "node", False)
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, excluding pivots, which were already compared.

    Adds the bucket's `total` weight, its largest component by weight (`main`), and the weight
    (`outside`) and count (`outsiders`) of the nodes outside that component.
    """
    labelled = _with_component(members, components)
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("nodes")
    )
    largest = F.max(F.struct("weight", "component", "nodes"))
    total_weight = F.sum("weight")
    bucket_stats = component_stats.groupBy("bucket").agg(
        largest.alias("main"),
        total_weight.alias("total"),
        (total_weight - largest["weight"]).alias("outside"),
        (F.sum("nodes") - largest["nodes"]).alias("outsiders"),
    )
    unresolved_buckets = materialize(
        bucket_stats.filter(F.col("outsiders") > 0), "mixed"
    )
    return materialize(
        join_lookup(labelled, unresolved_buckets, ["bucket"], "node"), "unsettled"
    )


def _remaining_tiles(unresolved: DataFrame, block_shingles: int) -> DataFrame:
    """Tile the comparisons between nodes outside a bucket's largest component and all its nodes."""
    left_members = unresolved.filter(
        F.col("component") != F.col("main.component")
    ).select(
        "*",
        _block_id("outside", block_shingles).alias("row"),
        _explode_range(_block_count("total", block_shingles)).alias("column"),
        F.lit(True).alias("left"),
    )
    right_members = unresolved.select(
        "*",
        _explode_range(_block_count("outside", block_shingles)).alias("row"),
        _block_id("total", block_shingles).alias("column"),
        F.lit(False).alias("left"),
    )
    # A node on both sides of a tile is emitted once, with both `left` and `right` set.
    is_on_both_sides = (
        (F.col("component") != F.col("main.component"))
        & (F.col("row") == _block_id("outside", block_shingles))
        & (F.col("column") == _block_id("total", block_shingles))
    )
    return left_members.unionByName(right_members.filter(~is_on_both_sides)).select(
        F.xxhash64("bucket", "row", "column").alias("tile"),
        "band",
        "node",
        "component",
        "left",
        (~F.col("left") | is_on_both_sides).alias("right"),
        "reach",
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))


def _links_within(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, scheme: minhash.MinHashConfig
) -> DataFrame:
    """Find edges (`node`, `other`) between components. Only candidates' texts are shuffled."""
    candidates = ScratchTable(
        _map_tiles(
            tiles.join(nodes, "node").withColumn(
                "reach", F.least("reach", "n_shingles")
            ),
            lambda tile: (member[:-1] for member in minhash.suspects(tile, scheme)),
            f"{_MEMBER_SCHEMA}, {_SKETCH_SCHEMA}",
        ),
        "suspects",
    )
    node_ids = broadcast_if_small(candidates.rows.select("node").distinct())
    node_texts = texts.select(F.col("doc_id").alias("node"), "text").join(
        node_ids, "node", "semi"
    )
    edges = _map_tiles(
        candidates.rows.join(node_texts, "node"),
        lambda tile: minhash.verify_links(tile, scheme),
        "node bigint, other bigint",
    )
    materialized_edges = materialize(edges, "links")
    candidates.release()
    return materialized_edges


def _map_tiles(
    members: DataFrame,
    func: Callable[[list[minhash.TileMember]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile. Most tiles are tiny, so many share one Arrow batch."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = {
        "int": pa.int32(),
        "bigint": pa.int64(),
        "boolean": pa.bool_(),
        "binary": pa.binary(),
    }
    arrow_types = [types[field.split()[1]] for field in schema.split(", ")]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            (minhash.TileMember(*row) for row in iter_rows(batches)),
            lambda row: row.tile,
        )
        results = (row for _, tile in tiles for row in func(list(tile)))
        while rows := list(islice(results, 10_000)):
            yield pa.record_batch(list(map(pa.array, zip(*rows), arrow_types)), names)

    columns = [name for name in minhash.TileMember._fields if name in members.columns]
    ordered = (
        members.select(columns).repartition("tile").sortWithinPartitions("tile", "node")
    )
    return ordered.mapInArrow(process_partition, schema)
