"""Near-duplicate detection for embeddings, without enumerating all pairs in a group.

1. Identical vectors are collapsed into one node, and each node gets a sketch of hyperplane signs.
2. In each of several LSH tables, nodes that match on a subset of sketch bits share a bucket. Key
   length grows with the input, so buckets of unrelated vectors stay small.
3. An oversized bucket suggests a cluster of near-duplicates. The nodes within half the threshold
   angle of its centroid form a core: any two are linked, so they are counted without comparison.
4. All other pairs in a bucket are compared in tiles of bounded size, first by sketch and then by
   exact cosine similarity. Only the vectors of candidates are shuffled for this step.
5. Each tile returns link counts and a spanning forest, and star contraction merges the forests.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.functions.json_text import prevent_filter_pushdown
from homefeed.functions.numbers import is_positive
from homefeed.llm import hyperplanes
from homefeed.llm.batches import iter_groups
from homefeed.operators.components import connected_components
from homefeed.operators.joins import join_lookup, with_group_aggregates
from homefeed.sinks.tables import empty_table
from homefeed.storage import materialize

BUCKET_ROWS = 128
_BUCKETS_PER_BLOCK = 3
_TILES_PER_BATCH = 64
# Well above cosine rounding error, so that rounding never puts a node in a core.
_CORE_MARGIN = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_chance: float = 1e-4,
    bucket_rows: int = BUCKET_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Group rows transitively linked by an `embedding` cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id` (an integer), `n_links` (the number of other rows
    directly linked to it), `component_id` (the minimum id in its group) and `kept` (whether that is
    its own id). Other columns are ignored.

    Similarities are computed in double precision, and no link falls below the threshold. A pair
    exactly at the threshold is missed with probability at most `miss_chance`, regardless of input
    size, and more similar pairs far less often. Cost is linear for a group of exact or very close
    duplicates. It is quadratic, in bounded tiles, only for a cluster whose spread is comparable to
    the threshold.

    Null, empty and zero vectors, vectors with a null or non-finite component, and rows with a null
    id are never linked. Neither are vectors of different dimensions. Rows with duplicate ids are
    counted separately. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "the threshold must lie in (0, 1], and the chance of a miss in (0, 1)"
        )
    vec_id = F.col("vec_id").cast("bigint")
    vector = F.col("embedding")
    is_valid = vec_id.isNotNull() & _is_valid_vector(vector)
    content_hash = F.when(is_valid, F.unhex(F.sha2(vector.cast("string"), 256))).alias(
        "content"
    )
    rows = embeddings.select(
        vec_id.alias("vec_id"), content_hash, vector.alias("vector")
    )

    nodes = _build_sketch_nodes(rows, seed)
    key_bits = max(1, math.ceil(math.log2(max(1, nodes.count()) / bucket_rows)))
    scheme = hyperplanes.build_lsh_config(threshold, key_bits, miss_chance, seed)
    block_rows = _BUCKETS_PER_BLOCK * bucket_rows
    bucket_sizes = (
        _assign_buckets(nodes, scheme).groupBy("bucket").agg(F.count("*").alias("size"))
    )
    oversized = materialize(bucket_sizes.filter(F.col("size") > block_rows), "crowded")

    cores = _find_dense_cores(nodes, oversized, scheme)
    members = nodes.join(cores, "node", "left").select(
        "node", "dimension", "sketch", F.coalesce("core", "node").alias("core")
    )
    tiles = _assign_tiles(_assign_buckets(members, scheme), oversized, block_rows)
    core_links = cores.withColumnRenamed("core", "other")
    links = materialize(
        _links_within(tiles, nodes, scheme).unionByName(core_links), "links"
    )

    groups = _build_duplicate_groups(nodes, links)
    labelled = join_lookup(rows.drop("vector"), groups, ["content"], "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return labelled.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    return (F.size(F.array_compact(vector)) == F.size(vector)) & is_positive(
        _max_abs(vector)
    )


def _max_abs(vector: Column) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")


def _dot(first: Column | str, second: Column | str) -> Column:
    products = F.zip_with(first, second, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _l2_normalise(rows: DataFrame, column: str) -> DataFrame:
    """Scale vectors to unit length in two steps to avoid overflow. Zero vectors become all nulls."""
    for scale in (_max_abs(F.col(column)), F.sqrt(_dot(column, column))):
        scaled = F.transform(column, lambda value: F.try_divide(value, "scale"))
        rows = rows.withColumn("scale", prevent_filter_pushdown(scale)).withColumn(
            column, scaled
        )
    return rows.drop("scale")


def _build_sketch_nodes(rows: DataFrame, seed: int) -> DataFrame:
    """Return one row per distinct vector, with its `node` id, `copies`, `least_id` and `sketch`."""
    distinct = (
        rows.dropna(subset="content")
        .groupBy("content", "vector")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "dimension": F.size("vector")}
        )
    )
    schema = f"{distinct.schema.toDDL()}, sketch array<bigint>"
    sketched = distinct.mapInArrow(
        lambda batches: hyperplanes.sketch(batches, seed), schema
    )
    return materialize(sketched, "nodes")


def _assign_buckets(nodes: DataFrame, scheme: hyperplanes.LshConfig) -> DataFrame:
    """Explode each node into one row per LSH `table`, with its `bucket` in that table."""
    masks = F.from_json(
        F.lit(json.dumps(scheme.masks.tolist())), "array<array<bigint>>"
    )
    key = (
        F.col("sketch")[n].bitwiseAND(F.col("mask")[n])
        for n in range(hyperplanes.SKETCH_WORDS)
    )
    exploded = nodes.select("*", F.posexplode(masks).alias("table", "mask"))
    return exploded.withColumn("bucket", F.xxhash64("table", "dimension", *key)).drop(
        "mask"
    )


def _find_dense_cores(
    nodes: DataFrame, oversized: DataFrame, scheme: hyperplanes.LshConfig
) -> DataFrame:
    """Return each core `node`, its core's minimum node as `core`, and its `n_links` in that core.

    A hyperplane may split a cluster, but the cluster's largest bucket contains nearly all of it.
    Each node votes for its own largest bucket, then adopts the most common vote in that bucket.
    """
    if oversized.isEmpty():
        return empty_table(
            nodes.sparkSession, "node bigint, core bigint, n_links bigint"
        )
    bucketed = _assign_buckets(nodes, scheme).select("node", "bucket")
    members = join_lookup(bucketed, oversized, ["bucket"], "node")
    largest = F.max(F.struct("size", "bucket"))["bucket"]
    top_buckets = members.groupBy("node").agg(
        largest.alias("home"), F.count("*").alias("crowds")
    )
    top_buckets = materialize(top_buckets, "homes")
    votes = members.join(top_buckets, "node").groupBy("bucket", "home").count()
    top_votes = votes.groupBy("bucket").agg(F.max(F.struct("count", "home"))["home"])
    clusters = join_lookup(
        top_buckets,
        materialize(top_votes.toDF("home", "swarm"), "majorities"),
        ["home"],
        "node",
    )
    clustered = clusters.join(nodes, "node").select(
        "swarm", "node", "copies", "crowds", "vector"
    )
    unit_vectors = materialize(_l2_normalise(clustered, "vector"), "directions")

    half_angle_cosine = math.sqrt((1 + scheme.threshold) / 2)
    inliers = join_lookup(
        unit_vectors, _cluster_centroids(unit_vectors), ["swarm"], "node"
    ).filter(_dot("vector", "centre") >= half_angle_cosine + _CORE_MARGIN)
    aggs = {"core": (F.min, F.col("node")), "core_copies": (F.sum, F.col("copies"))}
    cores = with_group_aggregates(
        inliers.select("swarm", "node", "copies"), ["swarm"], "node", aggs
    )
    n_links = (F.col("core_copies") - F.col("copies")).alias("n_links")
    return materialize(cores.select("node", "core", n_links), "cores")


def _cluster_centroids(unit_vectors: DataFrame) -> DataFrame:
    """Compute each cluster's unit centroid, weighting nodes by oversized bucket count (`crowds`).

    A true member is in an oversized bucket in most tables, an unrelated node in only one or two.
    """
    elements = unit_vectors.select(
        "swarm", "crowds", F.posexplode("vector").alias("axis", "value")
    )
    weighted_sum = F.sum(F.col("crowds") * F.col("value")).alias("value")
    sums = elements.groupBy("swarm", "axis").agg(weighted_sum)
    sum_vector = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    centroids = sums.groupBy("swarm").agg(sum_vector.alias("centre"))
    return materialize(_l2_normalise(centroids, "centre"), "centres")


def _assign_tiles(
    members: DataFrame, oversized: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each bucket's members to `tile`s so that each pair not sharing a core is compared once.

    A normal bucket is a single tile. An oversized bucket is split into blocks, with those of its
    largest core last, and each tile pairs a block outside that core with itself or a later block.
    `side` is -1 or 1 for the two blocks of a tile, and 0 for a single-block tile.
    """
    counts = (
        join_lookup(members, oversized, ["bucket"], "node")
        .groupBy("bucket", "core")
        .count()
    )
    largest = F.max(F.struct("count", "core"))
    splits = counts.groupBy("bucket").agg(
        largest["core"].alias("main_core"),
        F.ceil((F.sum("count") - largest["count"]) / block_rows).alias("outer_blocks"),
        F.ceil(largest["count"] / block_rows).alias("core_blocks"),
    )
    joined = join_lookup(
        members, materialize(splits, "cuts"), ["bucket"], "node", "left"
    )
    n_outer = F.coalesce("outer_blocks", F.lit(1))
    n_core = F.zeroifnull("core_blocks")
    in_core = F.col("core").eqNullSafe(F.col("main_core"))
    salt = F.xxhash64("node")
    block = F.col("block")
    other = F.col("other_block")
    last_block = F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    return (
        joined.filter(n_outer > 0)
        .withColumn(
            "block",
            F.when(in_core, n_outer + F.pmod(salt, n_core)).otherwise(
                F.pmod(salt, n_outer)
            ),
        )
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block))
        )
        .select(
            F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)).alias(
                "tile"
            ),
            F.signum(block - other).cast("tinyint").alias("side"),
            "table",
            "node",
            "core",
            "sketch",
        )
    )


def _links_within(
    tiles: DataFrame, nodes: DataFrame, scheme: hyperplanes.LshConfig
) -> DataFrame:
    candidates = _map_tiles(
        tiles, lambda tile: hyperplanes.suspects(tile, scheme), tiles.schema
    )
    return _map_tiles(
        candidates.join(nodes.select("node", "copies", "vector").hint("merge"), "node"),
        lambda tile: hyperplanes.verify_links(tile, scheme),
        "node bigint, other bigint, n_links bigint",
    )


def _map_tiles(
    members: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = filter(None, map(func, iter_groups(batches, "tile")))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_partition, schema)
    )


def _build_duplicate_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `content`, `n_links` and `component_id` for each vector with a duplicate or a link."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (
        nodes.join(degrees.join(connected_components(links), "node"), "node", "left")
        .select(
            "content",
            "least_id",
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    aggs = {"component_id": (F.min, F.col("least_id"))}
    labelled = with_group_aggregates(linked, ["component"], "content", aggs)
    return materialize(labelled.select("content", "n_links", "component_id"), "groups")
