"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration points
nodes at smaller nodes in their component without adding edges, so a path of n nodes converges in
about log n iterations. Edges are directed from a `node` to a smaller `parent`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.operators.joins import join_salted, salt, with_group_aggregates
from homefeed.storage import ScratchTable


def links_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Build edges (`node`, `other`) connecting all nodes that share a `key`.

    Emits at most one edge per node and key. Each key is salted into buckets: nodes link to the
    minimum node of their bucket (its leader), and leaders link to the minimum leader.
    """
    node, leader = F.col("node"), F.col("leader")
    bucket_window = Window.partitionBy("key", salt(node))
    leader_window = Window.partitionBy("key", F.when(node != leader, salt(node)))
    return (
        node_keys.select("key", "node")
        .distinct()
        .withColumn("leader", F.min(node).over(bucket_window))
        .select("node", F.min(leader).over(leader_window).alias("other"))
        .filter(node != F.col("other"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with its `component`, the minimum node reachable from it.

    `links` must have `node` and `other` columns of the same orderable type.
    """
    directed_edges = links.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    edge_table = ScratchTable(directed_edges.distinct(), "edges")
    while not _is_star_forest(edge_table.rows):
        previous = edge_table
        edge_table = ScratchTable(_small_star(_large_star(edge_table.rows)), "edges")
        previous.release()
    edges = edge_table.rows
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined = join_salted(
        edges.withColumnRenamed("parent", "via"), grandparents, ["via"], "node", "left"
    )
    return joined.select("node", F.coalesce("least", "via").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], "parent", {"least": (F.min, F.col("parent"))}
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("node").alias("end"), F.lit(True).alias("has_parent")),
                F.struct(
                    F.col("parent").alias("end"), F.lit(False).alias("has_parent")
                ),
            )
        )
    )
    not_converged = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
