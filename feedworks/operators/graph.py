"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This shrinks any
graph by a constant factor on average, so even a long chain takes only O(log n) iterations. Once at most
``spark.feedworks.finalGraphEdges`` edges remain, a single-task union-find replaces the remaining iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks import session
from feedworks.operators.lookup import enrich
from feedworks.scratch import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list with numeric or string ``src`` and ``dst`` columns.

    Returns ``node`` and ``component``, where the component ID is the ID of one of its nodes. Nodes that have only
    self-loops are omitted.
    """
    max_final_edges = session.limit(edges.sparkSession, session.FINAL_GRAPH_EDGES)
    edges = _normalize_edges(edges)
    contractions = []
    while edges.count() > max_final_edges:
        contraction = pin(_merge_targets(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = _normalize_edges(
            _relabel(pin(_relabel(edges, "src", contraction)), "dst", contraction)
        )
    labels = pin(_label_with_union_find(edges))
    for contraction in reversed(contractions):
        labels = pin(_relabel(contraction, "component", labels))
    return labels


def with_groups(members: DataFrame, edges: DataFrame, precedence: Column) -> DataFrame:
    """Add ``group_size`` and ``leader`` to each member, grouping by the connected component of its ``node``.

    The leader is the minimum value of ``precedence`` in the group. Several members may share a node.
    """
    labelled = _relabel(
        members.withColumn("component", F.col("node")),
        "component",
        connected_components(edges),
    )
    labelled = pin(labelled)
    groups = labelled.groupBy("component").agg(
        F.count("*").alias("group_size"), F.min(precedence).alias("leader")
    )
    return enrich(labelled, pin(groups), ["component"]).drop("component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return pin(ordered.filter(F.col("src") != F.col("dst")).distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("lot"), F.col(node).alias("node")
        )

    symmetric_edges = edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    min_hashes = symmetric_edges.groupBy("src").agg(
        F.min(hash_node("dst")).alias("neighbour")
    )
    return min_hashes.select(
        F.col("src").alias("node"),
        F.least("neighbour", hash_node("src"))["node"].alias("component"),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        enrich(df, lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        node_type = None
        for batch in batches:
            node_type = batch["src"].type
            for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
                parents[find_root(src)] = find_root(dst)
        if parents:
            nodes = list(parents)
            roots = [find_root(node) for node in nodes]
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, node_type),
                    "component": pa.array(roots, node_type),
                }
            )

    return edges.coalesce(1).mapInArrow(
        union_find, edges.toDF("node", "component").schema
    )
