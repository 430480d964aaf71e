"""Multi-source shortest paths, using node contraction to limit the number of iterations on long chains."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    size,
    struct,
    when,
)

from paysieve.functions.draws import random_bits
from paysieve.operators.skew import HotKeys
from paysieve.sources.workspace import ScratchSpace, materialize

# Contracting a node of degree three or less never adds more edges than it removes.
_MAX_BYPASSED_LINKS = 3


def find_nearest_sources(edge_list: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the `distance` and nearest `source` of each `node` reachable from `sources` via the two-column `edge_list`.

    Ties are broken by the lowest source ID. Each iteration relaxes the edges of nodes whose label improved, which
    converges quickly on dense graphs. It also contracts about a third of the low-degree nodes by adding shortcut
    edges, so chains, trees and cycles shrink geometrically during the search.
    """
    endpoints = edge_list.toDF("a", "b").filter("a <> b")
    edges = endpoints.selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "1 AS length"
    )
    labels = sources.toDF("node").selectExpr(
        "node", "0 AS distance", "node AS source", "true AS improved"
    )
    with ScratchSpace() as scratch:
        (edges, edge_count), labels, settled_distance = (
            scratch.store_counted(edges),
            scratch.store(labels),
            0,
        )
        for iteration in count():
            hot = HotKeys.find(edges, ["node"], row_count=edge_count)
            # No candidate distance is below the minimum among improved nodes, so these labels are final.
            settled_nodes = labels.filter(
                ~col("improved") & (col("distance") <= settled_distance)
            )
            contracted_edges, edge_count = scratch.store_counted(
                _bypass(edges, settled_nodes, hot, seed=iteration)
            )
            candidates = hot.join(
                edges.unionByName(contracted_edges),
                labels.filter("improved"),
                spread_by="target",
            )
            min_improved_distance = F.min(when(col("improved"), col("distance")))
            labels, settled_distance = scratch.store_measured(
                _merge_best_labels(labels, candidates), min_improved_distance
            )
            if settled_distance is None:
                return materialize(labels.drop("improved"))
            edges = contracted_edges
            scratch.release_all_but(edges, labels)


def _bypass(edges: DataFrame, spent: DataFrame, hot: HotKeys, seed: int) -> DataFrame:
    """Contract a random subset of low-degree nodes, and drop the outgoing edges of the settled nodes in `spent`.

    A contracted node's outgoing edges are replaced by shortcuts from its predecessors. It keeps its incoming edges,
    so its own distance is still computed.
    """
    numbered = edges.withColumn(
        "number", row_number().over(Window.partitionBy("target").orderBy("node"))
    )
    is_local_minimum = random_bits(seed, "bypass", "target") < F.min(
        random_bits(seed, "bypass", "node")
    )
    contracted_nodes = (
        numbered.filter(col("number") <= _MAX_BYPASSED_LINKS + 1)
        .groupBy("target")
        .agg(
            collect_list(struct("node", "length")).alias("ways_in"),
            is_local_minimum.alias("chosen"),
        )
        .filter(col("chosen") & (size("ways_in") <= _MAX_BYPASSED_LINKS))
        .select(col("target").alias("node"), "ways_in")
    )
    predecessors = contracted_nodes.union(spent.select("node", array()))
    identity_path = array(struct("node", lit(0).alias("length")))
    joined = hot.join(edges, predecessors, spread_by="target", how="left")
    paths = joined.select(
        explode(coalesce("ways_in", identity_path)).alias("way"), "target", "length"
    )
    min_length = F.min(col("way.length") + col("length")).alias("length")
    return (
        paths.filter("way.node <> target").groupBy("way.node", "target").agg(min_length)
    )


def _merge_best_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the minimum (distance, source) label per node. A candidate equal to the current label is not an improvement."""
    candidate_labels = candidates.selectExpr(
        "target AS node", "distance + length AS distance", "source", "improved"
    )
    current_labels = labels.withColumn("improved", lit(False))
    best_label = F.min(struct("distance", "source", "improved")).alias("best")
    return (
        current_labels.unionByName(candidate_labels)
        .groupBy("node")
        .agg(best_label)
        .select("node", "best.*")
    )
