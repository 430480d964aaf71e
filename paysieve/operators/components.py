"""Connected components for graphs of any size and topology."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct

from paysieve.functions.draws import random_bits
from paysieve.functions.literals import create_empty_df
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.sources.workspace import ScratchSpace, materialize

# Maximum number of hops from a node to its leader. Each iteration contracts a chain to about 2/7 of its length.
_MERGE_RADIUS = 3


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in a two-column `edge_list`, ignoring self-loops.

    A component's id is that of an arbitrary member. Each iteration ranks the nodes in a new random order and relabels
    every node with its leader, the lowest-ranked node nearby. This contracts the graph by a constant factor, so even a
    long chain needs few iterations (based on Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    edges = pairs.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    contractions = []
    components = create_empty_df(edge_list.sparkSession, edges.schema).toDF(
        "node", "component"
    )
    with ScratchSpace() as scratch:
        for iteration in count():
            edges, num_edges = scratch.store_counted(edges.distinct())
            scratch.release_all_but(edges)
            if not num_edges:
                break
            hot_keys = HotKeys.find(edges, ["node"], row_count=num_edges)
            leaders = materialize(_find_local_leaders(edges, hot_keys, seed=iteration))
            contractions.append((leaders, num_edges))
            # Edges are stored in both directions, so two rounds of relabeling one end and reversing relabel both ends.
            for _ in range(2):
                edges = hot_keys.join(edges, leaders, spread_by="other").selectExpr(
                    "other AS node", "leader AS other"
                )
            edges = edges.filter("node <> other")

    # Unwind the contractions, assigning each node its leader's component.
    for leaders, num_edges in reversed(contractions):
        leader_components = components.toDF("leader", "component")
        joined = salted_join(
            leaders,
            leader_components,
            ["leader"],
            spread_by="node",
            how="left",
            row_count=num_edges,
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _find_local_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Return the `leader` of each `node`: the lowest-ranked node within `_MERGE_RADIUS` hops."""
    ranked = [
        struct(random_bits(seed, "rank", end).alias("rank"), col(end).alias("id"))
        for end in edges.columns
    ]
    min_ranks = edges.groupBy("node").agg(F.min(least(*ranked)).alias("best"))
    for _ in range(_MERGE_RADIUS - 1):
        propagated = hot_keys.join(edges, min_ranks, spread_by="other")
        min_ranks = propagated.groupBy(col("other").alias("node")).agg(
            F.min("best").alias("best")
        )
    return min_ranks.selectExpr("node", "best.id AS leader")
