"""Graph algorithms on memberships, where nodes are adjacent if they share a group.

Pairwise edges are never materialized, since a group of n nodes implies O(n^2) of them. The cost is linear in the
number of memberships.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import KeySkewProfile, skew_join
from tillhouse.operators.keys import generate_unique_key
from tillhouse.sources.scratch import materialize, release_materialized

# Checkpoint interval for PageRank scores. Iterations between checkpoints share their scans of the graph.
ITERATIONS_PER_CHECKPOINT = 4


def build_membership_edges(
    memberships: DataFrame, node: str, group: Sequence[str]
) -> DataFrame:
    """Build ``(node, parent)`` edges from every member of a group to the group's minimum node."""
    min_nodes_df = memberships.groupBy(*group).agg(F.min(node).alias("parent"))
    return skew_join(memberships, min_nodes_df, group).select(
        F.col(node).alias("node"), "parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the minimum node in its component.

    ``edges`` has two columns of any orderable type. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds edges, and
    together they shorten paths geometrically. The loop ends when the edges form a star forest.
    """
    endpoint_cols = edges.columns
    current_df = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    current_df = materialize(
        current_df.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(current_df):
        previous_df = current_df
        large_star_df = materialize(_large_star(current_df))
        current_df = materialize(_small_star(large_star_df))
        release_materialized(previous_df, large_star_df)
    return current_df.withColumnRenamed("parent", "root")


def label_components(
    nodes: DataFrame, node: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add the minimum node of each row's component as ``label_col``. Isolated nodes are labelled with their own id."""
    roots_df = connected_components(edges).toDF(node, label_col)
    return skew_join(nodes, roots_df, [node], "left").withColumn(
        label_col, F.coalesce(label_col, node)
    )


def _min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    joined_df = skew_join(edges, _min_parents(edges, "parent"), ["parent"], "left")
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    joined_df = skew_join(edges, _min_parents(edges, "node"), ["node"])
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()


def page_rank(
    memberships: DataFrame, node: str, group: str, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank as ``(node, score)``, weighting each edge by the number of groups its nodes share.

    ``memberships`` must be distinct and cheap to rescan, with a positive numeric ``group`` and a ``size`` of
    at least 2. Each node contributes ``score / degree`` per edge. Each group sums its members' contributions
    and sends the total to all of them. That total includes a node's own contribution, so every node also
    gets a singleton group whose negative ``weight`` cancels it out.
    """
    singleton_groups_df = materialize(
        memberships.groupBy(node)
        .agg(F.sum(F.col("size") - 1).alias("degree"), (-F.count("*")).alias("weight"))
        .withColumn(group, -generate_unique_key())
    )
    input_groups_df = skew_join(
        memberships.select(node, group),
        singleton_groups_df.select(node, "degree"),
        [node],
    )
    members_df = materialize(
        input_groups_df.withColumn("weight", F.lit(1)).unionByName(singleton_groups_df)
    )
    out_edges_df = members_df.drop("weight")
    in_edges_df = members_df.drop("degree")
    node_skew = KeySkewProfile(out_edges_df, [node])
    group_skew = KeySkewProfile(in_edges_df, [group])

    uniform_score = 1 / max(singleton_groups_df.count(), 1)
    contribution_sum = F.sum(F.col("score") / F.col("degree")).alias("offered")
    updated_score = (
        (1 - damping) * uniform_score
        + damping * F.sum(F.col("offered") * F.col("weight"))
    ).alias("score")
    scores_df = checkpoint_df = singleton_groups_df.select(
        node, F.lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        contributions_df = (
            skew_join(out_edges_df, scores_df, [node], spread=node_skew)
            .groupBy(group)
            .agg(contribution_sum)
        )
        scores_df = (
            skew_join(in_edges_df, contributions_df, [group], spread=group_skew)
            .groupBy(node)
            .agg(updated_score)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
            release_materialized(checkpoint_df)
            checkpoint_df = scores_df
    return scores_df
