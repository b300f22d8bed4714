"""Group related sets and find the cores of large groups, whose links can be inferred without pairwise comparison.

Given a centroid C and a threshold t, a set's *cost* is the number of shingles of C it is missing plus t times
the number it adds. Two sets whose costs sum to at most the *slack*, (1 - t) * |C|, have a Jaccard similarity of
at least t. One comparison with the centroid therefore establishes a set's links to all other sets near it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.corpus import broadcast_if_small
from marketbars.llm.lookups import lookup_join
from marketbars.sources.workspace import stage


def elect_leaders(distinct_sets: DataFrame) -> DataFrame:
    """Assign each set a group leader, returning ``doc_id, copies, leader``.

    Each MinHash in a set's ``signature`` maps to the minimum ``doc_id`` that has it. The leader is the mode of those IDs.
    """
    min_hashes_df = distinct_sets.select(
        "doc_id", "copies", F.explode("signature").alias("min_hash")
    )
    min_ids_df = stage(
        min_hashes_df.groupBy("min_hash").agg(F.min("doc_id").alias("vote")), "votes"
    )
    leader = F.mode("vote", deterministic=True).alias("leader")
    return (
        lookup_join(min_hashes_df, min_ids_df, ["min_hash"], ["doc_id"])
        .groupBy("doc_id", "copies")
        .agg(leader)
    )


def find_cores(
    shingle_sets: DataFrame,
    leaders: DataFrame,
    threshold: Fraction,
    min_sets: int,
    all_linked: bool,
) -> DataFrame:
    """Return ``doc_id, n_links, core`` for sets near the centroid of a group with more than ``min_sets`` sets.

    With ``all_linked``, each core is a clique, and ``n_links`` counts the documents of the other members.
    Otherwise a core is larger, and its members are only guaranteed to link to the one nearest the centroid.
    A core is identified by its minimum ``doc_id``.
    """
    large_groups_df = stage(
        leaders.groupBy("leader").count().filter(F.col("count") > min_sets),
        "large-groups",
    )
    if large_groups_df.isEmpty():
        return leaders.limit(0).toDF("doc_id", "n_links", "core")
    members_df = shingle_sets.join(
        broadcast_if_small(_join_group_columns(leaders, large_groups_df)), "doc_id"
    )
    costs_df = stage(_compute_costs(members_df, threshold), "costs")
    min_costs_df = stage(
        costs_df.groupBy("leader").agg(F.min("cost").alias("lowest_cost")),
        "lowest-costs",
    )
    partner_cost = F.col("cost" if all_linked else "lowest_cost")
    core_members_df = _join_group_columns(costs_df, min_costs_df).filter(
        F.col("cost") + partner_cost <= F.col("slack")
    )
    cores_df = stage(
        core_members_df.groupBy("leader").agg(
            F.min("doc_id").alias("core"), F.sum("copies").alias("total")
        ),
        "cores",
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return _join_group_columns(core_members_df, cores_df).select(
        "doc_id", n_links, "core"
    )


def _join_group_columns(members: DataFrame, group_lookup: DataFrame) -> DataFrame:
    return lookup_join(members, group_lookup, ["leader"], ["doc_id"])


def _compute_costs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute cost and slack, scaled to integers, against the centroid: the shingles in over half of a group's sets."""
    exploded_df = members.select(
        "leader", "count", F.explode("shingles").alias("shingle")
    )
    shingle_counts_df = exploded_df.groupBy("leader", "count", "shingle").agg(
        F.count("*").alias("holders")
    )
    majority_df = shingle_counts_df.filter(F.col("holders") * 2 > F.col("count"))
    centroids_df = stage(
        majority_df.groupBy("leader").agg(F.collect_list("shingle").alias("centre")),
        "centres",
    )
    n_missing = F.size(F.array_except("centre", "shingles"))
    n_added = F.size(F.array_except("shingles", "centre"))
    cost = (
        n_missing.cast("long") * threshold.denominator
        + n_added.cast("long") * threshold.numerator
    )
    slack = F.size("centre").cast("long") * (
        threshold.denominator - threshold.numerator
    )
    joined_df = _join_group_columns(members, centroids_df)
    return joined_df.select(
        "doc_id", "copies", "leader", cost.alias("cost"), slack.alias("slack")
    )
