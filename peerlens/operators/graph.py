"""Connected components of a bipartite membership graph, without materialising pairs.

Members (players) link through groups (team-seasons). Instead of emitting
every member pair of a group (quadratic in a big group), labels propagate
over the member-group edges: each group takes the smallest label of its
members, each member the smallest label of its groups. Both steps are
partial aggregates, so a group holding a third of all edges is reduced on the
map side. After each round every label is replaced by that label's own
label, so the reach along a chain doubles and long chains need few rounds.
The loop ends when no label changes; every round is cut off by a reliable
checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.operators.ranking import broadcast_if_small
from peerlens.session import checkpoint_root


def membership_components(edges: DataFrame, member: str, group: Sequence[str]) -> DataFrame:
    """Smallest member id reachable from each member: ``(member, component_id)``.

    ``edges`` holds one row per (member, group) membership, with whole-number
    member ids; repeats are harmless. Every member appears in the output.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(member, *group).distinct().checkpoint()
    labels, total = links.groupBy(member).agg(F.min(member).alias("label")), None
    while True:
        group_labels = links.join(labels, member).groupBy(*group).agg(F.min("label").alias("group_label"))
        near = links.join(group_labels, list(group)).groupBy(member).agg(F.min("group_label").alias("near"))
        own = labels.select(F.col(member).alias("near"), "label")
        labels = near.join(own, "near").select(member, F.least("near", "label").alias("label")).checkpoint()
        # Labels only ever fall, so an equal sum means that none has changed.
        before, total = total, labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels.select(member, F.col("label").alias("component_id"))


def large_group_components(edges: DataFrame, member: str, group: Sequence[str]) -> DataFrame:
    """The same for far fewer groups than members: the rounds work on no more members than there are groups.

    Members with the same first group are linked by it, so the smallest of them stands for all.
    """
    checkpoint_root(edges.sparkSession)
    every = edges.select(member, *group).distinct().checkpoint()
    firsts = every.groupBy(member).agg(F.min(F.struct(*group)).alias("_first"))
    hubs = broadcast_if_small(firsts.groupBy("_first").agg(F.min(member).alias("_hub")))
    members = firsts.join(hubs, "_first").select(member, "_hub").checkpoint()
    links = every.join(members, member).select(F.col("_hub").alias(member), *group)
    found = broadcast_if_small(membership_components(links, member, group).withColumnRenamed(member, "_hub"))
    return members.join(found, "_hub").select(member, "component_id")
