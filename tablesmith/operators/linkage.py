"""Transitive record linkage: connected components over shared identifiers.

Records are nodes; two nodes are linked when they carry the same identifier
value. Rather than emitting every pair of nodes that share a value (quadratic in
a hot value), the graph is kept as ``(node, group)`` memberships and labels are
propagated node -> group -> node with min-aggregations, plus pointer jumping
(``label = label(label)``) so long chains collapse in few rounds. Every round is
joins and partially aggregated group-bys; the label table is checkpointed to the
shared checkpoint folder each round, so lineage stays short and a lost executor
only costs the current round. Groups with a single node take no part in the rounds, and
the rounds use as many tasks as their rows need, not one per shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.locations import reliable_checkpoint

# Memberships that one task of a round handles.
ROWS_PER_TASK = 250_000


def connected_components(memberships: DataFrame, nodes: DataFrame | None = None,
                         node: str = "node", group: str = "group") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``memberships`` holds ``(node, group)`` rows: nodes sharing a group are linked.
    ``nodes`` (one ``node`` column) adds nodes that may have no membership; they
    form components of their own. Returns ``(node, component)``.

    Each round takes, per group, the smallest label of its members, gives each node
    the smallest label offered by its groups (never larger than its own, since a
    node's own label is among its groups' labels), then jumps each label to its
    label's label. Labels only decrease, so a round that leaves their sum unchanged
    has converged.
    """
    members = (memberships.select(F.col(node).alias("n"), F.col(group).alias("g"))
               .filter(F.col("n").isNotNull() & F.col("g").isNotNull()).distinct())
    shared = members.groupBy("g").agg(F.min("n").alias("low"), F.max("n").alias("high")).filter("low < high").select("g")
    pairs = reliable_checkpoint(members.join(shared, "g"))
    tasks = 1 + pairs.count() // ROWS_PER_TASK
    pairs = pairs.coalesce(tasks)
    labels, total = _materialise_with_sum(pairs.select("n").distinct().select("n", F.col("n").alias("label")).coalesce(tasks))
    while True:
        group_min = pairs.join(labels, "n").coalesce(tasks).groupBy("g").agg(F.min("label").alias("glabel")).coalesce(tasks)
        step = pairs.join(group_min, "g").coalesce(tasks).groupBy("n").agg(F.min("glabel").alias("label")).coalesce(tasks)
        parent = step.select(F.col("n").alias("p"), F.col("label").alias("plabel"))
        jumped = (step.join(parent, step["label"] == parent["p"], "left")
                  .select("n", F.coalesce(F.col("plabel"), F.col("label")).alias("label")))
        labels, new_total = _materialise_with_sum(jumped.coalesce(tasks))
        if new_total == total:
            break
        total = new_total
    every = (memberships if nodes is None else nodes).select(F.col(node).alias("n")).filter(F.col("n").isNotNull()).distinct()
    alone = every.join(labels, "n", "left_anti").select("n", F.col("n").alias("label"))
    return labels.unionByName(alone).select(F.col("n").alias(node), F.col("label").alias("component"))


def _materialise_with_sum(labels: DataFrame):
    """Checkpoint the labels and sum them (a scan of the checkpointed rows)."""
    written = reliable_checkpoint(labels)
    return written, written.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def link_by_shared_value(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Cluster the distinct non-NULL ids of ``df`` that are linked, directly or through
    chains, by carrying the same non-NULL value. Returns ``(id, cluster_id,
    cluster_size)`` with ``cluster_id`` the smallest id of the cluster."""
    ids = df.select(F.col(id_column).alias("node")).filter(F.col("node").isNotNull())
    memberships = df.select(F.col(id_column).alias("node"), F.col(value_column).alias("group"))
    comp = connected_components(memberships, ids)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias(id_column), F.col("component").alias("cluster_id"), "cluster_size"))
