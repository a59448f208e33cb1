"""A trie of conversation prefixes, with totals over every subtree.

Conversations that begin alike share the nodes of their common turns, so the trie shows what a prefix
cache or a deduplicated training set would save. Turns travel as fingerprints; the fingerprint of a prefix is a running
sum that also continues from task to task, so one conversation may be of any length.

Totals over subtrees come from a centroid decomposition. The forest of parent edges is first cut into
components of bounded size, whose totals are aggregated, rolled up and handed to the node above each. Inside a component the
centroid is cut out again and again: its total is added to the nodes on the path from it to the component's top, and the parts
that are left, none larger than half, are treated in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.locations import reliable_checkpoint
from . import rows
from .arrays import groups, mix

#: Smallest bound on the nodes of a component. The bound grows with the square root of the table, and so
#: does the number of components that have others below them.
COMPONENT = 4096
#: Bases of the two running sums that identify a prefix.
BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
NODE, PARENT, PART = ["n1", "n2"], ["p1", "p2"], ["c1", "c2"]
MASK = 2**64 - 1


# --- prefixes of every conversation ---------------------------------------------------------------

def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a task: its first and last conversation, and the length and sums of what it holds of the last."""
    first = last = None
    size, sums = 0, [0, 0]
    for batch in batches:
        if batch.num_rows:
            conv = batch.column("conv").to_numpy()
            first = int(conv[0]) if first is None else first
            start = int(np.searchsorted(conv, conv[-1]))
            if start or int(conv[-1]) != last:
                size, sums = 0, [0, 0]
            last = int(conv[-1])
            for k, (name, base) in enumerate(zip("ab", BASES)):
                terms = batch.column(name).to_numpy()[start:].view(np.uint64) * _powers(base, len(conv) - start)
                sums[k] = (sums[k] + pow(base, size, MASK + 1) * int(terms.sum(dtype=np.uint64))) & MASK
            size += len(conv) - start
    if first is not None:
        signed = np.array(sums, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "first": [first], "last": [last],
                                          "size": [size], "a": signed[:1], "b": signed[1:]})


def _carried(edges: list) -> dict[int, tuple]:
    """For each task whose first conversation began before it: that conversation, its length and sums so far."""
    out, conv, size, sums = {}, None, 0, (0, 0)
    for e in sorted(edges, key=lambda e: e["part"]):
        if e["first"] == conv:
            out[e["part"]] = conv, size, sums
        if e["last"] != conv:
            conv, size, sums = e["last"], 0, (0, 0)
        sums = tuple((s + pow(base, size, MASK + 1) * (e[name] & MASK)) & MASK for s, name, base in zip(sums, "ab", BASES))
        size += e["size"]
    return out


def _prefixes(batches: Iterator[pa.RecordBatch], carry: dict) -> Iterator[pa.RecordBatch]:
    """For each turn its depth, and the fingerprints of the prefix up to it and of the one before it."""
    conv, size, sums = carry.get(TaskContext.get().partitionId(), (None, 0, (0, 0)))
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("conv").to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
        at = np.arange(len(keys)) - starts[run]
        if int(keys[0]) != conv:
            size, sums = 0, (0, 0)
        before = np.where(run == 0, size, 0)
        depth = before + at + 1
        columns = {"conv": batch.column("conv"), "depth": pa.array(depth), "size": batch.column("size")}
        ended = []
        for k, (name, base) in enumerate(zip("ab", BASES)):
            lifted = np.where(run == 0, np.uint64(pow(base, size, MASK + 1)), np.uint64(1))
            terms = batch.column(name).to_numpy().view(np.uint64) * _powers(base, int(at.max()) + 1)[at] * lifted
            upto = np.cumsum(terms, dtype=np.uint64)
            upto = upto - (upto - terms)[starts][run] + np.where(run == 0, np.uint64(sums[k]), np.uint64(0))
            columns[NODE[k]] = pa.array(mix(upto + depth.astype(np.uint64)).view(np.int64))
            columns[PARENT[k]] = pa.array(mix(upto - terms + (depth - 1).astype(np.uint64)).view(np.int64))
            ended.append(int(upto[-1]))
        conv, size, sums = int(keys[-1]), int(depth[-1]), tuple(ended)
        yield pa.RecordBatch.from_pydict(columns)


def _turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv, depth, size, n1, n2, p1, p2, below)`` per turn; ``below`` counts it and the turns after it."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    hashed = turns.select(F.coalesce(turns["conv_id"].cast("long"), F.lit(rows.NULL_ID)).alias("conv"), turns["turn"].alias("turn"),
                          F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(7), role).alias("b"), F.length(text).cast("long").alias("size"))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    placed = reliable_checkpoint(hashed.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "a", "b", "size"))
    carry = _carried(placed.mapInArrow(_edges, "part int, first long, last long, size long, a long, b long").collect())
    found = placed.mapInArrow(lambda batches: _prefixes(batches, carry), "conv long, depth long, size long, n1 long, p1 long, n2 long, p2 long")
    lengths = placed.groupBy("conv").agg(F.count(F.lit(1)).alias("turns"))
    return reliable_checkpoint(found.join(lengths, "conv").withColumn("below", F.col("turns") - F.col("depth") + 1).drop("turns"))


# --- totals over subtrees -----------------------------------------------------------------------------

def centroid_totals(parent: list[int], values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The sums of ``values`` over the subtree of each node of a forest. ``parent`` has -1 for tops, and parents come first."""
    leaves, saved = [v[0] for v in values], [v[1] for v in values]
    size, owner = [0] * len(parent), [0] * len(parent)
    trees: dict[int, list[int]] = {}
    for v, p in enumerate(parent):
        owner[v] = v if p < 0 else owner[p]
        trees.setdefault(owner[v], []).append(v)
    parts = list(trees.values())
    while parts:
        part = parts.pop()
        if len(part) == 1:
            continue
        top = part[0]
        for v in part:
            size[v] = 1
        for v in reversed(part[1:]):
            size[parent[v]] += size[v]
        centroid = next(v for v in reversed(part) if 2 * size[v] >= len(part))
        split: dict[int, list[int]] = {}
        below_leaves = below_saved = 0
        owner[top] = top
        for v in part:
            if v == centroid:
                owner[v] = v
            elif v != top:
                owner[v] = v if parent[v] == centroid else owner[parent[v]]
            split.setdefault(owner[v], []).append(v)
        for start, nodes in split.items():
            if start != top or centroid == top:
                below_leaves += sum(values[v][0] for v in nodes)
                below_saved += sum(values[v][1] for v in nodes)
        # The centroid's own values are in its total already.
        leaves[centroid] += below_leaves - values[centroid][0]
        saved[centroid] += below_saved - values[centroid][1]
        v = centroid
        while v != top:
            v = parent[v]
            leaves[v] += below_leaves
            saved[v] += below_saved
        parts += [nodes for start, nodes in split.items() if start != centroid]
    return list(zip(leaves, saved))


def _component_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(n1, n2, n_leaves, saved)`` with the totals of each node inside its component; rows come sorted by component and depth."""
    for table in groups(batches, "c1"):
        n1, n2, p1, p2, leaves, saved = (table.column(c).to_pylist() for c in [*NODE, *PARENT, "n_leaves", "saved"])
        at = {node: i for i, node in enumerate(zip(n1, n2))}
        totals = centroid_totals([at.get(p, -1) for p in zip(p1, p2)], list(zip(leaves, saved)))
        yield pa.RecordBatch.from_pydict({"n1": n1, "n2": n2, "n_leaves": [t[0] for t in totals], "saved": [t[1] for t in totals]})


TOTALS = "n1 long, n2 long, n_leaves long, saved long"


def _named(df: DataFrame, new: list[str], old: list[str], *more: str) -> DataFrame:
    return df.select(*[F.col(o).alias(n) for o, n in zip(old, new)], *more)


def _subtree_totals(nodes: DataFrame, turns: DataFrame, bound: int) -> DataFrame:
    """``TOTALS`` for ``nodes`` ``(n1, n2, p1, p2, conv, depth, below, n_leaves, saved)``.

    ``below`` is what all conversations hold in a node's subtree and shrinks with every step down. Neighbours are in one
    component when ``below`` falls into the same range of ``bound`` values: a component is a whole subtree of fewer nodes, or
    a stretch of one path."""
    level = F.expr(f"below div {bound}")
    # The top of a node's component is the first node of its level that its smallest conversation meets.
    tops = (turns.select("conv", "depth", *NODE).join(_named(nodes, NODE, NODE, level.alias("level")), NODE)
            .groupBy("conv", "level").agg(F.min_by(F.struct(*NODE), "depth").alias("top")))
    placed = reliable_checkpoint(nodes.withColumn("level", level).join(tops, ["conv", "level"])
                                 .select(*NODE, *PARENT, "depth", "level", "n_leaves", "saved", F.col("top.n1").alias("c1"), F.col("top.n2").alias("c2")))
    is_top = (F.col("n1") == F.col("c1")) & (F.col("n2") == F.col("c2"))
    sums = placed.groupBy(*PART).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    parts = placed.filter(is_top).select(*PART, *PARENT, "depth", "level").join(sums, PART)
    above = _named(placed, [*PARENT, "u1", "u2"], [*NODE, *PART])
    parts = reliable_checkpoint(parts.join(above, PARENT, "left"))

    # Whole subtrees have no component below them. The others are few: their totals are rolled up by one task.
    ends, inner = parts.filter("level = 0"), parts.filter("level > 0")
    hanging = _named(ends, PART, ["u1", "u2"], "n_leaves", "saved").filter("c1 IS NOT NULL")
    own = inner.select(*PART, "n_leaves", "saved").unionByName(hanging).groupBy(*PART).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    tree = inner.select(*PART, F.col("u1").alias("p1"), F.col("u2").alias("p2"), "depth").join(own, PART)
    rolled = (_named(tree, NODE, PART, *PARENT, "depth", "n_leaves", "saved", F.lit(0).cast("long").alias("c1"))
              .repartition(1).sortWithinPartitions("depth").mapInArrow(_component_totals, TOTALS))
    whole = _named(rolled, PART, NODE, "n_leaves", "saved").unionByName(ends.select(*PART, "n_leaves", "saved"))

    below = (parts.select(*PART, *PARENT).join(whole, PART).groupBy(*PARENT)
             .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    with_below = placed.join(_named(below, NODE, PARENT, "more_leaves", "more_saved"), NODE, "left").select(
        *NODE, *PARENT, *PART, "depth", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
    return with_below.repartition("c1").sortWithinPartitions("c1", "depth").mapInArrow(_component_totals, TOTALS)


# --- the trie ------------------------------------------------------------------------------------------

def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end where.

    ``turns`` has the columns ``conv_id, turn, role, text``. Turns are ordered by ``turn``, NULL first, and turns of the same number
    by their content. A NULL role or text is empty. ``conversations`` may list all ``conv_id``, for those without turns.

    Nodes are the distinct sequences of first turns, from the empty one at depth 0: ``(n1, n2, conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens)``. ``conv_id`` is the smallest conversation that begins so, and ``n_convs`` counts these.
    ``n_leaves`` counts the childless nodes of the subtree, and ``saved_tokens`` the characters that need not be kept again
    there because conversations share them. Ends are ``(n1, n2, conv_id)``. Without conversations both are empty.
    """
    each_turn = _turn_prefixes(turns)
    ids = each_turn.select("conv").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(F.coalesce(conversations["conv_id"].cast("long"), F.lit(rows.NULL_ID)))).distinct()
    found = each_turn.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
                                         F.min("size").alias("size"), *[F.min(p).alias(p) for p in PARENT], F.sum("below").alias("below"))
    children = found.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = reliable_checkpoint(found.join(_named(children, NODE, PARENT, "n_children"), NODE, "left").select(
        *found.columns, F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))
    total = nodes.agg(F.sum("n_convs")).first()[0] or 0
    totals = _subtree_totals(nodes, each_turn, max(COMPONENT, isqrt(total)))
    inner = reliable_checkpoint(nodes.drop("n_leaves", "saved").join(totals, NODE))

    below = inner.filter("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    root = (ids.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").crossJoin(F.broadcast(below))
            .select(F.lit(0).cast("long").alias("n1"), F.lit(0).cast("long").alias("n2"), "conv", F.lit(0).cast("long").alias("depth"),
                    F.lit(None).cast("long").alias("parent"), "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved", F.lit(0)).alias("saved")))
    named = _named(inner, PARENT, NODE, F.col("conv").alias("parent")).unionByName(_named(root, PARENT, NODE, F.col("conv").alias("parent")))
    deeper = inner.join(named, PARENT).select(*root.columns)
    trie = root.unionByName(deeper).select(*NODE, _outer("conv").alias("conv_id"), "depth", _outer("parent").alias("parent_conv_id"), "n_convs",
                                           "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))
    ends = each_turn.filter("below = 1").select(*NODE, "conv")
    turnless = ids.join(ends.select("conv"), "conv", "left_anti").select(F.lit(0).cast("long").alias("n1"), F.lit(0).cast("long").alias("n2"), "conv")
    return trie, ends.unionByName(turnless).select(*NODE, _outer("conv").alias("conv_id"))


def _outer(name: str):
    return F.when(F.col(name) != rows.NULL_ID, F.col(name))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node, fed row by row, so the list of a node is never held."""
    node = state = None
    done: list[tuple] = []
    for batch in batches:
        for n1, n2, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if (n1, n2) != node:
                done += [(*node, state.hexdigest())] if node else []
                node, state = (n1, n2), sha256(str(conv).encode())
            else:
                state.update(b",%d" % conv if conv is not None else b",None")
        if len(done) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["n1", "n2", "ends_sha256"])
            done = []
    if node:
        done.append((*node, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["n1", "n2", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end at each: SHA-256 of their ids in
    ascending order, joined by commas (of the empty string where none ends)."""
    trie, ends = prefix_trie(turns, conversations)
    digests = (ends.repartition(*NODE).sortWithinPartitions(*NODE, F.col("conv_id").asc_nulls_last())
               .mapInArrow(_digests, "n1 long, n2 long, ends_sha256 string"))
    return trie.join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
