"""Near-duplicate documents through an LSH forest.

A document's MinHash signature, read from different starting points, gives several sorted
orders (the trees of the forest). Documents whose signatures share a longer prefix in an order are
more similar and stand closer together. A region is all documents with the same first ``DEPTH`` values in a tree.
How much of it is compared depends on how crowded it is:

1. Neighbours in a few orders share the longest prefixes, so their depth follows the region. They are compared first, which links most of
   every group of copies with about one comparison per document and order.
2. In a crowded region every document is also compared with the most central one. That links copies that
   are close to one original but not to each other, again with a few comparisons per document.
3. Each region that still holds more than one component is looked at again. There every document outside the region's
   largest component is compared with all of another component, so no link is lost to the size of a group.

Comparisons are confirmed on the full shingle sets. Documents with equal sets count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read
from ..operators.linkage import connected_components
from ..sources.locations import reliable_checkpoint
from . import rows
from .arrays import find_words, groups, mix, slices, text_shingles
from .maps import key_map, may_hold

WORDS = 5
#: Linked documents share at least so many hundredths of their shingles.
PERCENT = 75
#: Two documents at the limit share a region in one of the trees with a chance of 1 - (1 - 0.75**3)**21, over 99.99 %.
DEPTH, TREES = 3, 21
VALUES = DEPTH * TREES
#: Orders whose neighbours are compared first.
FIRST_ORDERS = (0, 5, 10, 15)
#: Members that make a region crowded, and the two sets of trees whose crowded regions name a central document for each member.
CROWD = 32
CENTRE_TREES = (1, 7, 13), (4, 10, 16)
#: Signatures of linked documents agree in at least so many values, but for a chance of 1 in 20,000.
AGREEING = 33
#: Members of a region or a component that one task holds to compare others with them.
BLOCK_MEMBERS = 2048


def signatures(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``(doc, n, same, signature)``: the number of shingles, a 128-bit fingerprint of the set of
    them, and ``VALUES`` MinHash values of four bytes."""
    factors = mix(np.arange(VALUES, dtype=np.uint64) + np.uint64(99)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = text_shingles(find_words(part.column("text")), words)
                n = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(n)
                every, first = np.concatenate([*sets, np.zeros(0, np.uint64)]), (np.cumsum(n) - n)[full]
                signature, same = np.zeros((len(n), VALUES), ">u4"), np.zeros((len(n), 2), np.uint64)
                if len(full):
                    for j, factor in enumerate(factors):
                        signature[full, j] = np.minimum.reduceat(every * factor, first) >> np.uint64(32)
                    for j in range(2):
                        same[full, j] = np.add.reduceat(mix(every + np.uint64(j)), first)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(n), pa.array([s.tobytes() for s in same], pa.binary()),
                                                  pa.array([s.tobytes() for s in signature], pa.binary())], ["doc", "n", "same", "signature"])

    return docs.mapInArrow(run, "doc long, n long, same binary, signature binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Documents are linked when they share at least three quarters of their five-word shingles, and a
    component is all that links reach. ``component_id`` is its smallest id, whose document is kept.
    Words ignore the case of A-Z. Texts of fewer than five words are one shingle; texts without words
    are linked with nothing. Rows that share an id are separate documents under that id: each has the component of its own text.
    """
    texts = rows.documents(docs, id_col, text_col)
    signed = reliable_checkpoint(signatures(texts))
    nodes = reliable_checkpoint(signed.filter("n > 0").groupBy("same").agg(F.min("doc").alias("node"), F.first("signature").alias("signature")))
    centres = _central(nodes)
    to_centre = centres.filter("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    links = reliable_checkpoint(confirm(_neighbours(nodes).union(to_centre).distinct(), texts))
    found = reliable_checkpoint(components(nodes.select("node"), links))
    more = _across_components(nodes, found, centres, texts)
    ends = found.withColumnsRenamed({"node": "a", "component": "x"}), found.withColumnsRenamed({"node": "b", "component": "y"})
    joined = reliable_checkpoint(more.join(ends[0], "a").join(ends[1], "b").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    larger = components(joined.select(F.col("a").alias("node")), joined).select(F.col("node").alias("component"), F.col("component").alias("larger"))
    of_set = (nodes.join(found, "node").join(larger, "component", "left")
              .select("same", F.coalesce("larger", "component").alias("component")))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc"))
    return (signed.select("doc", "n", "same").join(of_set, "same", "left").withColumn("component", component)
            .select(rows.outer_id(), F.col("n").alias("n_shingles"),
                    F.when(F.col("component") != rows.NULL_ID, F.col("component")).alias("component_id"),
                    (F.col("doc") == F.col("component")).alias("kept")))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` of ``nodes`` and of all linked ones, under links ``(a, b)``. A node and all later ones linked to it are one group."""
    link = links.select(F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("group"))
    return connected_components(link, nodes)


def _neighbours(nodes: DataFrame) -> DataFrame:
    """Pairs of documents that stand next to each other in one of the first orders, inside a region.
    Orders are cut into ranges; the second pass covers neighbours that a cut separates."""
    turned = lambda t: F.expr(f"substring(concat(signature, signature), {4 * DEPTH * t + 1}, 64)")
    orders = (nodes.select("node", F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), turned(t).alias("key")) for t in FIRST_ORDERS])).alias("o"))
              .select("o.tree", "o.key", "node").repartitionByRange("tree", "key").sortWithinPartitions("tree", "key"))

    def run(batches):
        last = (None, b"", None)
        for batch in batches:
            pairs = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] == last[0] and row[1][:4 * DEPTH] == last[1][:4 * DEPTH] and row[2] != last[2]:
                    pairs.append((min(row[2], last[2]), max(row[2], last[2])))
                last = row
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return orders.mapInArrow(run, "a long, b long").distinct()


def _region(tree: int):
    return F.xxhash64(F.lit(tree), F.expr(f"substring(signature, {4 * DEPTH * tree + 1}, {4 * DEPTH})"))


def _central(nodes: DataFrame) -> DataFrame:
    """``(node, set, centre)``: for each document in a crowded region a central document, the one that most of the document's
    regions in a set of trees name.

    A region names the member whose signature agrees best with the most frequent value at each place. For a group of copies
    of one original that is the original, or the copy closest to it."""
    trees = [(k, t) for k, own in enumerate(CENTRE_TREES) for t in own]
    members = nodes.select("node", F.explode(F.array(*[F.struct(F.lit(k).alias("set"), _region(t).alias("region")) for k, t in trees])).alias("r"))
    members = members.select("node", "r.set", "r.region")
    crowded = (members.groupBy("region").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= CROWD)
               .select("region", F.ceil(F.col("size") / BLOCK_MEMBERS).alias("blocks")))
    members = reliable_checkpoint(members.join(crowded, "region"))
    dealt = (members.join(nodes.select("node", "signature"), "node")
             .select(F.xxhash64("region", F.pmod(F.xxhash64("node"), "blocks")).alias("part"), "region", "node", "signature")
             .repartition("part").sortWithinPartitions("part"))
    named = (dealt.mapInArrow(_most_typical, "region long, node long, score int").groupBy("region")
             .agg(F.max_by("node", F.struct("score", "node")).alias("centre")))
    votes = members.join(named, "region").groupBy("node", "set", "centre").agg(F.count(F.lit(1)).alias("votes"))
    return reliable_checkpoint(votes.groupBy("node", "set").agg(F.max_by("centre", F.struct("votes", "centre")).alias("centre")))


def _most_typical(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a region the member that agrees best with the most frequent values, and in how many places."""
    for part in groups(batches, "part"):
        values = np.frombuffer(b"".join(part.column("signature").to_pylist()), ">u4").reshape(-1, VALUES)
        score = np.zeros(len(values), np.int32)
        for column in values.T:
            found, place, count = np.unique(column, return_inverse=True, return_counts=True)
            score += place == count.argmax()
        best = int(score.argmax())
        yield pa.RecordBatch.from_arrays([pa.array([part.column(c)[best].as_py()], pa.int64()) for c in ("region", "node")]
                                         + [pa.array(score[best:best + 1])], ["region", "node", "score"])


def _across_components(nodes: DataFrame, found: DataFrame, centres: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the components that a region still holds.

    Signatures pick the partners of each document outside the main component. Partners live in homes of
    bounded size; similar documents mostly share one, as it follows from their central document or else their first MinHash value. Each
    text goes once to its own home and once to every home with partners of it, so the texts moved do
    not grow with the number of pairs.
    """
    value = F.coalesce(F.col("centre"), F.xxhash64(F.expr("substring(signature, 1, 4)"))).alias("value")
    placed = found.join(nodes, "node").join(centres.filter("set = 0"), "node", "left").select("node", "component", value)
    parts = placed.groupBy("value").agg(F.ceil(F.count("node") / BLOCK_MEMBERS).alias("parts"))
    homes = reliable_checkpoint(placed.join(parts, "value").select(
        "node", "component", F.xxhash64("value", F.pmod(F.xxhash64("node"), "parts")).alias("home")))
    region = [F.struct(F.lit(t).alias("tree"), _region(t).alias("region")) for t in range(TREES)]
    members = (nodes.join(homes, "node").select("node", "component", "home", F.explode(F.array(*region)).alias("r"))
               .select("node", "component", "home", "r.tree", "r.region"))
    open_regions = (members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("region"))
    members = reliable_checkpoint(members.join(open_regions, "region"))
    main = (members.groupBy("region", "component").count().groupBy("region")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.ceil(F.sum("count") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    placed = members.join(main, "region").withColumn("probe", F.col("component") != F.col("main"))
    everywhere = placed.filter("probe").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    once = placed.withColumn("probe", F.lit(False)).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = (once.unionByName(everywhere).join(nodes.select("node", "signature"), "node")
             .select(F.xxhash64("region", "block").alias("part"), "tree", "node", "component", "home", "probe", "signature")
             .repartition("part").sortWithinPartitions("part"))
    visits = reliable_checkpoint(dealt.mapInArrow(_similar, "doc long, home long, component long").distinct())
    hosts = (homes.join(visits.select("home").distinct(), "home")
             .select(F.col("node").alias("doc"), "home", "component", F.lit(False).alias("guest")))
    everyone = reliable_checkpoint(hosts.unionByName(visits.withColumn("guest", F.lit(True)))
                                   .join(nodes.select(F.col("node").alias("doc"), "signature"), "doc"))
    return (_texts_of(everyone, texts).join(everyone, "doc").select("home", "guest", "doc", "component", "signature", "text")
            .repartition("home").sortWithinPartitions("home", "guest").mapInArrow(_visit, "a long, b long"))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each probe, the homes of documents of other components with a similar signature. Two documents that share several
    regions meet in the first of them."""
    for part in groups(batches, "part"):
        node, component, home, probe = (part.column(c).to_numpy() for c in ("node", "component", "home", "probe"))
        values = np.frombuffer(b"".join(part.column("signature").to_pylist()), ">u4").reshape(-1, VALUES)
        base, tree, out = np.flatnonzero(~probe), part.column("tree")[0].as_py(), []
        for i in np.flatnonzero(probe):
            other = base[component[base] != component[i]]
            same = values[other] == values[i]
            near = np.flatnonzero(same.sum(1) >= AGREEING)
            near = other[near[same[near].reshape(-1, TREES, DEPTH).all(2).argmax(1) == tree]]
            out += [(node[i], h, component[i]) for h in np.unique(home[near])]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], ["doc", "home", "component"])


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each guest with the similar documents of a home, the most similar first, up to the first link to each
    component. Only links are passed on."""
    home, hosts, packed, values = None, [], [], None
    for batch in batches:
        for part in slices(batch):
            links = []
            sets = text_shingles(find_words(part.column("text")), WORDS)
            for at, guest, doc, component, signature, own in zip(
                    *(part.column(c).to_pylist() for c in ("home", "guest", "doc", "component", "signature")), sets):
                if at != home:
                    home, hosts, packed, values = at, [], [], None
                if not guest:
                    hosts.append((doc, component, own))
                    packed.append(signature)
                    continue
                if values is None:  # hosts come before guests
                    values = np.frombuffer(b"".join(packed), ">u4").reshape(-1, VALUES)
                agreeing = (values == np.frombuffer(signature, ">u4")).sum(1)
                near = np.flatnonzero(agreeing >= AGREEING)
                linked = {component}
                for k in near[np.argsort(-agreeing[near], kind="stable")]:
                    partner, group, other = hosts[k]
                    if group not in linked and _alike(other, own):
                        linked.add(group)
                        links.append((doc, partner))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough."""
    if 100 * min(len(x), len(y)) < PERCENT * max(len(x), len(y)) or not len(x):
        return False
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


def _texts_of(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``(doc, text)`` of at least the documents in ``wanted``, and of few others."""
    place = F.xxhash64("doc").alias("place")
    shared = key_map(wanted, place)

    def pick(batches):
        for batch in batches:
            yield batch.select(["doc", "text"]).filter(pa.array(may_hold(shared, batch.column("place").to_numpy()), pa.bool_()))

    return texts.select("doc", "text", place).mapInArrow(pick, "doc long, text string")


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose full shingle sets are similar enough. Only texts of
    documents in a pair are shuffled, apart from those that share a bit of the map with one."""
    pairs = reliable_checkpoint(pairs)
    chosen = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), texts)
    return (pairs.join(chosen.withColumnRenamed("doc", "a"), "a")
            .join(chosen.withColumnsRenamed({"doc": "b", "text": "other"}), "b")
            .select("a", "b", "text", "other").mapInArrow(_confirmed, "a long, b long").distinct())


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            left, right = (text_shingles(find_words(part.column(c)), WORDS) for c in ("text", "other"))
            keep = [_alike(x, y) for x, y in zip(left, right)]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one that stays."""
    return near_duplicates(read(spark, data_dir, "documents"))
