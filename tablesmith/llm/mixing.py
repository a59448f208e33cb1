"""Mixing of sources to target weights on a low-discrepancy schedule.

The documents of each source are put in a shuffled order and seen as one stream of words,
repeated as often as the source's target needs, and cut into blocks of equal word counts.
Slot ``i`` of the mix belongs to the source in whose share of the cumulative targets the point
``frac(i * golden ratio)`` falls, and its rank among that source's slots names the block it
takes. Every stretch of the mix therefore holds the sources close to their shares, and the whole
schedule comes from joins: no task sees a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..jobs.common import read
from ..sources.locations import reliable_checkpoint
from . import rows
from .arrays import find_words, slices

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1 << 16
GOLDEN = (math.sqrt(5) - 1) / 2
#: Documents and slots are summed in so many buckets per source before their offsets are added up.
BUCKETS = 1024


def _running(df: DataFrame, group: str, bucket: str, order: list, value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the earlier rows of the group. ``bucket`` follows the
    order, so a group is summed in many tasks, and only one row per bucket is summed across them."""
    before = (-2**63, -1)
    totals = (df.groupBy(group, bucket).agg(F.sum(value).alias("_all"))
              .withColumn("_earlier", F.sum("_all").over(Window.partitionBy(group).orderBy(bucket).rowsBetween(*before)))
              .drop("_all"))
    inner = F.sum(value).over(Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*before))
    return (df.withColumn(out, F.coalesce(inner, F.lit(0))).join(totals, [group, bucket])
            .withColumn(out, F.col(out) + F.coalesce(F.col("_earlier"), F.lit(0))).drop("_earlier"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_no, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share the sum of all
    sizes. No target exceeds ``max_repeats`` times its source; the excess goes to the others by
    weight. Sources fill up in the order of capacity per weight, so one pass over that order finds
    them all. The windows here run over one row per source.
    """
    one = Window.partitionBy()
    ahead = one.orderBy("_capacity", "source_no").rowsBetween(-2**63, -1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("_weight", F.element_at(F.lit(list(weights)), F.col("source_no") % len(weights) + 1))
               .withColumn("_capacity", max_repeats * F.col("source_size") / F.col("_weight"))
               .withColumn("_left", F.sum("source_size").over(one)
                           - max_repeats * F.coalesce(F.sum("source_size").over(ahead), F.lit(0)))
               .withColumn("_share", F.col("_left") / (F.sum("_weight").over(one) - F.coalesce(F.sum("_weight").over(ahead), F.lit(0))))
               .withColumn("_level", F.min(F.when(F.col("_share") < F.col("_capacity"), F.struct("_capacity", "source_no", "_share"))).over(one)["_share"]))
    target = F.least(F.col("_capacity"), F.coalesce(F.col("_level"), F.col("_capacity"))) * F.col("_weight")
    return sources.select("source", "source_no", "source_size", target.cast("double").alias("target"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   seed: int = 0) -> DataFrame:
    """``(doc, text_key, source, size, shuffle)``: words per document and its place in the shuffle."""
    whole = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(rows.NULL_ID)).alias("doc"),
                        docs[source_col].alias("source"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return whole.select("doc", rows.text_key(), "source",
                        F.regexp_count("text", F.lit(r"[^ \x09-\x0D]+")).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc", F.xxhash64("text")).alias("shuffle"))


def schedule(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The placed documents, and the pieces of them that the mix takes.

    ``placed`` is ``sizes`` with its source's row of ``targets`` and ``at``, the document's first
    word in the source's stream. A piece ``(slot, source_no, at, first_word, words)`` takes ``words``
    words of the document at ``at``. Slots order the mix. Blocks of a source that the points reach
    too rarely follow at the end, so each source gives exactly the whole part of its target.
    """
    placed = (sizes.join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("_bucket", F.shiftright("shuffle", 64 - int(math.log2(BUCKETS)))))
    placed = _running(placed, "source_no", "_bucket", ["shuffle", "doc"], "size", "at").drop("_bucket")
    begin = F.col("pass") * F.col("source_size") + F.col("at")
    end = F.least(begin + F.col("size"), F.floor("target"))
    pieces = (placed.filter("size > 0")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS))))
              .withColumn("begin", begin).withColumn("end", end).filter("begin < end")
              .withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
              .withColumn("from", F.greatest("begin", F.col("rank") * block_words))
              .withColumn("words", F.least("end", (F.col("rank") + 1) * block_words) - F.col("from"))
              .select("source_no", "rank", "at", (F.col("from") - F.col("begin")).alias("first_word"), "words"))
    slots = _slots(targets, block_words)
    return placed, pieces.join(slots, ["source_no", "rank"], "left").select(
        F.coalesce("slot", F.lit(2**62) + F.col("rank")).alias("slot"), "source_no", "at", "first_word", "words")


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """``(slot, source_no, rank)``: golden-ratio points mapped through the cumulative targets."""
    spark = targets.sparkSession
    upto = F.sum("target").over(Window.partitionBy().orderBy("source_no"))
    shares = targets.withColumn("_high", upto).withColumn("_low", F.col("_high") - F.col("target"))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    count = int(total / block_words) + targets.count() + 1
    points = spark.range(count).select(F.col("id").alias("slot"), (F.expr(f"(id + 1) * {GOLDEN!r}D % 1") * total).alias("point"))
    owned = (points.join(F.broadcast(shares.select("source_no", "_low", "_high")), (F.col("point") >= F.col("_low")) & (F.col("point") < F.col("_high")))
             .withColumn("_bucket", F.floor(F.col("slot") * BUCKETS / count)).withColumn("_one", F.lit(1)))
    return _running(owned, "source_no", "_bucket", ["slot"], "_one", "rank").select("slot", "source_no", "rank")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: ``(slot, source, doc_id, first_word, words, text)``, one row per piece of a
    document. Sorted by ``slot`` the rows are the training order. A piece that is a whole document
    has its exact text; others have their words with the spacing between them."""
    sizes = reliable_checkpoint(document_sizes(docs, id_col, text_col, source_col))
    placed, pieces = schedule(sizes, reliable_checkpoint(source_targets(sizes)))
    # One row per document, so that a long text moves once and not with each of its pieces.
    chosen = (pieces.join(placed, ["source_no", "at"]).filter("size > 0").groupBy("doc", "text_key", "source", "size")
              .agg(F.collect_list(F.struct("slot", "first_word", "words")).alias("pieces")))
    texts = rows.documents(docs, id_col, text_col).select("doc", rows.text_key(), "text").dropDuplicates(["doc", "text_key"])
    return (chosen.join(texts, ["doc", "text_key"])
            .mapInArrow(_cut, "slot long, source string, doc long, first_word long, words long, text string")
            .select("slot", "source", rows.outer_id(), "first_word", "words", "text"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each document with their texts."""
    kinds = {"slot": pa.int64(), "source": pa.string(), "doc": pa.int64(), "first_word": pa.int64(), "words": pa.int64(), "text": pa.string()}
    for batch in batches:
        for part in slices(batch):
            out = []
            for i, (doc, source, text, size, pieces) in enumerate(zip(*(part.column(c).to_pylist() for c in ("doc", "source", "text", "size", "pieces")))):
                found = find_words(part.column("text").slice(i, 1)) if any(p["words"] < size for p in pieces) else None
                for p in pieces:
                    first, words = p["first_word"], p["words"]
                    own = text if words == size else found.data[found.start[first]:found.end[first + words - 1]].tobytes().decode()
                    out.append((p["slot"], source, doc, first, words, own))
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    sizes = reliable_checkpoint(document_sizes(read(spark, data_dir, "documents")))
    placed, pieces = schedule(sizes, reliable_checkpoint(source_targets(sizes)))
    taken = pieces.groupBy("source_no", "at").agg(F.sum("words").alias("taken")).withColumn("_filled", F.lit(True))
    return (placed.withColumn("_filled", F.col("size") > 0).join(taken, ["source_no", "at", "_filled"], "left")
            .select(rows.outer_id(), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
