"""From raw documents to a training mix.

Each stage reads what the stage before it wrote, applies one operator of ``tablesmith.llm`` to all
of it, and returns a DataFrame. All stages but the last return the columns of their input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.jobs.common import read
from tablesmith.llm import decontamination, line_dedup, mixing, near_dedup, quality
from tablesmith.sources.locations import output_path


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids.select(F.col("doc_id").alias("_chosen")), docs["doc_id"].eqNullSafe(F.col("_chosen")), how)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that keep the quality rules."""
    return quality.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has; ``n_chars`` follows the text."""
    kept = line_dedup.replace_text(docs, line_dedup.repeated_line_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows that repeat an id with the same text leave one row."""
    groups = near_dedup.near_duplicates(docs)
    kept = _matching(docs, groups.filter("not kept"), "left_anti")
    repeated = groups.groupBy("doc_id").count().filter("count > 1")
    once = _matching(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _matching(kept, repeated, "left_anti").unionAll(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.benchmark_matches(docs, read(spark, data_dir, "benchmark"))
    return _matching(docs, found.filter("n_hit > 0"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' texts in training order, with each source near its target."""
    return mixing.mix(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written to a new folder."""
    docs, root = read(spark, data_dir, "documents"), f"{output_path(spark, 'corpus_pipeline', data_dir)}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
