"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tablesmith.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    plain = ["the", "of", "and", "to", "in", "that", "is", "was", "for", "it"]
    return [" ".join(rng.choice(plain) if k % 3 == 0 else f"w{''.join(rng.choices('abcdefgh', k=5))}" for k in range(120)) + "." for _ in range(6)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", len(t or "")) for i, t in rows], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_near_dedup_leaves_one_row_of_each_group(spark, texts, tmp_path):
    docs = table(spark, [(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (4, texts[2]), (4, texts[3])])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert ids(kept) == [1, 3, 4, 4] and kept.columns == docs.columns


def test_other_stages_take_effect_and_keep_clean_documents(spark, texts, tmp_path):
    line = "a line of boilerplate that two documents share"
    docs = table(spark, [(1, texts[0]), (2, "too short"), (3, f"{texts[1]}\n{line}"), (4, f"{line}\n{texts[2]}"), (5, texts[4])])
    good = corpus_pipeline.keep_good(spark, docs, "")
    assert ids(good) == ids(quality.good_documents(docs)) == [1, 3, 4, 5]
    lines = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, good, "").collect()}
    assert lines[3].text.endswith(line) and lines[4].text == texts[2] and lines[4].n_chars == len(texts[2])
    leaked = " ".join(texts[4].split()[20:45])
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert ids(corpus_pipeline.drop_contaminated(spark, good, str(tmp_path))) == [1, 3, 4]
