"""Groups of spelling variants: words of a corpus that are one edit apart.

Candidates come from pivotal bigrams. The bigrams of a word are ranked by how many words hold them, rarest first. One edit
destroys at most two bigrams, which overlap. So of two words that are one edit apart, one keeps at least one of two disjoint
bigrams chosen among its three rarest (its pivots), and the other has that bigram among its own rarest (its prefix).
Where the kept bigram may stand is limited by the edit too: the words agree on all of one side of it and on half of
the other. Pivots and prefixes meet on keys that say so, and each pair found is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.locations import reliable_checkpoint

#: Letters from A to Z and U+00C0 to U+00FF, in UTF-8.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
MIN_CHARS, MIN_COUNT = 5, 3
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 19
#: A word's form is at least so many times as frequent.
FORM_RATIO = 2


def _counts(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def flush() -> pa.RecordBatch:
        words = [w for w in seen if len(w) >= min_chars]
        batch = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array([seen[w] for w in words], pa.int64())],
                                           ["word", "n"])
        seen.clear()
        return batch

    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            seen.update(RUN.findall(text.as_py().lower()))
            if len(seen) > COUNTED_WORDS:
                yield flush()
    yield flush()


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters with A-Z lower-cased, of at least ``min_chars`` characters and ``min_count``
    occurrences in all texts together."""
    texts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    counted = texts.mapInArrow(lambda batches: _counts(batches, min_chars), "word string, n long")
    return (counted.groupBy("word").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= min_count) & (F.length("word") >= min_chars)))


def pivots(ranked: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of two disjoint bigrams with the smallest sum of ranks. ``ranked`` holds ``(rank, position)`` of some bigrams,
    of which at least two are disjoint. The best pair that ends at a bigram extends the best single one before it."""
    best_one: tuple[float, int] = (float("inf"), -1)
    best_pair: tuple[float, int, int] = (float("inf"), -1, -1)
    waiting: list[tuple[int, int]] = []
    for rank, at in sorted(ranked, key=lambda g: g[1]):
        while waiting and waiting[0][1] + 2 <= at:
            best_one = min(best_one, waiting.pop(0))
        best_pair = min(best_pair, (best_one[0] + rank, best_one[1], at))
        waiting.append((rank, at))
    return best_pair[1:]


def edit_sides(word: str, at: int) -> list[str]:
    """Keys that a word shares with each word one edit away that keeps its bigram at ``at``.

    The edit is on one side of the bigram, and everything else up to the bigram's far end is kept. On the edited side, of ``n``
    characters in the shorter word, the first ``n // 2`` characters are kept or the last ``n - n // 2``. The first half of the keys takes the
    word as the shorter one or as equally long, the second half as the longer one."""
    out = []
    for more in (0, 1):
        for mark, kept, rest in (("<", word[:at + 2], word[at + 2:]), (">", word[at:], word[:at])):
            n = len(rest) - more
            if n >= 0:
                out += [f"{mark}{kept} {n}<{rest[:n // 2]}", f"{mark}{kept} {n}>{rest[more + n // 2:]}"]
            else:
                out += ["", ""]
    return out


def _keys(batches: Iterator[pa.RecordBatch], rank: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The keys of each word for its rarest bigrams, and whether the bigram is one of its pivots."""
    for batch in batches:
        for start in range(0, batch.num_rows, 10_000):
            words, keys, pivotal, longer = [], [], [], []
            for word in batch.column("word")[start:start + 10_000].to_pylist():
                ranked = sorted((rank[word[i:i + 2]], i) for i in range(len(word) - 1))
                chosen = pivots(ranked[:3])
                for r, i in ranked:
                    if r > ranked[2][0]:
                        break
                    for k, key in enumerate(edit_sides(word, i)):
                        if key:
                            keys.append(key)
                            words.append(word)
                            pivotal.append(i in chosen)
                            longer.append(k >= 4)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(keys, pa.string()), pa.array(pivotal, pa.bool_()),
                                              pa.array(longer, pa.bool_())], ["word", "key", "pivotal", "longer"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)`` for all words of a table ``(word, ...)`` that differ by exactly one inserted, deleted or replaced
    character, in both directions. Words have at least four characters and differ from each other."""
    grams = words.select("word", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("g"))
    # At most the square of the letters used: a short list, however many words there are.
    counted = grams.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()
    rank = {row["g"]: i for i, row in enumerate(sorted(counted, key=lambda row: (row["n"], row["g"])))}
    keyed = reliable_checkpoint(words.select("word").mapInArrow(lambda batches: _keys(batches, rank), "word string, key string, pivotal boolean, longer boolean")
                                .select(F.xxhash64("key").alias("key"), "word", "pivotal", "longer"))
    left = keyed.filter("pivotal").select("key", F.col("word").alias("a"), F.col("longer").alias("a_longer"))
    right = keyed.select("key", F.col("word").alias("b"), F.col("longer").alias("b_longer"))
    fits = F.length("a") - F.length("b") == F.col("a_longer").cast("int") - F.col("b_longer").cast("int")
    pairs = left.join(right, "key").filter(fits & ~(F.col("a_longer") & F.col("b_longer")) & (F.levenshtein("a", "b", 1) == 1))
    one_way = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return one_way.select(F.inline(both))


def spelling_forms(words: DataFrame, ratio: float = FORM_RATIO) -> DataFrame:
    """Each word of a table ``(word, n)`` with the word that it is probably a misspelling of:
    ``(word, form, root, n, n_near, form_n)``.

    ``form`` is the most frequent word one edit away (of equals the first by code points), if that is at least ``ratio`` times
    as frequent; else NULL. ``root`` is where following forms ends, and the word itself if it has none. ``n_near`` counts the words one
    edit away, and ``form_n`` is how often the form occurs. An empty table gives an empty result."""
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word")
    words = reliable_checkpoint(words.select("word", "n"))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    formed = F.col("best").isNotNull() & (-F.col("best.col1") >= F.col("n") * ratio)
    forms = reliable_checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.col1")).alias("form_n")))
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps followed
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        stepped = reliable_checkpoint(roots.join(ahead, F.col("root") == F.col("at"), "left")
                                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
