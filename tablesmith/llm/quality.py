"""Quality rules as one Spark projection.

A table of thresholds is compiled into a single column expression over a handful of text
measures (length, symbols, stop words, lines). Everything is built-in Spark functions: the
texts never leave the JVM and are never shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read

SPACE = r"[ \x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in a is that it for was on as with by be are at this from "
              "der die und den von zu das mit sich des auf ist im dem nicht ein eine für "
              "le la les de et des en un une que est dans pour pas sur au "
              "el los las y del se por con no su al lo como más").split()
#: The languages of these words; texts in others are not judged by them.
STOP_WORD_LANGS = ("en", "de", "fr", "es")


class Rule(NamedTuple):
    """``low <= measure / per <= high``, where a missing bound is not tested. ``measure`` and
    ``per`` name entries of ``MEASURES``. With ``langs``, only texts in these languages are tested."""

    measure: str
    per: str | None
    low: float | None
    high: float | None
    langs: tuple[str, ...] | None = None


MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")

#: The production thresholds.
RULES = (
    Rule("n_words", None, 50, None),
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", None, 0.25),
    Rule("n_stop_words", "n_words", 0.02, None, STOP_WORD_LANGS),
    Rule("n_dup_lines", "n_lines", None, 0.5),
)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column, length: int = 3) -> Column:
    """Number of words inside windows of ``length`` words that occur twice or more in the text.
    Most texts have no such window, which their distinct fingerprints show; in the others the
    fingerprints are sorted with their positions, so repeats are neighbours."""
    def windows(w):
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (length - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, length)]))

    def repeated(s):
        same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def cover(p):
        return F.aggregate(F.transform(p, lambda i, j: F.least(F.lit(length), F.coalesce(F.get(p, j + 1) - i, F.lit(length)))),
                           F.lit(0), lambda total, n: total + n)

    def count(h):
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_bind(placed, lambda s: _bind(repeated(s), cover)))

    return _bind(windows(words), count)


def with_measures(docs: DataFrame, text: str) -> DataFrame:
    """Adds the measures of column ``text`` to ``docs``. Words are runs of characters other than
    space and the control characters 9 to 13; only lines with a word count as lines."""
    words, lines = F.col("words"), F.col("lines")
    return (docs.withColumns({
                "words": F.filter(F.split(text, SPACE), lambda w: w != ""),
                "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))})
            .withColumns({
                "n_words": F.size(words),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
                "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
                "n_lines": F.size(lines),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": _repeat_words(words)}))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where a row of measures and ``lang`` keeps every rule."""
    tests = []
    for r in rules:
        value, base = F.col(r.measure), F.col(r.per) if r.per else F.lit(1)
        other = ~F.coalesce(F.col("lang").isin(*r.langs), F.lit(False)) if r.langs else F.lit(False)
        tests += [other | (value >= F.lit(r.low) * base)] if r.low is not None else []
        tests += [other | (value <= F.lit(r.high) * base)] if r.high is not None else []
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def base_failed() -> Column:
    """True for texts of under 50 words or with more than half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _lang(docs: DataFrame, lang_col: str) -> Column:
    """The language of each text without its region (``en`` for ``en-US``); NULL where ``docs`` does not tell."""
    known = docs[lang_col] if lang_col in docs.columns else F.lit(None).cast("string")
    return F.lower(F.regexp_extract(known, r"^\s*([A-Za-z]*)", 1)).alias("lang")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES,
          lang_col: str = "lang") -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for each row of ``docs``.

    ``base_failed`` marks texts of under 50 words and texts with more than half of their words
    in repeated three-word windows. Such texts are never kept; others are kept when every rule
    holds. An empty or NULL text has zero measures and fails. Stop words are only asked of texts whose
    language, in ``lang_col``, is one of ``STOP_WORD_LANGS``.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), _lang(docs, lang_col))
    failed = base_failed()
    return (with_measures(texts, "text")
            .select("doc_id", *[F.col(name).cast("long") for name in MEASURES], failed.alias("base_failed"),
                    (~failed & passes(rules)).alias("kept")))


def good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge`` would keep, with all their columns. The verdict decides whether
    a row is expanded; as a filter, Spark would move it below the measures and compute them over again."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                        _lang(docs, lang_col))
    good = F.when(~base_failed() & passes(rules), F.array("row"))
    return with_measures(whole, "text").select(F.explode(good).alias("row")).select("row.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")
