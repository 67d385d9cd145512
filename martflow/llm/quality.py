"""Quality rules applied as a short-circuit cascade.

A document is kept if no rule rejects it.  Each rule's cost and selectivity
are estimated on a small sample, and the rules run in order of rejection per
cost: the first to reject ends the work on that document.  The order decides
only how much is computed, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.common import words_of
from martflow.sources.tables import read_table

SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
#: Rows and characters of the sample on which costs and selectivities are estimated.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it.

    Inside a lambda Spark would otherwise compute it again for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def word_chars(words: Column) -> Column:
    """Characters in words, spaces left out."""
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters of ``#*$%&|<>``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SYMBOLS, "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word in them that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside a window of ``window`` words that the text has twice or more."""
    none = F.expr("cast(array() as array<bigint>)")

    def hashes(w: Column) -> Column:
        return F.when(F.size(w) >= window, F.transform(
            F.sequence(F.lit(0), F.size(w) - window),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))).otherwise(none)

    def covered(found: Column) -> Column:  # found: the windows, equal ones side by side
        again = F.filter(found, lambda x, i: (x["h"] == F.get(found, i - 1)["h"]) | (x["h"] == F.get(found, i + 1)["h"]))
        return F.aggregate(
            F.array_sort(F.transform(again, lambda x: x["at"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda done, at: F.struct((at + window).alias("end"),
                                      (done["words"] + at + window - F.greatest(done["end"], at)).alias("words")),
            lambda done: done["words"])

    def counted(h: Column) -> Column:  # most texts repeat no window, and need no sort
        placed = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bound(F.sort_array(placed), covered))

    return F.coalesce(bound(words, lambda w: bound(hashes(w), counted)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named test: true for documents to reject.  It gets the text and its words."""

    name: str
    rejects: Callable[[Column, Column], Column]

    def __call__(self, text: Column, words: Column) -> Column:
        return F.coalesce(self.rejects(text, words), F.lit(False))


#: Too short, or mostly made of phrases that it repeats.
BASE_RULES = (
    Rule("few_words", lambda text, words: F.size(words) < 10),
    Rule("repeated_phrases", lambda text, words: 100 * repeated_words(words) > 20 * F.size(words)),
)
#: What else production documents are held to.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda text, words: 10 * symbol_count(text) > F.size(words)),
    Rule("word_length", lambda text, words: ~word_chars(words).between(2 * F.size(words), 15 * F.size(words))),
    Rule("repeated_lines", lambda text, words: 10 * repeated_lines(text) > 3 * F.size(F.split(text, "\n"))),
)


@dataclass(frozen=True)
class Estimate:
    """What a rule did on the sample: seconds it took and share of rows it rejected."""

    rule: Rule
    seconds: float
    rejected: float


def estimate_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, rows: int = SAMPLE_ROWS,
                   chars: int = SAMPLE_CHARS) -> list[Estimate]:
    """Time every rule on a sample and order them by rejection per second.

    The sample is at most ``rows`` rows with texts cut to ``chars`` characters.
    """
    texts = [(r[0],) for r in documents.select(F.substring("text", 1, chars)).limit(rows).collect()]
    if not texts:
        return [Estimate(r, 0.0, 0.0) for r in rules]
    sample = documents.sparkSession.createDataFrame(texts, "text string").coalesce(1)
    sample = sample.withColumn("words", words_of(F.col("text")))

    def timed(test: Column) -> tuple[float, int]:
        counted = sample.agg(F.count_if(test), F.max(F.size("words")))
        counted.collect()  # compiles
        start = time.perf_counter()
        n = counted.collect()[0][0]
        return time.perf_counter() - start, n

    idle, _ = timed(F.lit(False))
    found = []
    for rule in rules:
        seconds, n = timed(rule(F.col("text"), F.col("words")))
        found.append(Estimate(rule, max(seconds - idle, 1e-3), n / len(texts)))
    return sorted(found, key=lambda e: -e.rejected / e.seconds)


def first_rejection(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """Name of the first rule that rejects a document, else null; later rules are then not computed."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule(text, words), F.lit(rule.name)).otherwise(first)
    return first


def keep_good(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    Needs a column text.  Null and blank texts have no words and are rejected
    as too short.  Equal rows share their verdict.
    """
    order = [e.rule for e in estimate_rules(documents, rules)]
    text = F.col("text")
    return documents.filter(bound(words_of(text), lambda words: first_rejection(order, text, words)).isNull())


def quality_report(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict of every document, one row for each input row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or repeating itself) and kept.
    A null text counts as one without words.  The rules run on measures that
    are at hand, so nothing is computed twice.
    """
    order = [e.rule for e in estimate_rules(documents, rules)]
    text, words = F.col("text"), F.col("words")
    measured = (documents.select("doc_id", "text", words_of(F.col("text")).alias("words"))
                .select("doc_id", "text", "words", F.size(words).cast("long").alias("n_words"),
                        word_chars(words).alias("word_chars"), symbol_count(text).alias("n_symbols"),
                        repeated_lines(text).alias("n_dup_lines"), repeated_words(words).alias("n_repeat_words")))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rest = [r for r in order if r not in BASE_RULES]
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base_failed.alias("base_failed"),
                           (~base_failed & first_rejection(rest, text, words).isNull()).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, folder, "documents"))
