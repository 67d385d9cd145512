"""How far sources of one language differ in the words they use.

Every source of a language, and the language as a whole, gives each term a
price: its smoothed share of all terms, in billionths.  Two sources differ by
the sum of the differences in price over all terms.

A source is a list of (term id, count), sorted by id and cut into blocks of
ids, so that no list outgrows a task.  For each pair of sources, a task merges
two blocks.  Terms that neither source has cost the same everywhere and are
only counted.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.common import numbered, written
from martflow.llm.wordids import byte_table, text_slices, word_ids
from martflow.sources.tables import read_table

#: Terms in fewer documents of a language are left out.
MIN_DOCUMENTS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Prices are shares of this; every term counts as seen so many times more than it was.
SCALE = 1_000_000_000
SMOOTHING = 5
#: Term ids in one block: 2 ** BLOCK_BITS.
BLOCK_BITS = 16

#: Terms consist of the letters A to Z and all characters from U+0080 on.
_LETTERS = byte_table(bytes(c for c in range(128) if not chr(c).isalpha()))


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, its occurrences (count) and the documents that have it (docs)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            terms, ids, doc = word_ids(part.column("text").to_pylist(), _LETTERS)
            if not len(ids):
                continue
            groups: dict[tuple, int] = {}
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(part.column("lang").to_pylist(), part.column("source").to_pylist())])
            in_doc, times = np.unique(doc * len(terms) + ids, return_counts=True)
            key, at = np.unique(group[in_doc // len(terms)] * len(terms) + in_doc % len(terms), return_inverse=True)
            names = [pa.array(names, pa.string()).take(pa.array(key // len(terms))) for names in zip(*groups)]
            columns = [*names, terms.take(pa.array(key % len(terms))),
                       pa.array(np.bincount(at, times).astype(np.int64)), pa.array(np.bincount(at))]
            found = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])
            for i in range(0, len(key), 65_536):
                yield found.slice(i, 65_536)

    return (documents.select(*_group_columns(), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(counted, "lang string, source string, term binary, count long, docs long")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _group_columns() -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


def _price(count: str, total: str, terms: str) -> Column:
    """Price of a term; null in a language without terms."""
    return F.expr(f"CASE WHEN {terms} > 0 THEN 1 + ({SCALE} * (CAST({count} AS DECIMAL(20)) + {SMOOTHING})) "
                  f"DIV ({total} + {SMOOTHING} * {terms}) END")


def prices(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same for many counts, by long division in steps that fit 64 bits."""
    whole = total + SMOOTHING * terms
    price, rest = np.divmod(counts + SMOOTHING, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        price = price * 1000 + more
    return price + 1


def shared_places(short: np.ndarray, long: np.ndarray, run: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Places in either sorted list of the ids that both have.

    Gallops through the longer list: for each run of the shorter one, steps
    that double find how far the run reaches, and only that stretch is searched.
    """
    found, low = [], 0
    for i in range(0, len(short), run):
        ids, step = short[i:i + run], run
        while low + step < len(long) and long[low + step] <= ids[-1]:
            step *= 2
        stretch = long[low:low + step + 1]
        found.append(low + np.searchsorted(stretch, ids))
        low = int(found[-1][-1])
    at = np.concatenate(found) if found else np.zeros(0, np.int64)
    same = np.flatnonzero(at < len(long))
    same = same[long[at[same]] == short[same]]
    return same, at[same]


def block_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray],
                     totals: tuple[int, int], terms: int) -> tuple[int, int]:
    """Summed difference in price over the terms that either has, and their number.

    ``a`` and ``b`` are sorted ids with their counts.
    """
    if len(a[0]) > len(b[0]):
        a, b, totals = b, a, totals[::-1]
    in_a, in_b = shared_places(a[0], b[0])
    price_a, price_b = prices(a[1], totals[0], terms), prices(b[1], totals[1], terms)
    absent = prices(np.zeros(1, np.int64), totals[0], terms)[0], prices(np.zeros(1, np.int64), totals[1], terms)[0]
    both = np.abs(price_a[in_a] - price_b[in_b]).sum()
    one_sided = np.abs(np.delete(price_a, in_a) - absent[1]).sum() + np.abs(np.delete(price_b, in_b) - absent[0]).sum()
    return int(both + one_sided), len(a[0]) + len(b[0]) - len(in_a)


def _merge(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """One block of one pair; a side without terms in the block has no row."""
    lists = [(np.asarray(x["ids"].iloc[0]), np.asarray(x["counts"].iloc[0])) if len(x) else (np.zeros(0, np.int64),) * 2 for x in (left, right)]
    pair = (left if len(left) else right).iloc[0]
    value, seen = block_difference(*lists, (int(pair["total_a"]), int(pair["total_b"])), int(pair["terms"]))
    return pd.DataFrame({"lang": [pair["lang"]], "a": [pair["a"]], "b": [pair["b"]], "value": [value], "seen": [seen]})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block_bits: int = BLOCK_BITS) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the
    item is another source of the language and value their difference.  In
    part ``term`` it is a term that the source uses more than its language
    does, and value by how much; only the first ``top_terms`` are listed.
    Null texts, languages and sources count as empty texts.  A source without
    terms still has its pairs; a language without terms has differences of 0.
    """
    counts = written(term_counts(documents), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).filter(F.col("docs") >= min_documents)
    terms = written(numbered(terms.drop("docs"), [F.col("lang"), F.col("term")], "id", "terms"), "numbered-terms")
    uses = written(counts.drop("docs").join(terms, ["lang", "term"]), "term-uses")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = (documents.select(*_group_columns()).distinct()
              .join(uses.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    groups = written(groups, "sources")

    a = groups.select("lang", "terms", F.col("source").alias("a"), F.col("total").alias("total_a"))
    b = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = written(a.join(b, "lang").filter("a < b"), "source-pairs")
    blocks = written(uses.groupBy("lang", "source", F.shiftright("id", block_bits).alias("block"))
                     .agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("uses"))
                     .select("lang", "source", "block", F.col("uses.id").alias("ids"), F.col("uses.count").alias("counts")), "term-blocks")
    left, right = (pairs.join(blocks.withColumnRenamed("source", side), ["lang", side]) for side in "ab")
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from the same tables
    key = ["lang", "a", "b", "block"]
    merged = (left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_merge, "lang string, a string, b string, value long, seen long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    absent = F.abs(_price("0", "total_a", "terms") - _price("0", "total_b", "terms"))
    value = F.coalesce("value", F.lit(0)) + (F.col("terms") - F.coalesce("seen", F.lit(0))) * F.coalesce(absent, F.lit(0))
    both_ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    by_pair = (pairs.join(merged, ["lang", "a", "b"], "left").select("lang", value.alias("value"), F.explode(both_ways).alias("way"))
               .select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value"))

    more = _price("count", "total", "terms") - _price("lang_count", "lang_total", "terms")
    by_term = (uses.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
               .filter("value > 0"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (by_pair.withColumn("rank", F.row_number().over(order))
            .unionByName(by_term.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
