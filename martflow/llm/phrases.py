"""Phrases whose words occur together more often than apart.

Every place of a text starts a suffix, of which only the first words matter
here.  All suffixes of a language would form one tree, far too large for a
task, so the tree is partitioned by the words that suffixes start with.  A
prefix whose subtree would not fit the memory budget is extended by one more
word, until every subtree fits or has full depth.  Small subtrees are put
together in groups of about the budget.  A task builds the subtrees of its
group without knowing of any other: it sorts the suffixes, and a phrase
occurs as often as the leaves below its node say.

Suffixes that a slice of documents has many times travel once, with their
number, so a passage in a third of all documents is no burden for one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.common import written
from martflow.llm.wordids import byte_table, text_slices, word_ids
from martflow.sources.tables import read_table

LONGEST = 3
MIN_COUNT = 10
TOP_PHRASES = 2000
#: A phrase is left out if a longer one accounts for this share of it, in percent.
CONTAINED_PERCENT = 50
#: Suffixes (after those of a slice were put together) that a group of subtrees should have.
GROUP_LEAVES = 1 << 20
#: Text that a task works on at a time; its suffixes take about twenty times as much memory.
SLICE_BYTES = 8 << 20
#: Bytes of suffixes on their way to groups that a task gathers before it sends them.
PARCEL_BYTES = 1 << 20
#: Prefixes of one length that may be over the budget at most; the budget grows to keep this bound.
MOST_EXTENDED = 200_000
#: Parts of a language that rank their phrases before the rest is ranked together.
RANKING_PARTS = 64

_PIECES = byte_table(blanks=b"\t", breaks=b".,;:!?\n\v\f\r")


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of a prefix that is extended by a word."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def _codes(following: list[np.ndarray], words: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """One number for each suffix, in the order of its words; codes that were renumbered to stay within 64 bits, by depth."""
    code, codes, packed = following[0], words, {}
    for k, after in enumerate(following[1:], 1):
        if codes * (words + 1) >= 1 << 63:
            packed[k], code = np.unique(code, return_inverse=True)
            codes = len(packed[k])
        code, codes = code * (words + 1) + after + 1, codes * (words + 1)
    return code, packed


def _suffixes(ids: np.ndarray, line: np.ndarray, words: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes as ``depth`` rows of word numbers (-1 after the end of a line), in order, and how often each occurs."""
    following = [ids]
    for k in range(1, depth):
        after = np.full(len(ids), -1)
        after[:-k] = np.where(line[k:] == line[:-k], ids[k:], -1)
        following.append(after)
    code, packed = _codes(following, words)
    code, times = np.unique(code, return_counts=True)
    rows = []
    for k in range(depth - 1, 0, -1):
        code, after = np.divmod(code, words + 1)
        rows.append(after - 1)
        code = packed[k][code] if k in packed else code
    return np.stack([code, *rows[::-1]]), times


def _among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which values are in ``some``, a sorted list with at least one value."""
    return some[np.minimum(np.searchsorted(some, values), len(some) - 1)] == values


def _by_language(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, different words, suffixes, their counts and the hashes of their prefixes, for each language of a slice."""
    for part in text_slices(batches, SLICE_BYTES):
        langs: dict[str, list[bytes]] = {}
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            langs.setdefault(lang, []).append(text)
        for lang, texts in langs.items():
            words, ids, line = word_ids(texts, _PIECES)
            if not len(ids):
                continue
            suffixes, times = _suffixes(ids, line, len(words), depth)
            seed = xxhash.xxh32_intdigest(lang.encode())
            word_hash = np.array([*(xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), 0], np.uint64)
            prefix = [word_hash[suffixes[0]]]
            for after in suffixes[1:]:
                prefix.append(_mixed(prefix[-1], word_hash[after]))
            yield lang, words, suffixes, times, np.stack(prefix)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def _joined(words: pa.Array, phrases: np.ndarray) -> list[bytes]:
    """Texts of phrases; ``phrases`` has a row for their first words, one for their second words, and so on."""
    return [b" ".join(p) for p in zip(*(words.take(pa.array(row)).to_pylist() for row in phrases))]


def _prefix_counts(texts: DataFrame, length: int, depth: int, extended: list[np.ndarray]) -> DataFrame:
    """Prefixes of ``length`` words: lang, phrase, prefix (a hash), occurrences and leaves.

    Only prefixes that extend one of ``extended`` are counted.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, suffixes, times, prefix in _by_language(batches, depth):
            keep = suffixes[length - 1] >= 0
            if length > 1:
                keep &= _among(prefix[length - 2], extended[-1])
            if not keep.any():
                continue
            suffixes, times, prefix = suffixes[:length, keep], times[keep], prefix[length - 1, keep]
            first = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))  # suffixes come in order
            found = pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(first), pa.string()), pa.array(_joined(words, suffixes[:, first]), pa.binary()),
                 pa.array(prefix[first].view(np.int64)), pa.array(np.add.reduceat(times, first)),
                 pa.array(np.diff(first, append=len(times)))], ["lang", "phrase", "prefix", "count", "leaves"])
            for i in range(0, len(first), 65_536):
                yield found.slice(i, 65_536)

    return (texts.mapInArrow(counted, "lang string, phrase binary, prefix long, count long, leaves long")
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "prefix")
            .agg(F.sum("count").alias("count"), F.sum("leaves").alias("leaves")))


def _subtree_counts(texts: DataFrame, depth: int, extended: list[np.ndarray], groups: int, at_least: int) -> DataFrame:
    """lang, phrase and count of phrases of two words or more, except prefixes that were extended."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, suffixes, times, prefix in _by_language(batches, depth):
            key, own = prefix[0].copy(), np.ones(len(times), np.uint8)  # own: words in the prefix of the suffix's subtree
            for k, heavy in enumerate(extended):
                over = (own == k + 1) & _among(prefix[k], heavy)
                key[over], own[over] = prefix[k + 1, over], k + 2
            group = ((key >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group)
            bounds = np.flatnonzero(np.diff(group[order], prepend=-1, append=groups))
            rows, size, in_use, number = [], 0, np.zeros(len(words) + 1, bool), np.full(len(words) + 1, -1, "<i4")
            for a, b in zip(bounds, bounds[1:]):
                some = suffixes[:, order[a:b]]
                in_use[some] = True
                used = np.flatnonzero(in_use[:-1])  # the last one stands for -1
                in_use[some] = False
                number[used] = np.arange(len(used))
                rows.append({"group": int(group[order[a]]), "lang": lang, "words": b"\n".join(words.take(pa.array(used)).to_pylist()),
                             "suffixes": number[some].tobytes(), "own": own[order[a:b]].tobytes(), "times": times[order[a:b]].astype("<i8").tobytes()})
                size += sum(len(rows[-1][c]) for c in contents)
                if size >= PARCEL_BYTES or b == bounds[-1]:
                    yield pa.RecordBatch.from_pylist(rows, schema=parcels)
                    rows, size = [], 0

    contents = ("words", "suffixes", "own", "times")
    parcels = pa.schema([("group", pa.int64()), ("lang", pa.string()), *[(c, pa.binary()) for c in contents]])

    def build(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for lang, sent in group.groupby("lang"):
            lists = [w.split(b"\n") for w in sent["words"]]
            words = pa.array([w for ws in lists for w in ws], pa.binary()).dictionary_encode()
            starts = np.cumsum([0, *map(len, lists)])
            numbers = np.append(words.indices.to_numpy(), -1).astype(np.int64)
            suffixes = []
            for data, start in zip(sent["suffixes"], starts):
                own = np.frombuffer(data, "<i4").reshape(depth, -1)
                suffixes.append(numbers[np.where(own >= 0, own + start, -1)])
            suffixes = np.concatenate(suffixes, axis=1)
            order = np.argsort(_codes(list(suffixes), len(words.dictionary))[0])
            suffixes = suffixes[:, order]
            prefix = np.concatenate([np.frombuffer(x, np.uint8) for x in sent["own"]])[order]
            times = np.concatenate([np.frombuffer(x, "<i8") for x in sent["times"]])[order]
            node = np.zeros(len(times), bool)
            node[0] = True
            for k in range(depth):  # a node starts where one of its words differs from the suffix before
                node[1:] |= suffixes[k, 1:] != suffixes[k, :-1]
                if k == 0:
                    continue
                first = np.flatnonzero(node)
                count = np.add.reduceat(times, first)
                whole = (count >= at_least) & (suffixes[k, first] >= 0) & (prefix[first] <= k + 1)
                found.append(pd.DataFrame({"lang": lang, "phrase": _joined(words.dictionary, suffixes[:k + 1, first[whole]]), "count": count[whole]}))
        return pd.concat(found)

    return (texts.mapInArrow(deal, "group long, lang string, words binary, suffixes binary, own binary, times binary")
            .groupBy("group").applyInPandas(build, "lang string, phrase binary, count long")
            .withColumn("phrase", F.col("phrase").cast("string")))


def phrase_counts(documents: DataFrame, longest: int = LONGEST, at_least: int = MIN_COUNT,
                  group_leaves: int = GROUP_LEAVES) -> tuple[DataFrame, DataFrame]:
    """Words of each language, and phrases of 2 to ``longest`` words that occur at least ``at_least`` times.

    Both have lang, phrase and count.
    """
    texts = _texts(documents)
    words = written(_prefix_counts(texts, 1, longest, []), "words")
    leaves = words.agg(F.sum("leaves")).first()[0] or 0
    budget = max(group_leaves, leaves // MOST_EXTENDED)
    extended, known, prefixes = [], [], words
    for length in range(1, longest):
        over = prefixes.filter(F.col("leaves") > budget).select("prefix").distinct().toPandas()["prefix"]  # MOST_EXTENDED at most
        if not len(over):
            break
        extended.append(np.sort(over.to_numpy(np.int64)).view(np.uint64))
        if length > 1:  # subtrees leave out what was extended, by hash
            known.append(prefixes.join(F.broadcast(prefixes.filter(F.col("leaves") > budget).select("prefix").distinct()), "prefix", "left_semi"))
        if length < longest - 1:
            prefixes = written(_prefix_counts(texts, length + 1, longest, extended), "prefixes")
    phrases = _subtree_counts(texts, longest, extended, -(-leaves // budget) or 1, at_least)
    for extra in known:
        phrases = phrases.unionByName(extra.select("lang", "phrase", "count").filter(F.col("count") >= at_least))
    return words.select("lang", "phrase", "count"), written(phrases, "phrases")


def collocations(documents: DataFrame, longest: int = LONGEST, at_least: int = MIN_COUNT, top: int = TOP_PHRASES,
                 group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase is cut in two where this gives the lowest score: a million times
    its count squared, over the product of the counts of both parts.  Phrases
    do not cross the punctuation or line ends that part pieces of text.  One
    that mostly occurs inside a certain longer phrase is left out.

    Returns lang, rank, phrase, a, l, r (counts of the phrase and its parts),
    n (words of the language) and score.  A null language counts as ``und``,
    a null text as empty.
    """
    words, phrases = phrase_counts(documents, longest, at_least, group_leaves)
    known = written(phrases.unionByName(words.filter(F.col("count") >= at_least)), "known-phrases")
    cuts = (phrases.withColumn("size", F.size(F.split("phrase", " "))).withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .selectExpr("lang", "phrase", "count AS a", "k", "substring_index(phrase, ' ', k) AS first", "substring_index(phrase, ' ', k - size) AS rest"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"]))
    score = F.expr("(1000000 * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, size(w) - 1), n ->
        transform(sequence(0, size(w) - n), i -> array_join(slice(w, i + 1, n), ' '))))""")
    within = (phrases.withColumn("w", F.split("phrase", " ")).filter("size(w) > 2")
              .select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    left = (scored.join(within, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {CONTAINED_PERCENT} * a")
            .select("lang", "phrase", "a", "cut.*"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
