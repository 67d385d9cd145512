"""Exact duplicates against brute force on made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from martflow.llm import copies

LONG = "the old mill stands where the river bends and people come to rest a while. " * 400


def made_up():
    """Texts that differ in blanks alone, in one character, in their order, or not at all."""
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\tb", " a b", "ab", "A b", LONG, LONG.replace(" ", "\n"), LONG + "x", LONG[1:],
             LONG[:9000] + LONG[9100:], "漢字 é" * 5000, "漢字 é" * 5000, "x" * 100_000, "x" * 99_999, " " * 50_000 + "x", " x"]
    ids = [9, 3, 5, 4, *range(10, 10 + len(texts) - 4)]
    return [*zip(ids, texts), *((i, "hot text") for i in range(900, 1000)), (None, "a b"), (None, "only here"), (10, "a b"), (10, "other")]


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        firsts = [i == keep and i not in ids[:k] for k, i in enumerate(ids)]
        found += [(i, keep, len(ids), first, hashlib.sha256(text.encode()).hexdigest()) for i, first in zip(ids, firsts)]
    return sorted(found, key=repr)


def test_groups_equal_brute_force(spark):
    rows = made_up()
    df = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, recipe string, row int").repartition(3)
    assert sorted(map(tuple, copies.exact_duplicates(df).collect()), key=repr) == brute_force(rows)
    kept = copies.drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted((r[0] for r in brute_force(rows) if r[3]), key=repr)
    assert copies.exact_duplicates(df.limit(0)).count() == 0


def test_chunks_make_up_the_text_and_follow_its_content(spark):
    words = "the old mill stands where a river bends and people come to rest in peace before winter makes them move along".split()
    text = " ".join(random.Random(1).choices(words, k=20_000))
    texts = spark.createDataFrame([(text,), ("something in front " + text,)], "text string")
    whole, moved = (r[0] for r in texts.select(copies.chunks(F.col("text"))).collect())
    assert "".join(whole) == text and max(map(len, whole)) <= 8192
    assert len(set(whole) & set(moved)) > 0.8 * len(whole) > 8


def test_identifiers_that_clash_are_not_used(spark):
    def weak(chunk, seed):
        return F.length(chunk) if seed < 2 else copies.chunk_id(chunk, seed)

    rows = [(1, "ab"), (2, "cd"), (3, "ab")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert copies.verified_seed(df, weak) == 2
    assert sorted(r.keep_id for r in copies.exact_duplicates(df, weak).collect()) == [1, 1, 2]
