"""Collocations against brute force on made-up texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from martflow.llm import phrases


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(rows, longest, at_least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts["und" if lang is None else lang][tuple(words[i:i + k])] += 1
    result = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= at_least}
        dropped = {p[i:i + k] for p, c in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * c >= 50 * f[p[i:i + k]]}
        found = []
        for p, a in candidates.items():
            if p not in dropped:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def made_up():
    rng = random.Random(6)
    words = ["The", "of", "the", "É", "漢字", *("".join(rng.choices("abcde\x0b'\"", k=rng.randint(1, 3))) for _ in range(25))]
    rows = [(None, "en"), ("", None), (" \t ", "en"), (".,;", "de"), ("so " * 4000, "en"), ("y" * 30_000, None)]
    for _ in range(300):
        text = "".join(rng.choices(words, k=1)[0] + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(rng.choice([1, 10, 80])))
        rows.append((text + rng.choice(["", " once upon a time there was", " New York"]), rng.choice(["en", "en", "de", None])))
    return rows


@pytest.mark.parametrize("longest, leaves, top", [(3, 1 << 20, 2000), (3, 40, 2000), (3, 5, 15), (2, 20, 2000), (4, 30, 2000)])
def test_equals_brute_force(spark, longest, leaves, top):
    """Also with budgets so small that common prefixes are extended to full depth."""
    rows = made_up()
    df = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, count int").repartition(3)
    got = phrases.collocations(df, longest=longest, top=top, group_leaves=leaves)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, 10, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_a_task_works_in_bounded_memory():
    """A batch of 32 MB of made-up text must not need memory for all of its suffixes at once."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["so", "many", "words", "of", "text"], k=2000)).encode() for _ in range(100)] * 33
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": pa.array(texts, pa.binary())})
    tracemalloc.start()
    words = sum(int(times.sum()) for _, _, _, times, _ in phrases._by_language(iter([batch]), 3))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert words == 2000 * len(texts)
    assert peak < 200_000_000
