"""Differences between sources against brute force in whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from martflow.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(rows, min_documents, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [lower(t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        groups = {s: {t: c[t] for t in kept} for (l, s), c in counts.items() if l == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}

        def prices(count):
            total = sum(count.values()) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (n + 5) // total for t, n in count.items()}

        priced, base = {s: prices(g) for s, g in groups.items()}, prices(whole)
        for s, p in priced.items():
            parts = {"pair": [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in priced.items() if o != s],
                     "term": [(t, p[t] - base[t]) for t in kept if groups[s][t] and p[t] > base[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                result += [(lang, s, part, *x, r) for r, x in enumerate(items, 1) if part == "pair" or r <= top]
    return sorted(result)


def made_up():
    rng = random.Random(4)
    terms = ["".join(rng.choices("abcXYZé漢ß", k=rng.randint(1, 4))) for _ in range(300)]
    rows = [(None, None, None), ("", "de", None), ("12 !? \x00", "de", "s9"), ("one two", "xx", "only"), ("x" * 50_000, "en", "s1"), ("É é İ á a\nb\tb", "en", "s2")]
    for i in range(400):
        source = rng.randrange(5)
        text = rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(terms[20 * source:20 * source + 200], k=rng.choice([0, 1, 8, 60])))
        rows.append((text, rng.choice(["en", "en", "de", None]), rng.choice([f"s{source}", "s0", None])))
    return rows + rows[-3:]


def test_equals_brute_force(spark):
    rows = made_up()
    df = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, count int, term string").repartition(3)
    for top, bits in ((50, 16), (3, 4)):
        got = divergence.source_divergence(df, min_documents=5, top_terms=top, block_bits=bits)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, top)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_languages_without_frequent_terms_differ_by_nothing(spark):
    df = spark.createDataFrame([("a b", "en", "x"), ("c", "en", "y")], "text string, lang string, source string")
    assert sorted(map(tuple, divergence.source_divergence(df).collect())) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]


def test_prices_are_exact_for_huge_counts():
    counts, total, terms = [0, 7, 10**12 + 1, 9 * 10**14], 10**15 + 12345, 10**7
    assert divergence.prices(np.array(counts), total, terms).tolist() == [1 + 10**9 * (c + 5) // (total + 5 * terms) for c in counts]


def test_galloping_finds_every_shared_id():
    rng = np.random.default_rng(2)
    for short, long in ((0, 10), (10, 0), (5, 5000), (900, 1000), (700, 20_000)):
        a, b = (np.unique(rng.integers(0, 30_000, n)) for n in (short, long))
        at_a, at_b = divergence.shared_places(a, b, run=16)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
