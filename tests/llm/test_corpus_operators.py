"""Corpus operators against brute force on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm import (
    language, mixing, neighbours, packing, pages, quality, sharding, simhash, substrings, suffixes)

# doc_id, text, lang, source, and columns whose names the operators use themselves
SCHEMA = "doc_id long, text string, lang string, source string, size string, places int, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n=120, seed=3):
    """Random words, with copies, near copies, shared passages and repeated phrases among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.choice([3, 30, 120, 400])))
        if i % 7 == 3:
            text = rng.choice(texts)
        elif i % 7 == 4:
            text = rng.choice(texts).replace("a", "b", 1)
        elif i % 7 == 5:
            text = text[:100] + " " + passage + "\n" + text[100:]
        elif i % 7 == 6:
            text = text + "\n" + text[:200]
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    texts = [None, "", " \t\n", "x", "ab " * 3000, "a" * 5000, *made_up_texts()]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 11 == 0 else f"s{i % 3 if i % 2 else 0}", "7", 1, "z")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_near_duplicates_equal_brute_force(documents, empty):
    texts, prints = texts_of(documents), {}
    for i, text in texts.items():
        words = WORD.findall(text.lower())
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4 and group[j] < group[i]:
                    group[i], changed = group[j], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in "abc"]
    docs = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (5, texts[0]), (6, texts[1]), (5, texts[2])], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(5, t) for t in texts]


def test_linking_finds_every_near_pair():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 1 << 63, size=3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in range(500)], np.uint64)
    points = np.unique(np.concatenate([points, points[:500] ^ flips]))
    found = set()
    for mask in simhash._masks(3):
        a, b = simhash.link_fingerprints(points, mask, 4, 1)
        found |= {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist())}
    near = np.bitwise_count(points[:, None] ^ points) <= 4
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(near)) if i < j}


def test_language_on_held_out_documents(spark, empty):
    """Made-up languages, each with words of its own."""
    rng = random.Random(1)
    spell = {lang: ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 8))) for _ in range(200)] for lang in ("xa", "xb", "xc")}
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(spell))
        text = " ".join(rng.choices(spell[lang], k=40))
        rows.append((i, text, lang))
    df = spark.createDataFrame([*rows, (300, None, "xa"), (301, "12 !?", "xb"), (302, "x" * 60_000, None)], "doc_id long, text string, lang string")
    learnt = language.learn_dictionaries(df.filter("doc_id < 200"))
    got = {r.doc_id: r for r in language.identify(df, learnt).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert got[300].lang_pred == got[301].lang_pred == "und" and got[302].lang_pred in spell
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(df, {}).filter("lang_pred <> 'und'").count() == 0
    assert language.learn_dictionaries(empty) == {}


def test_mixing_meets_targets(documents, empty):
    rows = mixing.mixing_plan(documents).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t)) for i, t in texts_of(documents).items()}
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert abs(sum(t for _, t in targets) - 1.5 * sum(s for s, _ in targets)) < 1e-6
    assert all(t <= 2 * s for s, t in targets)
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.doc_id] * r["size"] == r.taken for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_source_targets_share_out_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100), ("c", 0)], "source string, size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    # a stops at 20; of the other 295, b has weight 2 and the null source, fourth in order, 5: it stops at 200
    assert got == {"a": 20.0, "b": 95.0, "c": 0.0, None: 200.0}


def measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, inside, seen, lines = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if count[w] > 1:
            inside.update(range(i, i + 5))
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)


def test_quality_measures_and_cascade(documents, empty):
    rows = quality.quality_report(documents).collect()
    texts = texts_of(documents)
    for r in rows:
        assert tuple(r)[1:6] == measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}
    assert quality.keep_good(empty).count() == 0


@pytest.mark.parametrize("leaf", [neighbours.LEAF, 40])
def test_neighbours_recall_and_exact_scores(spark, leaf):
    """With small leaves, most neighbours are found through the graph."""
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.standard_normal((900, 16)), np.tile(rng.standard_normal(16), (60, 1))])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [float("nan")] * 16), (2030, [None] * 16), (2040, [1.0])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, 20, leaf).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 960, 10))
    hits = 0
    for q, found in got.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -np.round(scores, 9)))[:20]
        hits += len({v for v, _ in found} & set(best.tolist()))
        assert np.allclose([s for _, s in found], scores[[v for v, _ in found]])
    assert hits >= 0.9 * 20 * len(got)
    few = neighbours.nearest_neighbours(df.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_words_equal_brute_force(documents, empty):
    seen, want = set(), {}
    for i, text in sorted(texts_of(documents).items()):
        words, gone = WORD.findall(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.drop_repeated_words(documents).collect()}
    assert got == want
    assert substrings.drop_repeated_words(empty).count() == 0


def test_repeated_bytes_equal_brute_force(documents, empty):
    first, want = {}, {}
    for i, text in sorted(texts_of(documents).items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    rows = suffixes.repeated_bytes(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows} == want
    left = suffixes.drop_repeated_bytes(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (n, gone, *_) in want.items() if gone == 0 or gone < n}
    assert suffixes.drop_repeated_bytes(empty).count() == 0


def test_page_layout():
    page = """<title>no</title><style>.off, #x {display: none} @media print {.on {display: none}}</style>
      <h1>Fish &amp; chips</h1>plain <b>bold</b>
      text<p>one<p>two<br>lines<p class="off">no</p><div class=on>yes</div><span hidden>no</span>
      <ul><li>a<li>b<ol start=9><li>deep<li>deeper</ol></ul>
      <table><tr><th>Fish<th>Price<tr><td>Cod<td>3</table><pre>
 x  y</pre><![if odd]>end"""
    assert pages.visible_text(page) == (
        "Fish & chips\n\nplain bold text\n\none\n\ntwo\nlines\n\nyes\n\n- a\n- b\n  9. deep\n  10. deeper\n\n"
        "Fish  Price\nCod   3\n\n x  y\n\nend")
    assert pages.visible_text(None) == ""
    assert pages.visible_text("<div>" * 30_000 + "deep") == "deep"


def test_a_head_left_open_hides_no_text():
    head = "<html><head>\n<meta charset=utf-8><title>no</title>\n<style>.off {display: none}</style><script>no()</script>"
    assert pages.visible_text(head + "<body class=a><p>x<p class=off>no") == "x"
    assert pages.visible_text(head + "<p>x") == "x"
    assert pages.visible_text(head + "\n bare <b>text</b>") == "bare text"
    assert pages.visible_text(head + "<noscript><p>no</noscript><template>no</template></head><body>x") == "x"
    assert pages.visible_text(head + "<img src=a></head>x") == "x"


def test_page_styles_can_show_again():
    style = """<style>/* } */ .menu {color: red; display: none} .menu.open {display: block} nav > .x, div .off {display: none}
        @import url(a.css); @media print {.a {display: none} .b {display: none}} .ghost {visibility: hidden} .ghost b {visibility: visible}
        .late {display: none} .late {display: block} .firm {display: none !important} .firm {display: block} a:hover, a + b {display: none}</style>"""
    for html, text in {
        "<p class=menu>no<p class='menu open'>yes": "yes", "<nav><p class=x>no</nav><nav><div><p class=x>yes</div></nav>": "yes",
        "<p class=off>yes<div><ul><li class=off>no</ul></div>": "yes", "<p class=ghost>no <b>yes</b> no": "yes", "<p class=late>yes": "yes",
        "<p class=firm style='display: block'>no": "", "<p class=a>yes <a>yes</a> <b>yes</b>": "yes yes yes",
        "<p hidden>no<p hidden style='display:block'>yes": "yes", "<div style='visibility:hidden'>no<p style='visibility:visible'>yes</div>": "yes",
    }.items():
        assert pages.visible_text(style + html) == text


def test_page_tables_with_spans():
    table = """<table><tr><td rowspan=2>fruit<td>apple<td>1<tr><td>pear<td>2<tr><td colspan=2>all of it<td>3<tr><td>x<td rowspan=0>y<td>4<tr><td>z<td>5</table>"""
    assert pages.visible_text(table) == "fruit  apple  1\n       pear   2\nall of it     3\nx      y      4\nz             5"
    words = " ".join(["word"] * 40)
    rows = pages.visible_text(f"<table><tr><td>{words}<td>right<tr><td>a<td>{words}</table>").split("\n")
    assert len({r.index(w) for r, w in ((rows[0], "right"), (rows[-1], "word"))}) == 1 and " ".join(" ".join(rows).split()).count("word") == 80


def test_pages_with_absurd_numbers_and_styles():
    """Made-up pages that once took minutes or ended the job."""
    digits = "9" * 5000
    assert pages.visible_text(f"<ol start={digits}><li>a</ol><ol start=-1><li>b</ol>") == "1. a\n\n-1. b"
    assert pages.visible_text(f"<table><tr><td colspan={digits} rowspan={digits}>a<td>b</table>") == "a  b"
    began = time.monotonic()
    for block in ("@media " * 50_000, "/*" * 100_000, "a{" * 100_000, "a{" + "b;" * 200_000 + "}", "." * 200_000 + "{display:none}"):
        assert pages.visible_text(f"<style>{block}</style>x") == "x"
    assert pages.visible_text("<style>p div {display: none}</style>" + "<div>" * 20_000 + "deep") == "deep"
    assert time.monotonic() - began < 20


def test_packing_round_trip(documents, empty):
    pieces = packing.tokenized_pieces(documents).collect()
    placed = packing.pack_documents(documents).collect()
    assert Counter((p.doc_id, p.piece, p.start, p["length"], p.ids_crc32) for p in pieces) == Counter(tuple(p)[:5] for p in placed)
    assert Counter((p.doc_id, p.piece, bytes(p.ids)) for p in pieces) == Counter((p.doc_id, p.piece, bytes(p.ids)) for p in placed)
    ends = {}
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= 11 / 9 * sum(ends.values()) / 1024 + 1
    assert packing.pack_documents(empty).count() == 0


def test_token_ids_equal_the_vocabulary_s_own(spark):
    """Made-up texts that hold the vocabulary's special token, whole and in part."""
    texts = ["<|endoftext|>", "one<|endoftext|> two", " <|endoftext|><|endoftext|>\n", "<|endoftext|", "<| endoftext |> don't  漢 1234"]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.tokenized_pieces(docs).collect()}
    assert got == {i: [*own.encode(t, add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for i, t in enumerate(texts)}
    assert got[0] == [50256, packing.END_OF_DOCUMENT]


def test_texts_of_endless_blanks_are_tokenized(spark):
    """Made-up texts with more blanks in a row than the faster library can split."""
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["\n" * 2_000_000 + "x", " " * 2_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in sorted(packing.tokenized_pieces(docs).collect(), key=lambda r: (r.doc_id, r.piece)):
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert got == {i: [*own.encode(t, add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for i, t in enumerate(texts)}


def fewest_sequences(lengths, limits, open_=()):
    """Fewest sequences that hold the pieces, by trying everything."""
    if not lengths:
        return len(open_)
    first, rest = lengths[0], lengths[1:]
    best = fewest_sequences(rest, limits, (*open_, (first,)))
    for k, own in enumerate(open_):
        own = (*own, first)
        if sum(own) <= limits.tokens and len(own) <= (limits.documents or 99) and sum(x * x for x in own) <= (limits.attention or 1e9):
            best = min(best, fewest_sequences(rest, limits, (*open_[:k], own, *open_[k + 1:])))
    return best


def test_packing_is_close_to_an_exhaustive_search():
    rng, extra = random.Random(8), 0
    for limits in (packing.Limits(), packing.Limits(documents=2), packing.Limits(attention=500_000)):
        for _ in range(15):
            lengths = [rng.randint(50, 700) for _ in range(7)]
            extra += packing.best_fit(np.array(lengths), limits)[0].max() + 1 - fewest_sequences(lengths, limits)
    assert 0 <= extra <= 3


def test_packing_obeys_every_limit():
    lengths = np.random.default_rng(4).integers(1, 400, 2000)
    limits = packing.Limits(tokens=1024, documents=4, attention=300_000)
    sequence, _ = packing.best_fit(lengths, limits)
    assert np.bincount(sequence).max() <= 4
    assert np.bincount(sequence, lengths).max() <= 1024
    assert np.bincount(sequence, lengths.astype(float) ** 2).max() <= 300_000


def test_shards_are_even_and_keep_equal_texts(documents, empty):
    rows = sharding.assign_shards(documents, 4).collect()
    texts = texts_of(documents)
    assert {r.doc_id: r["size"] for r in rows} == {i: len(t.encode()) + 1 for i, t in texts.items()}
    total, slots, where = Counter(), {}, {}
    for r in rows:
        total[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        where.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert set(total) == {0, 1, 2, 3} and max(total.values()) < 1.2 * min(total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    assert sharding.assign_shards(empty).count() == 0


def test_pipeline_stages(spark, documents):
    import corpus_pipeline
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        if name != "packing":
            assert result.columns == documents.columns
            docs = result.cache()
    assert 0 < docs.count() and result.count() > 0


def test_rows_without_id_and_repeated_rows(spark):
    """Every operator returns a row for each of them; what they hold is as the docstrings say."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (None, text), (None, "other words here"), (5, text), (5, text), (7, text), (8, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)
    groups = Counter(tuple(r)[::2] for r in simhash.near_duplicates(docs).collect())
    assert groups == {(None, 5): 2, (5, 5): 2, (7, 5): 1, (8, 8): 1, (None, None): 1}
    assert sorted((r.doc_id is None, r.text != text) for r in simhash.drop_near_duplicates(docs).collect()) == [
        (False, False), (False, True), (True, False), (True, False), (True, True)]
    assert language.identify(docs, {}).count() == mixing.mixing_plan(docs).count() == quality.quality_report(docs).count() == 7
    assert mixing.mix_sources(docs).count() >= 7
    words = Counter((r.doc_id, r.n_removed) for r in substrings.drop_repeated_words(docs).collect())
    assert words == {(None, 0): 3, (5, 0): 2, (7, 60): 1, (8, 0): 1}
    cut = Counter((r.doc_id, r.n_spans) for r in suffixes.repeated_bytes(docs).collect())
    assert cut == {(None, 0): 3, (5, 0): 2, (7, 1): 1, (8, 0): 1}
    assert packing.pack_documents(docs).count() == 7
    shards = sharding.assign_shards(docs, 2).collect()
    assert len(shards) == 7 and all(r.shard in (0, 1) for r in shards)
    web = spark.createDataFrame([(None, None, None), (1, None, "<p>x"), (1, None, "<p>x")], "page_id long, url string, html string")
    assert sorted(r.text for r in pages.extract_text(web).collect()) == ["", "x", "x"]
