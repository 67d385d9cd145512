"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, and documents link when their fingerprints differ
in at most ``max_bits`` of them.  Whole fingerprints of unrelated texts all
lie about 32 bits apart, where a vantage-point tree can prune nothing.  So
the bits are split into three blocks with a tree for each: fingerprints
within 4 bits of each other differ by at most 1 in one of the blocks, and
with so small a reach the triangle inequality prunes well.

The trees' upper levels deal fingerprints out to shards.  A fingerprint in
the ring just outside a vantage point's radius goes to both sides, so that
partners across the boundary meet.  A shard splits what it gets further
until few are left to compare in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.common import unused_name, written
from martflow.llm.components import connected_components
from martflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCKS = 3
#: Fingerprints that one shard should get, and that choose the upper levels' vantage points for each shard.
SHARD_SIZE = 100_000
SAMPLE_PER_SHARD = 64
#: Below this many fingerprints a shard compares instead of splitting on.
LEAF_SIZE = 256

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, A-Z in lower case.

    A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, set_in = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(i, i + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])], np.uint64)
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(starts), bitorder="little").view(np.uint64)[0])


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a hash of the text and fingerprint (its 64 bits as a long) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            _text_hash().alias("text_hash")).mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def _masks(blocks: int) -> list[np.uint64]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [np.uint64(((1 << (b - a)) - 1) << a) for a, b in zip(edges, edges[1:])]


def _distance(a: np.ndarray, b: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((a ^ b) & mask)


def _split(points: np.ndarray, mask: np.uint64, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that leaves about half of the points inside."""
    seen = points if len(points) <= 1024 else points[rng.integers(len(points), size=1024)]
    for vantage in seen[rng.integers(len(seen), size=4)]:
        near = np.bincount(_distance(seen, vantage, mask)).cumsum()
        radius = int(np.argmin(np.abs(near - len(seen) / 2)))
        if near[radius] < len(seen):
            return vantage, radius
    return None


def _sides(points: np.ndarray, vantage: np.uint64, radius: int, mask: np.uint64, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Points for the inner and the outer branch, so that partners within ``reach`` meet in one of them.

    By the triangle inequality the partner of a point inside the radius is at
    most ``reach`` beyond it.  Points in that ring go to both branches.
    """
    far = _distance(points, vantage, mask)
    return far <= radius + reach, far > radius


def plan_shards(sample: np.ndarray, shards: int, blocks: int, reach: int) -> list:
    """Upper levels of one tree for each block: nested (vantage, radius, inside, outside), or a shard's number."""
    rng, made = np.random.default_rng(0), iter(range(1 << 62))

    def grow(points: np.ndarray, left: int, mask: np.uint64):
        cut = _split(points, mask, rng) if left > 1 and len(points) > 8 else None
        if cut is None:
            return next(made)
        inside, outside = _sides(points, *cut, mask, reach)
        return (*cut, grow(points[inside], left // 2, mask), grow(points[outside], left - left // 2, mask))

    return [grow(sample, shards, mask) for mask in _masks(blocks)]


def _route(points: np.ndarray, rows: np.ndarray, tree, mask: np.uint64, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(tree, int):
        yield tree, rows
        return
    vantage, radius, within, beyond = tree
    for side, below in zip(_sides(points[rows], vantage, radius, mask, reach), (within, beyond)):
        if side.any():
            yield from _route(points, rows[side], below, mask, reach)


def _link_leaf(points: np.ndarray, rows: np.ndarray, max_bits: int, a: list, b: list) -> None:
    """Link the rows of a leaf: each is compared with those that nothing has reached yet."""
    if len(rows) <= 2 * LEAF_SIZE:  # most have no partner; all pairs at once find those that do
        own = points[rows]
        rows = rows[(np.bitwise_count(own[:, None] ^ own) <= max_bits).sum(axis=1) > 1]
    left = rows
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(points[left] ^ points[reached.pop()]) <= max_bits
            if near.any():
                reached.extend(left[near])
                a.append(left[near])
                b.append(np.full(int(near.sum()), root))
                left = left[~near]


def link_fingerprints(points: np.ndarray, mask: np.uint64, max_bits: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hang together within ``max_bits``, as links to one row of each group.

    Finds every pair that differs by at most ``reach`` bits under the mask.
    """
    rng, a, b = np.random.default_rng(0), [], []
    open_ = [(np.arange(len(points)), 0)]
    while open_:
        rows, failed = open_.pop()
        cut = _split(points[rows], mask, rng) if len(rows) > LEAF_SIZE and failed < 3 else None
        if cut is None:
            _link_leaf(points, rows, max_bits, a, b)
            continue
        for side in _sides(points[rows], *cut, mask, reach):
            open_.append((rows[side], failed + 1 if side.sum() > 0.9 * len(rows) else 0))
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int), np.zeros(0, int))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between the ids of fingerprints that hang together within ``max_bits``.

    ``prints`` has columns id and fingerprint, no fingerprint twice.  Each
    shard returns at most one link for each fingerprint that it got.
    """
    reach, masks = max_bits // blocks, _masks(blocks)
    count = prints.count()
    shards = -(-count // SHARD_SIZE)
    share = min(1.0, 4 * SAMPLE_PER_SHARD * max(shards, 16) / max(count, 1))
    sample = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("fingerprint")
    sample = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    trees = plan_shards(np.sort(sample), max(shards, 4), blocks, reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints_ = batch.column("id").to_numpy(), batch.column("fingerprint").to_numpy()
            for block, (tree, mask) in enumerate(zip(trees, masks)):
                for shard, rows in _route(prints_.view(np.uint64), np.arange(len(ids)), tree, mask, reach):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), shard)), pa.array(np.full(len(rows), block, np.int32)),
                         pa.array(ids[rows]), pa.array(prints_[rows])], ["shard", "block", "id", "fingerprint"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        points, ids = group["fingerprint"].to_numpy().view(np.uint64), group["id"].to_numpy()
        a, b = link_fingerprints(points, masks[group["block"].iloc[0]], max_bits, reach)
        return pd.DataFrame({"a": ids[a], "b": ids[b]}).drop_duplicates()

    return (prints.select("id", "fingerprint").mapInArrow(deal, "shard long, block int, id long, fingerprint long")
            .groupBy("shard").applyInPandas(link, "a long, b long"))


#: Stands for a null doc_id, so that it comes last.
_NO_ID = (1 << 63) - 1


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint with its component and its first row's doc_id and text_hash."""
    row = F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text_hash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-fingerprints")
    # a doc_id may be missing or stand for several texts, so the graph is built on the fingerprints themselves
    links = near_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits)
    groups = connected_components(links, "near-duplicate-links")
    return written(distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "near-duplicate-groups")


def near_duplicates(documents: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document.

    Needs doc_id and text.  Returns doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links of at most ``max_bits``
    differing bits lead to.  Texts without words have fingerprint 0 and link
    like any other.  A null doc_id counts as larger than all others; a group
    that has only such rows gets a null component_id.
    """
    prints = written(fingerprints(documents, shingle_words), "fingerprints")
    member = _groups(prints, max_bits)
    first = member.groupBy("component").agg(F.nullif(F.min("first.doc_id"), F.lit(_NO_ID)).alias("component_id"))
    return (prints.join(member.join(first, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(documents: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Of different texts with that doc_id the one with the smallest hash stays.
    Rows without doc_id are neither compared nor dropped.
    """
    named = documents.filter("doc_id is not null")
    kept, kept_hash, copy = (unused_name(documents, n) for n in ("kept_id", "kept_hash", "copy_number"))
    groups = _groups(written(fingerprints(named, shingle_words), "fingerprints"), max_bits)
    rows = groups.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias(kept), F.col("first.text_hash").alias(kept_hash))
    same = Window.partitionBy("doc_id", _text_hash()).orderBy("doc_id")
    first = (named.join(rows, (F.col("doc_id") == F.col(kept)) & (_text_hash() == F.col(kept_hash)), "left_semi")
             .withColumn(copy, F.row_number().over(same)).filter(F.col(copy) == 1).select(*documents.columns))
    return first.unionByName(documents.filter("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
