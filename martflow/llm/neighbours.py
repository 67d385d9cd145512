"""Approximate nearest neighbours by inner product with an NN-descent graph.

Every vector keeps a list of the nearest it knows.  Lists start with what
random splits of the space bring together.  Then, round by round, a join
gathers the neighbours of every vector, which are introduced to each other:
neighbours of a neighbour are likely to be neighbours.  A query walks the
graph greedily: it expands the best vectors it has found until none of them
has anything new to offer.

Equal vectors are one node of the graph.  Lists are scored on vectors
rounded to a byte for each component; final scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.common import written
from martflow.sources.tables import read_table

NEIGHBOURS = 20
#: Length of a node's list, and of a query's while it searches.
DEGREE, BEAM = 24, 200
#: Random splits of the space, and their leaves' size.
SPLITS, LEAF = 8, 800
#: Introductions end with the round that renews less than this part of all list entries.
FEW_NEW = 0.02
#: Vectors from which the upper levels of the splits are learnt.
SAMPLE = 10_000
#: Neighbours that each node hears of from one of its neighbours.
INTRODUCED = 8

_ENTRY = np.dtype([("id", "<i8"), ("score", "<f4"), ("done", "u1")])


def usable(vector: Column) -> Column:
    """Not null, not zero, and finite in every component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> np.ndarray:
    """Vectors as a scale (four bytes) and a byte for each component."""
    scale = (np.abs(vectors).max(axis=1, keepdims=True) / 127).astype("<f4")
    return np.hstack([scale.view(np.uint8), np.round(vectors / scale).astype(np.int8).view(np.uint8)])


def restored(codes: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return rows[:, :4].copy().view("<f4") * rows[:, 4:].view(np.int8)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """A plane between two random points, moved to the median."""
    a, b = points[rng.integers(len(points), size=2)]
    side = a - b if (a != b).any() else rng.standard_normal(points.shape[1])
    return side, float(np.median(points @ side))


def _grow(points: np.ndarray, leaves: int, rng: np.random.Generator):
    """Nested (plane, median, below, above) until there is one leaf for each part; None is a leaf."""
    if leaves < 2 or len(points) < 16:
        return None
    side, middle = _split(points, rng)
    above = points @ side > middle
    return side, middle, _grow(points[~above], leaves // 2, rng), _grow(points[above], leaves - leaves // 2, rng)


def _leaf(points: np.ndarray, tree) -> np.ndarray:
    out, todo = np.empty(len(points), np.int64), [(np.arange(len(points)), tree, 1)]
    while todo:
        rows, node, number = todo.pop()
        if node is None:
            out[rows] = number
            continue
        above = points[rows] @ node[0] > node[1]
        todo += [(rows[~above], node[2], 2 * number), (rows[above], node[3], 2 * number + 1)]
    return out


def _entries(nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """One row of (node, list) for each row of ids and scores."""
    found = np.zeros(ids.shape, _ENTRY)
    found["id"], found["score"] = ids, scores
    data, width = found.tobytes(), ids.shape[1] * _ENTRY.itemsize
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([data[i:i + width] for i in range(0, len(data), width)], pa.binary())], ["node", "list"])


def _nearest(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest of the others, for each of some vectors."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    most = min(most, len(ids) - 1)
    top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    return ids[top], np.take_along_axis(scores, top, axis=1)


def first_lists(codes: DataFrame, count: int, leaf: int = LEAF) -> DataFrame:
    """(node, list) from the leaves, with about ``leaf`` nodes each, of random splits."""
    sample = codes.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) <= (SAMPLE << 20) // max(count, 1)).select("code").limit(2 * SAMPLE)
    sample = restored([bytes(r[0]) for r in sample.collect()] or [bytes(5)])
    trees = [_grow(sample, count // leaf, np.random.default_rng(i)) for i in range(SPLITS)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = restored(batch.column("code").to_pylist())
            for i, tree in enumerate(trees):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(points), i, np.int32)), pa.array(_leaf(points, tree)),
                                                  batch.column("node"), batch.column("code")], ["tree", "leaf", "node", "code"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        points, ids, out = restored(list(group["code"])), group["node"].to_numpy(), []
        todo, rng = [np.arange(len(ids))], np.random.default_rng(0)
        while todo:
            rows = todo.pop()
            if len(rows) > 2 * leaf:  # the sample was too small to split this far
                side, middle = _split(points[rows], rng)
                above = points[rows] @ side > middle
                if not 0.1 < above.mean() < 0.9:
                    above = np.arange(len(rows)) % 2 == 0
                todo += [rows[above], rows[~above]]
            elif len(rows) > 1:
                out.append(_entries(ids[rows], *_nearest(ids[rows], points[rows], DEGREE)).to_pandas())
        return pd.concat(out) if out else pd.DataFrame({"node": np.zeros(0, np.int64), "list": []})

    return (codes.mapInArrow(deal, "tree int, leaf long, node long, code binary")
            .groupBy("tree", "leaf").applyInPandas(compare, "node long, list binary"))


def merged(lists: DataFrame, length: int) -> DataFrame:
    """One list for each node with its best entries, each once; open counts those not expanded."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, left = [], []
            for node, parts in zip(batch.column("node").to_pylist(), batch.column("lists").to_pylist()):
                all_ = np.frombuffer(b"".join(parts), _ENTRY)
                all_ = all_[np.lexsort((-all_["done"].astype(np.int8), all_["id"]))]
                all_ = all_[np.concatenate(([True], all_["id"][1:] != all_["id"][:-1])) & (all_["id"] != node)]
                all_ = all_[np.argsort(-all_["score"], kind="stable")[:length]]
                out.append(all_.tobytes())
                left.append(int((all_["done"] == 0).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(out, pa.binary()), pa.array(left, pa.int32())],
                                             ["node", "list", "open"])

    return (lists.groupBy("node").agg(F.collect_list("list").alias("lists"))
            .mapInArrow(merge, "node long, list binary, open int"))


def marked(lists: DataFrame, done: bool) -> DataFrame:
    """(node, list) with all entries expanded, or none."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data in batch.column("list").to_pylist():
                found = np.frombuffer(data, _ENTRY).copy()
                found["done"] = done
                out.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(out, pa.binary())], ["node", "list"])

    return lists.select("node", "list").mapInArrow(mark, "node long, list binary")


def neighbour_graph(codes: DataFrame, leaf: int = LEAF) -> DataFrame:
    """(node, list, open): lists from random splits, improved by introductions until few entries are new."""
    lists = written(merged(first_lists(codes, codes.count(), leaf), DEGREE), "graph")
    while True:
        lists = written(merged(introduced(surroundings(lists, codes)).unionByName(marked(lists, True)), DEGREE), "graph")
        new, entries = lists.agg(F.sum("open"), F.sum(F.octet_length("list")) / _ENTRY.itemsize).first()
        if (new or 0) <= FEW_NEW * (entries or 0):
            return lists


def _members(lists: DataFrame) -> DataFrame:
    """(node, member) for every entry."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, _ENTRY)["id"] for x in batch.column("list").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), [len(f) for f in found])),
                                              pa.array(np.concatenate(found))], ["node", "member"])

    return lists.select("node", "list").mapInArrow(explode, "node long, member long")


def surroundings(lists: DataFrame, codes: DataFrame) -> DataFrame:
    """(node, near): each node's neighbours in either direction, with their vectors.

    A node that very many others name keeps a random few of them, and is
    itself among the neighbours of as many.
    """
    own = _members(lists)
    back = own.select(F.col("member").alias("node"), F.col("node").alias("member"))
    draw = F.xxhash64("node", "member")
    few = Window.partitionBy("node").orderBy(draw)
    back = back.withColumn("place", F.row_number().over(few)).filter(F.col("place") <= DEGREE).drop("place")
    return (own.unionByName(back).distinct().join(codes.withColumnRenamed("node", "member"), "member")
            .groupBy("node").agg(F.collect_list(F.struct("member", "code")).alias("near")))


def introduced(around: DataFrame) -> DataFrame:
    """(node, list): what the neighbours of each node are to each other."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for near in batch.column("near").to_pylist():
                if len(near) > 1:
                    ids = np.array([x["member"] for x in near])
                    yield _entries(ids, *_nearest(ids, restored([x["code"] for x in near]), INTRODUCED))

    return around.mapInArrow(meet, "node long, list binary")


def search(lists: DataFrame, around: DataFrame, codes: DataFrame) -> DataFrame:
    """Walk the graph from each of ``lists`` until its best entries are all expanded."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, out = restored(batch.column("code").to_pylist()) if batch.num_rows else [], []
            for query, near in zip(queries, batch.column("near").to_pylist()):
                found = np.zeros(len(near), _ENTRY)
                found["id"], found["score"] = [x["member"] for x in near], restored([x["code"] for x in near]) @ query
                out.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(out, pa.binary())], ["node", "list"])

    def open_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, code, data in zip(*(batch.column(c).to_pylist() for c in ("node", "code", "list"))):
                found = np.frombuffer(data, _ENTRY)
                ids = found["id"][found["done"] == 0]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([query] * len(ids), pa.int64()),
                                                  pa.array([code] * len(ids), pa.binary())], ["node", "query", "code"])

    lists = written(merged(marked(lists, False), BEAM), "search")
    while lists.filter("open > 0").limit(1).count():
        wanted = (lists.filter("open > 0").join(codes, "node").select("node", "code", "list")
                  .mapInArrow(open_entries, "node long, query long, code binary"))
        seen = wanted.join(around, "node").select("query", "code", "near").mapInArrow(score, "node long, list binary")
        lists = written(merged(seen.unionByName(marked(lists, True)), BEAM), "search")
    return lists


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, leaf: int = LEAF) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank, vec_id and
    score; ties go to the smaller vec_id, and a row is no neighbour of
    itself.  Vectors that are null, zero or not finite take no part, nor do
    those whose length is not the most common one.  The first lists compare
    groups of ``leaf`` vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), queries.alias("asks")).filter(
        usable(F.col("vector")) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (length["n"] if length else 0))
    node = rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    rows = written(rows.join(node, "vector"), "vectors")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array(batch.column("vector").to_pylist(), float).reshape(batch.num_rows, -1)
            data = rounded(points) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([x.tobytes() for x in data], pa.binary())], ["node", "code"])

    nodes = rows.filter("vec_id = node").select("node", "vector").dropDuplicates(["node"])
    codes = written(nodes.mapInArrow(code, "node long, code binary"), "codes")
    lists = neighbour_graph(codes, leaf)
    asking = rows.filter("asks").select(F.col("vec_id").alias("query_id"), F.col("node"), F.col("vector").alias("query")).dropDuplicates(["query_id"])
    found = search(lists.join(asking.select("node").distinct(), "node", "left_semi"), written(surroundings(lists, codes), "surroundings"), codes)
    # the best by rounded vectors, with some to spare, and rows equal to the query's own
    spare = merged(found.select("node", "list"), 3 * k)
    pairs = _members(spare).unionByName(asking.select("node", F.col("node").alias("member")).distinct())
    same = Window.partitionBy("node").orderBy("vec_id")
    members = (rows.select("node", "vec_id").distinct().withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1)
               .groupBy("node").agg(F.collect_list("vec_id").alias("ids")))
    exact = F.aggregate(F.zip_with("query", "vector", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = (asking.join(pairs, "node").join(nodes.withColumnRenamed("node", "member"), "member")
              .select("query_id", "member", exact.alias("score"))
              .join(members.withColumnRenamed("node", "member"), "member")
              .select("query_id", "score", F.explode("ids").alias("vec_id")).filter("query_id <> vec_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
