"""Remove byte sequences that earlier documents contain, with a distributed suffix array.

Only suffixes that start at an anchor are sorted (see ``repeats``): every
repeated sequence of the minimum length holds one.  Suffixes that begin like
no other are dropped first.  The rest, each with the bytes around its
anchor, are dealt to buckets by their leading bytes, at splitters taken from
a sample.  A bucket sorts by multikey quicksort, eight bytes at a time, and
only where suffixes have tied so far.

Suffixes with equal leading bytes meet in one bucket.  To keep a passage
that very many documents share from filling it, a portion of documents sends
each distinct stretch of text once, and settles its own later copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.common import unused_name, written
from martflow.llm.repeats import (
    PARCEL, anchors, bucket_count, by_document, covered, covered_runs, mixed, packed_rows, parcels, parts_for, portions,
    repeated, unpacked, with_places)
from martflow.sources.tables import read_table

#: Length in bytes from which a repeat is removed.
LENGTH = 50
#: Bytes that an anchor's hash covers: two words of eight.
LEAD = 16
#: A run of window starts shares an anchor, so it is shorter than a window.
RUN_BITS = 10
#: Column of a document's anchors whose leads occur elsewhere.
CANDIDATES = "repeat_candidates"
#: Suffixes that a bucket sorts together, more only if they all begin alike.
SORTED_AT_ONCE = 32_768
#: Documents, and characters of each, from which splitters are taken.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1000, 4000


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number, so that numbers sort like text."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for i in range(min(8, len(out))):
        part = data[i:i + (len(data) - i) // 8 * 8]
        out[i::8] = part.view(">u8")
    return out


def _anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hashes of all leads, and the anchors of all windows of ``length`` bytes."""
    words = eights(data)
    hashes = mixed(mixed(words[:-8]) + words[8:]) if len(words) > 8 else np.zeros(0, np.uint64)
    return hashes, *anchors(hashes, length - LEAD + 1)


def multikey_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``keys``, column by column, and the number of each row's group of equals.

    A column is looked at only for rows that all columns before it left tied.
    """
    order, group = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    for column in range(keys.shape[1]):
        if not len(tied):
            break
        value = keys[order[tied], column]
        by = np.lexsort((value, group[tied]))
        order[tied], value = order[tied][by], value[by]
        same = np.concatenate(([False], (value[1:] == value[:-1]) & (group[tied][1:] == group[tied][:-1])))
        group[tied] = tied[np.flatnonzero(~same)][np.cumsum(~same) - 1]  # a group is known by its first place
        size = np.bincount(group[tied], minlength=len(keys))
        tied = tied[size[group[tied]] > 1]
    return order, group


def _stretches(data: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """The text of each anchor's windows, in rows where the anchor always stands at the same column."""
    before = length - LEAD
    padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, before + length)[at]
    column = np.arange(before + length, dtype=np.int16)
    rows *= column >= (first - at + before).astype(np.int16)[:, None]
    rows *= column < (last - at + before + length).astype(np.int16)[:, None]
    return rows


def _sort_keys(rows: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Stretches as columns of eight bytes: from the anchor on, then what lies before it, then how far they reach."""
    before = length - LEAD
    words = -(-rows.shape[1] // 8)
    turned = np.zeros((len(rows), 8 * words), np.uint8)
    turned[:, :length] = rows[:, before:]
    turned[:, length:rows.shape[1]] = rows[:, :before]
    keys = np.empty((len(rows), words + 1), np.uint64)
    keys[:, :words] = turned.view(">u8")
    keys[:, words] = (at - first) * length + last - first
    return keys


def _first_docs(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Smallest document of each row's group, where groups are numbered below the row count."""
    least = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(least, group, doc)
    return least[group]


def seen_before(rows: np.ndarray, doc: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray,
                length: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents, and runs of window starts in them whose windows smaller documents have too."""
    before = length - LEAD
    words = _sort_keys(rows, at, first, last, length)
    order, group = multikey_sort(words)
    rows, doc, at, first, last, words = (x[order] for x in (rows, doc, at, first, last, words))
    earlier = _first_docs(group, doc) < doc  # an equal stretch in a smaller document: all windows are
    one = np.flatnonzero(earlier)
    docs, runs = [doc[one]], [as_run(first[one], last[one])]
    # other stretches with the same lead may share some of the windows; one of each kind, the first, stands for all
    kinds = np.flatnonzero((group == np.arange(len(group))))
    least = _first_docs(group, doc)[kinds]
    lead = np.concatenate(([True], (words[kinds][1:, :2] != words[kinds][:-1, :2]).any(axis=1)))
    alone = np.bincount(np.cumsum(lead) - 1)[np.cumsum(lead) - 1] == 1
    kinds, least = kinds[~alone], least[~alone]
    if len(kinds):
        count = (last - first + 1)[kinds]
        of = np.repeat(np.arange(len(kinds)), count)
        start = covered_runs(first[kinds], last[kinds])
        column = start - at[kinds][of] + before
        shared = np.lib.stride_tricks.sliding_window_view(rows[kinds], 8, axis=1)
        steps = [*range(0, length - 8, 8), length - 8]
        keys = np.stack([np.ascontiguousarray(shared[of, column + s]).view(">u8")[:, 0] for s in steps], axis=1).astype(np.uint64)
        order, same = multikey_sort(keys)
        known = np.empty(len(of), np.int64)
        known[order] = _first_docs(same, least[of][order])
        # for every row of a kind: windows whose first document is smaller than its own
        kind_of = np.full(len(group), -1)
        kind_of[kinds] = np.arange(len(kinds))
        members = np.flatnonzero((kind_of[group] >= 0) & ~earlier)
        offset = np.cumsum(count) - count
        kind = kind_of[group[members]]
        window = covered_runs(offset[kind], offset[kind] + count[kind] - 1)
        member = np.repeat(members, count[kind])
        hit = known[window] < doc[member]
        member, start = member[hit], (first[member] + window - offset[kind_of[group[member]]])[hit]
        new = np.concatenate(([True], (member[1:] != member[:-1]) | (start[1:] != start[:-1] + 1)))[:len(member)]
        begin = np.flatnonzero(new)
        docs.append(doc[member[begin]])
        runs.append(as_run(start[begin], start[np.append(begin[1:], len(start)) - 1] if len(begin) else start))
    return np.concatenate(docs), np.concatenate(runs)


def as_run(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A run of window starts as one number."""
    return first << RUN_BITS | last - first


def removed(runs: bytes, length: int, size: int) -> np.ndarray:
    """Mask of the bytes that lie in the windows of some runs."""
    found = unpacked(runs)
    return covered(found >> RUN_BITS, (found & (1 << RUN_BITS) - 1) + length, size)


def _splitters(documents: DataFrame, buckets: int, length: int) -> np.ndarray:
    """Leading eight bytes that part the anchored suffixes of a sample into equal buckets."""
    rows = documents.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).limit(SAMPLE_DOCUMENTS).collect()
    found = [np.zeros(1, np.uint64)]
    for row in rows:
        data = np.frombuffer(bytes(row["text"]), np.uint8)
        found.append(eights(data)[_anchored(data, length)[1]])
    found = np.sort(np.concatenate(found))
    return found[np.arange(1, buckets) * len(found) // buckets]


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, places): runs of windows that smaller documents have too, from rows with doc_id and text as binary.

    The candidates are joined to ``documents`` as they are.  A later join of
    the result to the same DataFrame then reuses the shuffled texts.
    """
    known = documents.select("doc_id", "text").filter("doc_id is not null")
    buckets = bucket_count(known)
    parts = parts_for(buckets)
    width = 2 * length - LEAD

    def leads(row: dict) -> tuple[np.ndarray, np.ndarray]:
        hashes, at, _, _ = _anchored(np.frombuffer(row["text"], np.uint8), length)
        at = np.unique(at)
        return hashes[at], at

    splitters = _splitters(known, buckets, length)
    candidates = written(repeated(known, leads, buckets, elsewhere=True), "repeated-leads")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for portion in portions(batches):
            found = []
            for row in portion:
                if row[CANDIDATES]:
                    data = np.frombuffer(row["text"], np.uint8)
                    _, at, first, last = _anchored(data, length)
                    alive = np.isin(at, unpacked(row[CANDIDATES]))
                    at, first, last = at[alive], first[alive], last[alive]
                    found.append((_stretches(data, at, first, last, length), np.full(len(at), row["doc_id"], np.int64), at, first, last))
            if not found:
                continue
            rows, doc, at, first, last = (np.concatenate(x) for x in zip(*found))
            del found
            order, group = multikey_sort(_sort_keys(rows, at, first, last, length))
            rows, doc, at, first, last = (x[order] for x in (rows, doc, at, first, last))
            copy = _first_docs(group, doc) < doc  # settled here
            one = np.flatnonzero(copy)
            settled = parcels(doc[one], as_run(first[one], last[one]), parts)
            out = [{"bucket": p["part"] % buckets, **p} for p in settled]
            send = np.flatnonzero(~copy)
            lead = np.ascontiguousarray(rows[send, length - LEAD:length - LEAD + 8]).view(">u8")[:, 0]
            bucket = np.searchsorted(splitters, lead.astype(np.uint64), "right")
            for b in np.unique(bucket):
                own = send[bucket == b]
                out.append({"bucket": int(b), "suffixes": pack(rows[own].tobytes()),
                            "at": pack(np.stack([doc[own], at[own], at[own] - first[own], last[own] - first[own]]).astype("<i8").tobytes())})
            yield from packed_rows(out, "suffixes", "at")

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        sent = group["suffixes"].notna()
        settled, group = group.loc[~sent, ["part", "docs", "counts", "places"]], group[sent]
        if not len(group):
            return settled
        unpack = zstandard.ZstdDecompressor().decompress
        rows = np.concatenate([np.frombuffer(unpack(x), np.uint8).reshape(-1, width) for x in group["suffixes"]])
        doc, at, first, last = np.concatenate([np.frombuffer(unpack(x), "<i8").reshape(4, -1) for x in group["at"]], axis=1)
        first = at - first
        last = first + last
        lead = rows[:, length - LEAD:length].copy().view(">u8")
        order = np.lexsort((lead[:, 1], lead[:, 0]))
        lead = lead[order]
        new = np.flatnonzero(np.concatenate(([True], (lead[1:] != lead[:-1]).any(axis=1))))
        bounds = [*new[np.unique(np.searchsorted(new, np.arange(0, len(order), SORTED_AT_ONCE)).clip(max=len(new) - 1))], len(order)]
        found = []
        for a, b in zip(bounds, bounds[1:]):  # suffixes with equal leads stay together
            own = order[a:b]
            found += parcels(*seen_before(rows[own], doc[own], at[own], first[own], last[own], length), parts)
        return pd.DataFrame([*settled.to_dict("records"), *found], columns=settled.columns)

    return by_document(with_places(documents, candidates, CANDIDATES)
                       .mapInArrow(deal, f"bucket int, {PARCEL}, suffixes binary, at binary")
                       .groupBy("bucket").applyInPandas(sort, PARCEL))


def _binary(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return documents.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": text})


def _cut(text: Column, places: Column, length: int) -> Column:
    """Struct of the bytes left, the bytes removed and the runs they formed."""
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, starts):
            spans = lost = 0
            if found is not None and len(found):
                gone = removed(found, length, len(text))
                spans, lost = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), int(gone.sum())
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((text, lost, spans))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return F.pandas_udf(cut, "kept binary, n_removed long, n_spans long")(text, places)


def repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What earlier documents leave of every document.

    A byte goes if it lies in ``length`` consecutive bytes that also start in
    a document with a smaller doc_id; windows are judged on the input.
    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (the
    other bytes).  A null text is empty.  Rows without doc_id are neither
    compared nor changed; rows with the same doc_id count as one document.
    """
    texts = _binary(documents.select("doc_id", "text"))
    found = with_places(texts, repeated_spans(texts, length)).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _cut(F.col("text"), F.col("places"), length).alias("cut"))
    return found.select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")


def drop_repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, all columns kept, their text without what earlier documents contain.

    Characters that a cut leaves in part go too, and so do documents of
    which nothing is left.
    """
    places, cut = unused_name(documents, "repeat_places"), unused_name(documents, "repeat_cut")
    texts = _binary(documents)
    found = with_places(texts, repeated_spans(texts, length), places).withColumn(cut, _cut(F.col("text"), F.col(places), length))
    whole = F.regexp_replace(F.make_valid_utf8(F.col(cut)["kept"].cast("string")), "\ufffd", "")
    left = F.when(F.col(cut)["n_removed"] > 0, whole).otherwise(F.col("text").cast("string"))
    return (found.filter((F.col(cut)["n_removed"] == 0) | (F.octet_length(F.col(cut)["kept"]) > 0))
            .select(*[left.alias(c) if c == "text" else F.col(c) for c in documents.columns]))


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed of every document, and a digest of what is kept."""
    return repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
