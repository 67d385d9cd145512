"""Find content that occurs more than once across a corpus.

Both deduplication operators look at fixed-length windows of a document.
Comparing every window with every other would move the corpus many times
over, so a window is represented by its anchor: of all short runs inside the
window, the one with the smallest hash.  Equal windows have equal anchors at
equal places, and neighbouring windows mostly share theirs, which leaves a
few anchors for every hundred units of text.

Hashes are dealt out to buckets in packed form.  Before that, each portion of
documents settles what it can by itself and sends one occurrence of a hash
for all that it has, so content found in a third of all documents costs a
bucket one entry for each portion, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that feeds one bucket, and text that a task looks at together.
BUCKET_BYTES = 16 << 20
PORTION_BYTES = 8 << 20
#: Windows looked at together; longer documents are taken in parts.
PLACE_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Places travel in parcels, each with those of one part of the documents; there are so many parts at most.
MOST_PARTS = 4096
PARCEL = "part int, docs binary, counts binary, places binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows that hold ``width`` consecutive hashes.

    Returns each anchor's place and the first and last window start that it
    stands for.  Of equal hashes (in their upper 44 bits) the leftmost counts.
    """
    at_once = (1 << PLACE_BITS) - width
    low = np.uint64((1 << PLACE_BITS) - 1)
    at, first, last = [], [], []
    for begin in range(0, len(hashes) - width + 1, at_once):
        value = hashes[begin:begin + at_once + width - 1] & ~low
        value |= np.arange(len(value), dtype=np.uint64)  # so that the smallest value tells its place
        span = 1
        while span < width:
            step = min(span, width - span)
            value = np.minimum(value[step:], value[:-step])
            span += step
        place = (value & low).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        at.append(place[starts] + begin)
        first.append(starts + begin)
        last.append(np.append(starts[1:], len(place)) - 1 + begin)
    if not at:
        return (np.zeros(0, np.int64),) * 3
    return np.concatenate(at), np.concatenate(first), np.concatenate(last)


def bucket_count(documents: DataFrame) -> int:
    """Buckets in proportion to the text there is."""
    return -(-(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES) or 1


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows with a binary column text, in lists of about ``PORTION_BYTES``."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        bounds = [0, *(np.flatnonzero(np.diff(size // PORTION_BYTES)) + 1).tolist(), len(size)]
        for a, b in zip(bounds, bounds[1:]):
            yield batch.slice(a, b - a).to_pylist()


def _groups(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, document and place, and for each row in that order the first row of its key."""
    order = np.lexsort((place, doc, key))
    key = key[order]
    start = np.concatenate(([True], key[1:] != key[:-1]))
    return order, np.flatnonzero(start)[np.cumsum(start) - 1]


def _hits(doc: np.ndarray, place: np.ndarray, head: np.ndarray, later: bool, elsewhere: bool) -> np.ndarray:
    """Which rows, in the order of ``_groups``, are repeated (or, if ``later``, have an earlier equal)."""
    differs = doc != doc[head] if elsewhere else (doc != doc[head]) | (place != place[head])
    if later:
        return differs
    return np.bincount(head, differs, len(head))[head] > 0


def _planes(x: np.ndarray) -> bytes:
    """Numbers under 2 ** 48 in three parts, low ones first, which compress better apart."""
    return b"".join(((x >> shift) & 0xFFFF).astype("<u2").tobytes() for shift in (0, 16, 32))


def _unplaned(data: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(data, "<u2").reshape(3, -1).astype(np.int64)
    return low | middle << 16 | high << 32


def _contents(doc: np.ndarray, place: np.ndarray) -> dict[str, bytes]:
    """Places in order of their documents, in packed form."""
    ids, counts = np.unique(doc, return_counts=True)
    return {"docs": ids.astype("<i8").tobytes(), "counts": counts.astype("<u4").tobytes(), "places": _planes(place)}


def _opened(parcels: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places of packed rows."""
    doc = [np.repeat(np.frombuffer(d, "<i8"), np.frombuffer(c, "<u4")) for d, c in zip(parcels["docs"], parcels["counts"])]
    return np.concatenate(doc), np.concatenate([_unplaned(x) for x in parcels["places"]])


def parcels(doc: np.ndarray, place: np.ndarray, parts: int) -> list[dict]:
    """Rows of ``PARCEL``, one for each part that has places."""
    part = (mixed(doc.astype(np.int64).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((place, doc, part))
    doc, place, bounds = doc[order], place[order], np.searchsorted(part[order], np.arange(parts + 1))
    return [{"part": int(p), **_contents(doc[bounds[p]:bounds[p + 1]], place[bounds[p]:bounds[p + 1]])}
            for p in np.flatnonzero(np.diff(bounds))]


def parts_for(buckets: int) -> int:
    return min(16 * buckets, MOST_PARTS)


def by_document(found: DataFrame) -> DataFrame:
    """One row of (doc_id, places) for each document, from rows of ``PARCEL``."""
    def join(group: pd.DataFrame) -> pd.DataFrame:
        doc, place = _opened(group)
        order = np.lexsort((place, doc))
        ids, starts = np.unique(doc[order], return_index=True)
        data, ends = place[order].astype("<i8").tobytes(), np.append(starts[1:], len(doc))
        return pd.DataFrame({"doc_id": ids, "places": [data[8 * a:8 * b] for a, b in zip(starts.tolist(), ends.tolist())]})

    return found.groupBy("part").applyInPandas(join, "doc_id long, places binary")


def repeated(documents: DataFrame, find: Callable[[dict], tuple[np.ndarray, np.ndarray]], buckets: int,
             later: bool = False, elsewhere: bool = False) -> DataFrame:
    """Places whose 64-bit key occurs more than once.

    ``find`` gets a row of ``documents`` as a dict and returns keys and their
    places.  With ``later``, the first occurrence by doc_id and place is left
    out.  With ``elsewhere``, only occurrences in other documents count.
    Returns doc_id and places (64-bit numbers in order), one row for
    each document that has any.
    """
    parts = parts_for(buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches):
            found = [(row["doc_id"], *find(row)) for row in portion]
            found = [f for f in found if len(f[1])]
            if not found:
                continue
            key, place = np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
            doc = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            del found
            order, head = _groups(key, doc, place)
            key, doc, place = key[order], doc[order], place[order]
            hit = _hits(doc, place, head, later, elsewhere)
            # what is settled here only passes through a bucket
            rows = [{"bucket": p["part"] % buckets, "keys": None, **p} for p in parcels(doc[hit], place[hit], parts)]
            send = np.flatnonzero(~hit | (head == np.arange(len(head))))
            bucket = (key[send] >> np.uint64(48)).astype(np.int64) % buckets
            order = np.lexsort((place[send], doc[send], bucket))
            send, bounds = send[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(bounds)):
                own = send[bounds[b]:bounds[b + 1]]
                rows.append({"bucket": int(b), "part": None, "keys": key[own].astype("<u8").tobytes(), **_contents(doc[own], place[own])})
            yield from packed_rows(rows, "keys")

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        sent = group["keys"].notna()
        settled, group = group.loc[~sent, ["part", "docs", "counts", "places"]], group[sent]
        if not len(group):
            return settled
        doc, place = _opened(group)
        order, head = _groups(np.concatenate([np.frombuffer(x, "<u8") for x in group["keys"]]), doc, place)
        doc, place = doc[order], place[order]
        hit = _hits(doc, place, head, later, elsewhere)
        return pd.DataFrame([*settled.to_dict("records"), *parcels(doc[hit], place[hit], parts)], columns=settled.columns)

    return by_document(documents.mapInArrow(deal, f"bucket int, {PARCEL}, keys binary")
                       .groupBy("bucket").applyInPandas(meet, PARCEL))


def packed_rows(rows: list[dict], *extra: str) -> Iterator[pa.RecordBatch]:
    """Rows of (bucket, parcel, extra binary columns) as Arrow batches of a bounded size."""
    schema = pa.schema([("bucket", pa.int32()), ("part", pa.int32()),
                        *[(n, pa.binary()) for n in ("docs", "counts", "places", *extra)]])
    for i in range(0, len(rows), 256):
        yield pa.RecordBatch.from_pylist(rows[i:i + 256], schema=schema)


def with_places(documents: DataFrame, places: DataFrame, name: str = "places") -> DataFrame:
    """Documents with their places as one more column, null where there are none."""
    return documents.join(places.withColumnRenamed("places", name), "doc_id", "left")


def unpacked(places: bytes) -> np.ndarray:
    """Places of one document."""
    return np.frombuffer(places, "<i8")


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Mask of ``size`` units: those inside a stretch of ``lengths`` from one of ``starts``."""
    ends = np.minimum(starts + lengths, size)
    begun, ended = np.bincount(np.minimum(starts, size), minlength=size + 1), np.bincount(ends, minlength=size + 1)
    return np.cumsum(begun[:size] - ended[:size]) > 0


def covered_runs(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    lengths = last - first + 1
    return np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
