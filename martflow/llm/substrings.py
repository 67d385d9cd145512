"""Remove word sequences that the corpus has already had, by level-wise doubling.

First windows of half the length are compared.  Only where such a window is
repeated can one of the full length be, so only those are extended to twice
the length and compared again.  Windows that are unique at half the length,
most of them in an ordinary corpus, never get further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.common import written
from martflow.llm.repeats import anchors, bucket_count, covered, covered_runs, mixed, repeated, unpacked, with_places
from martflow.sources.tables import read_table

#: Length in words from which a repeat is removed.
WINDOW = 20


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive words."""
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in words], np.uint64)
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length if len(total) else 0):
        total = mixed(total + hashes[i:i + len(total)])
    return total


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Starts of windows whose words also start earlier, from rows of (doc_id, text as binary)."""
    half, buckets = window // 2, bucket_count(documents)

    def halves(row: dict) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(row["text"].split(), half)
        at, _, _ = anchors(hashes, window - half + 1)
        at = np.unique(at)
        return hashes[at], at

    def doubled(row: dict) -> tuple[np.ndarray, np.ndarray]:
        if not row["places"]:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        words = row["text"].split()
        at, first, last = anchors(window_hashes(words, half), window - half + 1)
        alive = np.isin(at, unpacked(row["places"]))
        reach = covered_runs(first[alive], last[alive])
        return window_hashes(words, window)[reach], reach

    candidates = written(repeated(documents, halves, buckets), "repeated-halves")
    return repeated(with_places(documents, candidates), doubled, buckets, later=True)


def drop_repeated_words(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of windows that occurred before.

    A word goes if it lies in ``window`` consecutive words that also start in
    a document with a smaller doc_id, or earlier in the same one.  Windows
    are judged on the input.  Returns doc_id, n_words, n_removed and kept
    (the other words, joined by one space).  A null text has no words.  Rows
    without doc_id are neither compared nor changed, and rows with the same
    doc_id count as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    starts = written(repeated_windows(texts.filter("doc_id is not null"), window), "repeated-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = row["text"].split()
                gone = covered(unpacked(row["places"]), window, len(words)) if row["places"] else None
                kept = words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((row["doc_id"], len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept"])

    return with_places(texts, starts).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed of every document, and a digest of what is kept."""
    return drop_repeated_words(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
