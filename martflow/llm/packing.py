"""Pack documents into training sequences by vector best-fit.

Documents are tokenized, those longer than a sequence are cut into whole
sequences and a rest, and the rests are packed together.  A sequence has
three capacities: tokens, documents, and attention cost (the sum of squared
document lengths).  From the longest piece to the shortest, each goes to the
open sequence whose weighted residual capacities it leaves smallest, if it
fits under all three.

Only lengths take part in packing.  They are dealt at random into groups of
a bounded size, which are packed on their own; a group wastes about the last
of its thousands of sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm.common import written
from martflow.sources.tables import read_table

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for texts that the faster library can't split.
FULL_TOKENIZER = "byte_bpe_50k.json"
#: Texts that are one token wherever they stand; the vocabulary's file leaves them out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 2
#: Documents whose tokens a task holds at a time.
DOCUMENTS_AT_ONCE = 256
#: Pieces that are packed together in one task.
GROUP_SIZE = 32_768


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; documents and attention are bound by the tokens alone if not given."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None

    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def best_fit(lengths: np.ndarray, limits: Limits = Limits()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A piece that breaks a limit by itself gets a sequence of its own.
    All three residual capacities count in the choice, each by how much of it
    the pieces need together, so the scarcest counts most.
    """
    order = np.argsort(-lengths, kind="stable")
    capacity = limits.capacities()
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / capacity[:, None]
    bounded = np.array([True, limits.documents is not None, limits.attention is not None])
    weights = needs.sum(axis=1)
    weights /= weights.max() or 1.0
    shortest = needs.min(axis=1, initial=1.0)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free = np.empty((3, len(lengths)))  # residual capacities of the open sequences, as shares
    number, filled = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, made, slack = 0, 0, 1e-12
    for k, i in enumerate(order):
        if k % 1024 == 1023:  # forget sequences that nothing fits in any more
            keep = np.flatnonzero((free[:, :open_] + slack >= shortest[:, None]).all(axis=0))
            free[:, :len(keep)], number[:len(keep)], open_ = free[:, keep], number[keep], len(keep)
        need, left = needs[:, i], free[:, :open_]
        fits = left[0] + slack >= need[0]
        for d in np.flatnonzero(bounded[1:]) + 1:
            fits &= left[d] + slack >= need[d]
        found = np.flatnonzero(fits)
        if len(found):
            rest = left[:, found] - need[:, None]
            at = found[np.argmin(weights @ (rest * rest))]
        else:
            at, open_ = open_, open_ + 1
            free[:, at], number[at], made = 1.0, made, made + 1
        free[:, at] -= need
        sequence[i], offset[i] = number[at], filled[number[at]]
        filled[number[at]] += lengths[i]
    return sequence, offset


def tokenized_pieces(documents: DataFrame, tokens: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document with an end mark, cut into pieces of at most ``tokens``.

    Only the first piece of a longer document may be shorter.  Returns
    doc_id, piece, start, length, ids (little-endian unsigned 32-bit) and
    their CRC-32.  A null text counts as empty and gives the end mark alone.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    vocabulary, full = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes() for name in (VOCABULARY, FULL_TOKENIZER))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

        def encoded(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # a million blanks in a row exhaust the stack of its pattern search
                return Tokenizer.from_buffer(full).encode(text, add_special_tokens=False).ids

        for batch in (b.slice(i, DOCUMENTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encoded(text or ""), END_OF_DOCUMENT], "<u4")
                bounds = [0, *range(len(ids) % tokens or tokens, len(ids) + 1, tokens)] if len(ids) > tokens else [0, len(ids)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    data = ids[a:b].tobytes()
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(data), data))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            for i in range(0, len(rows), 1024):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i:i + 1024]), kinds)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                            ).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def place_pieces(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add sequence_id and offset to pieces with a column length.

    Pieces as long as a sequence stay where they are and get one each.
    Equal rows are packed like any others.
    """
    columns = pieces.columns
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    rest = pieces.filter(F.col("length") < limits.tokens)
    groups = -(-rest.count() // GROUP_SIZE) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        sequence, offset = best_fit(group["length"].to_numpy(), limits)
        first = int(group["group"].iloc[0]) << 32
        return group.assign(sequence_id=first + sequence, offset=offset)[[*columns, "sequence_id", "offset"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.drop("row").schema)
    packed = (rest.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
              .groupBy("group").applyInPandas(pack, f"{schema}, sequence_id long, offset long"))
    whole = pieces.filter(F.col("length") >= limits.tokens).select(
        *columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


def pack_documents(documents: DataFrame, limits: Limits = Limits(), tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every piece of every document, and where they go.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and
    ids.  Only lengths are packed; the ids join them by row number afterwards.
    """
    pieces = written(tokenized_pieces(documents, limits.tokens, tokenizer_dir)
                     .withColumn("number", F.monotonically_increasing_id()), "tokenized-pieces")
    return place_pieces(pieces.drop("ids"), limits).join(pieces.select("number", "ids"), "number").drop("number")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Placement of all documents in sequences of 1024 tokens, with checksums in place of the ids."""
    return place_pieces(tokenized_pieces(read_table(spark, folder, "documents")).drop("ids"))
