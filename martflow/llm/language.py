"""Language identification by compression.

Each language gets a raw-content dictionary of its own training text.  A
text is compressed once with every dictionary, in lower case, and the language whose
dictionary makes it smallest wins.  When the runner-up comes close, the
answer is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.common import unit_hash
from martflow.sources.tables import read_table

UNKNOWN = "und"
#: Training text for each language: passages from so many documents, of so many characters.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 400
#: Texts are compressed in pieces of so many bytes, so that the dictionary stays in reach.
PIECE = 16_384
LEVEL = 5
#: The winner is accepted if the runner-up needs this share more bytes.
MARGIN = 0.02

_LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Training text of every language, from rows of (text, lang).

    Takes a passage of ``chars`` characters, from any place, of each of
    ``documents`` different texts a language, those with the smallest hash.
    Rows with null text or lang, or without a letter, teach nothing.
    """
    labelled = labelled.select("text", "lang").filter("lang is not null")
    sizes = labelled.groupBy("lang").count()  # few rows, as each task holds a dictionary for every language
    draw = unit_hash(0, F.col("text"))
    place = (unit_hash(1, F.col("text")) * F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    # a few times as many as needed, so that no task ever sees all texts of a language
    some = labelled.join(F.broadcast(sizes), "lang").filter(draw * F.col("count") < 4 * documents)
    rows = (some.filter(F.col("text").rlike(r"\p{L}"))
            .select("lang", F.substring("text", place, F.lit(chars)).alias("text"), draw.alias("draw")).distinct()
            .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
            .filter(F.col("place") <= documents).collect())
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], -r["place"])):
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts).lower().encode("utf-8", "replace") for lang, texts in found.items()}


def identify(documents: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Language of every text, with the other columns of ``documents`` left out but doc_id.

    Returns doc_id, lang_pred, score and accepted.  The score is the share
    of bytes that the winner saves over the runner-up.  A text that is null
    or has no letter is ``und`` with score 0, and so is every text when
    nothing was learnt.  Ties go to the first language by name.
    """
    langs = sorted(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang in langs:
            words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                                   write_checksum=False, write_dict_id=False))
        for batch in batches:
            best, score = [], []
            for value in batch.column("text"):
                text = value.as_py()
                if text is None or not coders or not _LETTER.search(text):
                    best.append(UNKNOWN)
                    score.append(0.0)
                    continue
                data = text.lower().encode("utf-8", "replace")
                sizes = np.array([sum(len(coder.compress(data[i:i + PIECE])) for i in range(0, len(data), PIECE))
                                  for coder in coders])
                first = int(sizes.argmin())
                best.append(langs[first])
                other = np.delete(sizes, first).min(initial=len(data) + 20)
                score.append(min(1.0, max(0.0, 1 - sizes[first] / other)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double")
            .withColumn("accepted", F.col("score") >= margin))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by their id, that takes no part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of three quarters of them."""
    documents = read_table(spark, folder, "documents")
    learnt = learn_dictionaries(documents.filter(~held_out(F.col("doc_id"))))
    found = identify(documents, learnt)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
