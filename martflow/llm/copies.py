"""Exact duplicates, found by recipes of content-defined chunks.

A text is cut where its content says so, which gives equal texts equal
chunks and lets texts that share long stretches share most of theirs.  Every
different chunk is compared once, to make sure that its identifier stands for
it alone.  From then on a text is its recipe, the list of its chunks'
identifiers in order: texts are equal if their recipes are, and however long
they are, only recipes travel.

Texts count as equal if they differ only in how long their runs of blanks
are and what these consist of.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.common import unused_name, written
from martflow.sources.tables import read_table

#: Runs of blanks that are not a single space already.
UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: A chunk of 256 to 8,192 characters ends at a space between such letters, in most European
#: languages about once in a thousand characters; where none comes, it ends at its greatest length.
CHUNK = r"(?s).{253,8189}?[aeiou][dlnrst] (?=[bcmpsw][aeiou])|.{1,8192}"


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), UNEVEN_BLANKS, " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order, which together are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    """128 bits that depend on the seed and the chunk."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_seed(texts: DataFrame, identify: Callable[[Column, int], Column] = chunk_id) -> int:
    """The first seed that gives all different chunks of the column text different identifiers."""
    pieces = texts.select(F.explode(chunks(normalised(F.col("text")))).alias("chunk"))
    for seed in count():
        different = pieces.select(identify(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if (different.groupBy("id").count().agg(F.max("count")).first()[0] or 0) <= 1:
            return seed


def _groups(texts: DataFrame, identify: Callable[[Column, int], Column]) -> DataFrame:
    """Group columns for rows of (row, doc_id, text)."""
    seed = verified_seed(texts, identify)
    recipes = written(texts.select("row", "doc_id", normalised(F.col("text")).alias("text")).select(
        "row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: identify(c, seed)).alias("recipe")), "recipes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = recipes.groupBy("recipe").agg(first, F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def exact_duplicates(documents: DataFrame, identify: Callable[[Column, int], Column] = chunk_id) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Returns, for every row, doc_id, keep_id (the smallest doc_id of the
    group, whose row stays), group_size, kept and text_sha256 (of the text
    with single spaces).  Null texts equal empty ones.  Rows without doc_id
    come last; of rows with the same text and doc_id exactly one is kept.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _groups(rows, identify).drop("row")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without those whose text another one with a smaller doc_id has too."""
    row = unused_name(documents, "row")
    documents = written(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = _groups(documents.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"), chunk_id)
    return documents.join(groups.filter("kept").select(F.col("row").alias(row)), row, "left_semi").drop(row)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
