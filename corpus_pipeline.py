"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  What a stage returns is written as Parquet
and read again as the documents of the next one.  All stages but the last
return documents; the last gives their token ids and where each piece goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.common import written
from martflow.llm.mixing import mix_sources
from martflow.llm.packing import pack_documents
from martflow.llm.quality import keep_good
from martflow.llm.simhash import drop_near_duplicates
from martflow.llm.suffixes import drop_repeated_bytes
from martflow.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents contain, and bring n_chars up to date."""
    cut = drop_repeated_bytes(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin each source's documents to its target weight."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", keep_one_of_each_group),
    ("shared passages", cut_shared_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents table and return what the last one gives."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
