"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed for each source, every source gets a target, and the ratio
of target to size is the source's repetition rate.  A document is emitted
``floor(rate)`` times, plus once more when a hash of the document falls
below the rate's fraction.  Only sums for each source are gathered; the
documents themselves are never grouped, so a source that holds most rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.common import numbered, unit_hash, unused_name, words_of, written
from martflow.sources.tables import read_table

#: Weights dealt to the sources in name order, again and again.
WEIGHTS = (5, 2, 1)
#: Size of the whole mix, as a share of all the words there are.
SHARE = 1.5
#: No source is repeated more often than this.
MAX_REPEATS = 2.0
SEED = 20
#: Sources up to this number are sent to every task.
MOST_BROADCAST = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target and repetition rate of each source from rows of (source, size).

    Sources are taken in code-point order, a null source last, and weighted
    by ``weights`` in turn.  Together they get ``share`` times all sizes.  A
    target stops at ``max_repeats`` times its source's size, and what is left
    over goes to the other sources by weight until none is above its limit.
    A source without words has target and rate 0.

    Returns source, source_size, target, rate.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(totals, [F.col("source").asc_nulls_last()], "place", "source-sizes")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    sources = ranked.select("source", "source_size", weight.alias("weight"),
                            (F.col("source_size") * max_repeats).alias("most"))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight; it only rises, as more sources reach their limit
    while True:
        full = F.col("most") <= F.col("weight") * level
        held, free = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (wanted - (held or 0.0)) / free if free else level
        if higher <= level:
            break
        level = higher
    target = F.least("most", F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"),
                          F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def copies(rate: Column, draw: Column) -> Column:
    """How often a document is emitted, given a draw in [0, 1) of its own."""
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _draw(seed: int) -> Column:
    return unit_hash(seed, F.col("doc_id"), F.col("text"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``documents``, each as often as its source's rate says.

    Needs columns doc_id, text and source; all columns are kept.  The same
    input and seed give the same rows.  Null texts have size 0; an empty
    table gives an empty table.
    """
    sizes = documents.select("source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    source, rate, times = (unused_name(documents, n) for n in ("mix_source", "mix_rate", "mix_times"))
    rates = source_targets(sizes, weights, share, max_repeats).select(F.col("source").alias(source), F.col("rate").alias(rate))
    if rates.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        rates = F.broadcast(rates)  # so that no text has to move
    return (documents.join(rates, documents["source"].eqNullSafe(F.col(source)))
            .withColumn(times, F.explode(F.array_repeat(F.lit(0), copies(F.col(rate), _draw(seed)).cast("int"))))
            .select(*[documents[c] for c in documents.columns]))


def mixing_plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """What :func:`mix_sources` takes of each document, without the texts.

    Returns doc_id, size (words), source_size, target (of its source) and
    taken (words, repeats counted), one row for each input row.
    """
    sized = written(documents.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"),
                                     _draw(seed).alias("draw")), "mixing-sizes")
    targets = source_targets(sized.select("source", "size"), weights, share, max_repeats)
    return (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies(F.col("rate"), F.col("draw"))).alias("taken")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    return mixing_plan(read_table(spark, folder, "documents"))
