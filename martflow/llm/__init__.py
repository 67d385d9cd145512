"""Operators that prepare text corpora for language-model training.

Near and exact deduplication, language identification, source mixing,
quality rules, vector search, page text extraction, sequence packing and
sharding.  Each module holds one operator with a general interface and a
job function of ``(spark, folder)`` that applies it to a whole table.
"""
