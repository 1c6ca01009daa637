"""Prepare a document corpus for training: five filters and transformations in a row.

``STAGES`` names the steps.  Each takes ``(spark, docs, data_dir)`` with the rows
that the step before kept, and all but the last return the columns of ``docs``,
whatever further ones there are.  Null texts have no language and leave in the
first step.  Rows that repeat are near duplicates of each other.  An empty table
stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.llm import decontamination, language_id, line_runs, packing, queries, simhash
from zonewatch.llm.common import documents, passing_tables, stored

#: Share of a text's n-grams that its language must contain.
LEAST_LANGUAGE_SCORE = 0.3


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done on ``docs`` while their columns other than id and text bear names that no operator uses."""
    names = {c: c if c in ("doc_id", "text") else f"passed_{i}" for i, c in enumerate(docs.columns)}
    found = work(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())))
    return found.select(*(F.col(name).alias(c) for c, name in names.items()))


def _with_new_length(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of characters as it is now, if they have a column for it."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.when(F.col("text").isNotNull(), length).otherwise(F.col("n_chars")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the learned languages."""
    model = queries.learned_languages(spark, data_dir)
    return _apart(docs, lambda d: language_id.with_language(d, model, LEAST_LANGUAGE_SCORE))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of passages; a document that is all copy keeps an empty text."""
    return _with_new_length(_apart(docs, line_runs.remove_repeated_runs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return _apart(docs, lambda d: simhash.keep_one_each(d, shingle=4, radius=4))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _with_new_length(_apart(docs, lambda d: decontamination.remove_benchmark_words(d, benchmark, size=10)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", delete_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it.

    What a stage stored for itself is removed once its result is written, and
    that result once the next stage is done.
    """
    docs, before = documents(spark, data_dir), []
    for name, stage in STAGES:
        with passing_tables(spark) as passing:
            docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
            result = passing.pop()
            passing += before
        before = [result]
    return docs
