"""Named corpus jobs: ``job(spark, data_dir) -> DataFrame`` over a folder of Parquet tables.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``), ``pages``,
``benchmark``, ``labels`` and ``embeddings``.  Tokenizer files are taken from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zonewatch.llm import (decontamination, infill, language_id, licences, line_runs, packing, secret_spans, simhash, sketches,
                           token_files, toxicity, url_trust, vector_codes)
from zonewatch.llm.common import bucket_of_five, documents, held_out

#: URL rules by domain and start of path, with what they say.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle=4, radius=4)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_trust.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


def learned_languages(spark: SparkSession, data_dir: str) -> language_id.LanguageFilter:
    return language_id.learn_languages(documents(spark, data_dir).where(bucket_of_five() != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out fifth."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = language_id.with_language(docs, learned_languages(spark, data_dir))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out fifth."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(bucket_of_five() != 0)
    found = toxicity.with_toxicity(docs, toxicity.learn_lexicon(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_files_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files and sum up what they hold."""
    return token_files.token_file_round_trip(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, with its likeness to an edited copy and to the next document."""
    return sketches.compare_with_next(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), capacity=2048)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states or quotes."""
    return licences.find_licences(documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated passages."""
    return line_runs.remove_repeated_runs(documents(spark, data_dir).select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.contamination_report(documents(spark, data_dir), benchmark, size=10)


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rewritten for fill-in-the-middle training, with digests of the new text and of the one rebuilt from it."""
    return infill.with_digests(infill.fill_in_middle(documents(spark, data_dir)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by patterns and by a tagger fitted on the corpus."""
    docs = documents(spark, data_dir)
    return secret_spans.secret_report(docs, secret_spans.learn_secrets(docs))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte code of every embedding, and how far it is off."""
    return vector_codes.code_report(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
