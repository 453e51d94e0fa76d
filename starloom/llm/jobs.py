"""Corpus jobs: each reads the tables under ``data_dir`` whole and returns one row per document, page or piece.

Jobs that count or cut tokens take the folder of tokenizer files from the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import contamination, html, packing, phrases, quality, rules, samples, shards, tokens, toxicity
from starloom.llm.copies import Copies
from starloom.llm.lines import LineStore
from starloom.llm.ranking import Index
from starloom.llm.similar import Similar

QUALITY_SAMPLE = 8_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the word-level tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"), word_tokenizer(), 2048, keep=["doc_id"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html.extract_text(_table(spark, data_dir, "pages"), keep=["page_id", "url"])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes, copies together."""
    placed = shards.assign_shards(_table(spark, data_dir, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it reads like the documents labelled good."""
    docs = _table(spark, data_dir, "documents")
    trusted = samples.labelled(docs, _table(spark, data_dir, "labels"), "quality").where("label = 1")
    return rules.apply_rules(docs, rules.fit_likeness(docs, trusted), keep=["doc_id"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and a digest of the items."""
    found = contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document: five-word shingles, similarity of 0.8 or more."""
    return Similar(_table(spark, data_dir, "documents"), 5, 80).groups()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents cut into training sequences of 2048 tokens with an even mix of sources."""
    return packing.pack(_table(spark, data_dir, "documents"), word_tokenizer(), 2048)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as counts and a digest of what stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = LineStore(spark, min_docs=10, least_chars=1).insert(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; one fold in five of the labels is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    sample = samples.labelled(docs, labels.where(~toxicity.held_out()), "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs, sample), keep=["doc_id"])
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """The quality classifier fitted on a bounded sample; one fold in four of the labels is held out."""
    known = labels.where(~quality.held_out())
    return quality.fit(samples.labelled(docs, known, "quality", QUALITY_SAMPLE, beside=("n_chars",)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = _table(spark, data_dir, "documents")
    scored = quality.score(docs, fit_quality(docs, _table(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", quality.verdict().alias("predicted"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of every language."""
    return phrases.collocations(_table(spark, data_dir, "documents"), least=10, most=2000)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return Index(_table(spark, data_dir, "documents")).search(_table(spark, data_dir, "benchmark"), 50)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    return Copies(_table(spark, data_dir, "documents")).groups()
