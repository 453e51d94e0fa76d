"""From raw documents to training sequences.

Each stage works on all that the stage before it kept and is written as a
table before the next one starts, so a failed run can go on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import contamination, packing, quality
from starloom.llm.jobs import fit_quality, word_tokenizer
from starloom.llm.lines import LineStore
from starloom.llm.similar import Similar
from starloom.session import new_run_dir


def beside(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``, whose own columns named like the ``added`` ones come through as they are."""
    names = {name: f"_own_{name}" for name in added if name in docs.columns}
    done = work(docs.withColumnsRenamed(names)).drop(*added)
    return done.withColumnsRenamed({own: name for name, own in names.items()}).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return beside(docs, lambda own: quality.score(own, model).where(quality.verdict() == 1), "score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that ten or more share.

    A document made up of such lines alone stays whole, so that the next stage
    can keep one of each group of copies.
    """
    store = LineStore(spark, min_docs=10, least_chars=1).insert(docs)
    cleaned = beside(docs, lambda own: store.clean(own, spare_emptied=True), "n_lines", "n_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return Similar(docs, 5, 80).keep_one(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.pack(docs, word_tokenizer(), 2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents under ``data_dir``; returns the last one's table."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
