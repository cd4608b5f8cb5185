"""A training corpus from raw documents, in stages.

Poor and toxic documents go, one document of each class of near copies stays,
sources are mixed to their target weights, and the result is encoded. Every
stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its result is
written and read again before the next one, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import mixing, near_copies, quality, sentence_pieces, toxicity
from fleetpulse.sinks.tables import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that break a quality rule."""
    return quality.keep_good_documents(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out toxic documents, by the labels of ``data_dir``."""
    return toxicity.keep_civil_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of each class of near copies."""
    return near_copies.keep_first_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document of the mix."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.model_path())


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_first_copies),
    ("source mixing", mix_sources),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{fresh_dir(spark, 'corpus')}/stage-{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
