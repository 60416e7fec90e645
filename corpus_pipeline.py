"""Prepares the ``documents`` table for training in five stages.

Each stage reads what the one before has kept.  All but the last return the
columns of ``documents``; the last returns the packed token windows.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import decontamination, line_dedup, packing, quality, simhash
from clicklens.llm.queries import MIN_QUALITY, is_held_out
from clicklens.session import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the texts that the quality classifier, fitted to the labelled ones, rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality.train(docs, labels.where(~is_held_out()))
    scored = quality.with_score(docs, model, "__quality")
    return scored.where(F.col("__quality") >= MIN_QUALITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that are like an earlier one, and count the characters anew."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the texts that hold a copy of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_into_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the texts into token windows, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed windows; every stage's result is saved."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
