"""Prepares a corpus for model training, from raw documents to sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns a DataFrame. Every stage but the last
returns the columns of its input. Between stages the rows are stored, so a lost
executor never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.llm.blocks import stored
from estatelens.llm.decontamination import without_leaks
from estatelens.llm.line_dedup import without_shared_lines
from estatelens.llm.near_duplicates import without_near_duplicates
from estatelens.llm.packing import pack_documents
from estatelens.llm.quality import good_documents


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pack what is left of the documents after all filters."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
