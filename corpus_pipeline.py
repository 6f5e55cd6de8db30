"""Prepares a document table for training: language, near duplicates, personal data, packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.llm import jaccard, language, packing, personal_data
from towerflow.llm.tokens import tokenizer_json
from towerflow.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: those with no text or no letter in it."""
    return language.keep_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share 80 % of their five-word shingles."""
    return jaccard.keep_one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1,024 ids, with the documents that each holds."""
    return packing.sequences(packing.place(packing.cut_documents(docs, tokenizer_json(packing.TOKENIZER))))


# Each takes (spark, docs, sf_dir); all but the last return the columns of ``documents``.
STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; each is written to the shared work folder."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
