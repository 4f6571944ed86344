"""Clean a document corpus and pack it for training, one stored stage after another.

Each stage takes (spark, documents, data folder) and returns what it keeps. The stages before the
last return the columns of the documents; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope.llm import (decontamination, exact_duplicates, language, near_duplicates, packing,
                             tokens)
from sectorscope.llm.workspace import drop_rows, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose letters form no language of the corpus."""
    model = language.fit_language_model(docs)
    found = language.identify_languages(docs, model)
    return drop_rows(docs, found.filter(~found["accepted"]))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.without_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.without_benchmark_passages(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return packing.pack(packing.token_pieces(docs, tokens.tokenizer_path()))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing what each one keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
