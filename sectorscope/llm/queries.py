"""The operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import (chat_views, decontamination, exact_duplicates, html_text, infilling,
                             language, near_duplicates, packing, personal_data, repeated_lines,
                             token_tables, tokens)
from sectorscope.session import new_workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the point of view of each speaker, with loss masks."""
    return chat_views.speaker_views(_table(spark, data_dir, "conversations"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated passages."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into token sequences: one row per piece."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokens.tokenizer_path()))


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item."""
    return decontamination.benchmark_matches(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("text_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = language.fit_language_model(docs.filter(fold != 2))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal one that stays, with the digest of its text."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"), digest_all=True)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its component of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).drop("text_key")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with digests of the output and the text rebuilt."""
    found = infilling.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = infilling.original_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as an ORC table and read back: place, count and checksum."""
    path = f"{new_workspace(spark, 'token-tables')}/documents"
    token_tables.write_token_table(_table(spark, data_dir, "documents"), path, tokens.tokenizer_path())
    return token_tables.with_checksums(token_tables.read_token_table(spark, path))
