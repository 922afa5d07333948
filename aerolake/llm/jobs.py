"""The corpus operators, each applied to a folder of tables with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (
    decontamination, language, language_model, line_dedup, main_text, mixture, near_copies, quality_rules, secret_scan,
    token_alignment, token_files, vector_search,
)
from aerolake.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near copies."""
    groups = near_copies.near_copy_groups(read_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place in the document."""
    found = decontamination.find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixture.mix_by_source(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; return what the files hold of each document."""
    return encoded(spark, read_table(spark, root, "documents"))


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and read their contents back."""
    shards = token_files.write_token_files(docs, token_files.new_folder(spark), tokenizer_file())
    return token_files.read_token_files(shards, docs.schema["doc_id"].dataType).withColumnRenamed("id", "doc_id")


def _part(remainders: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % remainders


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(_part(4) == 2, F.lit(False)))
    profiles = language.learn_profiles(docs.where("NOT held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and spans of each kind, and a digest of the base kinds."""
    found, _ = secret_scan.scan_versions(read_table(spark, root, "documents"))
    findings, base = F.col("findings"), ("assign", "access", "hex")
    return found.select(
        F.col("path").alias("doc_id"),
        *[secret_scan.count_kind(findings, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(secret_scan.joined_spans(findings, base), 256).alias("base_sha256"),
        secret_scan.joined_spans(findings).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    found = vector_search.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
    return found.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, root, "pages")).drop("html")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document by a model learned from four fifths of them."""
    docs = read_table(spark, root, "documents").withColumn("learn", F.coalesce(_part(5) != 1, F.lit(True)))
    scored = language_model.score_texts(docs)
    return scored.withColumn("held_out", ~F.col("learned")).withColumnRenamed("id", "doc_id").drop("learned")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines that no earlier one has, and how many lines it lost."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality measures of every document, and whether it is kept."""
    judged = quality_rules.judge_documents(read_table(spark, root, "documents"))
    return judged.withColumnRenamed("id", "doc_id").drop("removed_lines")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = read_table(spark, root, "documents")
    aligned = token_alignment.align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("id", "doc_id")
