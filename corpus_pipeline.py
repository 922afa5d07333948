"""From raw documents to the token files that a language model is trained on.

Each stage takes what the one before kept and is written to the shared folder before the next starts,
so a failure costs one stage at most and every stage's documents can be looked at.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm import decontamination, jobs, language, mixture, near_copies
from aerolake.session import shared_dir
from aerolake.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in some language; those without a letter go."""
    return language.drop_undetermined(docs, language.learn_profiles(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's share of the mix asks for."""
    return mixture.take_mixture(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files; return what they hold of each document."""
    return jobs.encoded(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", with_language),
    ("near duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixture", mixed),
    ("token output", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table in ``sf_dir`` through all stages; return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
