"""Jobs that call (pluggable) models: generic batch inference, tickets, feedback and claim photos."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import inference
from aerolake.plans.context import Lake
from aerolake.session import job_dir, lasting_dir
from aerolake.sources.storage import overwrite_table
from aerolake.sources.tables import read_table

# Labelled keywords of the stand-in text model used by the generic batch job.
SUPPORT_KEYWORDS = {
    "atraso": "atraso", "atrasou": "atraso", "bagagem": "bagagem", "mala": "bagagem", "reembolso": "reembolso",
    "cancel": "cancelamento", "remarc": "remarcacao", "cotação": "cotacao", "urgente": "urgencia",
}


def batch_infer(spark: SparkSession, root: str) -> DataFrame:
    """Run one model over ticket messages and booking feedback, each distinct text called once.

    Answers are stored for later sessions, which call the model for new texts only.
    """
    lake = Lake(spark, root)
    tickets = lake.raw.support_tickets.select(F.lit("tickets").alias("task"), F.col("ticket_id").alias("subject_id"),
                                               F.col("mensagem").alias("text"))
    feedback = lake.raw.bookings.select(F.lit("feedback").alias("task"), F.col("booking_id").alias("subject_id"),
                                        F.col("feedback_text").alias("text")).filter(F.col("text").isNotNull())
    requests = tickets.unionByName(feedback)
    prompt = F.when(F.col("text").isNotNull(), F.concat(F.lit("Identifique os assuntos do texto: "), F.col("text")))
    version = hashlib.sha256(repr(SUPPORT_KEYWORDS).encode()).hexdigest()[:12]
    answered = inference.batch_infer(requests, prompt, inference.keyword_tagger(SUPPORT_KEYWORDS),
                                     store=lasting_dir(spark, root, "model_answers"), model_name=f"keywords-{version}")
    return answered.select(
        "task", "subject_id", "text", "response", "analise", "error"
    )


def structure_tickets_model(spark: SparkSession, root: str) -> DataFrame:
    """Structured tickets from the offline keyword baseline (pass a model to the operator for a real one)."""
    return inference.structure_tickets(Lake(spark, root).raw.support_tickets)


def classify_feedback_model(spark: SparkSession, root: str) -> DataFrame:
    """Booking feedback classified by the offline keyword baseline (or a supplied model)."""
    return inference.classify_feedback(Lake(spark, root).silver_bookings())


def assess_claims(spark: SparkSession, root: str) -> DataFrame:
    """Store an assessment of every claim photo; without a vision model, only facts about the files."""
    path = job_dir(spark, root, "claim_assessments")
    overwrite_table(inference.assess_claims(read_table(spark, root, "landed_files")), path)
    return spark.read.parquet(path)
