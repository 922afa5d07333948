"""Support-ticket analytics over the structured tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import mask_personal_data
from aerolake.functions.ordering import with_position
from aerolake.operators.dashboards import share_within


def intent_by_brand(tickets: DataFrame) -> DataFrame:
    """Ticket count per brand and intent (NULL intent is a group)."""
    return tickets.groupBy("marca", "intent").agg(F.count(F.lit(1)).alias("tickets"))


def sentiment_by_brand(tickets: DataFrame) -> DataFrame:
    """Ticket count and share of the brand's tickets per brand and sentiment."""
    counts = tickets.groupBy("marca", "sentimento").agg(F.count(F.lit(1)).alias("tickets"))
    return share_within(counts, "tickets", ["marca"])


def top_intents(tickets: DataFrame, n: int = 10) -> DataFrame:
    """Most frequent intents; unreadable analyses form the NULL group."""
    counts = tickets.groupBy("intent").agg(F.count(F.lit(1)).alias("tickets"))
    order = [F.desc("tickets"), F.asc_nulls_last("intent")]
    ranked = with_position(counts.orderBy(*order).limit(n), order, "rank", small=True)
    return ranked.select("rank", "intent", "tickets")


def urgent_tickets(tickets: DataFrame, levels=("alta", "critica"), since=None) -> DataFrame:
    """Structured tickets at the given urgency levels, optionally received on or after ``since``."""
    out = tickets.filter(F.col("urgencia").isin(*levels))
    if since is not None:
        out = out.filter(F.col("received_at") >= F.lit(since))
    return out.select("ticket_id", "received_at", "marca", "canal", "intent", "urgencia", "resumo_pt")


def pii_safe_tickets(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with e-mail addresses and tax ids masked in the message."""
    return tickets.dropDuplicates().select(
        "ticket_id", "received_at", "marca", "canal", "customer_id",
        mask_personal_data("mensagem").alias("mensagem_masked"),
    )


def ticket_response_time(tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """Tickets per brand and channel, how many got an action, and the mean hours until the first one.

    Actions dated before the ticket's receipt are clock errors and do not count.
    """
    key = ["marca", "canal", "ticket_id", "received_at"]
    received = tickets.dropDuplicates().groupBy(*key).agg(F.count("*").alias("rows")).alias("t")
    acted = actions.select("ticket_id", "acted_at").dropDuplicates().alias("a")
    later = (F.col("t.ticket_id") == F.col("a.ticket_id")) & (F.col("a.acted_at") >= F.col("t.received_at"))
    first = received.join(acted, later, "left").groupBy(*[f"t.{c}" for c in key], "rows").agg(F.min("acted_at").alias("acted_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("acted_at")) / F.lit(3.6e9)
    answered = F.sum(F.when(F.col("acted_at").isNotNull(), F.col("rows")).otherwise(0))
    return first.groupBy("marca", "canal").agg(
        F.sum("rows").alias("tickets"), answered.alias("answered"),
        F.try_divide(F.sum(hours * F.col("rows")), answered).alias("mean_hours"),
    )
