"""Jobs of the ticket search: index build, exact, hybrid, detailed and approximate search."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import search
from aerolake.operators import text_search as by_words
from aerolake.plans.context import Lake
from aerolake.session import job_dir, lasting_dir
from aerolake.sources import storage


def _index(lake: Lake) -> DataFrame:
    return search.build_ticket_index(lake.raw.support_tickets, lake.raw.ticket_vectors)


def build_ticket_index(spark: SparkSession, root: str) -> DataFrame:
    """The ticket vector index: every ticket column plus its newest embedding."""
    return _index(Lake(spark, root))


def similarity_search(spark: SparkSession, root: str) -> DataFrame:
    """The k nearest indexed tickets of every search request (k = num_results)."""
    lake = Lake(spark, root)
    return search.similarity_search(_index(lake), lake.raw.search_requests)


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 similar tickets per request, then only high or critical urgency."""
    lake = Lake(spark, root)
    return search.hybrid_search(_index(lake), lake.raw.search_requests, lake.tickets_structured(), k=20)


def similar_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Nearest tickets per request with details, at or above the request's minimum urgency."""
    lake = Lake(spark, root)
    return search.similar_tickets(_index(lake), lake.raw.search_requests, lake.tickets_structured())


def clustered_index(spark: SparkSession, root: str):
    """The clustered ticket vectors, built with k-means once per index content and then reused.

    The vectors are stored before they are clustered, so that no pass joins the tickets again.
    """
    lake = Lake(spark, root)
    index = lake.materialized("ticket_index", _index(lake).select("ticket_id", "embedding"))
    path = lasting_dir(spark, root, "ticket_clusters", search.index_fingerprint(index))
    if not storage.path_exists(spark, f"{path}/centroids/_SUCCESS"):
        if storage.path_exists(spark, path):
            path = f"{path}-{uuid.uuid4().hex[:8]}"  # an earlier build stopped midway; never reuse it
        search.save_clustered_index(search.cluster_index(index), path)
    return index, search.load_clustered_index(spark, path)


def approx_similarity_search(spark: SparkSession, root: str) -> DataFrame:
    """Approximate nearest tickets per request through an inverted-file filter."""
    index, clustered = clustered_index(spark, root)
    return search.approx_similarity_search(index, Lake(spark, root).raw.search_requests, clustered=clustered)


def text_search(spark: SparkSession, root: str) -> DataFrame:
    """The tickets whose messages are nearest to the sentence of every search request."""
    lake = Lake(spark, root)
    folder = job_dir(spark, root, "text_index", uuid.uuid4().hex[:12])
    by_words.write_text_index(lake.raw.support_tickets, folder)
    return by_words.text_search(folder, lake.raw.search_requests)


def resolved_precedents(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar resolved tickets of every open one, with the reply that closed them."""
    lake = Lake(spark, root)
    index = lake.materialized("ticket_index", _index(lake).select("ticket_id", "embedding"))
    return search.resolved_precedents(index, lake.raw.ticket_actions)
