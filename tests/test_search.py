"""Ticket search: exact results against a brute-force statement, edge cases, approximate recall."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
import pytest

from aerolake.operators import search
from aerolake.plans import reference_sql as ref
from aerolake.plans import search as jobs

from .oracle import compare, duck

CASES = {
    "build_ticket_index": ref.BUILD_TICKET_INDEX,
    "similarity_search": ref.SIMILARITY_SEARCH,
    "hybrid_search": ref.HYBRID_SEARCH,
    "similar_tickets": ref.SIMILAR_TICKETS,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_search_job_matches_brute_force(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    compare(getattr(jobs, name)(spark, root), duck(root), CASES[name])


def _index(spark, rows):
    return spark.createDataFrame(rows, "ticket_id long, embedding array<float>")


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, embedding array<float>, num_results int")


def test_ties_zero_vectors_and_large_k(spark):
    index = _index(spark, [(3, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (4, [0.0, 0.0]), (5, [2.0, 0.0])])
    requests = _requests(spark, [(10, [1.0, 0.0], 10), (11, [0.0, 0.0], 3), (12, [1.0, 1.0], 0), (13, [0.0, 1.0], 1)])
    got = [tuple(r) for r in search.similarity_search(index, requests).orderBy("request_id", "rank").collect()]
    assert [(r[0], r[1], r[2]) for r in got] == [
        (10, 1, 1), (10, 2, 3), (10, 3, 5), (10, 4, 2),  # equal scores go by ticket id; zero vector never returned
        (13, 1, 2),
    ]
    assert got[0][3] == pytest.approx(1.0) and got[3][3] == pytest.approx(0.0)


def test_hybrid_is_a_subset_of_the_top_20(spark, data_dir):
    from aerolake.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.01")
    index = search.build_ticket_index(read_table(spark, root, "support_tickets"), read_table(spark, root, "ticket_vectors"))
    top20 = {(r["request_id"], r["rank"], r["ticket_id"])
             for r in search.similarity_search(index, read_table(spark, root, "search_requests"), k=20).collect()}
    hybrid = jobs.hybrid_search(spark, root).collect()
    assert hybrid and all((r["request_id"], r["rank"], r["ticket_id"]) in top20 for r in hybrid)
    assert all(r["urgencia"] in ("alta", "critica") for r in hybrid)


def test_approximate_search_recall_and_scores(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {}
    for r in jobs.similarity_search(spark, root).collect():
        exact.setdefault(r["request_id"], {})[r["ticket_id"]] = r["search_score"]
    approx = {}
    for r in jobs.approx_similarity_search(spark, root).collect():
        approx.setdefault(r["request_id"], []).append((r["rank"], r["ticket_id"], r["search_score"]))
    recalls = []
    for request, truth in exact.items():
        hits = approx.get(request, [])
        assert hits, request
        recalls.append(len({t for _, t, _ in hits} & set(truth)) / len(truth))
        scores = [s for _, _, s in sorted(hits)]
        assert scores == sorted(scores, reverse=True)
    assert np.mean(recalls) >= 0.9


def test_hashing_embedder_retrieves_the_same_text_first(spark):
    # Made-up ticket messages for the test.
    tickets = spark.createDataFrame([
        (1, "Minha mala foi extraviada em Recife"), (2, "Quero remarcar o voo para sexta"),
        (3, "Cotação para Salvador, somos quatro"), (4, None),
    ], "ticket_id long, mensagem string")
    embed = search.hashing_embedder("mensagem", 64)
    index = search.build_index(tickets, "ticket_id", embed)
    queries = embed(spark.createDataFrame([(10, "quero REMARCAR o voo para sexta", 1)], "request_id long, mensagem string, num_results int"))
    hit = search.similarity_search(index, queries.select("request_id", "embedding", "num_results")).collect()
    assert [(h["ticket_id"], round(h["search_score"], 6)) for h in hit] == [(2, 1.0)]


def test_a_malformed_vector_does_not_hide_its_batch(spark):
    index = _index(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0, 5.0]), (3, None), (4, [0.6, 0.8])])
    requests = _requests(spark, [(10, [1.0, 0.0], 5)])
    got = [(r["ticket_id"], round(r["search_score"], 6)) for r in search.similarity_search(index.coalesce(1), requests).orderBy("rank").collect()]
    assert got == [(1, 1.0), (4, 0.6)]


def test_clustered_index_is_reused_for_the_same_content(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    _, (rows_a, centroids_a, sizes_a) = jobs.clustered_index(spark, root)
    _, (rows_b, centroids_b, sizes_b) = jobs.clustered_index(spark, root)
    assert np.allclose(centroids_a, centroids_b) and sizes_a == sizes_b
    assert rows_a.inputFiles() == rows_b.inputFiles()


def test_requests_of_every_vector_length_are_answered(spark, monkeypatch):
    monkeypatch.setattr(search, "ROWS_PER_CELL", 2)  # several cells, also for few rows
    monkeypatch.setattr(search, "REQUESTS_PER_CELL", 2)
    index = _index(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0, 5.0]), (3, [1.0, 1.0]), (4, [0.0, 1.0]), (5, [3.0, 1.0, 0.0]), (6, [0.0, 0.0])])
    requests = _requests(spark, [(10, [1.0, 0.0], 2), (11, [0.0, 1.0], 1), (12, [0.0, 1.0, 5.0], 9), (13, [1.0], 3), (14, None, 3), (15, [2.0, 0.0], 1)])
    want = [(10, 1, 1), (10, 2, 3), (11, 1, 4), (12, 1, 2), (12, 2, 5), (15, 1, 1)]
    for found in (search.similarity_search(index, requests), search.approx_similarity_search(index, requests, min_probe_share=1.0)):
        assert sorted((r["request_id"], r["rank"], r["ticket_id"]) for r in found.collect()) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_precedents_against_all_resolved_tickets(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    con = duck(root)
    statuses = dict(con.execute("SELECT ticket_id, arg_max(status, (acted_at, action_id)) FROM ticket_actions GROUP BY 1").fetchall())
    last = {k: (s, t) for k, s, t in con.execute("SELECT ticket_id, last.status, last.response_text FROM (SELECT ticket_id, max({'at': acted_at, 'id': action_id, 'status': status, 'response_text': response_text}) AS last FROM ticket_actions GROUP BY 1)").fetchall()}
    assert len(statuses) == len(last)
    vectors = {r["ticket_id"]: np.array(r["embedding"], float) for r in jobs.build_ticket_index(spark, root).collect()}
    vectors = {k: v / np.linalg.norm(v) for k, v in vectors.items() if np.linalg.norm(v) > 0}
    resolved = sorted(k for k in vectors if last.get(k, (None,))[0] == "resolvido")
    matrix = np.stack([vectors[k] for k in resolved])
    got = {}
    for r in jobs.resolved_precedents(spark, root).collect():
        got.setdefault(r["ticket_id"], []).append(r)
    assert set(got) == set(vectors) - set(resolved)
    shares = []
    for ticket, rows in got.items():
        scores = matrix @ vectors[ticket]
        best = {resolved[i] for i in np.lexsort((resolved, -np.round(scores, 12)))[:5]}
        assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5] and len({r["similar_ticket_id"] for r in rows}) == 5
        for r in rows:
            assert r["search_score"] == pytest.approx(scores[resolved.index(r["similar_ticket_id"])], abs=1e-6)
            assert r["response_text"] == last[r["similar_ticket_id"]][1]
        shares.append(len(best & {r["similar_ticket_id"] for r in rows}) / 5)
    assert np.mean(shares) >= 0.9


def test_best_rows_among_copies_in_many_blocks(spark, monkeypatch):
    for name in ("ROWS_AT_ONCE", "PAIRS_AT_ONCE", "PAIRS_PER_CELL"):  # many blocks and cells, also for few rows
        monkeypatch.setattr(search, name, 16)
    chance = np.random.default_rng(3)
    rows = [(i, [float(x) for x in chance.integers(-2, 3, 3)]) for i in range(300)] + [(i, [1.0, 1.0, 2.0]) for i in range(300, 400)]
    asked = [(i, [float(x) for x in chance.integers(-2, 3, 3)], int(chance.integers(0, 40))) for i in range(40)] + [(40, [1.0, 1.0, 2.0], 500)]
    got = {}
    for r in search.similarity_search(_index(spark, rows), _requests(spark, asked)).orderBy("request_id", "rank").collect():
        got.setdefault(r["request_id"], []).append(r["ticket_id"])
    usable = [(i, np.array(v) / np.linalg.norm(v)) for i, v in rows if any(v)]
    for request, vector, k in asked:
        unit = np.array(vector) / (np.linalg.norm(vector) or 1)
        best = sorted((-round(float(v @ unit), 12), i) for i, v in usable)[:k] if any(vector) else []
        assert got.get(request, []) == [i for _, i in best]


def test_what_cells_copy_grows_with_the_input():
    copied = []
    for n in (1, 6):
        rows, requests, results = 1_000_000 * n, 60_000 * n, 3_700_000 * n
        lines, columns = search._grid(rows, 32 * rows, requests, results, 12)
        copied.append(rows * columns + (requests + results) * lines)
    assert copied[1] <= 6.6 * copied[0]


def test_messages_stay_out_of_the_search(spark, data_dir, monkeypatch):
    carried = []
    merge = search._merge
    monkeypatch.setattr(search, "_merge", lambda candidates, *rest: carried.extend(candidates.columns) or merge(candidates, *rest))
    jobs.similar_tickets(spark, os.path.join(data_dir, "odd"))
    assert "ticket_id" in carried and "mensagem" not in carried


@pytest.mark.parametrize("name", ["approx_similarity_search", "hybrid_search"])
def test_few_candidates_per_request(spark, data_dir, monkeypatch, name):
    most = []
    merge = search._merge

    def counted(candidates, *rest):
        most.append(candidates.groupBy("request_id").count().agg(F.max("count")).first()[0])
        return merge(candidates, *rest)

    monkeypatch.setattr(search, "_merge", counted)
    found = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")).groupBy("request_id").count()
    assert most and most[0] <= max(20, found.agg(F.max("count")).first()[0])  # one list, not one for each cluster


def test_texts_are_not_shuffled_once_per_hit(spark, data_dir):
    plan = jobs.similar_tickets(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert shuffles and len(joins) == 3  # number of results, least urgency, then the texts
    assert "_number" in joins[0]


def test_only_vectors_are_clustered(spark, data_dir):
    index, (rows, *_) = jobs.clustered_index(spark, os.path.join(data_dir, "sf0.01"))
    assert index.columns == ["ticket_id", "embedding"] and set(rows.columns) == {"ticket_id", "embedding", "_cluster"}
    assert "Join" not in index._jdf.queryExecution().executedPlan().toString()
