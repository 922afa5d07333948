"""Search by words against scoring every message for every query. The short messages are made up."""

from __future__ import annotations

from collections import Counter
import math
import os
import unicodedata

import pytest

from aerolake.operators import text_search
from aerolake.plans import search


def _words(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c)).lower()
    return "".join(c if c.isalnum() else " " for c in bare).split()


def _full_search(messages, requests):
    messages = sorted({(key, text) for key, text in messages if _words(text)})
    holders = Counter(word for _, text in messages for word in set(_words(text)))

    def vector(text):
        weights = {w: n * math.log1p(len(messages) / holders.get(w, 1)) for w, n in Counter(_words(text)).items()}
        length = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / length for w, x in weights.items()}

    vectors, out = [vector(text) for _, text in messages], []
    for request, query, k in requests:
        if _words(query) and k > 0:
            asked = vector(query)
            scores = [round(sum(x * v.get(w, 0) for w, x in asked.items()), 12) for v in vectors]
            best = sorted(range(len(messages)), key=lambda i: (-scores[i], messages[i]))[:k]
            out += [(request, rank, *messages[i], scores[i]) for rank, i in enumerate(best, 1)]
    return sorted(out)


def _assert_equal(df, want):
    got = sorted(tuple(r) for r in df.collect())
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_a_full_comparison(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(*columns).collect()]
    want = _full_search(read("support_tickets", "ticket_id", "mensagem"), read("search_requests", "request_id", "query_text", "num_results"))
    _assert_equal(search.text_search(spark, root), want)


def test_odd_queries_and_messages(spark, scratch_dir):
    messages = [(1, "Mala perdida"), (1, "Mala perdida"), (1, "outra mala"), (2, "MALA PERDIDA!"), (3, None), (4, " ... "), (5, "voo 123"), (6, "mala " * 3000 + "azul")]
    requests = [(1, "mala perdída", 3), (2, "mala perdída", 10), (3, None, 5), (4, "?!", 5), (5, "voo", 0), (6, "desconhecido", 2), (7, "voo 123", 1)]
    text_search.write_text_index(spark.createDataFrame(messages, "ticket_id long, mensagem string"), f"{scratch_dir}/index")
    found = text_search.text_search(f"{scratch_dir}/index", spark.createDataFrame(requests, "request_id long, query_text string, num_results int"))
    _assert_equal(found, _full_search(messages, requests))
    assert [r["search_score"] for r in found.where("request_id = 1 AND rank <= 2").collect()] == [1.0, 1.0]


def test_common_words_do_not_lead_to_messages(spark, scratch_dir):
    messages = [(i, f"pedido de troca número {i}" if i % 50 else f"bagagem de mão {i}") for i in range(1000)]
    text_search.write_text_index(spark.createDataFrame(messages, "ticket_id long, mensagem string"), f"{scratch_dir}/index")
    vectors, rarity = (spark.read.parquet(f"{scratch_dir}/index/{name}") for name in ("vectors", "rarity"))
    texts = spark.createDataFrame([("bagagem de mão", 5, ["bagagem", "de", "mao"])], "query string, k int, words array<string>")
    queries = texts.select("query", "k").join(text_search._vectors(texts, "query", rarity, 1000), "query")
    assert text_search.candidates(queries, vectors, 5).count() == 20  # of 1000 that hold "de"
