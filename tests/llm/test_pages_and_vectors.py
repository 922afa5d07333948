"""Main text of pages, and nearest vectors against a full search. All pages are made up."""

from __future__ import annotations

import numpy as np
import pytest

from aerolake.llm.labelled_pages import labelled_pages
from aerolake.llm.main_text import ContentModel, _features, extract_main_text, parse
from aerolake.llm.vector_search import nearest_vectors


def test_marginals_agree_with_enumeration():
    nodes, _ = parse("<body><nav><a>x</a></nav><div><p>some text</p><p>more of it</p></div></body>")
    model, features = ContentModel().learn(labelled_pages()[:4], rounds=3), _features(nodes)
    total, content = 0.0, np.zeros(len(nodes))
    for states in np.ndindex(*[2] * len(nodes)):
        weight = sum(s * sum(model.weights.get(f, 0) for f in fs) for s, fs in zip(states, features))
        weight += sum(model.pairs[states[n.parent]][states[i]] for i, n in enumerate(nodes) if i)
        total += np.exp(weight)
        content += np.exp(weight) * np.array(states)
    assert model.marginals(nodes, features)[0] == pytest.approx(content / total)


def test_held_out_pages_are_read_right():
    model = ContentModel().learn(labelled_pages())
    for page in labelled_pages(seed=99):
        nodes, blocks = parse(page)
        assert model.extract(page) == "\n\n".join(text for i, text in blocks if nodes[i].label)


def test_odd_pages(spark):
    html = [None, "", "plain &amp; simple", "<article><h1>A  title</h1><p>One<br>line &lt;b&gt; of\n text that goes on for a while<p>unclosed <script>var x='<p>no</p>'</script> end",
            "<body><!-- never closed <p>hidden</p>"]
    pages = spark.createDataFrame([(i, h, 0) for i, h in enumerate(html)], "page_id long, html string, text int")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    assert [found[i][0] for i in (0, 1, 4)] == ["", "", ""]
    assert found[3][0] == "A title\n\nOne line <b> of text that goes on for a while\n\nunclosed end"
    assert all(n == len(text) for text, n in found.values())


def test_nearest_vectors(spark):
    chance = np.random.default_rng(2)
    good = {i: v for i, v in enumerate(chance.normal(size=(300, 8)).round(1))}
    good[7] = good[8] = good[9]
    odd = {1000: None, 1001: [0.0] * 8, 1002: [float("nan")] * 8, 1003: [None] * 8, 1004: [1.0, 2.0], 1005: []}
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in {**good, **odd}.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = nearest_vectors(table.where("vec_id % 10 = 0 OR vec_id > 999"), table, k=5).collect()
    for i in range(0, 300, 10):
        cosine = lambda j: good[i] @ good[j] / np.linalg.norm(good[i]) / np.linalg.norm(good[j])
        expected = sorted((-round(cosine(j), 12), j) for j in good if j != i)[:5]
        own = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == i)
        assert [(rank, other) for rank, other, _ in own] == [(n, j) for n, (_, j) in enumerate(expected, 1)]
        assert [score for *_, score in own] == pytest.approx([-s for s, _ in expected])
    assert {r["query_id"] for r in found} == set(range(0, 300, 10))


UNSEEN = (
    '<div class="topmenu"><a>Home</a> <a>News</a></div><article><h1>The old bridge</h1><p>{0}</p><div class="cookiebar">{1}</div><p>{2}</p>'
    '<ul><li><a>Plans of the bridge</a></li><li><a>Letters from the builders</a></li></ul></article><ol class="commentsection"><li><p>{1}</p></li></ol>'
)


def test_a_layout_that_was_not_learned_from():
    story = "For two hundred years the stone arches carried carts and cattle across the river, until the flood of that spring took the middle pier away."
    notice, more = "We use small files to remember your choices on this site.", "It was rebuilt with timber from the hills, and the new pier still stands."
    want = ["The old bridge", story, more, "Plans of the bridge", "Letters from the builders"]
    assert ContentModel().learn(labelled_pages()).extract(UNSEEN.format(story, notice, more)) == "\n\n".join(want)
