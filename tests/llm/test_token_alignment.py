"""Token alignment against encoding whole texts and comparing all tokens."""

from __future__ import annotations

from collections import Counter
import hashlib
import os
import random

import numpy as np
import pytest

from aerolake.llm import jobs
from aerolake.llm.token_alignment import WordAligner, _byte_level_tokens, _piece_tokens, align_tokens, common_ends, overlaps

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _groups_and_links(ends_a, ends_b):
    return list(zip(*common_ends(ends_a, ends_b))), [tuple(map(int, link)) for link in zip(*overlaps(np.array(ends_a), np.array(ends_b)))]


def _plain_groups(ends_a, ends_b):
    both = sorted(set(ends_a) & set(ends_b))
    return [(ends_a.index(e) + 1, ends_b.index(e) + 1) for e in both]


def _plain_links(ends_a, ends_b):
    spans = lambda ends: list(zip([0, *ends], ends))
    return [(i, j) for i, (a, c) in enumerate(spans(ends_a)) for j, (b, d) in enumerate(spans(ends_b)) if a < d and b < c]


def test_common_ends_equal_all_comparisons():
    chance = random.Random(6)
    for _ in range(500):
        size = chance.randrange(1, 60)
        cuts = lambda share: [i for i in range(1, size) if chance.random() < share] + [size]
        base = cuts(0.6)
        a, b = (sorted({e for e in base if chance.random() < 0.95} | {size}) for _ in range(2)) if chance.random() < 0.5 else (cuts(0.5), cuts(0.5))
        assert _groups_and_links(a, b) == (_plain_groups(a, b), _plain_links(a, b))


def _expected(texts):
    """All result columns, from encoding every text in one go."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    bytes_a, bytes_b = _byte_level_tokens(first), _piece_tokens(second)
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole or not whole:
            found.append(([], [], [], []))
            continue
        ends = [[sum(len(t[i]) for i in ids[: n + 1]) for n in range(len(ids))] if len(ids) < 400 else _ends(t, ids) for t, ids in ((bytes_a, a), (bytes_b, b))]
        groups = _groups_and_links(*ends)[0] if len(a) > 400 else _plain_groups(*ends)
        links = _groups_and_links(*ends)[1] if len(a) > 400 else _plain_links(*ends)
        found.append((a, b, groups, [(a[i], b[j]) for i, j in links]))
    counts = Counter(pair for *_, links in found for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for a, b, groups, links in found:
        begins = [(0, 0), *groups]
        shown = ";".join(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])) for (i, j), (k, m) in zip(begins, groups))
        yield len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), shown and hashlib.sha256(shown.encode()).hexdigest()


def _ends(tokens, ids):
    total, ends = 0, []
    for i in ids:
        total += len(tokens[i])
        ends.append(total)
    return ends


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a b\n", "one\ntwo  three \t four", "café naïve \U0001f600 你好", "x▁y", "x ▁ y",
    "nul\0 char", "<|endoftext|> <s> </s> <unk> <0x0A>", "it's 12345 !!! don't", "  odd spaces   here\u0085", "same text", "same text", "wordword" * 3000, "ab " * 5000 + "end",
]


def test_texts_align_as_if_encoded_in_one_go(spark):
    rows = [(i % 20, text, i, "x") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row int, groups string").repartition(3)
    got = align_tokens(docs, *FILES, keep_groups=True)
    assert sorted(tuple(r) for r in got.select("id", *COLUMNS).collect()) == sorted((i % 20, *e) for i, e in enumerate(_expected(ODD)))
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in got.where("groups <> ''").collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = dict(zip([d.doc_id for d in docs], _expected([d.text for d in docs])))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.aligned_tokens(spark, folder).select("doc_id", *COLUMNS).collect()} == want


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_frequent_words_stay_remembered():
    aligner = WordAligner(*FILES)
    shown = lambda texts: [(n.tolist(), groups, links.tolist(), times.tolist()) for n, groups, links, times in aligner.align(texts)]
    texts = ["often seldom often", "once often naïveté", "never often", "\u2581 cannot be aligned"]
    before = shown(texts)
    aligner._forget()
    assert "often" in aligner.numbers and "never" not in aligner.numbers
    assert shown(texts) == before and before[3][1] == ""
