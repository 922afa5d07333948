"""Quality rules against plain Python over small tables."""

from __future__ import annotations

from collections import defaultdict
import os
import re

import pytest
from pyspark.sql import functions as F

from aerolake.llm import jobs, quality_rules

SCHEMA = "doc_id long, source string, text string, kept string, n_words string"


def _plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + j for found in places.values() if len(found) > 1 for i in found for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def _plain_line(line):
    return re.sub(r"[\x20\x09\x0B-\x0D]+", " ", re.sub("[0-9]", "0", line)).lower().strip(" ")


def _plain_verdicts(rows, most_texts):
    """(id, measures, removed characters, failed, kept) of every row, by the rules as they are stated."""
    texts = defaultdict(set)
    for _, host, text in rows:
        for line in map(_plain_line, (text or "").split("\n")):
            if line:
                texts[host, line].add(text or "")
    out = []
    for key, host, text in rows:
        measures = _plain_measures(text)
        gone = [line for line in map(_plain_line, (text or "").split("\n")) if line and len(texts[host, line]) > most_texts]
        removed = sum(len(line.replace(" ", "")) for line in gone)
        failed = measures[0] < 50 or measures[4] > measures[0] * 0.5
        out.append((key, *measures, removed, failed, not failed and removed <= measures[1] * 0.5))
    return sorted(out, key=repr)


def _verdicts(judged):
    return sorted((tuple(r) for r in judged.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_chars", "base_failed", "kept").collect()), key=repr)


@pytest.fixture(scope="module")
def rows():
    letters = str.maketrans("0123456789", "abcdefghij")
    body = lambda n, count=60: " ".join(f"w{n}x{i}".translate(letters) for i in range(count))
    menu = "Home \t| News 12 | Contact"
    made = [(n, "a", f"{body(n)}\n{menu.replace('12', str(n))}") for n in range(5)]  # a menu in five texts
    made += [(10 + n, "a", f"short {n}\n" + "\n".join(f"notice {i} {'long ' * 9}" for i in range(6))) for n in range(4)]  # mostly notices
    made += [(20, "a", body(0) + "\nunique"), (21, "b", f"{body(21)}\n{menu}"), (22, None, f"{body(22)}\n{menu}")]
    made += [(30 + n, "c", body("copy") + "\nof one text") for n in range(9)]  # copies count once
    made += [(40, "a", None), (41, "a", ""), (42, "a", " \n\t \n"), (43, "c", "one two"), (44, "b", "a b c a b c a b c d \n" * 20)]
    made += [(None, "b", body("null")), (50, "a", made[0][2]), (50, "a", made[0][2]), (51, "b", "ü#ß |" * 3000), (52, "b", body("x", 20000))]
    return made


def test_verdicts_equal_plain_rules(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    judged = quality_rules.judge_documents(docs, most_texts=3)
    want = _plain_verdicts(rows, 3)
    assert _verdicts(judged) == want
    kept = {r[0]: r[-1] for r in want}
    assert kept[1] and kept[30] and kept[21] and not kept[10] and not kept[43]


def test_clean_documents_lose_frequent_lines_only(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    cleaned = quality_rules.clean_documents(docs, most_texts=3)
    assert cleaned.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in cleaned.collect()), key=repr)
    kept = {r[0] for r in _plain_verdicts(rows, 3) if r[-1]}
    menu = re.compile(r"home \| news 0+ \| contact")
    want = [(key, "\n".join(line for line in text.split("\n") if host != "a" or not menu.fullmatch(_plain_line(line)))) for key, host, text in rows if key in kept]
    assert got == sorted(want, key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge_documents(docs).count() == 0
    assert quality_rules.clean_documents(docs).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()]
    verdicts = jobs.quality_verdicts(spark, folder)
    assert _verdicts(verdicts.withColumnRenamed("doc_id", "id")) == _plain_verdicts(docs, 10)


def test_no_python_on_the_executors(spark, data_dir):
    verdicts = jobs.quality_verdicts(spark, os.path.join(data_dir, "sf0.001"))
    assert not re.search("Python|Arrow|Pandas", verdicts._jdf.queryExecution().toString())
