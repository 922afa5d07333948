"""Linking records of one person, and masking names in texts. All people here are made up."""

from __future__ import annotations

import itertools
import random
import re
import unicodedata

from pyspark.sql import functions as F

from aerolake.operators import people

RECORD = "record_id string, name string, email string, home_state string, age int"


def _people(spark, rows):
    found = people.link_people(spark.createDataFrame(rows, RECORD)).collect()
    assert len(found) == len(rows)
    return {r["record_id"]: r["person_id"] for r in found}


def test_records_of_one_person_are_linked(spark):
    got = _people(spark, [
        ("10", "Inês Motude", "ines@example.com", "SP", 30),
        ("9", " ins MOTUDE ", "Ines@example.com", "RJ", 31),  # same address, a letter less
        ("8", "ines motde", None, "SP", 30),  # no address: state, age and nearly the name
        ("7", "Inês Motude", "other@example.com", "SP", 30),  # another address: someone else
        ("6", "Inês Motude", None, "SP", 44),  # another age
        ("5", "Caio Rilada", "ines@example.com", "SP", 30),  # a shared address, another name
        ("4", None, None, None, None), ("3", None, None, None, None), ("2", "", "ines@example.com", None, None),
    ])
    assert got == {"10": "10", "9": "10", "8": "10", "7": "7", "6": "6", "5": "5", "4": "3", "3": "3", "2": "2"}


def test_ids_have_no_part_in_what_is_linked(spark):
    rng = random.Random(3)
    rows = [(f"{i}", rng.choice(["Ana Lima", "Ana Lma", "Ana Lia", "Bia Lima"]), rng.choice([None, "a@x.org", "b@x.org"]), rng.choice(["SP", None]), rng.choice([30, None])) for i in range(40)]
    names = rng.sample([r[0] for r in rows], len(rows))
    group = lambda linked, ids: {frozenset(i for i, x in enumerate(ids) if linked[x] == p) for p in set(linked.values())}
    renamed = [(name, *row[1:]) for name, row in zip(names, rows)]
    assert group(_people(spark, rows), [r[0] for r in rows]) == group(_people(spark, renamed), names)


def _masked(text: str | None, names: list[str]) -> str | None:
    """Names masked by trying all of them at every word."""
    plain = lambda word: "".join(c for c in unicodedata.normalize("NFD", word.lower()) if not unicodedata.combining(c))
    words = lambda t: [m for m in re.finditer(r"[^\W_̀-ͯ]+[̀-ͯ\w]*", t)]
    known = [n for name in names if len(n := [plain(m[0]) for m in words(name or "")]) > 1]
    if text is None:
        return None
    found, at, end, out = words(text), 0, 0, ""
    while at < len(found):
        most = max((len(n) for n in known if [plain(m[0]) for m in found[at : at + len(n)]] == n), default=0)
        if most:
            out += text[end : found[at].start()] + "[nome]"
            end = found[at + most - 1].end()
        at += most or 1
    return out + text[end:]


def test_names_are_masked_like_one_by_one(spark):
    rng = random.Random(5)
    names = ["Ana Lima", "Lima Sá", "Ana Lima Sá", "Caio", "Sá  Ana-Caio", None, "", "José da Luz"]
    some = ["ana", "LIMA", "Sa", "Sá", "caio", "Luz", "da", "JOSE", "Rua", "Lima2"]
    texts = [None, "", "...", "ana lima", "(Ana, Lima!)", "Ana\nLima Sá Ana Caio."]
    texts += ["".join(itertools.chain(*[(rng.choice(some), rng.choice([" ", ", ", "-", "  "])) for _ in range(rng.randint(1, 12))])) for _ in range(150)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, "ana lima")], "n int, text string")
    got = people.mask_names(rows, spark.createDataFrame([(n,) for n in names], "name string"))
    assert got.columns == ["n", "text"]
    want = [(i, _masked(t, names)) for i, t in enumerate(texts)] + [(3, "[nome]")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    none = people.mask_names(rows, spark.createDataFrame([("Caio",)], "name string"))
    assert sorted(map(tuple, none.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_runs_of_words_are_shuffled_with_short_keys(spark):
    keys = spark.createDataFrame([("a b",), ("a c",), (None,)], "text string").select(people._text_key(F.col("text"))).collect()
    assert [None if k is None else len(k) for (k,) in keys] == [16, 16, None] and keys[0] != keys[1]
