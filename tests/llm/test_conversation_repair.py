"""Conversation repair against trying out all lists of edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from itertools import product
import random
import re

import pytest

from aerolake.llm import conversation_repair
from aerolake.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id string, turn long, role string, text string, at string"
SOUND = re.compile(r"(s?(ua)+)?")


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def _cheapest(turns):
    """(cost, audit, repaired turns) by trying out every edit of every turn, with up to two inserts around each."""
    best = None
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    faults = _faults(turns)
    ways = [(added, edit) for added in inserts for edit in ("K", "Ruser", "Rassistant", "D")]
    for chosen in product(*[[w for w in ways if w[1] == "D" or f not in ("blank", "duplicate")] for f in faults]):
        for ending in inserts:
            cost, audit, out = 2 * len(ending), "", []
            for (role, text), fault, (added, edit) in zip(turns, faults, chosen):
                cost += 2 * len(added) + {"K": 0, "R": 2, "D": 3}[edit[0]] + (fault == "truncated" and edit != "D")
                audit += "I" * len(added) + edit[0]
                out += [(new, "") for new in added]
                if edit != "D":
                    out.append((edit[1:] or role, text))
            out += [(new, "") for new in ending]
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in out)):
                found = cost, audit + "I" * len(ending), out
                if best is None or found[:2] < best[:2]:
                    best = found
    return best


def _conversations():
    chance = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Why?", "and then", "", " \n", "So."]
    out = {}
    for n in range(150):
        out[f"c{n}"] = [(chance.choice(roles[: 2 + n % 4]), chance.choice(texts)) for _ in range(n % 4)]
    return out


def _expected(turns):
    cost, audit, repaired = _cheapest(turns)
    faults = _faults(turns)
    initials = [role[:1] for role, _ in turns]
    return {
        "gaps": 0, "cost": cost, "audit": audit, "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
    }


@pytest.mark.parametrize("piece_bits", [16, 1, 0])
def test_repair_is_the_cheapest(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", piece_bits)  # also repairs across pieces of two turns and one
    made = _conversations()
    rows = [(key, turn, role, text, "x") for key, turns in made.items() for turn, (role, text) in enumerate(turns)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    report = {r["id"]: {k: v for k, v in r.asDict().items() if k != "id"} for r in repair.report().collect()}
    assert report == {key: _expected(turns) for key, turns in made.items() if turns}
    turns = {}
    for r in repair.turns().orderBy("turn").collect():
        turns.setdefault(r["id"], []).append((r["role"], r["text"]))
    assert turns == {key: _cheapest(t)[2] for key, t in made.items() if t and _cheapest(t)[2]}


def test_halves_meet_like_one_long_table():
    chance = random.Random(3)
    for _ in range(200):
        codes = [chance.randrange(16) for _ in range(chance.randrange(1, 40))]
        best = {0: (0, "")}  # cheapest edits to each state, turn after turn
        for code in codes:
            best = {
                end: min((c + more, edits + new) for begin, (c, edits) in best.items() for to, (more, new) in conversation_repair._moves(code)[begin].items() if to == end)
                for end in {to for begin in best for to in conversation_repair._moves(code)[begin]}
            }
        for end, (_, edits) in best.items():
            assert "".join(conversation_repair.reconstruct(codes, 0, end)) == edits


def test_odd_turns(spark):
    rows = [
        ("a", None, "user", "Hello."), ("a", 5, "assistant", "Hi."), ("a", 5, "assistant", "Hi."), ("a", 9, None, None),
        (None, 1, "user", "long " * 200_000 + "."), (None, 2, "assistant", "Yes."), ("gap", 1, "user", "A."), ("gap", 4, "assistant", "B."),
    ]
    repair = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    report = {r["id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in repair.report().collect()}
    assert report == {"a": (3, 1, 1, 6, "KKDD"), None: (0, 0, 0, 0, "KK"), "gap": (2, 0, 0, 0, "KK")}


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.report().count() == repair.edits().count() == 0
