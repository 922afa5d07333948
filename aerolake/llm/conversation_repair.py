"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then user and assistant turns in alternation, up to
an assistant's. Turns are edited at the least cost: *keep* (free), *rerole* to user or assistant (2),
*delete* (3; blank and repeated turns must go) and *insert* an empty user or assistant turn (2). A turn
that breaks off and stays costs 1 more. Of equally cheap repairs, the one whose list of edit initials
comes first in ASCII order is taken.

Reconstruction is divide and conquer. After each turn the conversation is in one of four states: nothing
yet, or the last turn is the system's, the user's or the assistant's. From the first turn forward and
from the last one backward, only the least cost of each state is carried, up to the middle; the cheapest
crossing state splits the conversation into two independent halves. With its costs, the forward pass
carries the order of the states' edit lists, which settles ties. No list is the beginning of another
there, as each ends with the edit of the same turn, so what follows cannot change the order.

Long conversations are cut into pieces. Each piece is summed up by its costs between all states, the
crossings between pieces follow from these, and the pieces are then reconstructed apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.session import durable

#: The state is what the last turn was: nothing, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_INITIALS = "-sua"
#: The turn that is inserted next, or that a turn is given the role of.
_NEXT = (USER, USER, ASSISTANT, USER)
#: States before which a turn can stand as it is, by its role; other roles never can.
_BEFORE = {SYSTEM: {START}, USER: {START, SYSTEM, ASSISTANT}, ASSISTANT: {USER}}
#: Faults of a turn, in the order in which they are looked for.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Turns of one piece of a conversation, as a power of two.
PIECE_BITS = 16


def _remembered(function):
    """Compute each result once. Unlike those of functools, such a function can be sent along with a task."""
    known: dict = {}

    def ask(*key):
        if key not in known:
            known[key] = function(*key)
        return known[key]

    return ask


@_remembered
def _moves(code: int) -> dict[int, dict[int, tuple[int, str]]]:
    """The cheapest edits that take up one turn, from state to state: cost, and edits with their roles.

    ``code`` is four times the turn's role (0: neither of the three) and its fault.
    """
    role, fault = divmod(code, 4)
    moves: dict[int, dict[int, tuple[int, str]]] = {state: {} for state in STATES}
    for begin in STATES:
        state, cost, edits = begin, 0, ""
        for _ in range(3):
            ends = [(state, 3, "D-")]
            if fault not in (BLANK, DUPLICATE):
                stays = int(fault == TRUNCATED)
                ends.append((_NEXT[state], 2 + stays, "R" + _INITIALS[_NEXT[state]]))
                if state in _BEFORE.get(role, ()):
                    ends.append((role, stays, "K-"))
            for end, more, edit in ends:
                found = cost + more, edits + edit
                moves[begin][end] = min(found, moves[begin].get(end, found))
            state = _NEXT[state]
            cost, edits = cost + 2, edits + "I" + _INITIALS[state]
    return moves


#: Costs and order of the edit lists that lead to each state; None where none does.
Front = tuple[tuple[int, int] | None, ...]


def _ranked(best: list[tuple | None]) -> tuple[int, Front, tuple]:
    """Least cost, the front above it with lists numbered by their order, and each state's origin."""
    least = min(b[0] for b in best if b)
    order = sorted(b[1:3] for b in best if b)
    return least, tuple(b and (b[0] - least, order.index(b[1:3])) for b in best), tuple(b and b[3] for b in best)


def _advance(front: Front, moves) -> tuple[int, Front, tuple]:
    best: list[tuple | None] = [None] * 4
    for begin, reached in enumerate(front):
        if reached:
            for end, (cost, edits) in moves[begin].items():
                found = reached[0] + cost, reached[1], edits, begin
                if best[end] is None or found < best[end]:
                    best[end] = found
    return _ranked(best)


@_remembered
def _step(front: Front, code: int) -> tuple[int, Front]:
    return _advance(front, _moves(code))[:2]


@_remembered
def _step_back(costs: tuple, code: int) -> tuple[int, tuple]:
    """Least costs from each state before a turn to the end, above the least of them."""
    found = [min((cost + costs[end] for end, (cost, _) in _moves(code)[begin].items() if costs[end] is not None), default=None) for begin in STATES]
    least = min(c for c in found if c is not None)
    return least, tuple(None if c is None else c - least for c in found)


def forward(codes: list[int], begin: int) -> tuple[int, Front]:
    """The front after all of ``codes`` from one state, and the cost that is to be added to it."""
    total, front = 0, tuple((0, 0) if state == begin else None for state in STATES)
    for code in codes:
        cost, front = _step(front, code)
        total += cost
    return total, front


def reconstruct(codes: list[int], begin: int, end: int) -> list[str]:
    """The edits that take up each turn on the cheapest way between two states."""
    if len(codes) == 1:
        return [_moves(codes[0])[begin][end][1]]
    middle = len(codes) // 2
    _, front = forward(codes[:middle], begin)
    costs = tuple(0 if state == end else None for state in STATES)
    for code in reversed(codes[middle:]):
        _, costs = _step_back(costs, code)
    _, _, crossing = min((f[0] + c, f[1], state) for state, (f, c) in enumerate(zip(front, costs)) if f and c is not None)
    return reconstruct(codes[:middle], begin, crossing) + reconstruct(codes[middle:], crossing, end)


#: Turns still to be inserted when a conversation ends in a state.
_ENDINGS = ("", "IuIa", "Ia", "")


def crossings(pieces: list[list[list[int] | None]]) -> tuple[int, list[int]]:
    """The least cost of a whole conversation, and its states before, between and after its pieces.

    A piece is given as ``[cost, rank]`` for each pair of states, in order; None if no way leads there.
    """
    total, front, origins = 0, ((0, 0), None, None, None), []
    for piece in pieces:
        moves = [{end: tuple(way) for end, way in enumerate(piece[4 * begin : 4 * begin + 4]) if way} for begin in STATES]
        cost, front, origin = _advance(front, moves)
        total += cost
        origins.append(origin)
    cost, _, state = min((f[0] + len(_ENDINGS[s]), f[1], s) for s, f in enumerate(front) if f)
    path = [state]
    for origin in reversed(origins):
        path.append(origin[path[-1]])
    return total + cost, path[::-1]


def _illegal(roles: list[int]) -> int:
    return sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(roles, roles[1:]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            yield from batch.slice(begin, 256).to_pylist()


def _sent(rows: Iterator[dict], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def _map_rows(df: DataFrame, function, schema: T.StructType) -> DataFrame:
    """Apply ``function``, which makes any number of rows of one, to all rows of ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _sent((out for row in _rows(batches) for out in function(row)), arrow), schema)


def _with_faults(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Number all turns in order (``at``), with a code for the role and fault of each."""
    blank = F.lit(" ")
    source = turns.select(
        turns[f"`{id_col}`"].alias("id"), turns[f"`{turn_col}`"].alias("turn"),
        F.coalesce(turns[f"`{role_col}`"], blank).alias("role"), F.coalesce(turns[f"`{text_col}`"], blank).alias("text"),
    )
    # Equal turns may stand in any order, so a random last key spreads the copies of one.
    order = [F.col("id"), F.col("turn"), F.col("role"), F.xxhash64("text"), F.rand(11)]
    placed = source.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = durable(placed)
    first = ordered.groupBy("id", "role", F.xxhash64("text"), F.hash("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    role = F.array_position(F.array(*map(F.lit, _INITIALS[1:])), F.substring("role", 1, 1))
    seen = ordered.select("at", "id", "turn", role.cast("int").alias("role"), last.alias("last")).join(first, "at", "left")
    fault = F.when(F.col("last") == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    return ordered.select("at", "role", "text"), seen.select("id", "at", "turn", fault.alias("fault"), (F.col("role") * 4 + fault).alias("code"))


class Repair:
    """The repair of a table of conversations; see :func:`repair_conversations`."""

    def __init__(self, texts: DataFrame, faults: DataFrame, pieces: DataFrame, conversations: DataFrame):
        self._texts, self._faults, self._pieces, self._conversations = texts, faults, pieces, conversations

    def edits(self) -> DataFrame:
        """One row per edit, in the order of ``id, at, step``: ``edit`` (K, R, D or I), ``role, text``.

        Role and text are those after the edit; a deleted turn keeps its own.
        """
        parts = F.regexp_extract_all("edits", F.lit("..(?=(?:..)*$)"), F.lit(0))
        each = self._pieces.select("id", F.explode(F.arrays_zip("ats", "edits")).alias("turn")).select("id", F.col("turn.ats").alias("at"), F.col("turn.edits").alias("edits"))
        named = each.select("id", "at", F.posexplode(parts).alias("step", "edit")).join(self._texts, "at")
        edit, initial = F.substring("edit", 1, 1), F.substring("edit", 2, 1)
        role = F.when(initial == "u", "user").when(initial == "a", "assistant").otherwise(F.col("role"))
        return named.select("id", "at", "step", edit.alias("edit"), role.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))

    def turns(self) -> DataFrame:
        """The turns of all repaired conversations: ``id, turn`` (numbered anew), ``role, text``."""
        left = self.edits().where("edit <> 'D'")
        # The place in the order of all turns; it has gaps where turns were deleted.
        return left.select("id", (F.col("at") * 8 + F.col("step")).alias("turn"), "role", "text")

    def report(self) -> DataFrame:
        """One row per conversation, with what was found and done.

        ``gaps`` (missing turn numbers), ``blank, duplicate, truncated`` (turns by first fault),
        ``illegal`` (neighbours whose roles cannot follow each other), ``cost``, ``audit`` (initials
        of all edits) and ``repaired_sha256`` (of the repaired ``role:text``, joined by line breaks).
        """
        counts = self._faults.groupBy("id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        )
        audits = self._pieces.select("id", "piece", F.regexp_replace(F.array_join("edits", ""), "(.).", "$1").alias("audit"))
        audit = audits.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("piece", "audit"))).alias("parts"))
        tables = [self._conversations, audit.select("id", F.array_join(F.col("parts.audit"), "").alias("audit")), _digests(self.turns())]
        for name, table in enumerate(tables):
            other = table.withColumnRenamed("id", "_id")
            counts = counts.join(other, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")
        return counts.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation. A conversation streams through one task, as such a digest demands."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([turns.schema["id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            current, digest = None, None
            for row in _rows(batches):
                line = f"{row['role']}:{row['text']}".encode()
                if digest is not None and row["id"] == current:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    yield {"id": current, "repaired_sha256": digest.hexdigest()}
                current, digest = row["id"], hashlib.sha256(line)
            if digest is not None:
                yield {"id": current, "repaired_sha256": digest.hexdigest()}

        return _sent(found(), arrow)

    return turns.repartition("id").sortWithinPartitions("id", "turn").select("id", "role", "text").mapInArrow(digest, schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Find the faults of all conversations and their cheapest repair.

    Turns count in the order of ``turn_col``, NULL first; those of one number by role, then in a fixed
    order of their texts. A NULL role or text is a single space, so it is no role and a blank text. Rows
    without an id form one conversation. A turn equal to an earlier one of its conversation is a
    duplicate, however it came about. Texts of any length are taken whole. An empty table has no
    conversations, and columns other than the four are not looked at.
    """
    texts, faults = _with_faults(turns, id_col, turn_col, role_col, text_col)
    piece = F.shiftright("at", PIECE_BITS)
    listed = faults.groupBy("id", piece.alias("piece")).agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("turns"))
    pieces = durable(listed.select("id", "piece", F.col("turns.at").alias("ats"), F.col("turns.code").alias("codes")))
    ident = pieces.schema["id"]

    def summed_up(row: dict) -> Iterator[dict]:
        ways = []
        for begin in STATES:
            total, front = forward(row["codes"], begin)
            ways += [f and [f[0] + total, f[1]] for f in front]
        roles = [code // 4 for code in row["codes"]]
        yield {"id": row["id"], "piece": row["piece"], "ways": ways, "illegal": _illegal(roles), "first": roles[0], "last": roles[-1]}

    summary = T.StructType([ident, pieces.schema["piece"], T.StructField("ways", T.ArrayType(T.ArrayType(T.LongType()))), *[T.StructField(n, T.LongType()) for n in ("illegal", "first", "last")]])
    sums = _map_rows(pieces, summed_up, summary)
    whole = sums.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("piece", "illegal", "first", "last", "ways"))).alias("pieces"))

    def crossed(row: dict) -> Iterator[dict]:
        parts = row["pieces"]
        cost, path = crossings([part["ways"] for part in parts])
        borders = sum(_illegal([a["last"], b["first"]]) for a, b in zip(parts, parts[1:]))
        yield {"id": row["id"], "pieces": [part["piece"] for part in parts], "path": path, "cost": cost, "illegal": borders + sum(part["illegal"] for part in parts)}

    longs = T.ArrayType(T.LongType())
    conversations = durable(_map_rows(whole, crossed, T.StructType([ident, T.StructField("pieces", longs), T.StructField("path", longs), T.StructField("cost", T.LongType()), T.StructField("illegal", T.LongType())])))
    spans = conversations.select(F.col("id").alias("_id"), "path", F.posexplode("pieces").alias("place", "_piece")).select(
        "_id", "_piece", F.get("path", F.col("place")).alias("begin"), F.get("path", F.col("place") + 1).alias("end"), (F.col("place") + 2 == F.size("path")).alias("is_last")
    )

    def rebuilt(row: dict) -> Iterator[dict]:
        edits = reconstruct(row["codes"], row["begin"], row["end"])
        if row["is_last"]:
            edits[-1] += _ENDINGS[row["end"]]
        yield {"id": row["id"], "piece": row["piece"], "ats": row["ats"], "edits": edits}

    joined = pieces.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("piece") == F.col("_piece"))).drop("_id", "_piece")
    done = _map_rows(joined, rebuilt, T.StructType([ident, pieces.schema["piece"], pieces.schema["ats"], T.StructField("edits", T.ArrayType(T.StringType()))]))
    return Repair(texts, faults, durable(done), conversations.select("id", "cost", "illegal"))
