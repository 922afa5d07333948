"""Removing lines that repeat, exactly or almost, across a corpus.

Two lines are linked if few edits (characters put in, left out or changed) turn one into the other. Lines
of many words may also differ by as many whole words, however long these are.
Links are found by segments: cut a line into one segment more than the edits allowed, and any line
within reach holds one of the segments unchanged, near its old place. Each line is entered under its
own segments and looks up the substrings of its own that could be a segment of a line as long as
itself or a little shorter.

Where very many lines share a segment, as with forms that differ in a number, pairs would grow with
the square of their count. Such lines are matched again by what is left of them without the segment,
and so on; the lines of a group that nothing distinguishes any more are all linked to one of them.
Pairs that remain are verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import xxhash

from aerolake.functions.components import connected_components
from aerolake.llm.common import pieces
from aerolake.session import durable

#: Edits that linked lines may differ by.
MAX_EDITS = 1
#: Shorter lines count as repeated only if they are equal: an edit makes another word of them.
MIN_CHARS = 20
#: Words from which on a line may differ by whole words.
MIN_WORDS = 10
#: Most pairs that one shared segment gives before its lines are told apart further.
MOST_PAIRS = 100
#: Entries of one key that a task holds at a time.
MOST_HELD = 1_000_000


def edit_distance_within(a: str | list[str], b: str | list[str], most: int) -> bool:
    """Whether at most ``most`` edits turn ``a`` into ``b``, both being texts or lists of words.

    What the lines share at both ends is cut off. Over the rest, one machine word of bits a character
    holds the differences along the diagonal band in which a distance of ``most`` or less must run.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False

    def shared(x: str, y: str) -> int:
        low, high = 0, len(y)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if x[low:middle] == y[low:middle] else (low, middle - 1)
        return low

    cut = shared(a, b)
    a, b = a[cut:], b[cut:]
    end = shared(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if len(a) <= most:
        return True
    # Bit i of a row: the prefix of b that ends i - most characters off the diagonal is reached by so many edits.
    width, rows = 2 * most + 1, [0] * (most + 1)
    full = (1 << width) - 1

    def slide(row: int, at: int) -> int:
        """Follow equal characters from the places in ``row``, which are ``at`` characters into ``a``."""
        equal = 0
        for i in range(width):
            place = at + i - most
            equal |= (0 <= place < len(b) and at < len(a) and a[at] == b[place]) << i
        return row & equal

    rows = [reduce(lambda r, i: r | 1 << i, range(most, most + k + 1), 0) & full for k in range(most + 1)]
    for at in range(len(a)):
        before, rows = rows, []
        for k in range(most + 1):
            row = slide(before[k], at)  # same character: stay on the diagonal
            if k:
                row |= before[k - 1] | before[k - 1] >> 1 | rows[k - 1] << 1 & full  # changed, left out, put in
            rows.append(row)
        if not rows[most]:
            return False
    return bool(rows[most] >> (len(b) - len(a) + most) & 1)


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Begin and end of ``edits + 1`` segments of nearly the same length."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def linked(a: str, b: str, edits: int) -> bool:
    """Whether two lines are at most so many characters apart, or words if both have many."""
    if edit_distance_within(a, b, edits):
        return True
    x, y = a.split(" "), b.split(" ")
    return min(len(x), len(y)) >= MIN_WORDS and edit_distance_within(x, y, edits)


@lru_cache(maxsize=20_000)
def _places(length: int, edits: int) -> list[tuple[str, int, int, bool]]:
    """Where a text of ``length`` has its own segments and the substrings that it looks up, and what each is for."""
    found = [(f"{length} {i} ", begin, end, True) for i, (begin, end) in enumerate(_segments(length, edits))]
    for shorter in range(max(0, length - edits), length + 1):
        longer = length - shorter
        for i, (begin, end) in enumerate(_segments(shorter, edits)):
            first = max(0, begin - i, begin + longer - (edits - i))
            last = min(length - (end - begin), begin + i, begin + longer + (edits - i))
            found += [(f"{shorter} {i} ", at, at + end - begin, False) for at in range(first, last + 1) if longer or at != begin]
    return found


def segment_keys(text: str, edits: int, salt: int = 0, by_word: bool = False) -> tuple[list[int], list[int]]:
    """The keys of a line's own segments and of the substrings that it looks up, and their spans.

    If two texts are at most ``edits`` characters (or words) apart, an own segment of the shorter one (of
    either, if they are equally long) has the key of an own segment or a looked-up substring of the
    other. A span holds begin and end in characters, and is negative for own segments.
    """
    digest = xxhash.xxh64_intdigest
    if not by_word:
        places = _places(len(text), edits)
        keys = [digest(use + text[begin:end], salt) for use, begin, end, _ in places]
        return keys, [-(begin << 31 | end) - 1 if own else begin << 31 | end for _, begin, end, own in places]
    at = [0, *accumulate(len(word) + 1 for word in text.split(" "))] if text else [0]
    places = [(use, at[begin], min(at[end], len(text)), own) for use, begin, end, own in _places(len(at) - 1, edits)]
    keys = [digest(use + text[begin:end].removesuffix(" "), salt) for use, begin, end, _ in places]
    return keys, [-(begin << 31 | end) - 1 if own else begin << 31 | end for _, begin, end, own in places]


def _lines(text: str | None, least: int = 1) -> Iterator[tuple[int, str, int]]:
    """Number, trimmed text and digest of the lines of at least so many characters."""
    for number, line in enumerate((text or "").split("\n")):
        line = line.strip()
        if len(line) >= least:
            yield number, line, xxhash.xxh64_intdigest(line) - (1 << 63)


def _line_rows(docs: DataFrame) -> DataFrame:
    """Every line with text: ``key, number, line``, the last being its digest."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = [(i, number, line) for i, text in enumerate(batch.column("text").to_pylist()) for number, _, line in _lines(text)]
            if rows:
                at, numbers, lines = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(at)), pa.array(numbers, pa.int32()), pa.array(lines, pa.int64())], ["key", "number", "line"])

    return docs.mapInArrow(split, "key long, number int, line long")


def _line_texts(docs: DataFrame) -> DataFrame:
    """The texts of the lines that edits are looked for in: ``line, text``, once a batch at most."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = {digest: line for text in batch.column("text").to_pylist() for _, line, digest in _lines(text, MIN_CHARS)}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.string())], ["line", "text"])

    return docs.mapInArrow(split, "line long, text string")


def _entries(texts: DataFrame, edits: int) -> DataFrame:
    """Segment keys of ``line, text, salt``: ``key, line, span, salt``, own segments having a negative span.

    Odd salts and keys stand for segments of words, even ones for segments of characters.
    """

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            keys, spans, held = [], [], []
            for text, salt in zip(batch.column("text").to_pylist(), batch.column("salt").to_pylist()):
                found, where = segment_keys(text, edits, salt % (1 << 64), bool(salt & 1))
                keys += found
                spans += where
                held.append(len(found))
            lines, salts = (np.repeat(batch.column(name).to_numpy(), held) for name in ("line", "salt"))
            keys = np.array(keys, np.uint64).view(np.int64) & ~1 | salts & 1
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (keys, lines, spans, salts)], ["key", "line", "span", "salt"])

    return texts.mapInArrow(enter, "key long, line long, span long, salt long")


def _grouped(entries: DataFrame) -> DataFrame:
    """Pairs of lines that share a key: ``a, b``; a key with too many gives its entries, with ``key``."""
    sorted_ = entries.repartition("key").sortWithinPartitions("key", "line", "span")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)

        def out(groups: np.ndarray, flood: bool = False) -> pa.RecordBatch:
            groups = groups[:, np.diff(groups, prepend=groups[:, :1] - 1).any(axis=0)]
            begins = np.flatnonzero(np.diff(groups[0], prepend=groups[0][:1] - 1))
            ends = np.append(begins[1:], groups.shape[1])
            a, b, far = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((4, 0), np.int64)]
            for begin, end in zip(begins[ends - begins > 1].tolist(), ends[ends - begins > 1].tolist()):
                lines, own = groups[1, begin:end], groups[2, begin:end] < 0
                if flood or (end - begin) * own.sum() > MOST_PAIRS and _cut(int(groups[2, begin])):
                    far.append(groups[:, begin:end])
                elif own.any():
                    if (end - begin) * own.sum() > MOST_PAIRS:  # as short as the edits allowed: one link each is enough
                        alike = np.unique(lines[own])
                        a.append(alike[1:])
                        b.append(np.full(len(alike) - 1, alike[0]))
                        longer = ~own & ~np.isin(lines, alike)
                        left, right = np.nonzero(longer[:, None] & own)
                        a.append(lines[left])
                        b.append(lines[right])
                        continue
                    left, right = np.nonzero((lines[:, None] != lines) & own & (~own[:, None] | (lines[:, None] < lines)))
                    a.append(lines[left])
                    b.append(lines[right])
            (a, b), (key, line, span, salt) = map(np.concatenate, (a, b)), np.concatenate(far, axis=1)
            pairs, again = pa.nulls(len(a), pa.int64()), pa.nulls(len(key), pa.int64())
            columns = [(a, line), (b, again), (pairs, key), (pairs, span), (pairs, salt)]
            return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(x), pa.array(y)]) for x, y in columns], ["a", "b", "key", "span", "salt"])

        for batch in batches:
            rows = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            yield out(rows[:, :last])
            held = rows[:, last:]
            if held.shape[1] > MOST_HELD:  # one key without end: pass its lines on as they come
                yield out(held[:, :-2], flood=True)
                held = held[:, -2:]
        yield out(held)

    return sorted_.mapInArrow(pair, "a long, b long, key long, span long, salt long")


def _cut(span: int) -> int:
    """How many characters an entry's segment has."""
    span = -span - 1 if span < 0 else span
    return (span & (1 << 31) - 1) - (span >> 31)


def _without_segment(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """What is left of each text without the segment it was entered by, to be matched within that key."""
    span = F.when(F.col("span") < 0, -F.col("span") - 1).otherwise(F.col("span"))
    begin, end = F.shiftright(span, 31).cast("int"), (span % (1 << 31)).cast("int")
    rest = F.concat(F.substring("text", F.lit(1), begin), F.substring("text", end + 1, F.length("text")))
    last_words = (F.col("key") % 2 != 0) & (end >= F.length("text"))  # the space before them goes too
    rest = F.when(last_words, F.substring("text", F.lit(1), begin - 1)).otherwise(rest)
    return durable(entries.join(texts, ["line", "salt"]).select("line", rest.alias("text"), F.col("key").alias("salt")).distinct())


def line_links(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Links ``a, b`` between the digests of different lines of ``text`` that are at most ``edits`` apart.

    Lines that are alike may be linked through others instead of directly.
    """
    words = F.size(F.split("text", " "))
    # One edit of a character changes, splits or joins words within one segment of words, and leaves the other.
    by_character = words <= MIN_WORDS if edits == 1 else F.lit(True)
    ways = F.array_compact(F.array(F.when(by_character, F.lit(0).cast("long")), F.when(words >= MIN_WORDS, F.lit(1).cast("long"))))
    texts = _line_texts(docs).withColumn("salt", F.explode(ways))
    grouped = durable(_grouped(_entries(texts, edits)))
    involved = grouped.select(F.col("a").alias("line")).union(grouped.where("b IS NOT NULL").select("b")).distinct()
    held = durable(texts.join(involved, "line", "left_semi").dropDuplicates(["line", "salt"]))
    found, rest, held = [], held, held.dropDuplicates(["line"])
    while True:
        found.append(grouped.where("b IS NOT NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        crowded = grouped.where("b IS NULL").select(F.col("a").alias("line"), "key", "span", "salt")
        if crowded.isEmpty():
            break
        rest = _without_segment(crowded, rest)
        grouped = durable(_grouped(_entries(rest, edits)))
    pairs = reduce(DataFrame.union, found).distinct()
    both = pairs.join(held.select(F.col("line").alias("a"), F.col("text").alias("x")), "a").join(held.select(F.col("line").alias("b"), F.col("text").alias("y")), "b")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([linked(x, y, edits) for x, y in texts], pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(near, "a long, b long")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = MAX_EDITS, dropped_name: str = "n_dropped") -> DataFrame:
    """Keep each line of the corpus once: where it comes first, by id and then by place.

    Lines are compared without white space at their ends, and those that links connect count as one.
    Lines of ten words or more may differ by ``edits`` whole words, others by as many characters.
    Lines of fewer than 20 characters must be equal for that. Empty lines stay. Returns ``docs`` with the
    shortened texts and the number of lines dropped, which replaces a column of that name. A NULL
    text stays NULL. Rows that are equal in id and text count as one document and stay equal; NULL
    ids come first.
    """
    key = F.xxhash64(F.col("id"), F.col("text"))
    texts = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{text_col}`"].alias("text")).withColumn("key", key)
    roots = connected_components(line_links(texts.select("key", "text"), edits)).select(F.col("node").alias("line"), "root")
    lines = _line_rows(texts.select("key", "text")).join(roots, "line", "left").select("key", "number", F.coalesce("root", "line").alias("root"))
    ids = texts.select("key", F.struct("id", "key").alias("doc")).distinct()
    lines = durable(lines.join(ids, "key").select(F.struct("doc", "number").alias("at"), "root"))
    first = lines.groupBy("root").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last").select("root", "first")
    later = lines.join(first, "root").where("at <> first").groupBy(F.col("at.doc.key").alias("key")).agg(F.collect_set("at.number").alias("drop"))
    rows = docs.select(F.struct("*").alias("row"), docs[f"`{id_col}`"].alias("id"), docs[f"`{text_col}`"].alias("text")).withColumn("key", key)
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("drop", i)), "\n")
    names = [name for name in docs.columns if name != dropped_name]
    columns = [F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept).alias(name) if name == text_col else F.col(f"row.`{name}`") for name in names]
    return rows.join(later, "key", "left").select(*columns, F.coalesce(F.size("drop"), F.lit(0)).alias(dropped_name))
