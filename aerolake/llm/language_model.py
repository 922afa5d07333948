"""Scoring texts by a language model that is learned from the corpus.

A text is read as its words, A-Z in lower case, with a space after each, and one more space at its
end. Each byte gets a probability by what followed in the same contexts elsewhere in the corpus
(:mod:`aerolake.llm.context_mixing`). Contexts run on from word to word, so the order of words counts.

No task holds the corpus's contexts. Documents are read in chunks. All that a byte's probability depends
on makes up its *key*. The different keys of each chunk are dealt out by their last three bytes, so that
all longer contexts of a key meet in one part; the counts of the shorter ones, of which there are few,
go to all parts. A part works out each of its keys once, however often the corpus has it, and answers
every chunk that asked. The number of parts follows the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
import zstandard

from aerolake.llm.common import column_bytes, pieces
from aerolake.llm.context_mixing import (
    BYTES_BACK, SPACE, TextModel, counted_pairs, distinct, huffman_code, is_short, key_pairs, pair_states, place_keys, scrambled, word_keys,
)
from aerolake.session import durable

CHUNK_BYTES = 16 << 20
#: Bytes of text whose contexts one part holds, about.
PART_BYTES = 16 << 20


def _packed(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes together, then all second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T))


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _packed_steps(values: np.ndarray) -> bytes:
    return _packed(np.diff(values, prepend=values.dtype.type(0)))


def _unpacked_steps(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(_unpacked(data, kind), dtype=kind)


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Chunks of documents that are all learned from or all not: their ids, sizes, and words as one text."""
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("size", T.LongType()), T.StructField("learn", T.BooleanType()),
        T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)), *(T.StructField(n, T.BinaryType()) for n in ("bytes", "sizes", "text")),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting, size = {True: [], False: []}, {True: 0, False: 0}

        def chunk(learn: bool) -> pa.RecordBatch:
            ids, raw, sizes, texts = zip(*waiting[learn])
            ids = pa.concat_arrays(ids)
            row = [_packed(np.concatenate(raw)), _packed(np.concatenate(sizes)), zstandard.compress(b"".join(texts))]
            columns = [pa.array([number]), pa.array([size[learn]]), pa.array([learn]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
            waiting[learn], size[learn] = [], 0
            return pa.RecordBatch.from_arrays([*columns, *(pa.array([x], pa.binary()) for x in row)], schema.names)

        for batch in pieces(batches, "text", CHUNK_BYTES // 8):
            for learn in (True, False):
                some = batch.filter(pa.compute.equal(batch.column("learn"), learn))
                if some.num_rows:
                    raw = [(t or b"").lower() for t in column_bytes(some, "text")]
                    texts = [b" ".join([*t.split(), b" "]) if t and not t.isspace() else b" " for t in raw]
                    waiting[learn].append((some.column("id"), np.array([len(t) for t in raw]), np.array([len(t) for t in texts]), b"".join(texts)))
                    size[learn] += len(waiting[learn][-1][-1])
                    if size[learn] >= CHUNK_BYTES:
                        yield chunk(learn)
                        number += 1
        for learn in (True, False):
            if waiting[learn]:
                yield chunk(learn)
                number += 1

    return docs.mapInArrow(pack, schema)


def _text(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.decompress(row["text"]), np.uint8), _unpacked(row["sizes"], "i8")


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys by the part that has their last three bytes, and how many go to each part."""
    part = (scrambled(keys >> np.uint64(40)) >> np.uint64(20)) % np.uint64(parts)
    return np.argsort(part, kind="stable"), np.bincount(part.astype(np.int64), minlength=parts)


def _chunk_keys(chunks: DataFrame, parts: int) -> DataFrame:
    """The different keys and words of each chunk, and how often its texts have them, by part."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, sizes = _text(row)
                dealt = []
                for keys in (place_keys(text, sizes), word_keys(text)):
                    keys.sort()
                    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                    found, times = keys[begins], np.diff(begins, append=len(keys)).astype(np.uint32)
                    order, held = _dealt(found, parts)
                    ends = np.cumsum(held)
                    dealt += [(found[order], ends - held, ends), (times[order], ends - held, ends)]
                for part in range(parts):
                    keys, times, words, word_times = (x[begin[part] : end[part]] for x, begin, end in dealt)
                    if len(keys) or len(words):
                        yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "learn": row["learn"], "part": part, "keys": _packed_steps(keys), "times": _packed(times),
                                                           "words": _packed_steps(words), "word_times": _packed(word_times)}])

    return chunks.select("chunk", "learn", "sizes", "text").mapInArrow(deal, "chunk long, learn boolean, part long, keys binary, times binary, words binary, word_times binary")


def _gathered(dealt: DataFrame) -> DataFrame:
    """A row for each part: its keys, how often known texts have them, and which of them each chunk has.

    ``known`` has the counts of each chunk's words, ``words`` and ``distinct`` say how many words the part has.
    """
    schema = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("times", pa.binary()), ("chunks", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                        ("asked", pa.list_(pa.binary())), ("known", pa.list_(pa.binary())), ("words", pa.int64()), ("distinct", pa.int64())])

    def gather(group: pa.Table) -> pa.Table:
        learn = group.column("learn").to_pylist()

        def merged(keys: str, times: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
            each = [_unpacked_steps(x.as_py(), "u8") for x in group.column(keys)]
            found, which = distinct(np.concatenate(each))
            which = np.split(which, np.cumsum([len(x) for x in each])[:-1])
            total = np.zeros(len(found), np.int64)
            for at, x, known in zip(which, group.column(times), learn):
                if known:
                    total[at] += _unpacked(x.as_py(), "u4")
            return found, total, which

        keys, times, asked = merged("keys", "times")
        _, counts, which = merged("words", "word_times")
        row = {"part": group.column("part")[0].as_py(), "keys": _packed_steps(keys), "times": _packed(times), "chunks": group.column("chunk").to_pylist(), "learn": learn, "asked": [_packed_steps(x) for x in asked],
               "known": [_packed(counts[x]) for x in which], "words": int(counts.sum()), "distinct": int((counts > 0).sum())}
        return pa.Table.from_pylist([row], schema)

    return dealt.groupBy("part").applyInArrow(gather, "part long, keys binary, times binary, chunks array<long>, learn array<boolean>, asked array<binary>, known array<binary>, words long, distinct long")


def _short_pairs(held: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs with a context of one or two bytes, and how often known texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = _unpacked_steps(row["keys"], "u8"), _unpacked(row["times"], "i8")
                for pairs in key_pairs(keys)[:-1]:
                    if len(pairs) and is_short(pairs[:1])[0]:
                        found, which = distinct(pairs)
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(which, times).astype(np.int64))], ["pair", "n"])

    found = held.select("keys", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, counts = found.column("pair").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(pairs)
    return pairs[order], counts[order]


def _seen(keys: np.ndarray, times: np.ndarray, short: tuple[np.ndarray, np.ndarray], code: tuple) -> tuple:
    """What a model needs of the keys of a part: the pairs of each, and the states of these."""
    pairs, counts, places = counted_pairs(keys, times, short)
    states, size = pair_states(pairs, counts, code)
    return places, np.cumsum(size) - size, states


def _learn(model: TextModel, held: DataFrame, short: tuple[np.ndarray, np.ndarray]) -> None:
    """Learn the mixing from all known texts, each part for itself, and take the mean."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = _unpacked_steps(row["keys"], "u8"), _unpacked(row["times"], "i8")
                if times.any():
                    places, first, states = _seen(keys, times, short, model.code)
                    # A frequent key comes several times, so that it does not outweigh all else where it comes.
                    shares = -(-times // (4 * -(-times.sum() // np.count_nonzero(times))))
                    some = np.random.default_rng(len(keys)).permutation(np.repeat(np.arange(len(keys)), shares))
                    found = TextModel(model.code).learn(times[some] / shares[some], (keys[some] & np.uint64(255)).astype(np.uint8), np.ones(len(some), bool), [p[some] for p in places], first, states)
                    yield pa.RecordBatch.from_pylist([{"i": i, "x": x} for i, x in enumerate(np.concatenate([f.ravel() for f in found]).tolist())])

    sums = held.select("keys", "times").mapInArrow(learn, "i long, x double")
    rows = sorted(sums.groupBy("i").agg(F.avg("x"), F.sum("x")).collect())
    if rows:
        mean, total = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        cut, cells = model.weights.size, model.map.size
        model.settle(mean[:cut].reshape(model.weights.shape), total[cut : cut + cells].reshape(model.map.shape), total[cut + cells :].reshape(model.map.shape))


def _answers(held: DataFrame, short: tuple[np.ndarray, np.ndarray], model: TextModel) -> DataFrame:
    """The log10 probability of each chunk's keys, and how often known texts have its words, by part."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = _unpacked_steps(row["keys"], "u8"), _unpacked(row["times"], "i8")
                places, first, states = _seen(keys, times, short, model.code)
                asked = [_unpacked_steps(x, "i4") for x in row["asked"]]
                found = {}
                for learn in set(row["learn"]):
                    wanted = np.zeros(len(keys), bool)
                    for at, own in zip(asked, row["learn"]):
                        wanted[at] |= own == learn
                    some = np.flatnonzero(wanted)
                    found[learn] = np.zeros(len(keys), np.float16)
                    found[learn][some] = model.log10_probability((keys[some] & np.uint64(255)).astype(np.uint8), np.full(len(some), learn), [p[some] for p in places], first, states)
                for chunk, learn, at, known in zip(row["chunks"], row["learn"], asked, row["known"]):
                    yield pa.RecordBatch.from_pylist([{"chunk": chunk, "part": row["part"], "found": _packed(found[learn][at]), "known": known}])

    return held.drop("words", "distinct").mapInArrow(answer, "chunk long, part long, found binary, known binary")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learn_col: str = "learn") -> DataFrame:
    """Score every text by a model learned from those with ``learn_col``.

    Returns per row ``id, learned, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    Tokens are the words, A-Z in lower case, and the end. ``base_score`` is the log10 probability by
    the words' smoothed frequencies alone, ``score`` that of the model, which leaves the byte at hand
    out of its counts. NULL and empty texts have the end alone. Without texts to learn from, all words
    count as unknown. Repeated rows are scored and learned from each time; an empty table gives an
    empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(learn_col), F.lit(False)).alias("learn"))
    chunks = durable(chunk_texts(source))
    parts = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // PART_BYTES
    held = durable(_gathered(_chunk_keys(chunks, parts)))
    words, different = (int(x or 0) for x in held.agg(F.sum("words"), F.sum("distinct")).first())
    short = _short_pairs(held)
    one_byte = short[0] >> np.uint64(61) == BYTES_BACK.index(1)
    model = TextModel(huffman_code(np.bincount((short[0][one_byte] & np.uint64(255)).astype(np.int64), short[1][one_byte], 256)))
    _learn(model, held, short)
    schema = T.StructType([
        T.StructField("id", source.schema["id"].dataType), T.StructField("learned", T.BooleanType()),
        *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")),
        *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score", "bits_per_byte")),
    ])

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = chunk.drop_columns(["ids"]).to_pylist()[0], answers.sort_by("part")
        text, sizes = _text(row)

        def looked_up(keys: np.ndarray, name: str, kind: str) -> np.ndarray:
            keys, which = distinct(keys)
            values = np.empty(len(keys), kind)
            values[_dealt(keys, parts)[0]] = np.concatenate([_unpacked(x.as_py(), kind) for x in answers.column(name)])
            return values[which]

        starts = np.cumsum(sizes) - sizes
        found = np.add.reduceat(looked_up(place_keys(text, sizes), "found", "f2"), starts, dtype=np.float64)
        known = looked_up(word_keys(text), "known", "i8")
        first = np.searchsorted(np.flatnonzero(text == SPACE), starts)
        add = lambda values: np.add.reduceat(values, first)
        base = np.log10((known + 0.5) / (words + 0.5 * (different + 1)))
        columns = (np.full(len(sizes), row["learn"]), np.diff(first, append=len(known)), add((known > 0).astype(np.int64)), np.full(len(sizes), words), add(base),
                   found, -found * np.log2(10) / np.maximum(_unpacked(row["bytes"], "i8"), 1))
        return pa.table([chunk.column("ids").combine_chunks().flatten(), *map(pa.array, columns)], schema.names)

    answers = _answers(held, short, model)
    return durable(chunks.drop("size").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema))
