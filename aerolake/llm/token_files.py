"""Token ids of a corpus in compressed binary files, and the way back.

Documents are encoded in the order of their ids and written as shards. A shard holds blocks of
65,536 token ids. A block is transposed into four byte planes (the lowest bytes of all its ids, then
the next ones, ...), and each plane is compressed on its own with zstandard, so that the planes of
high bytes, which hardly change, take almost no room::

    planes of block 0 | planes of block 1 | ... | documents | blocks | 24-byte footer

``documents`` (id, n_tokens) and ``blocks`` (offset, n_ids and the four plane lengths) are Arrow IPC
streams; the footer holds their lengths and the magic bytes. A reader can fetch any block alone.
"""

from __future__ import annotations

from collections.abc import Iterator
import contextlib
import itertools
import os
import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
import zstandard

from aerolake.llm.common import kept_between_tasks, pieces
from aerolake.session import durable, shared_dir

BLOCK_IDS = 1 << 16
MAGIC = b"IDPLANE1"
#: Distinct pieces of text whose ids a Python process remembers.
REMEMBERED = 1_000_000
#: Pieces that are joined to be encoded at once; one call for each would cost more than the encoding.
JOINED = 200

#: A lone space between two other characters: byte-level BPE never merges across its left side.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")
#: A piece that can be joined to others like it: the only space is its first character.
_JOINABLE = re.compile(r" (?!\s)[^ ]*(?<!\s)")
#: How byte-level vocabularies write the space.
_SPACE = "\u0120"


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.fresh.append(piece)
        self[piece] = number = len(self)
        return number


class TextEncoder:
    """Encodes whole texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer splits a text before it merges bytes, among other places before every lone
    space. What lies between these places is encoded once and remembered, which gives the ids of
    encoding the text in one go in a fraction of the time.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(tokenizer_file), end_id
        vocabulary = self.tokenizer.get_vocab()
        self.opens_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_piece[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.begins, self.lengths = np.array([self.end_id], np.uint32), np.array([0]), np.array([1])
        self.numbers[None] = 0  # the end of a document

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and how many each text has."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        number, order, counts = self.numbers.__getitem__, [], []
        for text in texts:
            if text:
                first, *rest = _BREAK.split(text) if _TWO_SPACES.search(text) else text.split(" ")
                if first:
                    order.append(number(first))
                order.extend(map(number, map(" ".__add__, rest)))
            order.append(0)
            counts.append(len(order))
        self._learn()
        order = np.array(order)
        lengths = self.lengths[order]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[order] - ends + lengths, lengths)]
        return ids, np.diff(ends[np.array(counts, int) - 1], prepend=0) if counts else np.array([], int)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self) -> None:
        """Encode the pieces met for the first time.

        Joined pieces are told apart in the result by their space, with which only their first
        token begins.
        """
        fresh, self.numbers.fresh = self.numbers.fresh, []
        lengths, flat = np.zeros(len(fresh), int), []
        joinable = np.fromiter((_JOINABLE.fullmatch(p) is not None for p in fresh), bool, len(fresh))
        begins, total = np.zeros(len(fresh), int), len(self.ids)
        alone, together = np.flatnonzero(~joinable), np.flatnonzero(joinable)
        for rows in [*alone.reshape(-1, 1), *(together[i : i + JOINED] for i in range(0, len(together), JOINED))]:
            ids = self._ids("".join([fresh[row] for row in rows]))
            first = np.flatnonzero(self.opens_piece[ids]) if joinable[rows[0]] else np.zeros(1, int)
            if len(first) != len(rows):
                raise ValueError("not a byte-level BPE file that splits texts before every lone space")
            begins[rows], lengths[rows] = total + first, np.diff(first, append=len(ids))
            flat.append(ids)
            total += len(ids)
        self.begins, self.lengths = np.concatenate([self.begins, begins]), np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *flat])


def shared_encoder(tokenizer_file: str, end_id: int) -> contextlib.AbstractContextManager[TextEncoder]:
    """An encoder that knows the pieces which earlier tasks of this Python process have met."""
    key = tokenizer_file, os.stat(tokenizer_file).st_mtime_ns, end_id
    return kept_between_tasks(key, lambda: TextEncoder(tokenizer_file, end_id))


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return zstandard.compress(sink.getvalue().to_pybytes())


class ShardWriter:
    """Writes one shard to an open binary file, block by block."""

    def __init__(self, out):
        self.out, self.waiting, self.blocks, self.documents = out, [], [], []
        self.offset = self.n_waiting = self.n_ids = self.n_docs = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents: their ids, all their token ids, and how many each has."""
        self.documents.append(pa.table({"id": doc_ids, "n_tokens": pa.array(counts, pa.int64())}))
        self.n_ids, self.n_docs = self.n_ids + len(ids), self.n_docs + len(counts)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            joined = np.concatenate(self.waiting)
            whole = len(joined) - len(joined) % BLOCK_IDS
            for begin in range(0, whole, BLOCK_IDS):
                self._block(joined[begin : begin + BLOCK_IDS])
            self.waiting, self.n_waiting = [joined[whole:]], len(joined) - whole

    def _block(self, ids: np.ndarray) -> None:
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        packed = [zstandard.compress(plane.tobytes()) for plane in planes]
        self.blocks.append((self.offset, len(ids), *map(len, packed)))
        self._write(b"".join(packed))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.offset += len(data)

    def finish(self) -> None:
        """Write what is left, the two indexes and the footer."""
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        names = ["offset", "n_ids", *(f"plane_{i}" for i in range(4))]
        blocks = pa.table({n: pa.array([b[i] for b in self.blocks], pa.int64()) for i, n in enumerate(names)})
        indexes = [_stream(pa.concat_tables(self.documents)), _stream(blocks)]
        self._write(b"".join(indexes) + struct.pack("<QQ8s", *map(len, indexes), MAGIC))


def read_shard(source) -> Iterator[tuple[object, np.ndarray]]:
    """``(id, token ids)`` of every document of a shard, from an open random-access binary file.

    Only the blocks that the current document touches are in memory.
    """
    size = source.seek(0, 2)
    source.seek(size - 24)
    documents, blocks, magic = struct.unpack("<QQ8s", source.read(24))
    if magic != MAGIC:
        raise ValueError("not a token file, or a cut one")
    source.seek(size - 24 - documents - blocks)
    tables = [pa.ipc.open_stream(zstandard.decompress(source.read(n))).read_all() for n in (documents, blocks)]

    def ids() -> Iterator[np.ndarray]:
        for block in tables[1].to_pylist():
            source.seek(block["offset"])
            planes = [zstandard.decompress(source.read(block[f"plane_{i}"])) for i in range(4)]
            yield np.frombuffer(b"".join(planes), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()

    stream, held = ids(), np.array([], "<u4")
    for batch in tables[0].to_batches():
        for key, n in zip(batch.column("id").to_pylist(), batch.column("n_tokens").to_pylist()):
            parts = [held]
            while sum(map(len, parts)) < n:
                parts.append(next(stream))
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield key, held[:n]
            held = held[n:]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending order of ``id_col``.

    Returns the list of shards in that order: ``shard, path, n_docs, n_ids``. NULL ids come first,
    and rows of one id are ordered by a digest of their text. A NULL text is an empty one: it has
    the end id alone. An empty table gives no shard. ``folder`` is an address that all executors
    reach; a shard appears under its name only when it is complete, so a repeated task does no harm.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = source.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"shard-{task.partitionId():06d}.ids"
        partial = f"{root}/{name}.{task.taskAttemptId()}"
        parts = pieces(batches, "text", 2 << 20)
        first = next(parts, None)
        if first is not None:
            store.create_dir(root)
            with store.open_output_stream(partial) as out, shared_encoder(tokenizer_file, end_id) as encoder:
                shard = ShardWriter(out)
                for batch in itertools.chain([first], parts):
                    shard.add(batch.column("id"), *encoder.encode(batch.column("text").to_pylist()))
                shard.finish()
            store.move(partial, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist([{"shard": task.partitionId(), "path": f"{folder}/{name}", "n_docs": shard.n_docs, "n_ids": shard.n_ids}])

    return durable(ordered.mapInArrow(write, "shard long, path string, n_docs long, n_ids long"))


def read_token_files(shards: DataFrame, id_type: T.DataType) -> DataFrame:
    """Read the files that :func:`write_token_files` lists, one task per shard.

    Returns per document ``id, start, n_tokens, ids_crc32``: how many ids lie before it in all the
    files, how many it has, and the CRC-32 of them as little-endian 32-bit numbers.
    """
    placed = shards.withColumn("before", F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids"))
    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            store, path = fs.FileSystem.from_uri(row["path"])
            start, keys, rows = row["before"], [], []
            with store.open_input_file(path) as source:
                for key, ids in read_shard(source):
                    keys.append(key)
                    rows.append((start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, to_arrow_type(id_type)), *columns], schema.names)

    return placed.repartition(max(1, shards.count())).mapInArrow(read, schema)


def new_folder(spark: SparkSession) -> str:
    """The address of a folder for one run's files, below the session's shared folder."""
    base = shared_dir(spark)
    return f"{base if '://' in base else base.replace('file:', 'file://', 1) if base.startswith('file:') else 'file://' + base}/token-files/{uuid.uuid4().hex}"
