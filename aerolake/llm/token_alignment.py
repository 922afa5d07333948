"""Alignment of the tokens that two tokenizers cut the same texts into.

Both lists of tokens cover the same bytes. Where a token of each ends at the same byte, a group of
aligned tokens ends. The two lists of end positions are compared at the current shift between their
indexes: stretches of one-to-one tokens are jumped by comparing ever longer slices, then halving back to
the first difference. A group of another shape is resolved on its own, and the shift changes by it.

Neither tokenizer merges across a space that stands alone, so texts are cut there, and each distinct
word is encoded and aligned once, together with many others, and remembered.

Tokens whose bytes overlap are linked. The links of each pair of ids are counted over all texts, which
tells the counterpart that an id has most often.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib
from itertools import chain
import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.common import kept_between_tasks, pieces
from aerolake.session import shared_dir

#: Distinct words that a Python process remembers before it forgets those that it met least.
REMEMBERED = 400_000
#: Words that are encoded and aligned at once.
TOGETHER = 500

#: Texts in which some space does not stand alone between two other characters.
_UNEVEN = re.compile(r"\s\s|\s\Z")
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """The groups of two token lists, given where each token ends: the indexes behind their last tokens.

    Both lists must rise and end at the same position.
    """
    groups_a: list[int] = []
    groups_b: list[int] = []
    a, b, width, total = 0, 0, 1, len(ends_a)
    while a < total:
        same = ends_a[a : a + width]
        if same == ends_b[b : b + width]:
            groups_a += range(a + 1, a + len(same) + 1)
            groups_b += range(b + 1, b + len(same) + 1)
            a, b, width = a + width, b + width, width * 2
            continue
        while width > 1:  # the first difference lies within this slice
            width //= 2
            if ends_a[a : a + width] == ends_b[b : b + width]:
                groups_a += range(a + 1, a + width + 1)
                groups_b += range(b + 1, b + width + 1)
                a, b = a + width, b + width
        end_a, end_b = ends_a[a], ends_b[b]
        while end_a != end_b:
            if end_a < end_b:
                a += 1
                end_a = ends_a[a]
            else:
                b += 1
                end_b = ends_b[b]
        a, b = a + 1, b + 1
        groups_a.append(a)
        groups_b.append(b)
    return groups_a, groups_b


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of two token lists: the indexes of all pairs of tokens that share a byte.

    Between two neighbouring ends of either list lies one token of each, and no pair comes twice.
    """
    ends = np.sort(np.concatenate([ends_a, ends_b]))
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


def _written(ids: np.ndarray, closing: str) -> np.ndarray:
    """How every id is written inside a group, and as the last of its kind there: ``closing`` follows it."""
    return np.array([f"{i}{mark}" for i in ids.tolist() for mark in (",", closing)], object)


def _byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary.

    Such a vocabulary writes printable Latin-1 characters as they are, and the other byte values, in
    order, as the characters from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    values = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
    return tokens


def _piece_tokens(model) -> list[bytes]:
    """The bytes of every id of a sentencepiece model; a space is written as U+2581."""
    return [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


class WordAligner:
    """Encodes texts by two tokenizers and aligns them, word by word."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_a, self.bytes_b = _byte_level_tokens(self.a), _piece_tokens(self.b)
        self.sizes_a, self.sizes_b = (np.array(list(map(len, tokens))) for tokens in (self.bytes_a, self.bytes_b))
        self.written_a, self.written_b = (_written(np.arange(len(tokens)), mark) for tokens, mark in ((self.bytes_a, "|"), (self.bytes_b, ";")))
        if any(b" " in token.lstrip(b" ") for token in self.bytes_b):
            raise ValueError("the sentencepiece model has pieces with a space behind another character")
        self.numbers: dict[str, int] = {}  # in the order of the numbers
        self.groups: list[str] = []  # of each word, as text, with a semicolon behind each
        self.counts = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups and links of each word; -1: cannot be aligned
        self.begins, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.met = np.zeros(0, np.int64)  # how often each word was met

    def _forget(self) -> None:
        """Keep the half of the words that was met most."""
        kept = np.sort(np.argsort(-self.met, kind="stable")[: len(self.met) // 2])
        words = list(self.numbers)
        self.numbers = {words[i]: number for number, i in enumerate(kept.tolist())}
        self.groups = [self.groups[i] for i in kept.tolist()]
        begins, self.counts, self.met = self.begins[kept], self.counts[kept], self.met[kept]
        lengths = self.counts[:, 3]
        self.begins = np.cumsum(lengths) - lengths
        self.links = self.links[np.arange(lengths.sum()) + np.repeat(begins - self.begins, lengths)]

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """For each text: its four counts, its groups, and the distinct linked pairs with their numbers.

        A pair is the first tokenizer's id times 2^32 plus the second one's.
        """
        if len(self.numbers) > REMEMBERED:
            self._forget()
        words = [self._words(text) if text else [] for text in texts]
        self._learn([w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.numbers])
        for found in words:
            numbers = list(map(self.numbers.__getitem__, found))
            order = np.array(numbers, np.int64)
            np.add.at(self.met, order, 1)
            counts = self.counts[order]
            if not found or (counts[:, 0] < 0).any():
                yield np.zeros(4, np.int64), "", self.links[:0], self.links[:0]
                continue
            total, lengths = counts.sum(0), counts[:, 3]
            at = np.arange(total[3]) + np.repeat(self.begins[order] - np.cumsum(lengths) + lengths, lengths)
            yield total, "".join(map(self.groups.__getitem__, numbers))[:-1], *np.unique(self.links[at], return_counts=True)

    def _words(self, text: str) -> list[str]:
        """Cut a text at lone spaces, which are left out. A text has a space before it."""
        spaced = " " + text
        return [part[1:] for part in _LONE_SPACE.split(spaced)] if _UNEVEN.search(spaced) else text.split(" ")

    def _learn(self, fresh: list[str]) -> None:
        even = [w for w in fresh if w and w == w.strip()]
        parts = [even[i : i + TOGETHER] for i in range(0, len(even), TOGETHER)]
        if len(even) < len(fresh):
            parts += [[w] for w in fresh if not w or w != w.strip()]
        begins, counts, links, total = [], [], [], len(self.links)
        while parts:
            part = parts.pop()
            aligned = self._aligned(part)
            if aligned is None and len(part) > 1:
                parts += [part[: len(part) // 2], part[len(part) // 2 :]]
                continue
            sizes, groups, pairs = aligned or (np.array([[-1, 0, 0, 0]]), [""], self.links[:0])
            self.numbers.update(zip(part, range(len(self.groups), len(self.groups) + len(part))))
            self.groups += groups
            counts.append(sizes)
            begins.append(total + np.cumsum(sizes[:, 3]) - sizes[:, 3])
            links.append(pairs)
            total += len(pairs)
        self.met = np.append(self.met, np.zeros(len(self.groups) - len(self.met), np.int64))
        self.counts, self.begins, self.links = (np.concatenate([old, *new]) for old, new in ((self.counts, counts), (self.begins, begins), (self.links, links)))

    def _aligned(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray] | None:
        """Counts, groups and links of each word; None if the tokens of either kind are not its bytes."""
        text = " ".join(words)
        ids_a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        ids_b = self.b.encode(text)
        whole = (" " + text).encode()
        if any(b"".join(map(tokens.__getitem__, ids)) != whole for tokens, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            return None
        numbers_a, numbers_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(self.sizes_a[numbers_a]), np.cumsum(self.sizes_b[numbers_b])
        groups_a, groups_b = common_ends(ends_a.tolist(), ends_b.tolist())
        behind_a, behind_b = np.array(groups_a), np.array(groups_b)
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[behind_a - 1] = last_b[behind_b - 1] = 1
        # A group's tokens of the first kind stand before those of the second, behind all groups before.
        shown = np.empty(len(ids_a) + len(ids_b), object)
        shown[np.arange(len(ids_a)) + np.repeat(np.append(0, behind_b[:-1]), np.diff(behind_a, prepend=0))] = self.written_a[2 * numbers_a + last_a]
        shown[np.arange(len(ids_b)) + np.repeat(behind_a, np.diff(behind_b, prepend=0))] = self.written_b[2 * numbers_b + last_b]
        linked_a, linked_b = overlaps(ends_a, ends_b)
        # Words end where tokens of both kinds do.
        borders = np.cumsum([len(w.encode()) + 1 for w in words])
        lists = ends_a, ends_b, ends_a[behind_a - 1], np.minimum(ends_a[linked_a], ends_b[linked_b])
        upto = np.stack([np.searchsorted(ends, borders, "right") for ends in lists], 1)
        until, texts = (upto[:, 0] + upto[:, 1]).tolist(), shown.tolist()
        pairs = (numbers_a[linked_a] << 32) + numbers_b[linked_b]
        return np.diff(upto, axis=0, prepend=0), ["".join(texts[i:j]) for i, j in zip([0, *until], until)], pairs


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = False
) -> DataFrame:
    """Align the tokens of a byte-level BPE file and a sentencepiece model over whole texts.

    Returns for every row of ``docs``, all counts long:

    - ``id, n_a, n_b, n_groups, n_links``: tokens of both kinds, aligned groups, and linked tokens;
    - ``n_best``: links whose pair of ids is the most frequent one, or as frequent, for its second id;
    - ``count_sum``: how often the pair of each link occurs in all texts, added up;
    - ``groups_sha256``: digest of the groups, written like ``a1,a2|b1;a3|b2,b3``; with ``keep_groups``,
      ``groups`` holds them too.

    Both tokenizers see a space before the text. NULL and empty texts, and those that a tokenizer
    changes (one with U+2581, say), have no tokens: their counts are 0 and their digest is empty.
    Repeated rows, also of one id, stay apart and all count. An empty table gives an empty result.
    """
    source = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{text_col}`"].alias("text"))
    names = ["n_a", "n_b", "n_groups", "n_links"]
    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([
        source.schema["id"], *[T.StructField(n, T.LongType()) for n in names], T.StructField("groups_sha256", T.StringType()),
        *[T.StructField("groups", T.StringType())] * keep_groups, *[T.StructField(n, ints) for n in ("a", "b", "n")],
    ])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = pieces(batches, "text", 2 << 20)
        first = next(parts, None)
        if first is None:
            return
        key = tuple((file, os.stat(file).st_mtime_ns) for file in (byte_level_file, piece_file))
        with kept_between_tasks(key, lambda: WordAligner(byte_level_file, piece_file)) as aligner:
            for batch in chain([first], parts):
                counts, groups, pairs, numbers = zip(*aligner.align(batch.column("text").to_pylist()))
                offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                flat, digests = np.concatenate(pairs), [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                lists = [pa.ListArray.from_arrays(offsets, values.astype(np.int32)) for values in (flat >> 32, flat & 0xFFFFFFFF, np.concatenate(numbers))]
                columns = [batch.column("id"), *map(pa.array, np.stack(counts, 1)), pa.array(digests, pa.string()), *[pa.array(groups, pa.string())] * keep_groups, *lists]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    # Written as columns, the pairs take a fraction of the room that a checkpoint would need.
    spark = docs.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/token-alignment/{uuid.uuid4().hex}"
    source.mapInArrow(align, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)

    each = aligned.select("row", F.explode(F.arrays_zip("a", "b", "n")).alias("pair")).select("row", "pair.*")
    counted = each.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counted.groupBy("b").agg(F.max("count").alias("most"))
    ranked = counted.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    # A task's share of the distinct pairs is small; hashing it spares sorting the links of all texts.
    sums = each.join(ranked.hint("shuffle_hash"), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return aligned.drop("a", "b", "n").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
