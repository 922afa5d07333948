"""Finding benchmark items inside training documents.

Documents are read through windows as long as the item in words. A window is compared with an item
in three steps, each of which keeps every pair that the next could accept:

1. A window can only be similar if most of its five-word shingles occur in items of its length, which
   running counts show for all windows of a document at once.
2. The SimHash fingerprints of window and item must lie within a Hamming radius. The items are
   indexed by four 16-bit blocks: of two fingerprints within the radius, some block differs in at
   most a quarter of it, so looking up all block values that near finds every item in the radius.
3. The weighted Jaccard similarity of their shingles, each weighing as often as it occurs, must
   reach the threshold.

The radius of 15 bits passes 97 % of the pairs that are just at a similarity of 0.8, over 99.6 % at
0.85, and all that are equal. Words are runs of letters, digits and underscores, in lower case, so
changed punctuation, white space or case doesn't hide an item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, repeat
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from aerolake.llm.common import pieces
from aerolake.llm.near_copies import majority_bits

SHINGLE_WORDS = 5
RADIUS = 15
BLOCKS = 4
#: Characters of benchmark text that one pass over the documents looks for; more take more passes.
PASS_CHARS = 16 << 20


def _words(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def _shingles(words: list[str]) -> list[str]:
    return [" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]


def _fingerprint(shingles: list[str]) -> int:
    return majority_bits(np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64))


def _similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


class HammingIndex:
    """Finds the fingerprints within a radius of a given one, without missing any."""

    def __init__(self, prints: list[int], radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        flips = [sum(1 << b for b in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(16), n)]
        blocks = np.array(prints, np.uint64).view(np.uint16).reshape(-1, BLOCKS)
        near = (blocks[:, None, :] ^ np.array(flips, np.uint16)[None, :, None]).reshape(-1, BLOCKS)
        owner = np.repeat(np.arange(len(prints)), len(flips))
        order = np.argsort(near, axis=0, kind="stable")
        self.values, self.owners = np.take_along_axis(near, order, axis=0), owner[order]

    def within(self, fingerprint: int) -> list[int]:
        """Positions of the indexed fingerprints that differ in at most ``radius`` bits."""
        found: set[int] = set()
        for block in range(BLOCKS):
            value = np.uint16(fingerprint >> 16 * block & 0xFFFF)
            begin, end = (np.searchsorted(self.values[:, block], value, side) for side in ("left", "right"))
            found.update(self.owners[begin:end, block].tolist())
        return sorted(i for i in found if (self.prints[i] ^ fingerprint).bit_count() <= self.radius)


class Benchmark:
    """Benchmark items prepared for looking them up in documents."""

    def __init__(self, items: list[tuple[object, str]], threshold: float):
        self.threshold = threshold
        self.items = [(key, len(words), Counter(_shingles(words))) for key, text in items if len(words := _words(text)) >= SHINGLE_WORDS]
        self.shingles = {s for *_, counts in self.items for s in counts}
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for s in self.shingles for w in s.split()}), 1)}
        sizes = sorted({n for _, n, _ in self.items})
        pairs = sorted({(s, sizes.index(n)) for _, n, counts in self.items for s in counts})
        hashes = self._hash(np.array([[self.vocabulary[w] for w in s.split()] for s, _ in pairs], np.int64).reshape(-1, SHINGLE_WORDS))
        self.hashes, row = np.unique(hashes, return_inverse=True)
        self.in_size = np.zeros((len(self.hashes), len(sizes)), bool)  # whether items of a size have a shingle
        self.in_size[row, [i for _, i in pairs]] = True
        self.by_size: dict[int, tuple[list[int], HammingIndex]] = {}
        for size in sizes:
            members = [i for i, (_, n, _) in enumerate(self.items) if n == size]
            self.by_size[size] = members, HammingIndex([_fingerprint(list(self.items[i][2].elements())) for i in members])

    @staticmethod
    def _hash(words: np.ndarray) -> np.ndarray:
        return reduce(lambda h, column: (h ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15), words.T, np.zeros(len(words), np.uint64))

    def _known(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where a document has shingles of the benchmark, and which (none is missed)."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        windows = np.lib.stride_tricks.sliding_window_view(ids, SHINGLE_WORDS)
        known = ids > 0
        at = np.flatnonzero(np.logical_and.reduce([known[i : len(windows) + i] for i in range(SHINGLE_WORDS)]))
        hashes = self._hash(windows[at])
        place = np.searchsorted(self.hashes, hashes)
        same = np.append(self.hashes, np.uint64(0))[place] == hashes
        return at[same & (place < len(self.hashes))], place[same & (place < len(self.hashes))]

    def find(self, text: str | None) -> list[tuple[object, int, int, float]]:
        """``(item, first word, words, similarity)`` of each item in the text, at its most similar window."""
        words = _words(text)
        if len(words) < SHINGLE_WORDS or not self.items:
            return []
        at, known = self._known(words)
        shingles, best = None, {}
        for column, (size, (members, index)) in enumerate(self.by_size.items()):
            span = min(size, len(words)) - SHINGLE_WORDS + 1
            if len(at) < self.threshold * span:
                continue
            own = at[self.in_size[known, column]]
            if len(own) < self.threshold * span:
                continue
            running = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(words) - SHINGLE_WORDS + 1))])
            starts = np.flatnonzero(running[span:] - running[:-span] >= self.threshold * span)
            if len(starts) and shingles is None:
                shingles = _shingles(words)
            for start in starts.tolist():
                window = shingles[start : start + span]
                for i in index.within(_fingerprint(window)):
                    key, _, counts = self.items[members[i]]
                    similarity = _similarity(Counter(window), counts)
                    if similarity >= self.threshold and similarity > best.get(members[i], (0,))[-1]:
                        best[members[i]] = key, start, span + SHINGLE_WORDS - 1, similarity
        return [best[i] for i in sorted(best)]


def _passes(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in portions of bounded size, read one after the other."""
    part, size = [], 0
    for key, text in items.select(F.col(item_id), F.col(item_text)).distinct().toLocalIterator():
        part.append((key, text))
        size += len(text or "")
        if size >= PASS_CHARS:
            yield part
            part, size = [], 0
    yield part


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", threshold: float = 0.8,
) -> DataFrame:
    """Every benchmark item found in every document: ``id, item_id, first_word, n_words, similarity``.

    A document that holds an item several times gives one row, for the most similar window, the
    first of equal ones. A document shorter than the item is compared as a whole. NULL texts, and
    items or documents of fewer than five words, have no shingle and match nothing. Repeated
    documents give repeated rows; equal items count once; an empty table on either side gives none.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("id", source.schema["id"].dataType), T.StructField("item_id", items.schema[item_id].dataType),
        T.StructField("first_word", T.IntegerType()), T.StructField("n_words", T.IntegerType()), T.StructField("similarity", T.DoubleType()),
    ])

    item_type = to_arrow_type(items.schema[item_id].dataType)

    def scan(part: list) -> Callable:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            benchmark = Benchmark(part, threshold)
            for batch in pieces(batches, "text"):
                rows = [(i, *hit) for i, text in enumerate(batch.column("text").to_pylist()) for hit in benchmark.find(text)]
                if rows:
                    at, *columns = zip(*rows)
                    kinds = (item_type, pa.int32(), pa.int32(), pa.float64())
                    found = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), *found], schema.names)

        return search

    return reduce(DataFrame.union, [source.mapInArrow(scan(part), schema) for part in _passes(items, item_id, item_text)])


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns.

    Rows are judged where they are read, so nothing is shuffled and each row is judged by its own
    text, whatever its other columns hold.
    """

    def clean(part: list) -> Callable:
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            benchmark = Benchmark(part, threshold)
            for batch in pieces(batches, text_col):
                yield batch.filter(pa.array([not benchmark.find(t) for t in batch.column(text_col).to_pylist()], pa.bool_()))

        return kept

    for part in _passes(items, item_id, item_text):
        docs = docs.mapInArrow(clean(part), docs.schema)
    return docs
