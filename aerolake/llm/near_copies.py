"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has bit i set if more than half of its word shingles have it set in their
64-bit hash. Two documents are linked if their fingerprints differ in few bits, and documents that
links connect form one group.

Links come from an inverted index over positional bytes. Fingerprints that differ in at most d bits
agree in at least 8 - d of their eight bytes. Hence, among any d + k of the positions they agree in
at least k, and one list for every choice of k of those positions, keyed by the bytes there, brings
every such pair together. For each pair of a list, the shared positional bytes are counted over all
eight positions; pairs that reach the guaranteed minimum have their differing bits counted. A pair
counts only in the first list that holds it.

Only distinct fingerprints enter the index, so copies, however many, cost one entry. A list that is
still large is split among tasks by Spark's skew join. No join broadcasts a table of documents or
fingerprints, so the Spark driver holds none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.components import connected_components
from aerolake.llm.common import column_bytes, pieces, row_key
from aerolake.session import durable

#: Positional bytes that key a list. Four bytes keep lists short for billions of fingerprints.
KEY_BYTES = 4


def shingle_hashes(text: bytes | None, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every shingle of a text, repeats included, A-Z in lower case."""
    found = (text or b"").lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), 42)] if found else [], np.uint64)
    shifted = [found[i:] for i in range(words)]
    return np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*shifted)], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``; 0 if there are none."""
    low = np.uint64(0x0101010101010101)
    votes = np.zeros((8, 8), np.int64)
    for begin in range(0, len(hashes), 255):  # a byte counts to 255
        part = hashes[begin : begin + 255]
        for bit in range(8):
            lanes = np.add.reduce((part >> np.uint64(bit)) & low, keepdims=True)
            votes[:, bit] += lanes.view(np.uint8)
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` (long) of every row. A NULL, empty or blank text has fingerprint 0."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", source.schema["id"].dataType), T.StructField("fingerprint", T.LongType())])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            prints = [majority_bits(shingle_hashes(t, shingle_words)) for t in column_bytes(batch, "text")]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), column], ["id", "fingerprint"])

    return source.mapInArrow(fingerprint, schema)


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a, b`` of the distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= 7:
        raise ValueError("eight positional bytes guarantee a shared byte for 0 to 7 differing bits")
    shared = min(KEY_BYTES, 8 - max_bits)
    lists = list(combinations(range(max_bits + shared), shared))
    signed = lambda n: F.lit(n - (1 << 64) if n >> 63 else n).cast("long")
    at = lambda places: sum(255 << 8 * p for p in places)
    index = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(signed(at(c))) for c in lists])).alias("list", "bytes"),
    )
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    equal = lambda p: (differing.bitwiseAND(signed(255 << 8 * p)) == 0).cast("int")
    shared_bytes = sum((equal(p) for p in range(1, 8)), equal(0))
    # The first list that holds a pair is the one without a further shared byte before its last position.
    first = F.element_at(F.array(*[signed(at(set(range(c[-1])) - set(c))) for c in lists]), F.col("a.list") + 1)
    gaps = [(differing.bitwiseAND(signed(255 << 8 * p)) != 0) | (first.bitwiseAND(signed(255 << 8 * p)) == 0) for p in range(max_bits + shared - 1)]
    in_first = gaps[0]
    for gap in gaps[1:]:
        in_first = in_first & gap
    return a.join(
        b.hint("merge"),
        (F.col("a.list") == F.col("b.list"))
        & (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (shared_bytes >= 8 - max_bits)
        & (F.bit_count(differing) <= max_bits)
        & in_first,
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group near copies: ``id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a long and ``component_id`` the smallest id of the group. Rows without words
    have fingerprint 0 and link like any other. Rows that repeat an id are kept, each with its own
    text's fingerprint; a NULL id is never a group's smallest unless the group has no other. An
    empty table gives an empty result, and other columns of ``docs`` are not looked at.
    """
    prints = durable(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(links(nodes, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    rooted = durable(nodes.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(members.hint("merge"), "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of every group of near copies: the one with the smallest id.

    Of rows that share that id but not their content, and of rows with a NULL id, the one with the
    smallest digest stays; of equal rows, one. All columns are kept, whatever their names.
    """
    keyed = docs.select(F.struct(docs[f"`{id_col}`"].alias("id"), row_key(docs).alias("digest")).alias("key"), docs[f"`{text_col}`"].alias("text"), F.struct("*").alias("row"))
    groups = near_copy_groups(keyed, "key", "text", shingle_words, max_bits)
    kept = groups.where("id = component_id").select(F.col("id.digest").alias("digest")).distinct()
    rows = keyed.select(F.col("key.digest").alias("digest"), "row")
    return rows.join(kept.hint("merge"), "digest", "left_semi").dropDuplicates(["digest"]).select("row.*")
