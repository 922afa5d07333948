"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
import contextlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of anything but the space and the five ASCII control characters for white space.
WORD = r"[^\x20\x09-\x0D]+"


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def pieces(batches: Iterator[pa.RecordBatch], name: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece stay near ``most_bytes``.

    A batch is cut between rows only: a text of any length is always passed on whole.
    """
    for batch in batches:
        begin, size = 0, 0
        for row, n in enumerate(pa.compute.binary_length(batch.column(name)).to_pylist()):
            size += n or 0
            if size >= most_bytes:
                yield batch.slice(begin, row + 1 - begin)
                begin, size = row + 1, 0
        if begin < batch.num_rows:
            yield batch.slice(begin)


@contextlib.contextmanager
def kept_between_tasks(key: tuple, make: Callable[[], object]) -> Iterator:
    """What ``make`` returns, or what an earlier task of this Python process has left under ``key``.

    Code that comes with a task has globals of its own, so things wait in the tokenizers module, which
    all tasks share. One waits at a time, and what a failed task had is not used again.
    """
    import tokenizers

    waiting = vars(tokenizers).setdefault("_kept_between_tasks", {})
    held = waiting.pop(key, None)
    waiting.clear()
    held = held or make()
    yield held
    waiting[key] = held


def row_key(df: DataFrame) -> Column:
    """A 64-bit digest of a whole row; only equal rows share it, but for chance."""
    return F.xxhash64(*[df[f"`{name}`"] for name in df.columns])
