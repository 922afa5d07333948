"""Reading whole CSV files, also very large ones, in many tasks at once.

A file is cut into pieces of equal size. Whether a piece begins inside a quoted field follows from the
number of quotes before it, so every piece can find its first line end that is not quoted. What lies
before that belongs to the last record of an earlier piece and is sent there. Each task then holds whole
records only, whatever commas, quotes and line breaks their fields hold.
"""

from __future__ import annotations

from collections.abc import Iterator
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a file that one task parses.
PIECE_BYTES = 8 << 20
_FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"|([^,\n]*?))(,|\r?\n|\Z)')
_LINE_END = re.compile(rb'"(?:[^"]++|"")*+(?:"|\Z)|(\n)')


def split_records(text: str) -> Iterator[tuple[str, list[str | None] | None]]:
    """Each record as it stands in the text, and its fields; None for one with an unclosed quote.

    An empty field is None, or an empty text if it is quoted. Empty lines are no records. A quote that
    does not begin a field, or that text follows, is part of an unquoted field.
    """
    start = at = 0
    fields: list[str | None] = []
    while at < len(text) or fields:
        match = _FIELD.match(text, at)
        quoted, plain, end = match.groups()
        if quoted is None and plain.startswith('"') and text.count('"', at) % 2:
            yield text[start:], None
            return
        fields.append(quoted.replace('""', '"') if quoted is not None else plain or None)
        at = match.end()
        if end != ",":
            if fields != [None]:
                yield text[start : match.start(3)], fields
            start, fields = at, []


def first_line_end(data: bytes, quoted: bool) -> int:
    """The place behind the first line end outside quotes; -1 if there is none."""
    begin = 0
    if quoted:
        begin = data.find(b'"') + 1
        if not begin:
            return -1
    # A doubled quote closes and opens a quoted part, which leads to the same line end.
    for match in _LINE_END.finditer(data, begin):
        if match[1]:
            return match.end()
    return -1


def whole_records(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``path, part, data``: the ``content`` of each file in parts of whole records, in order."""
    number = F.explode(F.sequence(F.lit(0), F.ceil(F.length("content") / piece_bytes).cast("int") - 1))
    cut = files.where(F.length("content") > 0).select("path", "content", number.alias("part"))
    pieces = cut.select("path", "part", F.substring("content", F.col("part") * piece_bytes + 1, F.lit(piece_bytes)).alias("data")).repartition("path", "part")
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotes = pieces.select("path", "part", F.regexp_count(F.col("data").cast("string"), F.lit('"')).alias("quotes"))
    opened = quotes.select("path", "part", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))

    def borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [0 if part == 0 else first_line_end(data, quoted) for part, data, quoted in zip(batch["part"], batch["data"], batch["quoted"])]
            yield batch.drop(columns="quoted").assign(border=ends)

    bordered = pieces.join(opened, ["path", "part"]).select("path", "part", "data", "quoted").mapInPandas(borders, "path string, part int, data binary, border int")
    # What stands before a piece's border goes to the last piece that holds the start of a record.
    owner = F.max(F.when(F.col("border") >= 0, F.col("part"))).over(before)
    owned = bordered.select("path", "part", "border").withColumn("owner", owner).join(bordered.select("path", "part", "data"), ["path", "part"])
    head = F.when(F.col("border") < 0, F.col("data")).otherwise(F.substring("data", F.lit(1), F.col("border")))
    rest = F.when(F.col("border") >= 0, F.substring("data", F.col("border") + 1, F.length("data")))
    sent = F.array(F.struct(F.col("owner"), F.col("part"), head.alias("data")), F.struct(F.col("part").alias("owner"), F.col("part"), rest.alias("data")))
    fragments = owned.select("path", F.inline(sent)).where("owner IS NOT NULL AND length(data) > 0")
    joined = fragments.groupBy("path", "owner").agg(F.sort_array(F.collect_list(F.struct("part", "data"))).alias("parts"))
    return joined.select("path", F.col("owner").alias("part"), F.aggregate("parts", F.lit(b""), lambda data, part: F.concat(data, part["data"])).alias("data"))


def read_csv_files(files: DataFrame, columns: list[str], piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The records of CSV files (``path, content``): ``path``, the ``columns`` as text, and ``record``.

    The first record of a file names its columns, in any order; columns it lacks are NULL, others are
    left out. ``record`` is NULL, except for a record with more or fewer fields than the header or with
    an unclosed quote: there it is the record as it stands in the file, and the columns are NULL. Files
    are UTF-8, perhaps with a byte order mark; a file without records gives no rows.
    """
    parts = whole_records(files, piece_bytes)

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = [next(split_records(data.decode("utf-8-sig", "replace")), (None, None))[1] for data in batch["data"]]
            yield pd.DataFrame({"path": batch["path"], "header": first})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, part, data, header in zip(batch["path"], batch["part"], batch["data"], batch["header"]):
                if header is None:
                    continue
                places = [list(header).index(name) if name in header else None for name in columns]
                rows = split_records(data.decode("utf-8-sig" if part == 0 else "utf-8", "replace"))
                if part == 0:
                    next(rows)
                good = lambda fields: fields is not None and len(fields) == len(header)
                made = [(path, *[None if i is None or not good(f) else f[i] for i in places], None if good(f) else record) for record, f in rows]
                for begin in range(0, len(made), 10_000):
                    yield pd.DataFrame(made[begin : begin + 10_000], columns=["path", *columns, "record"], dtype=object)

    named = parts.where("part = 0").mapInPandas(headers, "path string, header array<string>")
    schema = ", ".join(f"`{name}` string" for name in ["path", *columns, "record"])
    return parts.join(named, "path").mapInPandas(records, schema)
