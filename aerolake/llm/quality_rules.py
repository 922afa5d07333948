"""Quality rules for documents: counts of each text, and the lines that a host repeats everywhere.

Menus, notices and licence lines stand in many documents of the host they come from. Lines are
normalised (lower case, digits alike, single spaces) and hashed, and the distinct texts of a host that
hold a line are counted. Lines above the limit are removed; a document that loses most of its words
with them is depleted, and rejected like one that fails the rules on its own text.

Everything here is DataFrame operations; no Python runs on the executors. Texts are read in one pass,
which leaves hashes and sizes of their lines; all that follows works on these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import durable

#: What parts words: the space and the five ASCII control characters for white space.
_GAP = r"[\x20\x09-\x0D]+"
#: The same within a line.
_GAP_IN_LINE = r"[\x20\x09\x0B-\x0D]+"
#: Characters of markup, tables and formulas.
SYMBOLS = "#*$%&|<>"
#: Copies of each frequent line that documents look up, so that none of them is asked for by all.
SPREAD = 16


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once, however often later expressions use them.

    The output of a generator is not an expression that the optimizer could repeat in each use.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of three that occur twice or more, from the hashes of all windows."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    around = lambda window: [window["place"] + i for i in range(3)]
    # Equal windows are neighbours after sorting.
    twice = F.zip_with(placed, F.slice(placed, 2, F.size(hashes)), lambda a, b: F.when(a["hash"] == b["hash"], F.array(*around(a), *around(b))))
    places = F.array_distinct(F.flatten(F.filter(twice, lambda p: p.isNotNull())))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.size(places)).otherwise(0)


def measure_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each text, all long; NULL counts as an empty text.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters of
    markup, ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in windows of three words that stand in the text twice or more.
    """
    text = F.coalesce(df[f"`{text_col}`"], F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = _computed(df, _words=F.array_remove(F.split(text, _GAP, -1), ""), _lines=lines)
    words = F.col("_words")
    places = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    hashed = _computed(split, _windows=F.transform(places, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_windows")),
    }
    return hashed.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_words", "_lines", "_windows")


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case, with 0 for every digit and one space for every gap."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), _GAP_IN_LINE, " "))
    return F.transform(F.split(plain, "\n", -1), lambda line: F.trim(line))


def frequent_lines(held: DataFrame, most_texts: int) -> DataFrame:
    """``host, line``: the lines that more than ``most_texts`` distinct texts of a host hold.

    ``held`` has a row ``host, digest, line`` for each line of each text; rows may repeat.
    """
    counts = held.select("host", "digest", "line").distinct().groupBy("host", "line").count()
    return counts.where(F.col("count") > most_texts).select("host", "line")


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", least_words: int = 50,
    most_repeated: float = 0.5, most_texts: int = 10, most_removed: float = 0.5,
) -> DataFrame:
    """Apply the quality rules to every row of ``docs``: ``id``, the measures of :func:`measure_texts`, and

    - ``removed_lines``, ``removed_chars``: places (from 0) of the lines that more than ``most_texts``
      distinct texts of the host hold, and the characters of the words in them;
    - ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of them in
      windows of three words that the text repeats;
    - ``kept``: neither failed nor depleted, that is, at most ``most_removed`` of the characters went.

    Texts are taken whole, whatever their length, and a NULL text as an empty one. A NULL host is a host
    of its own. Repeated rows stay repeated, are judged alike and count once towards a line's texts, as
    do copies under other ids. An empty table gives an empty result; other columns are not looked at.
    """
    text = F.coalesce(docs[f"`{text_col}`"], F.lit(""))
    source = docs.select(docs[f"`{id_col}`"].alias("id"), docs[f"`{host_col}`"].alias("host"), text.alias("text"))
    lines = _computed(source, _normal=normal_lines(F.col("text"))).withColumns({
        "key": F.xxhash64("id", "host", "text", F.isnull("id"), F.isnull("host")),
        "digest": F.struct(F.xxhash64("text"), F.hash("text")),
        "lines": F.transform("_normal", lambda line: F.when(line != "", F.xxhash64(line))),
        "sizes": F.transform("_normal", lambda line: F.length(F.replace(line, F.lit(" "), F.lit("")))),
    }).drop("_normal")
    measured = durable(measure_texts(lines).drop("text"))

    held = measured.select("key", "host", "digest", "sizes", F.posexplode("lines").alias("place", "line")).where("line IS NOT NULL")
    copies = frequent_lines(held, most_texts).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).alias("f")
    asked = held.select("key", "host", "line", "place", F.get("sizes", F.col("place")).alias("size"), F.pmod("key", F.lit(SPREAD)).cast("int").alias("copy")).alias("a")
    found = asked.join(copies, F.col("a.host").eqNullSafe(F.col("f.host")) & (F.col("a.line") == F.col("f.line")) & (F.col("a.copy") == F.col("f.copy")))
    # Equal rows have the same key; a set takes each of their lines once.
    places = found.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("place", "size"))).alias("removed"))

    removed = F.coalesce("removed", F.array().cast("array<struct<place:int,size:int>>"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated)
    return measured.drop("host", "digest", "lines", "sizes").join(places, "key", "left").withColumns({
        "removed_lines": F.transform(removed, lambda line: line["place"]),
        "removed_chars": F.aggregate(removed, F.lit(0).cast("long"), lambda total, line: total + line["size"]),
        "base_failed": failed,
    }).withColumn("kept", ~F.col("base_failed") & (F.col("removed_chars") <= F.col("word_chars") * most_removed)).drop("key", "removed")


def clean_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", **limits) -> DataFrame:
    """Keep the documents that pass :func:`judge_documents`, without the frequent lines of their host.

    All columns stay, whatever their names. Rows that repeat an id share one verdict only if their
    texts and hosts are the same too.
    """
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns])
    keyed = docs.select(row.alias("row"), F.struct(docs[f"`{id_col}`"].alias("id"), F.xxhash64(docs[f"`{text_col}`"]).alias("digest"), docs[f"`{host_col}`"].alias("host")).alias("key"), docs[f"`{text_col}`"].alias("text"), docs[f"`{host_col}`"].alias("host"))
    verdicts = judge_documents(keyed, "key", "host", "text", **limits).where("kept").select(F.col("id").alias("found"), "removed_lines").dropDuplicates(["found"])
    kept = keyed.join(verdicts, F.col("key").eqNullSafe(F.col("found")))
    split = _computed(kept, _lines=F.split("text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "removed_lines")
    cleaned = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return split.select(F.col("row").withField(f"`{text_col}`", cleaned).alias("row")).select("row.*")
