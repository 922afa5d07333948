"""People in the customer register: one person under several ids, and their names in texts.

**Linking.** Two records are one person if they share an e-mail address and their names are alike. A
record without an address is given to the likeliest record with the same home state and age whose name
is at most one letter off. Different addresses otherwise speak for different people, so that two of
them with a common name stay apart. Names that are alike are found by what they leave when one letter is
taken out: names one letter apart have such a rest in common. So no two records are compared that share
nothing.

**Masking.** Names are looked for in all texts at once, by a join of the texts' runs of words with all
names. The work grows with the texts, not with how many names there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.components import connected_components
from aerolake.functions.names import plain_name, without_accents
from aerolake.session import durable

_PROFILE = ["name", "email", "home_state", "age"]
#: A run of letters, digits and combining marks.
WORD = r"[\p{L}\p{Nd}\p{M}]+"


def _rests(name: Column) -> Column:
    """A name, and what is left of it without each of its letters."""
    cut = lambda i: F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name)))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(name)), cut))


def _by_email(profiles: DataFrame) -> DataFrame:
    """Links between profiles of one address whose names share a rest, all to one of them."""
    keyed = profiles.where("email IS NOT NULL").select("node", "email", F.explode(_rests(F.coalesce("name", F.lit("")))).alias("rest"))
    hubs = keyed.groupBy("email", "rest").agg(F.min("node").alias("b"), F.count("node").alias("n")).where("n > 1").drop("n")
    return keyed.join(hubs, ["email", "rest"]).select(F.col("node").alias("a"), "b")


def _by_name(profiles: DataFrame) -> DataFrame:
    """A link from each profile without an address to the likeliest one of its state and age."""
    named = profiles.where("name IS NOT NULL")
    # One profile stands for those with the same name, state and age: their number doesn't add to the pairs.
    chosen = F.min(F.struct(F.col("email").isNull().alias("bare"), "email", "node")).alias("c")
    known = named.groupBy("name", "home_state", "age").agg(chosen).select("name", "home_state", "age", "c.email", "c.node")
    keys = lambda rows: rows.withColumn("rest", F.explode(_rests(F.col("name"))))
    bare, known = keys(named.where("email IS NULL")).alias("x"), keys(known).alias("y")
    same = F.col("x.rest") == F.col("y.rest")
    for name in ("home_state", "age"):
        same &= F.col(f"x.{name}").eqNullSafe(F.col(f"y.{name}"))
    apart = F.levenshtein("x.name", "y.name")
    pairs = bare.join(known, same).where((F.col("x.node") != F.col("y.node")) & (apart <= 1))
    best = pairs.groupBy("x.node").agg(F.min(F.struct(apart, F.col("y.email").isNull(), "y.email", F.col("y.node").alias("b"))).alias("best"))
    return best.select(F.col("node").alias("a"), "best.b")


def link_people(records: DataFrame) -> DataFrame:
    """Tell which records are the same person: ``record_id, person_id``.

    ``records`` has ``record_id`` (text), ``name``, ``email``, ``home_state`` and ``age``. Names are compared
    without case, accents and extra spaces, addresses without case and spaces around them. Missing states
    and ages are alike. ``person_id`` is the smallest record id of a person. Ids have no part in what is
    linked. A record with neither name nor address is only linked to others that are equal in all.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    plain = records.select("record_id", plain_name(F.col("name")).alias("name"), email.alias("email"), "home_state", "age")
    node = F.xxhash64(*_PROFILE, *[F.col(c).isNull() for c in _PROFILE])
    people = durable(plain.withColumn("node", node))
    profiles = people.select("node", *_PROFILE).distinct()
    groups = connected_components(_by_email(profiles).union(_by_name(profiles)))
    person = people.select("record_id", "node").join(groups, "node", "left").select("record_id", F.coalesce("root", "node").alias("root"))
    first = person.groupBy("root").agg(F.min("record_id").alias("person_id"))
    return person.join(first, "root").select("record_id", "person_id")


def _words(text: Column) -> Column:
    """The words of a text as they are compared."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"({WORD})")), lambda word: F.lower(without_accents(word)))


def _text_key(text: Column) -> Column:
    """Sixteen bytes of a text's SHA-256. Every run of words is shuffled with its text's key, so it is short."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def mask_names(texts: DataFrame, names: DataFrame, text_col: str = "text", name_col: str = "name", mask: str = "[nome]") -> DataFrame:
    """Replace every name of ``names`` in the texts by ``mask``.

    A name occurs where its words follow each other, whatever stands between them; case and accents
    don't matter. Names of one word are left alone, for many are words or places too. Where names
    overlap, the one that starts first is masked, of those the longest. NULL stays NULL, and all
    other columns and text stay as they are.
    """
    known = names.select(_words(F.col(name_col)).alias("w")).where(F.size("w") > 1).select(F.size("w").alias("n"), F.array_join("w", " ").alias("key")).distinct()
    known = durable(known)
    sizes = [row["n"] for row in known.select("n").distinct().collect()]  # a few numbers, however many names
    text = F.col(text_col)
    if not sizes:
        return texts
    digest = _text_key(text)
    places = texts.select(digest.alias("_text"), _words(text).alias("w")).distinct().where(F.size("w") > 1)
    places = places.select("_text", "w", F.explode(F.array(*map(F.lit, sorted(sizes)))).alias("n"))
    run = lambda word, at: F.struct(at.alias("at"), F.array_join(F.slice("w", at + 1, F.col("n")), " ").alias("key"))
    runs = places.select("_text", "n", F.inline(F.transform("w", run)))
    longest = runs.join(known, ["n", "key"], "left_semi").groupBy("_text", "at").agg(F.max("n").alias("n"))
    found = longest.groupBy("_text").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("_found"))

    # Names that start behind the end of the last one masked, in order.
    start = F.struct(F.lit(0).alias("end"), F.expr("CAST(array() AS array<struct<at: int, n: int>>)").alias("kept"))
    step = lambda done, f: F.when(f["at"] >= done["end"], F.struct((f["at"] + f["n"]).alias("end"), F.array_append(done["kept"], f).alias("kept"))).otherwise(done)
    kept = F.aggregate("_found", start, step, lambda done: done["kept"])
    # What stays: from behind one name's last word to the next name's first. Gaps stand around and between words.
    joined = lambda begin, end: F.array_join(F.flatten(F.transform(
        F.sequence(begin, end), lambda i: F.when(i < end, F.array(F.get("_gaps", i), F.get("_words", i))).otherwise(F.array(F.get("_gaps", i))))), "")
    ends = F.concat(F.array(F.lit(0)), F.transform("_kept", lambda f: f["at"] + f["n"]))
    begins = F.concat(F.transform("_kept", lambda f: f["at"]), F.array(F.size("_words")))
    rows = texts.select(F.struct("*").alias("_row"), text.alias("_old"), digest.alias("_text")).join(found, "_text", "left")
    rows = rows.withColumns({"_kept": kept, "_words": F.regexp_extract_all("_old", F.lit(f"({WORD})")), "_gaps": F.split("_old", WORD, -1)})
    masked = F.array_join(F.zip_with(ends, begins, joined), mask)
    new = F.when(F.col("_found").isNull(), F.col("_old")).otherwise(masked)
    return rows.select(*[new.alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in texts.columns])
