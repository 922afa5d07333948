"""Search in ticket messages by their words, over an inverted index with score bounds.

Messages and queries become vectors of the same kind: one weight per distinct word (how often it
occurs, times how rare it is in all messages), scaled to unit length. Their cosine is the score.

A query does not look at all messages that share a word with it. The messages in which its words weigh
most give a first result, whose last score is a threshold. With the largest weight that each word has in
any message, most entries of the index turn out to stay below the threshold whatever else the message
holds, above all those of common words. Only what is left is scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.names import without_accents

#: Scores are compared at this many decimals, so that equal messages tie whatever the order of sums.
_DECIMALS = 12


def plain_words(text: Column) -> Column:
    """The words of a text, runs of letters and digits, without case and accents."""
    return F.regexp_extract_all(F.lower(without_accents(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _vectors(texts: DataFrame, key: str, rarity: DataFrame, n: int) -> DataFrame:
    """``key, terms``: the words of each text with their weights, by word, at unit length."""
    counts = texts.select(key, F.explode("words").alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("times"))
    weight = F.col("times") * F.log1p(F.lit(float(n)) / F.coalesce("holders", F.lit(1)))
    terms = counts.join(rarity, "term", "left").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
    length = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"]))
    return terms.withColumn("_length", length).select(key, F.transform("terms", lambda t: F.struct(t["term"].alias("term"), (t["weight"] / F.col("_length")).alias("weight"))).alias("terms"))


def write_text_index(messages: DataFrame, folder: str, key: str = "ticket_id", text: str = "mensagem") -> None:
    """Write the index of all distinct pairs of ``key`` and ``text`` to ``folder``, which must be new.

    ``messages`` numbers the pairs (``doc``), ``vectors`` holds their terms, ``rarity`` tells how many
    messages hold each word. Texts that are NULL or hold neither letter nor digit are left out.
    """
    spark = messages.sparkSession
    pairs = messages.select(key, text).distinct().withColumn("words", plain_words(F.col(text))).where(F.size("words") > 0)
    pairs.withColumn("doc", F.monotonically_increasing_id()).write.parquet(f"{folder}/messages")
    stored = spark.read.parquet(f"{folder}/messages")
    stored.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("holders")).write.parquet(f"{folder}/rarity")
    _vectors(stored, "doc", spark.read.parquet(f"{folder}/rarity"), stored.count()).write.parquet(f"{folder}/vectors")


def _scored(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the cosine of each pair ``query, doc`` as ``score``."""
    both = pairs.join(vectors.withColumnRenamed("terms", "_held"), "doc").join(queries.select("query", F.col("terms").alias("_asked")), "query")
    weights = F.map_from_entries("_held")
    product = F.aggregate("_asked", F.lit(0.0), lambda total, t: total + t["weight"] * F.coalesce(F.try_element_at(weights, t["term"]), F.lit(0.0)))
    return both.withColumn("score", F.least(F.round(product, _DECIMALS), F.lit(1.0))).drop("_held", "_asked")


def candidates(queries: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """Pairs ``query, doc`` that hold the ``k`` best messages of every query, for ``k`` up to ``most``.

    ``queries`` has ``query, k, terms``. Messages that share no word with a query are never among them.
    """
    asked = queries.select("query", "k", F.inline("terms")).withColumnRenamed("weight", "asked")
    entries = vectors.select("doc", F.inline("terms")).join(asked.select("term").distinct(), "term", "left_semi")
    heaviest = Window.partitionBy("term").orderBy(F.desc("weight"), "doc")
    leading = entries.withColumn("_place", F.row_number().over(heaviest)).where(F.col("_place") <= most).drop("_place")
    first = _scored(asked.join(leading, "term").select("query", "k", "doc").distinct(), queries, vectors)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    threshold = first.withColumn("_place", F.row_number().over(by_score)).where("_place = k").select("query", (F.col("score") - 10.0 ** (1 - _DECIMALS)).alias("threshold"))

    largest = leading.groupBy("term").agg(F.max("weight").alias("largest"))
    bounds = asked.join(largest, "term").join(threshold, "query", "left").withColumn("bound", F.col("asked") * F.col("largest"))
    by_bound = Window.partitionBy("query").orderBy("bound", "term").rowsBetween(Window.unboundedPreceding, 0)
    bounds = bounds.withColumns({"lesser": F.sum("bound").over(by_bound), "all": F.sum("bound").over(Window.partitionBy("query"))})
    # Words whose bounds together stay below the threshold lead to no new message.
    leads = bounds.where(F.col("threshold").isNull() | (F.col("lesser") >= F.col("threshold")))
    hopeful = F.col("threshold").isNull() | (F.col("asked") * F.col("weight") + F.col("all") - F.col("bound") >= F.col("threshold"))
    return leads.join(entries, "term").where(hopeful).select("query", "doc").distinct()


def text_search(folder: str, requests: DataFrame, key: str = "ticket_id", text: str = "mensagem") -> DataFrame:
    """The messages nearest to each request's ``query_text``: ``request_id, rank, key, text, search_score``.

    Each request gets its ``num_results`` best messages of the index in ``folder``, ties by ``key``,
    then text; messages without a common word score 0 and fill up what is missing. Equal queries are
    searched once. Requests without letter or digit, or without a positive number, get none.
    """
    spark = requests.sparkSession
    messages, rarity, vectors = (spark.read.parquet(f"{folder}/{name}") for name in ("messages", "rarity", "vectors"))
    wanted = requests.where("num_results > 0").select("request_id", F.col("query_text").alias("query"), "num_results")
    texts = wanted.groupBy("query").agg(F.max("num_results").alias("k")).withColumn("words", plain_words(F.col("query"))).where(F.size("words") > 0)
    queries = texts.select("query", "k").join(_vectors(texts, "query", rarity, messages.count()), "query")
    most = texts.agg(F.max("k")).first()[0] or 0

    named = messages.select("doc", key, text)
    order = [F.col(key), F.col(text)]
    hits = _scored(candidates(queries, vectors, most), queries, vectors).join(named, "doc")
    best = Window.partitionBy("query").orderBy(F.desc("score"), *order)
    ranked = hits.withColumn("rank", F.row_number().over(best)).join(queries.select("query", "k"), "query").where("rank <= k")

    # A query with m < k hits takes its other k - m messages from the first k + m of all.
    found = ranked.groupBy("query").agg(F.count(F.lit(1)).alias("found"))
    short = queries.select("query", "k").join(found, "query", "left").fillna(0, ["found"]).where("found < k")
    first = named.orderBy(*order).limit(2 * most)
    others = short.crossJoin(F.broadcast(first)).join(ranked.select("query", "doc"), ["query", "doc"], "left_anti")
    filled = others.withColumn("rank", F.col("found") + F.row_number().over(Window.partitionBy("query").orderBy(*order))).where("rank <= k")

    columns = ["query", F.col("rank").cast("int").alias("rank"), key, text]
    results = ranked.select(*columns, "score").union(filled.select(*columns, F.lit(0.0)))
    return wanted.join(results, "query").where("rank <= num_results").select("request_id", "rank", key, text, F.col("score").alias("search_score"))
