"""Mixing sources to target weights.

A document may belong to several sources. How many words the mix takes from where is a flow problem
of the size of the catalogue of sources, not of the corpus:

1. Documents are added up by membership pattern, the set of sources that they belong to.
2. A minimum-cost flow routes words from the patterns to the quotas of the sources. Taking a pattern
   once is free, every further repetition costs more than the one before, so text is repeated as
   evenly and as little as the quotas allow.
3. What flows out of a pattern is turned into whole documents: all of them so many times, and once
   more those that come first in an order by seeded hash.

The cut in that order is found from sums over hash ranges, so no task needs a whole pattern.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
import random

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import WORD
from aerolake.session import durable

MAX_REPEATS = 3
#: Documents of one hash range, about: the one at the cut is searched for a subset that fits.
RANGE_DOCUMENTS = 200
_ORDERS = 64


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 if it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the total of ``sizes`` by weight, with no source above ``most`` times its size.

    The sources take the weights in turn, ordered by code point with NULL last. What a source can't
    take is shared among the others by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_sources, left = {}, list(order), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_sources}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in full]
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict[str | None, int], most: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each membership pattern: a minimum-cost flow to the quotas.

    ``patterns`` gives the words of each set of sources. The r-th repetition of a word costs r - 1.
    Quotas that can't be filled are filled as far as can be.
    """
    arcs: list[list] = []  # to, capacity left, cost; the arc back follows each
    out: dict[object, list[int]] = {}

    def arc(a: object, b: object, capacity: int, cost: int) -> None:
        for node, (to, room, price) in ((a, (b, capacity, cost)), (b, (a, 0, -cost))):
            out.setdefault(node, []).append(len(arcs))
            arcs.append([to, room, price])

    taps = {}
    for pattern, words in patterns.items():
        taps[pattern] = range(len(arcs), len(arcs) + 2 * most, 2)
        for repeat in range(most):
            arc("corpus", ("pattern", pattern), words, repeat)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), most * words, 0)
    for source, quota in quotas.items():
        arc(("source", source), "mix", quota, 0)
    while True:
        cost, via, queue = {"corpus": 0}, {}, deque(["corpus"])
        while queue:
            node = queue.popleft()
            for i in out.get(node, ()):
                to, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, i
                    queue.append(to)
        if "mix" not in via:
            return {pattern: sum(arcs[i + 1][1] for i in own) for pattern, own in taps.items()}
        path, node = [], "mix"
        while node != "corpus":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow


def _fitting(sizes: list[int], room: int, seed: int) -> list[bool]:
    """Choose items whose sizes add up to about ``room``: the best of several seeded orders."""
    best, miss = [False] * len(sizes), room
    for attempt in range(_ORDERS):
        order = list(range(len(sizes)))
        random.Random(seed + attempt).shuffle(order)
        left, chosen, smallest = room, [False] * len(sizes), None
        for i in order:
            if sizes[i] <= left:
                chosen[i], left = True, left - sizes[i]
            elif smallest is None or sizes[i] < sizes[smallest]:
                smallest = i
        if smallest is not None and sizes[smallest] - left < left:
            chosen[smallest], left = True, sizes[smallest] - left
        if left < miss:
            best, miss = chosen, left
        if miss <= 0.001 * room:
            break
    return best


def choose_documents(sized: DataFrame, quotas: dict[str | None, int], seed: int = 17, most: int = MAX_REPEATS) -> DataFrame:
    """Decide how often the mix takes every document.

    ``sized`` has a ``key`` that identifies a document, its ``size`` in words and ``sources``, the
    array of sources that it belongs to. Returns these with ``copies``, from 0 to ``most``. Rows
    that share a key get the same number. Documents without words are taken with the rest of their
    pattern, and those of no source never. The same table and seed always give the same choice.
    """
    sized = sized.select("key", "size", F.array_sort(F.array_distinct("sources")).alias("sources"))
    place = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 40))
    patterns = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count("size").alias("docs")).collect()
    words = {tuple(p["sources"]): int(p["words"]) for p in patterns}
    flow = route_words(words, quotas, most)
    rows = []
    for p in patterns:
        taken, total = flow[tuple(p["sources"])], int(p["words"])
        base = taken // total if total else min(1, len(p["sources"]))
        rows.append((p["sources"], base, taken - base * total, max(1, p["docs"] // RANGE_DOCUMENTS)))
    spark = sized.sparkSession
    plan = spark.createDataFrame(rows, f"{'sources ' + sized.schema['sources'].dataType.simpleString()}, base long, extra long, ranges long")
    placed = sized.join(plan, sized["sources"].eqNullSafe(plan["sources"])).drop(plan["sources"]).withColumn("range", F.floor(place / F.lit(1 << 40) * F.col("ranges")))
    sums = placed.where("extra > 0").groupBy("sources", "range").agg(F.sum("size").alias("words"), F.first("extra").alias("extra"))
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("range")) - F.col("words")
    cuts = sums.withColumn("room", F.col("extra") - before).where("room >= 0 AND room < words").select("sources", F.col("range").alias("cut"), "room")
    cut = durable(cuts)
    marked = placed.join(cut, placed["sources"].eqNullSafe(cut["sources"]), "left").drop(cut["sources"])
    at_cut = marked.where("range = cut")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.groupby("digest", as_index=False).agg(size=("size", "sum"), room=("room", "first")).sort_values("digest")
        rows["more"] = _fitting(rows["size"].tolist(), int(rows["room"].iloc[0]), seed)
        return rows.loc[rows["more"], ["digest"]]

    digest = F.xxhash64("key").alias("digest")
    more = at_cut.select("sources", "size", "room", digest).groupBy("sources").applyInPandas(fit, "digest long").withColumn("fits", F.lit(1))
    more = durable(more)
    one_more = F.when(F.col("extra") <= 0, 0).when(F.col("range") < F.col("cut"), 1).when(F.col("range") == F.col("cut"), F.coalesce("fits", F.lit(0))).otherwise(0)
    return marked.withColumn("digest", digest).join(more, "digest", "left").select("key", "size", "sources", (F.col("base") + one_more).alias("copies"))


def mix_by_source(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Mix documents that have one source each, NULL being a source of its own.

    Returns per row ``id, source, size, source_size, target, copies, taken``, sizes in words. An
    empty table gives an empty mix.
    """
    sized = durable(docs.select(F.col(id_col).alias("key"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")))
    return _mixed(sized, weights, seed).withColumnRenamed("key", "id")


def _mixed(sized: DataFrame, weights: tuple[int, ...], seed: int) -> DataFrame:
    sizes = {r["source"]: int(r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = capped_targets(sizes, weights)
    copies = choose_documents(sized.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()}, seed)
    shares = sized.sparkSession.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    named = copies.withColumn("source", F.col("sources")[0]).drop("sources")
    return named.join(shares, named["source"].eqNullSafe(shares["source"])).drop(shares["source"]).select(
        "key", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def take_mixture(docs: DataFrame, text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    from aerolake.llm.common import row_key

    keyed = docs.select(row_key(docs).alias("key"), docs[f"`{source_col}`"].cast("string").alias("source"), docs[f"`{text_col}`"].alias("text"), F.struct("*").alias("row"))
    sized = durable(keyed.select("key", "source", word_count(F.col("text")).alias("size")))
    copies = _mixed(sized, weights, seed).where("copies > 0").select("key", "copies").distinct()
    return keyed.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
