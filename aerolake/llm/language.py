"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a language, most frequent first. A document gets
such a list too, from its whole text, and is compared to each profile: each of its n-grams counts by
how many places it is out of place, one that the profile lacks by the length of the profile. The
language with the smallest sum wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import pieces

#: Length of a profile, in n-grams of one to three characters.
PROFILE = 400
#: Labelled documents per language that a profile is learned from, about; the choice is by hash.
TRAINING_DOCUMENTS = 3_000
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of a text, ascending, and how often each occurs.

    Words have a space on both sides. An n-gram is known by the number that its code points, of 21
    bits each, make up, so ties are cut alike everywhere.
    """
    words = Counter(_LETTERS.findall((text or "").lower()))
    for word in [w for w in words if not w.isalpha()]:  # the pattern also takes numbers like a half
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            words[part] += words[word]
        del words[word]
    if not words:
        return np.array([], np.int64), np.array([], np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    space = codes == ord(" ")
    times = np.fromiter(words.values(), np.int64, len(words))[np.minimum(np.cumsum(space), len(words)) - 1]
    pairs = codes[:-1] << 21 | codes[1:]
    within = ~space[1:-1]  # three characters around a space are of two words
    grams = codes[~space], pairs, (pairs[:-1] << 21 | codes[2:])[within]
    found, at = np.unique(np.concatenate(grams), return_inverse=True)
    weights = np.concatenate([times[~space], times[:-1], times[:-2][within]])
    return found, np.bincount(at, weights=weights).astype(np.int64)


def _most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """At most ``PROFILE`` n-grams, most frequent first, ties by number."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


class Profiles:
    """The learned languages, to compare documents with."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.grams = np.unique(np.array([g for grams in ranked.values() for g in grams], np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.grams, np.array(ranked[language], np.int64))] = np.arange(len(ranked[language]))

    def predict(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The nearest language and 1 less its share of the largest distance there can be."""
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        mine = _most_frequent(grams, counts)
        at = np.searchsorted(self.grams, mine)
        at[np.append(self.grams, 0)[at] != mine] = len(self.grams)
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, PROFILE, np.minimum(np.abs(ranks - np.arange(len(mine))), PROFILE)).sum(axis=1)
        best = int(np.argmin(distance))
        return self.languages[best], 1 - float(distance[best]) / (PROFILE * len(mine))


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TRAINING_DOCUMENTS) -> Profiles:
    """Learn one profile for every non-NULL value of ``lang_col``.

    Each language is learned from about ``per_language`` of its texts, or all if it has fewer. They
    are chosen by a hash of the text, so the same table always gives the same profiles.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(1_000_000 * min(1, per_language / n)))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = {}
        for batch in pieces(batches, "text"):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                grams, counts = count_grams(text)
                totals.setdefault(lang, Counter()).update(dict(zip(grams.tolist(), counts.tolist())))
        for lang, found in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["lang", "gram", "n"])

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    totals = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    ranked: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: r["rank"]):
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranked)


def identify_languages(docs: DataFrame, profiles: Profiles, text_col: str = "text", lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """Add the predicted language and its score, from 0 to 1, to every row of ``docs``.

    A text that is NULL or has no letter gets ``und`` and 0. Each row is judged by its own text
    alone; existing columns with the new names are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in (lang_name, score_name)]
    source = docs.select(*[docs[f"`{f.name}`"] for f in kept])
    schema = source.withColumns({lang_name: F.lit(""), score_name: F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            found = [profiles.predict(*count_grams(t)) for t in batch.column(text_col).to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return source.mapInArrow(predict, schema)


def drop_undetermined(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Keep the documents whose text has a language; all columns stay as they are."""
    # Names that no column has: every row, and so its text, goes through Python once.
    free = "_" * (1 + max(map(len, docs.columns)))
    judged = identify_languages(docs, profiles, text_col, f"{free}lang", f"{free}score")
    return judged.where(F.col(f"{free}lang") != UNDETERMINED).select(*[F.col(f"`{name}`") for name in docs.columns])
