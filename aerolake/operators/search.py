"""Similarity search over the support-ticket vector index.

Search is a two-phase top-k in cells. The cells form a grid: each line holds some rows of the index, each
column some requests. One Arrow-batched task per cell keeps the best ``k`` rows of each of its requests; a
window per request then merges the results of its cells. Both sides are spread by shuffles, so neither has
to fit on one machine, and no (request, row) pair is ever materialized as a row. The number of cells follows
the work and the cores, not the size of the tables, so what is copied between cells grows with the input.
Only vectors of one length share a cell.

A task compares its vectors by matrix products in single precision. Rows that these can't rule out, by the
bound of their rounding error, are scored in double precision: the result is that of a full comparison.

Exact search compares a request with every row. Approximate search clusters the index with Spark ML k-means,
and a request meets the rows of the nearest clusters only (enough of them to hold several times ``k`` rows).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerolake.functions.columns import URGENCY_RANKS, ordinal_rank
from aerolake.operators.enrichment import TICKET_COLUMNS
from aerolake.session import durable

#: Index rows, numbers in their vectors, requests and results of one cell, at most on average: what a task holds.
ROWS_PER_CELL, VALUES_PER_CELL, REQUESTS_PER_CELL, RESULTS_PER_CELL = 1_000_000, 32_000_000, 500_000, 4_000_000
#: Pairs of a request and a row that are worth a task of their own.
PAIRS_PER_CELL = 100_000_000
#: Rows, and pairs, that one matrix product compares.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 4_096, 1 << 20
#: Index vectors per cluster that k-means learns from; all rows are then assigned.
TRAINING_ROWS_PER_CLUSTER = 100
#: Scores are compared at this many decimals, so equal vectors tie exactly and ties go by key.
SCORE_DECIMALS = 12


def build_ticket_index(tickets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distinct tickets with their newest embedding (latest ``embedded_at``, then model)."""
    newest = vectors.groupBy("ticket_id").agg(F.max(F.struct("embedded_at", "model", "embedding")).alias("v"))
    return tickets.dropDuplicates().join(
        newest.select("ticket_id", F.col("v.model").alias("model"), F.col("v.embedding").alias("embedding")), "ticket_id"
    ).select(*TICKET_COLUMNS, "model", "embedding")


def hashing_embedder(text: str = "mensagem", num_features: int = 1024):
    """An offline text embedder built from Spark ML stages: Unicode word tokens, hashed term
    frequencies, unit length. Returns a function adding ``model`` and ``embedding`` columns."""
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    def embed(df: DataFrame) -> DataFrame:
        prepared = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
        tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
        tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
        unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
        out = unit.transform(tf.transform(tokens.transform(prepared)))
        return out.withColumns({
            "model": F.lit(f"hashing-tf-{num_features}"),
            "embedding": vector_to_array("_unit", "float32"),
        }).drop("_text", "_tokens", "_tf", "_unit")

    return embed


def build_index(df: DataFrame, key: str, embedder) -> DataFrame:
    """A vector index of ``df``: every column plus ``model`` and ``embedding`` from ``embedder``."""
    return embedder(df.filter(F.col(key).isNotNull()))


def _vectors(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as a matrix, and their norms. A norm of zero or none marks one that never scores."""
    values = pa.concat_arrays([c.flatten() for c in column.chunks if len(c)]).to_numpy(zero_copy_only=False)
    values = values.reshape(len(column), len(values) // len(column))
    norms = np.sqrt(np.einsum("ij,ij->i", values, values, dtype=np.float64))
    if values.dtype != np.float32:
        with np.errstate(invalid="ignore", divide="ignore"):
            values, norms = values / norms[:, None], np.where(np.isfinite(norms) & (norms > 0), 1.0, 0.0)
    return values, norms


def _spare_copies(values: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """Which rows have at least ``most`` equal ones before them, by place: they are never among the best."""
    words = np.ascontiguousarray(values).view(np.uint32)
    digest = np.zeros(len(values), np.uint64)
    for column in words.T:
        digest = (digest ^ column) * np.uint64(0x9E3779B97F4A7C15)
        digest ^= digest >> np.uint64(32)
    order = np.lexsort((place, digest))
    begins = np.flatnonzero(np.diff(digest[order], prepend=~digest[order[:1]]))
    first = np.repeat(begins, np.diff(begins, append=len(order)))
    late = np.flatnonzero(np.arange(len(order)) - first >= most)
    spare = np.zeros(len(values), bool)
    spare[order[late]] = (words[order[late]] == words[order[first[late]]]).all(axis=1)
    return spare


def _meetings(clusters: np.ndarray, visits: list[bytes]) -> Iterator[tuple[np.ndarray, int, int]]:
    """Ranges of rows, which are sorted by cluster, and the requests that look at them."""
    bits = np.frombuffer(b"".join(visits), np.uint8).reshape(len(visits), -1 if visits[0] else 0).T.copy()
    begins = np.flatnonzero(np.diff(clusters, prepend=clusters[0] - 1))
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(clusters)]):
        cluster = int(clusters[begin])
        askers = np.flatnonzero(bits[cluster >> 3] & (1 << (cluster & 7))) if len(bits) else np.arange(len(visits))
        for start in range(begin, end, ROWS_AT_ONCE):
            yield askers, start, min(end, start + ROWS_AT_ONCE)


def _best_pairs(asked: tuple, held: tuple, ks: np.ndarray, place: np.ndarray, meetings: Iterator[tuple]) -> tuple[np.ndarray, ...]:
    """The best ``ks`` rows of each request, ties by place: request, row, score."""
    (wanted, sizes), (values, norms) = asked, held
    unit = lambda v, n: np.divide(v, n[:, None], out=np.empty(v.shape, np.float32), casting="same_kind")
    left, right = unit(wanted, sizes), unit(values, norms)
    slack = (values.shape[1] + 8) * 2.0**-22  # above twice the error of a product in single precision
    least = np.full(len(ks), -np.inf, np.float32)  # what a further row of a request must reach
    found, new, kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0, 0

    def best() -> tuple[np.ndarray, ...]:
        who, row, score = map(np.concatenate, zip(*found))
        order = np.lexsort((place[row], -np.round(score, SCORE_DECIMALS), who))
        who, row, score = who[order], row[order], score[order]
        nth = np.arange(len(who)) - np.searchsorted(who, np.arange(len(ks)))[who]
        last = nth == ks[who] - 1
        least[who[last]] = np.maximum(least[who[last]], score[last] - slack)
        return tuple(x[nth < ks[who]] for x in (who, row, score))

    for askers, begin, end in meetings:
        step = max(1, PAIRS_AT_ONCE // (end - begin))
        for some in (askers[i : i + step] for i in range(0, len(askers), step)):
            scores = left[some] @ right[begin:end].T
            fresh = np.flatnonzero(np.isneginf(least[some]) & (ks[some] <= end - begin))
            if len(fresh):
                ordered = np.sort(scores[fresh], axis=1)
                least[some[fresh]] = ordered[np.arange(len(fresh)), end - begin - ks[some[fresh]]] - slack
            who, row = np.divmod(np.flatnonzero(scores >= least[some][:, None]), end - begin)
            who, row = some[who], row + begin
            exact = np.einsum("ij,ij->i", wanted[who], values[row], dtype=np.float64) / (sizes[who] * norms[row])
            found.append((who, row, exact))
            new += len(who)
            if new > kept + 2 * PAIRS_AT_ONCE:
                found[:] = [best()]
                new, kept = 0, len(found[0][0])
    return best()


def _best_of_cell(requests: pa.Table, rows: pa.Table, order: list[str], schema: pa.Schema) -> pa.Table:
    """The best ``_k`` rows of a cell for each of its requests; equal scores go by the columns ``order``."""
    if not len(requests) or not len(rows):
        return schema.empty_table()
    asked, held = _vectors(requests.column("embedding")), _vectors(rows.column("embedding"))
    usable = [np.flatnonzero((norms > 0) & np.isfinite(norms)) for _, norms in (asked, held)]
    if not all(map(len, usable)):
        return schema.empty_table()
    ks = requests.column("_k").to_numpy()[usable[0]].astype(np.int64)
    place = np.empty(len(rows), np.int64)
    place[pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in order], null_placement="at_start").to_numpy()] = np.arange(len(rows))
    own = usable[1][~_spare_copies(held[0][usable[1]], place[usable[1]], ks.max())]
    clusters = rows.column("_cluster").to_numpy()
    own = own[np.argsort(clusters[own], kind="stable")]
    meetings = _meetings(clusters[own], requests.column("_visits").take(usable[0]).to_pylist())
    asked, held = ([x[i] for x in side] for side, i in ((asked, usable[0]), (held, own)))
    who, row, score = _best_pairs(asked, held, ks, place[own], meetings)
    ids, found = requests.column("request_id").take(usable[0][who]), rows.select(order).take(own[row])
    columns = [ids, *found.columns, pa.array(score), pa.array(np.round(score, SCORE_DECIMALS))]
    return pa.table(columns, names=schema.names).cast(schema)


def _grid(rows: int, values: int, requests: int, results: int, cores: int) -> tuple[int, int]:
    """Lines and columns of the grid of cells: a few cells a core for much work, cut so that little is copied."""
    cells = max(1, min(4 * cores, rows * requests // PAIRS_PER_CELL))
    # A column copies all rows; a line copies all requests, and each has results there, of a quarter of a row's size.
    columns = min(cells, max(1, round(math.sqrt(cells * (requests + results / 4) / max(1, rows)))))
    parts = lambda n, most: -(-n // most)
    return (max(parts(cells, columns), parts(rows, ROWS_PER_CELL), parts(values, VALUES_PER_CELL)),
            max(columns, parts(requests, REQUESTS_PER_CELL), parts(results, RESULTS_PER_CELL)))


def _search_grid(rows: DataFrame, requests: DataFrame, order: list[str], line: Callable[[int], Column]) -> DataFrame:
    """Candidates of every request from the rows of each line that it may look at.

    ``rows`` has ``_cluster``, ``requests`` has ``_visits``, the bits of the clusters that a request looks
    at; empty: all. ``line`` places a row in one of so many lines.
    """
    size = rows.agg(F.count(F.lit(1)), F.sum(F.size("embedding"))).first()
    asked = requests.agg(F.count(F.lit(1)), F.sum("_k")).first()
    lines, columns = _grid(*(int(x or 0) for x in (*size, *asked)), rows.sparkSession.sparkContext.defaultParallelism)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width, cell = F.size("embedding").alias("_width"), (F.col("_line") * columns + F.col("_column")).cast("long").alias("_cell")
    placed = rows.withColumn("_line", line(lines)).withColumn("_column", every(columns))
    spread = requests.withColumn("_column", F.pmod(F.xxhash64("request_id", "embedding"), F.lit(columns))).withColumn("_line", every(lines))
    by_cell = spread.select(cell, width, "request_id", "embedding", "_k", "_visits").groupBy("_cell", "_width")
    cells = placed.select(cell, width, *order, "embedding", F.col("_cluster").cast("int").alias("_cluster")).groupBy("_cell", "_width")
    schema = _result_schema(rows, order)
    arrow = to_arrow_schema(schema)
    return by_cell.cogroup(cells).applyInArrow(lambda wanted, held: _best_of_cell(wanted, held, order, arrow), schema)


def _asked(requests: DataFrame, k: int | None) -> DataFrame:
    """``request_id, embedding, _k`` of the requests that can have results."""
    wanted = F.lit(k) if k is not None else F.col("num_results")
    return requests.select("request_id", "embedding", wanted.cast("int").alias("_k")).where("_k > 0 AND embedding IS NOT NULL")


def _merge(candidates: DataFrame, key: str, k_of_request: DataFrame | None, k: int | None,
           ties: list[str] | None = None) -> DataFrame:
    """Global top-k per request from the local lists; equal (score, key) go by the carried columns."""
    order = Window.partitionBy("request_id").orderBy(F.desc("_order"), F.asc(key), *[F.asc(c) for c in ties or []])
    ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int"))
    if k is not None:
        return ranked.filter(F.col("rank") <= k)
    return ranked.join(k_of_request, "request_id").filter(F.col("rank") <= F.col("_k")).drop("_k")


def _result_schema(index: DataFrame, carry: list[str]) -> T.StructType:
    fields = [T.StructField("request_id", T.LongType())] + [index.schema[c] for c in carry]
    return T.StructType(fields + [T.StructField("search_score", T.DoubleType()), T.StructField("_order", T.DoubleType())])


def _numbered_hits(index: DataFrame, requests: DataFrame, k: int | None, key: str, carry: list[str]) -> tuple[DataFrame, DataFrame]:
    """The best rows of each request without their columns ``carry``, and the stored rows to take these from.

    The rows of a key are numbered (``_nth``) in the order of ``carry``, if there is any.
    """
    rows, order = index.where("embedding IS NOT NULL").select(key, "embedding", *carry), [key]
    if carry:
        order.append("_nth")
        rows = rows.withColumn("_nth", F.row_number().over(Window.partitionBy(key).orderBy(*carry)))
    rows = durable(rows)
    asked = _asked(requests, k).withColumn("_visits", F.lit("").cast("binary"))
    held = rows.select(*order, "embedding", F.lit(-1).alias("_cluster"))
    candidates = _search_grid(held, asked, order, lambda n: F.pmod(F.xxhash64(*order, "embedding"), F.lit(n)))
    k_of_request = None if k is not None else requests.select("request_id", F.col("num_results").alias("_k"))
    return _merge(candidates, key, k_of_request, k, order[1:]), rows


def _with_details(hits: DataFrame, rows: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """Add the columns ``carry`` of its own row to each hit."""
    details = rows.select(F.col(key).alias("_key"), F.col("_nth").alias("_number"), *carry)
    return hits.join(details, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_nth") == F.col("_number")))


def similarity_search(index: DataFrame, requests: DataFrame, k: int | None = None, key: str = "ticket_id",
                      carry: list[str] | None = None) -> DataFrame:
    """Exact cosine top-k per request: ``request_id, rank, <key>, search_score[, carry...]``.

    ``k`` fixes the number of results; by default each request's ``num_results`` is used.
    Zero vectors (index or query) never score, and a request only meets vectors of its own length.
    ``carry`` names index columns returned with each hit, so hits keep their own index row even
    when a key repeats.
    """
    carry = [c for c in (carry or []) if c != key]
    hits, rows = _numbered_hits(index, requests, k, key, carry)
    if carry:
        hits = _with_details(hits, rows, key, carry)
    return hits.select("request_id", "rank", key, *carry, "search_score")


def hybrid_search(index: DataFrame, requests: DataFrame, structured: DataFrame, k: int = 20,
                  levels=("alta", "critica")) -> DataFrame:
    """Top ``k`` similar tickets, then only those at the given urgency levels (rank kept)."""
    hits = similarity_search(index, requests, k=k)
    urgency = first_analysis(structured).select("ticket_id", "urgencia")
    return hits.join(urgency, "ticket_id", "left").filter(F.col("urgencia").isin(*levels)).select(
        "request_id", "rank", "ticket_id", "search_score", "urgencia"
    )


def first_analysis(structured: DataFrame) -> DataFrame:
    """One structured row per ticket id: the first by received_at, then message."""
    first = F.min(F.struct("received_at", "mensagem", "intent", "urgencia", "resumo_pt")).alias("s")
    return structured.groupBy("ticket_id").agg(first).select("ticket_id", "s.intent", "s.urgencia", "s.resumo_pt")


def similar_tickets(index: DataFrame, requests: DataFrame, structured: DataFrame) -> DataFrame:
    """Nearest tickets per request with their details, at or above the request's minimum urgency."""
    carry = ["marca", "canal", "received_at", "mensagem", "intent", "urgencia", "resumo_pt"]
    analysed = index.join(first_analysis(structured), "ticket_id", "left")
    hits, rows = _numbered_hits(analysed, requests, None, "ticket_id", carry)
    minimum = requests.select("request_id", ordinal_rank("urgencia_min", URGENCY_RANKS, 1).alias("_min"))
    # Hits still lie by request here. Texts follow last, so that they are never shuffled once per hit.
    return (
        _with_details(hits.join(minimum, "request_id"), rows, "ticket_id", carry)
        .filter(ordinal_rank("urgencia", URGENCY_RANKS, 1) >= F.col("_min"))
        .select("request_id", "rank", "ticket_id", "search_score", *carry)
    )


def cluster_index(index: DataFrame, lists: int | None = None, seed: int = 42, max_iter: int = 10):
    """Cluster the non-zero index vectors with k-means (cosine); returns (clustered index, centroids, sizes).

    The number of clusters grows with the square root of the index. Only vectors of the commonest length
    are clustered; the others have a negative cluster, made of their length.
    """
    valid = index.filter(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x) > 0)
    widths = {r[0]: r[1] for r in valid.groupBy(F.size("embedding")).count().collect()}
    width, n = max(widths.items(), key=lambda w: w[::-1], default=(0, 0))
    lists = lists or max(2, int(math.sqrt(n)))
    main, rest = valid.where(F.size("embedding") == width), valid.where(F.size("embedding") != width)
    if not n:
        return valid.withColumn("_cluster", F.lit(-1)), np.zeros((0, 0)), {}
    vectors = main.withColumn("_features", array_to_vector("embedding"))
    share = min(1.0, TRAINING_ROWS_PER_CLUSTER * lists / n)
    model = KMeans(k=lists, seed=seed, maxIter=max_iter, distanceMeasure="cosine",
                   featuresCol="_features", predictionCol="_cluster").fit(vectors if share == 1 else vectors.sample(share, seed))
    centroids = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    norms = np.linalg.norm(centroids, axis=1)
    centroids[norms > 0] /= norms[norms > 0][:, None]
    clustered = model.transform(vectors).drop("_features").unionByName(rest.withColumn("_cluster", -F.size("embedding")))
    sizes = dict(tuple(r) for r in clustered.groupBy("_cluster").count().collect())
    clustered = clustered.repartitionByRange("_cluster").sortWithinPartitions("_cluster")
    return clustered, centroids, sizes


def _nearest_clusters(batches: Iterator[pd.DataFrame], centroids: np.ndarray, sizes: np.ndarray, coverage: float, share: float) -> Iterator[pd.DataFrame]:
    """Add to each request the clusters that it visits, a bit for each (``_visits``)."""
    least = max(1, math.ceil(share * len(centroids)))
    for batch in batches:
        visits = np.full(len(batch), b"", object)
        alike = np.flatnonzero(batch["embedding"].map(len) == centroids.shape[1])
        for some in (alike[i : i + 1024] for i in range(0, len(alike), 1024)):
            vectors = np.stack(batch["embedding"].iloc[some].to_list()).astype(np.float64)
            order = np.argsort(-(vectors @ centroids.T), axis=1, kind="stable")
            wanted = coverage * batch["_k"].to_numpy()[some, None]
            enough = (np.cumsum(sizes[order], axis=1) < wanted).sum(axis=1, keepdims=True) + 1
            visited = np.zeros(order.shape, bool)
            np.put_along_axis(visited, order, np.arange(len(centroids)) < np.maximum(least, enough), axis=1)
            visits[some] = [row.tobytes() for row in np.packbits(visited, axis=1, bitorder="little")]
        yield batch.assign(_visits=visits)


def approx_similarity_search(index: DataFrame, requests: DataFrame, k: int | None = None, key: str = "ticket_id",
                             coverage: float = 30.0, min_probe_share: float = 0.4, clustered=None) -> DataFrame:
    """Approximate cosine top-k over a clustered index.

    Each request visits its nearest clusters until they hold ``coverage`` times ``k`` rows and are
    at least ``min_probe_share`` of all; only their rows are scored, exactly. A cluster far above the
    usual size is cut into several cells.
    """
    rows, centroids, sizes = clustered or cluster_index(index)
    asked = _asked(requests, k)
    counts = np.array([sizes.get(c, 0) for c in range(len(centroids))], dtype=np.int64)
    visit = partial(_nearest_clusters, centroids=centroids, sizes=counts, coverage=coverage, share=min_probe_share)
    visits = asked.mapInPandas(visit, T.StructType(asked.schema.fields + [T.StructField("_visits", T.BinaryType())]))

    def line(lines: int) -> Column:
        usual = max(1, sum(sizes.values()) // (4 * lines))
        large = [F.lit(x) for c, n in sizes.items() if n > usual for x in (int(c), -(-n // usual))]
        parts = F.coalesce(F.try_element_at(F.create_map(*large), F.col("_cluster").cast("int")), F.lit(1)) if large else F.lit(1)
        return F.pmod(F.col("_cluster") + F.pmod(F.xxhash64(key, "embedding"), parts), F.lit(lines))

    candidates = _search_grid(rows.select(key, "embedding", "_cluster"), visits, [key], line)
    k_of_request = None if k is not None else requests.select("request_id", F.col("num_results").alias("_k"))
    return _merge(candidates, key, k_of_request, k).select("request_id", "rank", key, "search_score")


def resolved_precedents(index: DataFrame, actions: DataFrame, k: int = 5, **limits) -> DataFrame:
    """For every open ticket, the ``k`` most similar resolved ones with the reply that closed them.

    A ticket is resolved if the status of its last action (latest ``acted_at``, then highest
    ``action_id``) is ``resolvido``. The resolved tickets are clustered, and open ones visit the nearest
    clusters (see :func:`approx_similarity_search`, which takes ``limits``); both sides are shuffled.
    """
    last = actions.groupBy("ticket_id").agg(F.max(F.struct("acted_at", "action_id", "status", "response_text")).alias("last"))
    vectors = index.groupBy("ticket_id").agg(F.max("embedding").alias("embedding"))  # rows of one ticket share their vector
    is_resolved = F.coalesce(F.col("last.status") == "resolvido", F.lit(False)).alias("is_resolved")
    known = durable(vectors.join(last, "ticket_id", "left").select("ticket_id", "embedding", is_resolved))
    resolved = known.where("is_resolved").select("ticket_id", "embedding")
    asked = known.where("NOT is_resolved").select(F.col("ticket_id").alias("request_id"), "embedding")
    found = approx_similarity_search(resolved, asked, k=k, **limits).withColumnRenamed("ticket_id", "similar_ticket_id")
    replies = last.select(F.col("ticket_id").alias("similar_ticket_id"), F.col("last.response_text").alias("response_text"))
    return found.join(replies, "similar_ticket_id").select(
        F.col("request_id").alias("ticket_id"), "rank", "similar_ticket_id", "search_score", "response_text"
    )


def index_fingerprint(index: DataFrame, key: str = "ticket_id") -> str:
    """A content fingerprint of the index (row count and an order-independent hash sum), in one pass."""
    row_hash = F.xxhash64(*[F.col(c) for c in index.columns])
    row = index.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h']}"


def save_clustered_index(clustered, path: str) -> None:
    """Store a clustered index (rows with their cluster, centroids and sizes) under ``path``."""
    rows, centroids, sizes = clustered
    spark = rows.sparkSession
    rows.write.mode("errorifexists").parquet(f"{path}/rows")
    table = [(i, [float(x) for x in c], int(sizes.get(i, 0))) for i, c in enumerate(centroids)]
    spark.createDataFrame(table, "cluster int, centroid array<double>, rows long").write.mode("errorifexists").parquet(f"{path}/centroids")


def load_clustered_index(spark, path: str):
    """Read a clustered index written by ``save_clustered_index``; centroids are one row per cluster."""
    rows = spark.read.parquet(f"{path}/rows")
    table = sorted(spark.read.parquet(f"{path}/centroids").collect(), key=lambda r: r["cluster"])
    centroids = np.array([r["centroid"] for r in table], dtype=np.float64)
    sizes = {r["cluster"]: r["rows"] for r in table}
    return rows, centroids, sizes
