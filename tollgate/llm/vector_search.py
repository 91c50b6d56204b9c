"""Nearest neighbours by inner product, with partitions learned from a neighbour graph.

The neighbours of a sample form a graph, which is cut into equally large parts that keep
neighbours together. A small network learns to tell from a vector in which parts its
neighbours lie. It places every row in its most probable part and sends each query to
several, where all rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import cut_lineage

_BLOCK = 8_192  # rows of a part, or queries sent to it, that meet in one task
_PART_ROWS = 2_048  # rows of a part, as long as the sample can tell so many parts apart


@dataclass(frozen=True)
class Router:
    """Two layers that give the probability of each part."""

    hidden: np.ndarray
    output: np.ndarray

    def parts(self, x: np.ndarray) -> np.ndarray:
        h = np.maximum(_with_one(x) @ self.hidden, 0)
        z = _with_one(h) @ self.output
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row."""
    near = np.empty((len(x), k), np.int64)
    for i in range(0, len(x), 1024):
        s = x[i: i + 1024] @ x.T
        s[np.arange(len(s)), np.arange(i, i + len(s))] = -np.inf
        near[i: i + 1024] = np.argpartition(-s, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(x: np.ndarray, near: np.ndarray, n_parts: int, sweeps: int = 12) -> np.ndarray:
    """Cut the graph into parts of at most 1.1 times their fair share.

    Rows start with the nearest of some random centres and then follow most of their
    neighbours; the surest rows choose first, and who finds a part full takes the next best.
    """
    r = np.random.default_rng(3)
    n, most = len(x), int(np.ceil(1.1 * len(x) / n_parts))
    wish = x @ x[r.choice(n, n_parts, replace=False)].T
    part = np.zeros(n, np.int64)
    for _ in range(sweeps):
        ranked, room = np.argsort(-wish, axis=1), np.full(n_parts, most)
        sure = np.argsort(-(wish.max(axis=1) - wish.mean(axis=1)))
        for i in sure.tolist():
            for p in ranked[i].tolist():
                if room[p]:
                    part[i], room[p] = p, room[p] - 1
                    break
        votes = np.zeros((n, n_parts))
        np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), part[near].ravel()), 1.0)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1.0)
        votes[np.arange(n), part] += 0.5
        wish = votes
    return part


def fit_router(x: np.ndarray, n_parts: int, k: int = 10, hidden: int = 128, epochs: int = 30) -> Router:
    """Learn parts and their router from a sample of vectors (rows of ``x``)."""
    n_parts = max(1, min(n_parts, len(x) // (2 * k)))
    r = np.random.default_rng(5)
    if n_parts == 1:
        return Router(np.zeros((x.shape[1] + 1, 1), np.float32), np.zeros((2, 1), np.float32))
    x = x.astype(np.float32)
    near = neighbour_graph(x, k)
    part = balanced_parts(x, near, n_parts)
    aim = np.zeros((len(x), n_parts), np.float32)
    np.add.at(aim, (np.repeat(np.arange(len(x)), k), part[near].ravel()), 1 / (k + 1))
    aim[np.arange(len(x)), part] += 1 / (k + 1)
    scale = np.sqrt((x * x).sum(axis=1).mean())
    layers = [r.normal(0, (2 / x.shape[1]) ** 0.5 / max(scale, 1e-9) * x.shape[1] ** 0.5, (x.shape[1] + 1, hidden)).astype(np.float32),
              r.normal(0, 0.01, (hidden + 1, n_parts)).astype(np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(r.permutation(len(x)), max(1, len(x) // 256)):
            step += 1
            a = _with_one(x[rows])
            h = np.maximum(a @ layers[0], 0)
            b = _with_one(h)
            z = b @ layers[1]
            e = np.exp(z - z.max(axis=1, keepdims=True))
            slope = (e / e.sum(axis=1, keepdims=True) - aim[rows]) / len(rows)
            back = (slope @ layers[1][:-1].T) * (h > 0)
            for w, g, (m, v) in zip(layers, (a.T @ back, b.T @ slope), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Router(*layers)


def _usable(vectors: DataFrame, size: int) -> DataFrame:
    """Rows whose vector has ``size`` finite numbers, not all zero; as doubles."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda a: a.isNotNull() & ~F.isnan(a) & (F.abs(a) < float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(
        F.col("vec_id").isNotNull() & (F.size(v) == size) & finite & F.exists(v, lambda a: a != 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _route(router: Router, coverage: float) -> Callable:
    """Add ``parts``, the most probable first, and how many it takes to add up to ``coverage``.

    Rows that are no query only get the part they lie in.
    """

    def route(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            p = router.parts(_matrix(batch.column("v")).astype(np.float32))
            order = np.argsort(-p, axis=1)
            before = np.cumsum(np.take_along_axis(p, order, axis=1), axis=1) - np.take_along_axis(p, order, axis=1)
            n = np.maximum((before < coverage).sum(axis=1), 1)
            asks = batch.column("asks")
            parts = [(o if a else o[:1]).tolist() for o, a in zip(order, asks.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("vec_id", "v")], asks, pa.array(parts, pa.list_(pa.int32())), pa.array(n, pa.int32())],
                names=["vec_id", "v", "asks", "parts", "n_likely"])

    return route


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """The k best of ``rows`` for each query: query's number, id and score.

    A fast product finds who may be among them; their scores are then summed in order, so that
    equal vectors get equal scores and ties go to the smaller id.
    """
    out: tuple[list, list, list] = ([], [], [])
    length = np.sqrt((rows * rows).sum(axis=1).max())
    for i in range(0, len(queries), 256):
        product = queries[i: i + 256] @ rows.T
        for j, s in enumerate(product, i):
            s[ids == query_ids[j]] = -np.inf
            slack = 1e-12 * length * np.sqrt(queries[j] @ queries[j])
            floor = np.partition(s, -k)[-k] - slack if len(s) > k else -np.inf
            near = np.flatnonzero((s >= floor) & (s > -np.inf))
            exact = np.cumsum(rows[near] * queries[j], axis=1)[:, -1]
            top = np.lexsort((ids[near], -exact))[:k]
            out[0].extend([j] * len(top))
            out[1].extend(ids[near][top].tolist())
            out[2].extend(exact[top].tolist())
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, n_parts: int | None = None, coverage: float = 0.97,
            sample: int = 10_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k nearest rows of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows where ``is_query`` holds,
    and a row is never its own neighbour. The router is learned from ``sample`` rows at most,
    every row is indexed. The number of parts grows with the table, from 32 up to one for each
    20 rows of the sample, unless given. ``coverage`` is how much of a query's probability the
    parts searched must hold; further parts are searched until they have k other rows. Vectors
    that are null, zero, of unusual length or not finite take no part; without others the
    result is empty. Ids must be unique.
    """
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count()
    usual = sizes.orderBy(F.desc("count"), "n").first()
    rows = _usable(vectors, usual["n"] if usual else 0)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    if drawn.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = fit_router(np.array(drawn["v"].tolist(), np.float64), n_parts or max(32, rows.count() // _PART_ROWS))
    schema = "vec_id long, v array<double>, asks boolean, parts array<int>, n_likely int"
    asking = rows.withColumn("asks", F.coalesce(is_query, F.lit(False)))
    placed = cut_lineage(asking.mapInArrow(_route(router, coverage), schema))
    held = {r["part"]: r["count"] for r in placed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    sizes = F.array(*[F.lit(held.get(p, 0)).cast("long") for p in range(router.output.shape[1])])

    def rows_before(i: Column) -> Column:
        return F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"), lambda n, part: n + F.get(sizes, part))

    searched = F.filter("parts", lambda _, i: (i < F.col("n_likely")) | (rows_before(i) <= k))  # the query is one of the rows
    queries = placed.where("asks").select("vec_id", "v", F.explode(searched).alias("part"))
    stored = placed.select("vec_id", "v", F.col("parts")[0].alias("part"))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias(name))

    # One row for each part: a table as small as the number of parts.
    grid = F.broadcast(blocks(stored, "n_rows").join(blocks(queries, "n_queries"), "part"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own[2:])
        own_columns = [F.col(c).alias(c) for c in ("vec_id", "v", "part")]  # both sides come from one table
        return df.join(grid, "part").select(*own_columns, mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[2:]))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        i, found, scores = best(_matrix(left.column("v")), q, _matrix(right.column("v")), ids, k)
        return pa.table({"query_id": q[i], "vec_id": pa.array(found, pa.int64()), "score": pa.array(scores, pa.float64())})

    keys = ("part", "rows", "queries")
    pairs = (
        dealt(queries, "n_queries", "n_rows").groupBy(*keys)
        .cogroup(dealt(stored, "n_rows", "n_queries").groupBy(*keys))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
