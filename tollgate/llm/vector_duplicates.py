"""All pairs of vectors that point almost the same way, by products of small integers.

Each vector is scaled to length one and rounded to a signed byte per component, with the exact
length of what rounding took away. That bounds how far the product of two rounded vectors can be
from their cosine: most pairs are settled by it, on either side of the threshold. Only vectors of
pairs that it leaves open are fetched again in full precision.

Rows are dealt to the nearest of some centres and compared in tiles. A row only visits another
centre's rows if the bounds allow a partner there, which spares work where vectors form groups;
where they don't, every two rows meet once and the work grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.sizing import broadcast_if_small
from tollgate.operators.identity import connected_components
from tollgate.session import cut_lineage

BLOCK = 8_192  # rows on each side of a tile
MAX_CENTRES = 1_024
_TILE = ("cell", "asked", "stored")
_ROUNDED = "node long, copies long, code binary, step double, lost double"


def _units(column: pa.ListArray) -> np.ndarray:
    """Vectors of one size, scaled to length one."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of huge or tiny numbers would be lost
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def rounded(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signed bytes, what one of them stands for, and the length of what rounding took away."""
    step = np.abs(units).max(axis=1) / 127
    code = np.rint(units / step[:, None]).astype(np.int8)
    rest = units - code * step[:, None]
    return code, step, np.sqrt((rest * rest).sum(axis=1)) + 1e-12


def _dealt(centres: np.ndarray, threshold: float) -> Callable:
    """Add ``cell``, the nearest centre, and ``visits``, later centres whose rows may hold partners.

    A partner y is at most ``reach`` away and nearer to its own centre c than to this row's centre
    h, so (h - c) x is at most ``reach`` times the distance of the centres.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * threshold))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) if len(centres) else None

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                batch = whole.take(pa.array(np.flatnonzero(sizes == size)))
                units = _units(batch.column("v"))
                if len(centres) and size == centres.shape[1]:
                    near = units @ centres.T
                    cell = near.argmax(axis=1)
                    own = near[np.arange(len(near)), cell]
                    go = (own[:, None] - near <= reach * apart[cell] + 1e-9) & (np.arange(len(centres)) > cell[:, None])
                else:  # vectors of an unusual size meet only each other
                    cell, go = np.full(len(units), -size), np.zeros((len(units), 1), bool)
                code, step, lost = rounded(units)
                ends = np.concatenate([[0], np.cumsum(go.sum(axis=1))]).astype(np.int32)
                visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(go)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(step),
                     pa.array(lost), pa.array(cell.astype(np.int32)), visits],
                    names=["node", "copies", "code", "step", "lost", "cell", "visits"])

    return deal


class _Side:
    """The rows on one side of a tile."""

    def __init__(self, rows: pa.Table) -> None:
        self.node, self.copies, self.step, self.lost = (rows.column(c).to_numpy() for c in ("node", "copies", "step", "lost"))
        code = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.int8).reshape(len(self.node), -1)
        # Sums of products of bytes are whole numbers, which floats hold exactly up to 2 ** 24.
        self.code = code.astype(np.float32 if code.shape[1] * 127**2 < 2**24 else np.float64)


def _near_pairs(a: _Side, b: _Side, same: bool, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs that may reach the threshold, and whether they surely do, a few rows of ``a`` at a time."""
    for k in range(0, len(a.node), 512):
        part = slice(k, k + 512)
        product = a.code[part] @ b.code.T
        slack = a.lost[part] + b.lost.max() * (1 + a.lost[part]) + 1e-5
        i, j = np.nonzero(product * b.step.astype(product.dtype) >= ((threshold - slack) / a.step[part])[:, None].astype(product.dtype))
        about = product[i, j].astype(np.float64) * a.step[part][i] * b.step[j]
        i += k
        bound = a.lost[i] + b.lost[j] * (1 + a.lost[i]) + 1e-9
        stay = about + bound >= threshold
        if same:
            stay &= a.node[i] < b.node[j]
        yield i[stay], j[stay], (about - bound >= threshold)[stay]


class _Links:
    """Links found in one tile, kept as a count and a group for each row."""

    def __init__(self, a: _Side, b: _Side) -> None:
        self.node, self.n_left = np.concatenate([a.node, b.node]), len(a.node)
        self.copies = np.concatenate([a.copies, b.copies])
        self.n, self.group = np.zeros(len(self.node)), np.arange(len(self.node))

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        j = j + self.n_left
        self.n += np.bincount(i, self.copies[j], len(self.n)) + np.bincount(j, self.copies[i], len(self.n))
        while True:
            p, q = self.group[i], self.group[j]
            if (p == q).all():
                return
            np.minimum.at(self.group, np.maximum(p, q), np.minimum(p, q))
            while (self.group[self.group] != self.group).any():
                self.group = self.group[self.group]

    def columns(self) -> list[np.ndarray]:
        some = self.n > 0
        return [self.node[some], self.node[self.group[some]], self.n[some].astype(np.int64)]


def _compare(threshold: float) -> Callable:
    """Links of a tile; ``n_links`` is null for rows of pairs that the bounds leave open."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        tile = [(left if left.num_rows else right).column(c)[0].as_py() for c in _TILE]
        found, open_rows = [np.zeros(0, np.int64)] * 3, [np.zeros(0, np.int64)] * 2
        if left.num_rows and right.num_rows:
            a, b = _Side(left), _Side(right)
            links, is_open = _Links(a, b), [np.zeros(len(a.node), bool), np.zeros(len(b.node), bool)]
            for i, j, sure in _near_pairs(a, b, tile[1] == tile[2], threshold):
                links.add(i[sure], j[sure])
                is_open[0][i[~sure]] = is_open[1][j[~sure]] = True
            found, open_rows = links.columns(), [a.node[is_open[0]], b.node[is_open[1]]]
        n = [len(found[0]), *map(len, open_rows)]
        return pa.table({
            **{c: pa.array(np.full(sum(n), v, np.int32)) for c, v in zip(_TILE, tile, strict=True)},
            "side": pa.array(np.repeat([0, 1, 2], n).astype(np.int32)), "node": np.concatenate([found[0], *open_rows]),
            "root": np.concatenate([found[1], *open_rows]), "n_links": np.concatenate([found[2], *[np.zeros(len(x), np.int64) for x in open_rows]])})

    return compare


def _settle(threshold: float) -> Callable:
    """Links among the pairs of a tile that the bounds left open, by their cosine in full precision."""

    def settle(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            sides, units = [], []
            for rows in (left, right):
                units.append(_units(rows.column("v").combine_chunks()))
                sides.append(_Side(rows))
            links = _Links(*sides)
            for i, j, sure in _near_pairs(*sides, left.column("asked")[0] == left.column("stored")[0], threshold):
                for k in range(0, len(i), 100_000):
                    p, q = i[k: k + 100_000][~sure[k: k + 100_000]], j[k: k + 100_000][~sure[k: k + 100_000]]
                    near = (units[0][p] * units[1][q]).sum(axis=1) >= threshold
                    links.add(p[near], q[near])
            found = links.columns()
        return pa.table(dict(zip(("node", "root", "n_links"), found, strict=True)))

    return settle


def _own_columns(df: DataFrame) -> DataFrame:
    """The same rows under columns of their own, for tables that meet others from the same source."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _tiles(placed: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of all tiles: rows that ask, and the stored rows of a cell that they are compared with."""
    own = placed.drop("visits")
    guests = placed.withColumn("cell", F.explode("visits")).drop("visits")
    counts = own.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).join(guests.groupBy("cell").agg(F.count(F.lit(1)).alias("g")), "cell", "left")
    grid = broadcast_if_small(cut_lineage(counts.select(
        "cell", F.ceil(F.col("n") / block).cast("int").alias("n"), F.ceil(F.coalesce("g", F.lit(0)) / block).cast("int").alias("g"))))

    def place(blocks: str) -> F.Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    # A cell's own blocks are compared with themselves and later ones, its guests' with all.
    last = F.col("n") - 1
    stored = own.join(grid, "cell").withColumn("stored", place("n")).withColumn(
        "asked", F.explode(F.concat(F.sequence(F.lit(0), F.col("stored")), F.when(F.col("g") > 0, F.sequence("n", last + F.col("g"))).otherwise(F.array()))))
    asked = own.join(grid, "cell").withColumn("asked", place("n")).withColumn("stored", F.explode(F.sequence("asked", last))).unionByName(
        guests.join(grid, "cell").withColumn("asked", F.col("n") + place("g")).withColumn("stored", F.explode(F.sequence(F.lit(0), last))))
    return _own_columns(asked.drop("n", "g")), _own_columns(stored.drop("n", "g"))


def linked(vectors: DataFrame, threshold: float = 0.9, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` (whole numbers) and ``embedding``.

    Two rows are linked if the cosine of their vectors is ``threshold`` or more. ``n_links`` counts the
    rows linked to this one, ``component_id`` is the smallest id that links lead to, and ``kept`` tells
    whether that is the row's own. Equal vectors are compared once, however many there are. Vectors that
    are null, zero or hold a null or a number that is not finite are linked to nothing, like rows without
    an id; vectors of different sizes never are. Rows that share an id are one point for links to pass through.
    """
    v = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.forall(v, lambda a: a.isNotNull() & ~F.isnan(a) & (F.abs(a) < float("inf"))) & F.exists(v, lambda a: a != 0)
    key = [F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(1), "v").alias("k2")]  # 128 bits stand for a vector
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("v"))
    contents = cut_lineage(rows.where("v is not null").groupBy("v").agg(
        F.min("vec_id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies")).select("node", "copies", "v", *key))
    usual = contents.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    n_centres = 0 if usual is None else min(MAX_CENTRES, -(-usual["count"] // block))
    drawn = contents.where(F.size("v") == (usual["size"] if usual else 0)).orderBy(F.xxhash64("node"), "node").limit(n_centres).select("v").toArrow()
    centres = _units(drawn.column("v").combine_chunks()) if drawn.num_rows else np.zeros((0, 0))
    placed = cut_lineage(contents.select("node", "copies", "v").mapInArrow(_dealt(centres, threshold), f"{_ROUNDED}, cell int, visits array<int>"))
    asked, stored = _tiles(placed, block)
    found = cut_lineage(asked.groupBy(*_TILE).cogroup(stored.groupBy(*_TILE)).applyInArrow(
        _compare(threshold), "cell int, asked int, stored int, side int, node long, root long, n_links long"))
    # Rows of open pairs come again with their whole vectors.
    again = found.where("side > 0").select(*_TILE, "side", "node").join(placed.drop("cell", "visits"), "node").join(contents.select("node", "v"), "node")
    settled = _own_columns(again.where("side = 1")).groupBy(*_TILE).cogroup(_own_columns(again.where("side = 2")).groupBy(*_TILE)).applyInArrow(
        _settle(threshold), "node long, root long, n_links long")
    links = cut_lineage(found.where("side = 0").select("node", "root", "n_links").unionByName(settled))
    groups = connected_components(links, "node", "root")
    per_node = links.groupBy("node").agg(F.sum("n_links").alias("others")).join(groups, "node")
    per_content = contents.select("k1", "k2", "node", "copies").join(per_node, "node", "left").select(
        "k1", "k2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    keyed = rows.select("vec_id", *[F.when(F.col("v").isNotNull(), k).alias(n) for k, n in zip(key, ("k1", "k2"), strict=True)])
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(per_content, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
