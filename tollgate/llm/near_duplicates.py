"""Documents whose sets of word shingles are similar, by MinHash and Bayesian pruning.

Texts with equal MinHash values in some band are candidates. Within such a bucket the
values of a pair are compared a few at a time, and the pair is dropped once its similarity
is too unlikely to reach the threshold; pairs that stay are verified on their whole sets.
Pairs never leave the task: it reports links per text and which texts belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.sizing import broadcast_if_small
from tollgate.llm import text_arrays as T
from tollgate.operators.identity import connected_components
from tollgate.session import cut_lineage

SHINGLE = 5
N_HASHES, BAND = 96, 4  # a pair at 0.8 shares none of the 24 bands with probability 0.000003
N_BANDS = N_HASHES // BAND
TOLERANCE = 1e-6  # a pair less likely than this to reach the threshold is dropped: 0.000008 of those at 0.8
_BLOCK = 1024  # texts of a bucket compared in one task, twice that at most
_BLOCK_SHINGLES = 2_000_000  # and about how many shingles they have together, again twice that at most
_STEPS = range(16, N_HASHES + 1, 16)
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(29))) * _U(0x9E3779B97F4A7C15)
    return x ^ (x >> _U(32))


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    r = np.random.default_rng(7)
    return r.integers(0, 2**32, N_HASHES, np.uint32), r.integers(0, 2**31, N_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit hashes of the different shingles of all texts, and where each text's begin.

    A shingle is five words in a row (runs without blanks); a shorter text is one shingle.
    """
    points, starts = T.code_points(texts)
    words = (points != 32) & ((points < 9) | (points > 13))
    begin, end = T.runs(words)
    if not len(begin):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    length = end - begin
    powers = np.cumprod(np.full(int(length.max()), 0x100000001B3, _U))
    at = np.flatnonzero(words)
    first = np.cumsum(length) - length
    place = np.arange(len(at)) - np.repeat(first, length)
    word = _mix(np.add.reduceat((points[at].astype(_U) + _U(1)) * powers[place], first))
    of_text = np.searchsorted(begin, starts)
    n_words = np.diff(of_text)
    last = np.repeat(of_text[1:], n_words)  # where the text of each word ends
    index = np.arange(len(word))
    padded = np.concatenate([word, np.zeros(SHINGLE, _U)])
    total = np.zeros(len(word), _U)
    for k in range(SHINGLE):
        total += np.where(index + k < last, padded[k: k + len(word)], _U(0)) * _U(2 * k * k + 6 * k + 3)
    whole = (index + SHINGLE <= last) | ((index == np.repeat(of_text[:-1], n_words)) & (last - index < SHINGLE))
    owner = np.repeat(np.arange(len(texts)), n_words)[whole]
    both = np.unique((owner.astype(_U) << _U(32)) | (_mix(total[whole]) >> _U(32)))
    return both.astype(np.uint32), np.searchsorted(both >> _U(32), np.arange(len(texts) + 1).astype(_U))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (texts x hashes) of sets that are not empty."""
    out = np.empty((len(starts) - 1, N_HASHES), np.uint32)
    for k, (turn, factor) in enumerate(zip(*_permutations(), strict=True)):
        out[:, k] = np.minimum.reduceat((shingles ^ turn) * factor, starts[:-1])
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band."""
    total = np.zeros((len(values), N_BANDS), _U)
    for k in range(BAND):
        total = _mix(total + values[:, k::BAND][:, :N_BANDS].astype(_U) + _U(k + 1))
    return _mix(total + np.arange(N_BANDS, dtype=_U)).view(np.int64)


@cache
def least_matches(threshold: float) -> dict[int, int]:
    """How many of the first k values must agree for a pair to stay, under a flat prior."""
    grid = (np.arange(4000) + 0.5) / 4000
    out = {}
    for k in _STEPS:
        for m in range(k + 1):
            density = np.exp(m * np.log(grid) + (k - m) * np.log1p(-grid))
            if density[grid >= threshold].sum() >= TOLERANCE * density.sum():
                out[k] = m
                break
    return out


def _sketch(docs: DataFrame, with_sets: bool) -> DataFrame:
    """Per document ``row``, ``set_key``, the size of its set and its bands, or its values and whole set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 250_000):
            shingles, starts = shingle_sets(T.texts_of(batch))
            full = np.flatnonzero(np.diff(starts))
            if not with_sets:
                bare = batch.column("row").take(pa.array(np.flatnonzero(np.diff(starts) == 0)))
                nothing = [pa.nulls(len(bare), kind) for kind in (pa.int64(), pa.int64(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([bare, *nothing], names=["row", "set_key", "size", "bands"])
            if not len(full):
                continue
            ends = np.append(starts[full], len(shingles))
            key = np.add.reduceat(_mix(shingles.astype(_U) + _U(1)), starts[full]).view(np.int64)
            values = signatures(shingles, ends)
            rows = batch.column("row").take(pa.array(full))
            if with_sets:
                sets = pa.array([shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                found = [pa.array(key), pa.array([v.tobytes() for v in values], pa.binary()), sets]
                yield pa.RecordBatch.from_arrays(found, names=["set_key", "minima", "shingles"])
            else:
                bands = pa.ListArray.from_arrays(np.arange(0, len(full) * N_BANDS + 1, N_BANDS, dtype=np.int32),
                                                 pa.array(band_keys(values).ravel()))
                yield pa.RecordBatch.from_arrays([rows, pa.array(key), pa.array(np.diff(ends)), bands],
                                                 names=["row", "set_key", "size", "bands"])

    row = docs.schema["row"].dataType.simpleString()
    kind = "set_key long, minima binary, shingles binary" if with_sets else f"row {row}, set_key long, size long, bands array<long>"
    return docs.select("row", "text").mapInArrow(sketch, kind)


def _links(band: int, side: np.ndarray | None, minima: np.ndarray, sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Pairs (2 x n) of a bucket that are similar and share no earlier band.

    Without ``side`` all texts are compared, else those of side 0 with those of side 1.
    """
    m = len(sets)
    a, b = np.triu_indices(m, 1) if side is None else np.nonzero(side[:, None] < side[None, :])
    agree = np.zeros(len(a), np.int16)
    least = least_matches(threshold)
    done = 0
    for k in _STEPS:
        for j in range(done, k):
            agree += minima[a, j] == minima[b, j]
        stay = agree >= least[k]
        a, b, agree, done = a[stay], b[stay], agree[stay], k
    earlier = np.zeros(len(a), bool)
    for j in range(band):
        same = np.ones(len(a), bool)
        for i in range(BAND):
            same &= minima[a, j * BAND + i] == minima[b, j * BAND + i]
        earlier |= same
    a, b = a[~earlier], b[~earlier]
    if not len(a):
        return np.zeros((2, 0), np.int64)
    size = np.array([len(s) for s in sets])
    if m == 2:
        common = np.array([len(np.intersect1d(sets[0], sets[1], assume_unique=True))])
    else:
        names, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(seen > 1) - 1  # a shingle of one text adds to no intersection
        width = -(-int(shared[-1] + 1) // 64) * 64
        bits = np.zeros((m, max(width, 64) // 64), _U)
        for i, own in enumerate(np.split(column, np.cumsum(size)[:-1])):
            flags = np.zeros(max(width, 64), bool)
            flags[shared[own[seen[own] > 1]]] = True
            bits[i] = np.packbits(flags).view(_U)
        common = np.empty(len(a), np.int64)
        step = max(1, 2_000_000 // bits.shape[1])
        for i in range(0, len(a), step):
            part = slice(i, i + step)
            common[part] = np.bitwise_count(bits[a[part]] & bits[b[part]]).sum(axis=1)
    similar = common >= threshold * (size[a] + size[b] - common) - 1e-9
    return np.stack([a[similar], b[similar]])


def _components(n: int, links: np.ndarray) -> np.ndarray:
    """The smallest member that each of n texts is linked to, directly or not."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, links[0], label[links[1]])
        np.minimum.at(new, links[1], label[links[0]])
        new = new[new]
        if (new == label).all():
            return label
        label = new


_GROUP = ("bucket", "low", "high")


def _compare(threshold: float):
    """Compare the texts of each bucket; the rows of a task come ordered by bucket."""

    def judge(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key = rows.column("set_key").to_numpy()
        minima = np.frombuffer(b"".join(rows.column("minima").to_pylist()), np.uint32).reshape(-1, N_HASHES)
        sets = [np.frombuffer(s, np.uint32) for s in rows.column("shingles").to_pylist()]
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        side = None if low == high else rows.column("side").to_numpy() == high
        links = _links(rows.column("band")[0].as_py(), side, minima, sets, threshold)
        copies = rows.column("copies").to_numpy()
        n = np.bincount(links[0], copies[links[1]], len(key)) + np.bincount(links[1], copies[links[0]], len(key))
        linked = n > 0
        return key[linked], key[_components(len(key), links)][linked], n[linked].astype(np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            held = yield from finish(held, last=False)
        if held is not None:
            yield from finish(held, last=True)

    def finish(table: pa.Table, last: bool):
        """Judge all complete buckets and return the rows of the one that may go on."""
        if not table.num_rows:
            return None
        numbers = np.column_stack([table.column(c).to_numpy() for c in _GROUP])
        cuts = [0, *(np.flatnonzero((np.diff(numbers, axis=0) != 0).any(axis=1)) + 1).tolist()]
        ends = [*cuts[1:], table.num_rows] if last else cuts[1:]
        found = [judge(table.slice(a, b - a).combine_chunks()) for a, b in zip(cuts, ends) if b - a > 1]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             names=["set_key", "root", "n_links"])
        return None if last else table.slice(cuts[-1])

    return compare


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``row``, ``class_id`` and ``n_links`` for each row of ``row`` (any comparable id) and ``text``.

    Texts at least ``threshold`` similar are linked, and linked texts are of one class, also
    through others; ``class_id`` is the smallest ``row`` of the class. ``n_links`` counts the
    rows linked to this one, copies included. A text without a word (null, empty, blank) is
    linked to nothing and is its own class. About one pair in 90,000 at exactly 0.8 is missed,
    fewer above. Shingles are compared by 32-bit hashes, so in a text of 20,000 words one in
    twenty times two different shingles count as one.
    """
    docs = docs.select("row", "text")
    members = cut_lineage(_sketch(docs, with_sets=False))
    sets = members.where("set_key is not null").groupBy("set_key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    banded = sets.select("set_key", "copies", "size", F.posexplode("bands").alias("band", "bucket"))
    # A large bucket is cut into blocks, and each pair of blocks is a group of its own.
    n_blocks = F.ceil(F.greatest(F.count(F.lit(1)) / _BLOCK, F.sum("size") / _BLOCK_SHINGLES)).cast("int")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), n_blocks.alias("n_blocks")).where("n > 1").drop("n")
    places = cut_lineage(banded.join(shared, "bucket"))
    wanted = broadcast_if_small(cut_lineage(places.select("set_key").distinct()))
    contents = (
        _sketch(docs, with_sets=True).join(wanted, "set_key")
        .groupBy("set_key").agg(F.first("minima").alias("minima"), F.first("shingles").alias("shingles"))
    )
    blocks = places.withColumn("side", F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    blocks = blocks.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    found = cut_lineage(
        blocks.select("set_key", "copies", "band", "side", *_GROUP).join(contents, "set_key")
        .repartition(*_GROUP).sortWithinPartitions(*_GROUP)
        .mapInArrow(_compare(threshold), "set_key long, root long, n_links long")
    )
    classes = connected_components(found, "set_key", "root")
    links = found.groupBy("set_key").agg(F.sum("n_links").alias("linked")).join(classes, "set_key")
    per_set = sets.select("set_key", "copies").join(links, "set_key", "left").select(
        "set_key", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "set_key").alias("class_key"))
    rows = members.select("row", "set_key").join(per_set, "set_key", "left")
    first = rows.where("class_key is not null").groupBy("class_key").agg(F.min("row").alias("first"))
    return rows.join(first, "class_key", "left").select(
        "row", F.coalesce("first", "row").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
