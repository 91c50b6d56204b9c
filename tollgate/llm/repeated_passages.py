"""Passages that occur more than once anywhere in a corpus, found with sparse suffix arrays.

Every stretch of ``min_length`` bytes has one anchor: the place in it whose following bytes
have the smallest hash. Equal stretches have equal anchors, so only anchors whose bytes
recur are looked at, with the stretches around them. Suffixes that begin at recurring
anchors are sorted; a scan with a stack over their common prefixes walks the tree of prefix
intervals, and the text to the left tells which suffixes of an interval continue alike:
together they are the maximal repeats, with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.sizing import broadcast_if_small
from tollgate.llm import text_arrays as T
from tollgate.session import cut_lineage

ANCHOR = 32  # bytes hashed at each place
MAX_SUFFIXES = 100_000  # of one anchor in one task (about 30 MB); larger groups are split by stretch
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_LOW = _U(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(29))) * _U(_BASE)
    return x ^ (x >> _U(32))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, at least n of each."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([[_U(1)], np.cumprod(np.full(n, b, _U))]) for b in (_BASE, inverse))


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, 256, _U)


def anchors(texts: list[bytes], min_length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor's hash, stretch's hash, first and last start, and anchor of each stretch.

    A stretch joins the starts of neighbouring windows of ``min_length`` with the same anchor;
    it covers the bytes from the first start to the end of the last window.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if sizes.max(initial=0) < min_length:
        return (np.zeros(0, np.int64),) * 6
    n = len(data)
    power, inverse = (p[: n + 1] for p in _powers(1 << max(19, n.bit_length())))
    total = np.zeros(n + 1, _U)
    np.cumsum(_byte_values()[data] * power[:n], out=total[1:])
    spot = _mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[: n + 1 - ANCHOR])
    least = (spot & ~_LOW) | np.arange(len(spot), dtype=_U)
    width, reach = min_length - ANCHOR + 1, 1
    while reach < width:  # the least of ever wider windows
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    ends = np.cumsum(sizes)
    room = np.maximum(sizes - min_length + 1, 0)  # starts of whole windows in each text
    text = np.repeat(np.arange(len(texts)), room)
    start = np.arange(room.sum()) + np.repeat(ends - sizes - np.cumsum(room) + room, room)
    at = (least[start] & _LOW).astype(np.int64)
    cut = np.flatnonzero(np.diff(at, prepend=-1))
    first, last, at, text = start[cut], start[np.append(cut[1:], len(start)) - 1], at[cut], text[cut]
    stretch = (total[last + min_length] - total[first]) * inverse[first]
    stretch = _mix(stretch + _mix((last - first).astype(_U) * _U(1 << 20) + (at - first).astype(_U)))
    begin = (ends - sizes)[text]
    return text, spot[at].view(np.int64), stretch.view(np.int64), first - begin, last - begin, at - begin


def _stretches(docs: DataFrame, min_length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 250_000):
            text, *found = anchors([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()], min_length)
            anchor, stretch, first, last, at = found
            place = (first << 32) | ((at - first) << 16) | (last - first)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(text)), *map(pa.array, (anchor, stretch, place))],
                                             names=["row", "anchor", "stretch", "place"])

    return docs.mapInArrow(find, "row long, anchor long, stretch long, place long")


def _placed(place: Column) -> tuple[Column, Column, Column]:
    """First and last start and anchor of a stretch; shuffled as one number."""
    first = F.shiftright(place, 32)
    return first, first + place.bitwiseAND(0xFFFF), first + F.shiftright(place, 16).bitwiseAND(0xFFFF)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each prefix interval, from the common prefixes of neighbours.

    ``common[k]`` belongs to suffixes k and k + 1 of the sorted order.
    """
    stack: list[tuple[int, int]] = []
    for k, length in enumerate([*common, -1]):
        first = k
        while stack and stack[-1][0] > length:
            deeper, first = stack.pop()
            yield deeper, first, k
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(lefts: list[bytes], rights: list[bytes], min_length: int) -> Iterator[tuple[int, int, list[int]]]:
    """(bytes before, bytes after the anchor, suffixes) of each maximal repeat, all occurrences included.

    ``rights`` are suffixes from their anchors on, in sorted order; ``lefts`` the bytes before
    them, backwards. An interval's suffixes share what follows; sorted by what precedes, they
    fall into intervals once more. Such a group is a repeat that no common byte extends to the
    left, and unless all of it lies in one deeper interval, none to the right either.
    """
    below = [-1] * len(rights)  # the last interval seen around each suffix
    for number, (after, first, last) in enumerate(intervals([_common(a, b) for a, b in zip(rights, rights[1:])])):
        need = max(min_length - after, 0)
        group = sorted((k for k in range(first, last + 1) if len(lefts[k]) >= need), key=lefts.__getitem__)
        for before, a, b in intervals([_common(lefts[a], lefts[b]) for a, b in zip(group, group[1:])]):
            if before >= need and (below[group[a]] < 0 or any(below[k] != below[group[a]] for k in group[a: b + 1])):
                yield before, after, group[a: b + 1]
        below[first: last + 1] = [number] * (last + 1 - first)


def _scan(min_length: int, nested: bool):
    """Go through sorted suffixes anchor by anchor; a stretch with copies counts as two suffixes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("anchor", "stretch", "copied", "left", "right")
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        out: list[tuple[int, ...]] = []
        for anchor, own in groupby(rows, itemgetter(0)):
            # The second of two copies has no stretch, as its place is told by the first.
            own = [(s, left, right) for _, stretch, copied, left, right in own for s in ((stretch, None) if copied else (stretch,))]
            stretches, lefts, rights = zip(*own, strict=True)
            reach = [-1] * len(own)  # longer repeats come first
            for number, (before, after, group) in enumerate(maximal_repeats(lefts, rights, min_length)):
                for k in group:
                    if stretches[k] is not None and (nested or before > reach[k]):
                        reach[k] = before
                        out.append((anchor, stretches[k], number, before, after))
                if len(out) > 100_000:
                    yield _as_batch(out)
                    out = []
        yield _as_batch(out)

    def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "stretch", "number", "before", "after"])

    return scan


def _suffixes(docs: DataFrame, places: DataFrame, min_length: int) -> DataFrame:
    """The bytes around one occurrence of each stretch of ``places``."""
    first, last, at = (c.alias(n) for c, n in zip(_placed(F.col("place")), ("first", "last", "at"), strict=True))
    per_row = places.groupBy("row").agg(F.collect_list(F.struct("anchor", "stretch", "copied", first, last, at)).alias("places"))
    rows = cut_lineage(per_row)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 250_000):
            out: dict[str, list] = {c: [] for c in ("anchor", "stretch", "copied", "left", "right")}
            for text, own in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places").to_pylist(), strict=True):
                for p in own:
                    for c in ("anchor", "stretch", "copied"):
                        out[c].append(p[c])
                    out["left"].append(text[p["first"]: p["at"]][::-1])
                    out["right"].append(text[p["at"]: p["last"] + min_length])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("anchor", pa.int64()), ("stretch", pa.int64()), ("copied", pa.bool_()), ("left", pa.binary()), ("right", pa.binary())]))

    wanted = docs.join(broadcast_if_small(rows.select("row")), "row", "left_semi").dropDuplicates(["row"])
    return wanted.join(rows, "row").select("text", "places").mapInArrow(
        cut, "anchor long, stretch long, copied boolean, left binary, right binary")


def repeats(docs: DataFrame, min_length: int = 200, max_suffixes: int = MAX_SUFFIXES, nested: bool = True) -> DataFrame:
    """All repeats of at least ``min_length`` bytes: ``repeat``, an id, with ``row``, ``begin`` and ``end`` of each occurrence.

    ``docs`` has ``row``, a 64-bit id that only equal texts may share, and ``text``. A repeat is
    maximal within its stretch: no byte that all its occurrences share could be added. One that
    is longer than a stretch comes as several that overlap. Without ``nested``, places inside a
    longer repeat around the same anchor are left out. Anchors with more than ``max_suffixes``
    different surroundings give repeats of just ``min_length`` bytes that cover the same places.
    """
    docs = docs.select("row", "text")
    stretches = _stretches(docs, min_length)
    # Written, so that the join below may split the rows of a very common anchor.
    recurring = cut_lineage(
        stretches.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b"))
        .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike"))
    )
    found = cut_lineage(stretches.join(recurring, "anchor"))
    mixed = found.where("not alike")
    # Of equal stretches one stands for all.
    kinds = cut_lineage(
        mixed.groupBy("anchor", "stretch")
        .agg((F.count(F.lit(1)) > 1).alias("copied"), F.min(F.struct("row", "place")).alias("one")))
    ones = kinds.select("anchor", "stretch", "copied", "one.*")
    crowded = cut_lineage(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_suffixes))
    if crowded.isEmpty():
        pieces = _sorted_repeats(_suffixes(docs, ones, min_length), min_length, nested)
    else:
        pieces = _sorted_repeats(_suffixes(docs, ones.join(crowded, "anchor", "left_anti"), min_length), min_length, nested)
        pieces = pieces.unionByName(_windows(_suffixes(docs, ones.join(crowded, "anchor", "left_semi"), min_length), min_length))
    parts = mixed.join(pieces, ["anchor", "stretch"])
    first, last, at = _placed(F.col("place"))
    repeat = F.xxhash64("anchor", "number").alias("repeat")
    return parts.select(repeat, "row", (at - F.col("before")).alias("begin"), (at + F.col("after")).alias("end")).unionByName(
        found.where("alike").select(F.col("stretch").alias("repeat"), "row", first.alias("begin"), (last + min_length).alias("end")))


def occurrences(docs: DataFrame, min_length: int = 200, max_suffixes: int = MAX_SUFFIXES) -> DataFrame:
    """``row``, ``begin`` and ``end`` (bytes) of what occurs elsewhere too, at least ``min_length`` long.

    Spans may overlap; see ``repeats``.
    """
    return repeats(docs, min_length, max_suffixes, nested=False).select("row", "begin", "end")


def _sorted_repeats(suffixes: DataFrame, min_length: int, nested: bool) -> DataFrame:
    """Sort the suffixes of each anchor and scan them for repeats."""
    return (
        suffixes.repartition("anchor").sortWithinPartitions("anchor", "right")
        .mapInArrow(_scan(min_length, nested), "anchor long, stretch long, number long, before long, after long")
    )


def _windows(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Repeated windows where an anchor has more stretches than a task should hold.

    Each window of a stretch is counted by two hashes of its bytes; partial counts meet, never
    the stretches themselves.
    """
    size = F.length("left") + F.length("right") - min_length
    rows = suffixes.select("anchor", "stretch", "copied", "left", "right", F.explode(F.sequence(F.lit(0), size)).alias("k"))
    before = F.length("left") - F.col("k")  # bytes of the window before the anchor
    # ``left`` runs backwards, so the part next to the anchor is its beginning.
    near, far = F.substring("left", F.lit(1), before), F.substring("right", F.lit(1), min_length - before)
    rows = rows.select("anchor", "stretch", "copied", before.cast("long").alias("before"),
                       F.xxhash64(near, far).alias("x"), F.xxhash64(F.lit(1), near, far).alias("y"))
    keys = ["before", "x", "y"]
    twice = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("copied").alias("c")).where("n > 1 or c").select(*keys)
    return rows.join(twice, keys).select(
        "anchor", "stretch", F.col("x").alias("number"), "before", (min_length - F.col("before")).alias("after"))


def without_repeats(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_length: int = 200,
                    as_text: bool = False) -> DataFrame:
    """Each row's ``keep`` columns, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``as_text``, ``kept`` is a string, without the characters that a cut went through.

    Every byte of a passage of ``min_length`` bytes that also starts anywhere else, in this text
    or another, is removed, in all places. A null text counts as empty. Rows with equal texts
    lose all passages long enough, so deduplicate whole documents first to keep one of them.
    """
    row = F.xxhash64(*keep, "text")
    texts = docs.select(row.alias("row"), "text")
    spans = (
        occurrences(texts, min_length).groupBy("row")
        .agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    )
    rows = docs.select(row.alias("row"), F.col("text").alias("t"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)])
    rows = rows.join(spans, "row", "left").drop("row")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 500_000, "t"):
            kept, sizes = [], []
            for text, own in zip(batch.column("t").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                text, rest, at, n_spans = text or b"", [], 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in own or ()):
                    if begin > at or n_spans == 0:
                        n_spans += 1
                        rest.append(text[at:begin])
                    at = max(at, end)
                kept.append(b"".join([*rest, text[at:]]))
                sizes.append((len(text), len(text) - len(kept[-1]), n_spans))
            numbers = np.array(sizes, np.int64).reshape(-1, 3)
            left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f"k{i}") for i in range(len(keep))], left, *[pa.array(c) for c in numbers.T]],
                names=[*[f"k{i}" for i in range(len(keep))], "kept", "n_bytes", "n_removed", "n_spans"])

    types = dict(docs.dtypes)
    schema = ", ".join(f"k{i} {types[c]}" for i, c in enumerate(keep))
    return rows.mapInArrow(remove, f"{schema}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long").withColumnsRenamed(
        {f"k{i}": c for i, c in enumerate(keep)})
