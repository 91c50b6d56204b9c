"""Texts of an Arrow batch as arrays of code points, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Past the last letter of Unicode's supplementary planes; later code points count as no letter.
_TABLE_SIZE = 0x33480


def slices(batches: Iterable[pa.RecordBatch], limit: int = 2_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            yield batch.slice(begin, end - begin)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts as strings; a null is an empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, a line break after each; and where each text begins, plus the end."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1, out=starts[1:])
    return points, starts


@cache
def _lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(_TABLE_SIZE + 1, np.uint32)
    for c in range(_TABLE_SIZE):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def lower_letters(points: np.ndarray) -> np.ndarray:
    """Letters in lower case, everything else as 0."""
    return _lower_letters()[np.minimum(points, _TABLE_SIZE)]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values; the last value must be false."""
    edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=np.int8(0)))
    return edges[0::2], edges[1::2]
