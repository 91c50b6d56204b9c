"""URL rules looked up in a sorted array of digests.

A rule is a host and the beginning of a path. Rules are kept as 64-bit digests in
ascending order, in a file that workers map into memory, beside their full strings. All
hosts and beginnings of a URL that could match are probed at once by binary search, and a
digest that is found counts only if the stored string is equal.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_opened: dict[str, tuple] = {}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def publish(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Send (verdict, host, path) rules to the executors as a file; returns its name.

    The file holds the digests, the ends of the strings and the strings, in digest order.
    A rule without a path holds for the whole host. Of rules with the same host and path, ``block`` wins. The caller's list must fit the
    driver; a list of ten million rules takes about 0.5 GB.
    """
    verdicts: dict[str, bool] = {}
    lengths = set()  # how long the paths are bounds the beginnings that a URL has to be tried with
    for verdict, host, path in rules:
        lengths.add(len(path))
        verdicts[host + path] = verdicts.get(host + path, False) or verdict == "block"
    digest = lambda rule: xxhash.xxh64_intdigest(rule.encode())
    ordered = sorted(verdicts, key=lambda rule: (digest(rule), rule))
    strings = [rule.encode() + (b"-" if verdicts[rule] else b"+") for rule in ordered]
    name = f"url-rules-{uuid.uuid4().hex}"
    with open(os.path.join(tempfile.mkdtemp(prefix="run-"), name), "wb") as f:
        np.array([len(ordered), len(lengths), *sorted(lengths)], "<u8").tofile(f)
        np.array([digest(rule) for rule in ordered], "<u8").tofile(f)
        np.cumsum([0, *map(len, strings)]).astype("<u8").tofile(f)
        f.write(b"".join(strings))
        spark_file = f.name
    spark.sparkContext.addFile(spark_file)
    return name


def _open(name: str) -> tuple:
    if name not in _opened:
        path = SparkFiles.get(name)
        n, n_lengths = np.fromfile(path, "<u8", 2).astype(int).tolist()
        numbers = np.memmap(path, "<u8", "r", shape=(2 + n_lengths + n + n + 1,))
        lengths, rest = numbers[2: 2 + n_lengths].tolist(), numbers[2 + n_lengths:]
        size = int(rest[-1])
        strings = np.memmap(path, np.uint8, "r", 8 * len(numbers), (size,)) if size else np.zeros(0, np.uint8)
        _opened[name] = (lengths, rest[:n], rest[n:], strings)
    return _opened[name]


def find(hosts: list[str], paths: list[str], name: str) -> tuple[list[str | None], list[bool]]:
    """For each URL the longest rule that fits, and whether it blocks.

    Longest is judged by the host first, then by the path.
    """
    lengths, digests, ends, strings = _open(name)
    owners, keys = [], []
    for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        labels = host.split(".")
        for k in range(len(labels)):  # the whole host first, and longer paths first
            parent = ".".join(labels[k:])
            for size in reversed(lengths):
                if parent and size <= len(path):
                    owners.append(i)
                    keys.append((parent + path[:size]).encode())
    found: list[str | None] = [None] * len(hosts)
    blocks = [False] * len(hosts)
    if not keys or not len(digests):
        return found, blocks
    probes = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
    at = np.searchsorted(digests, probes)
    hits = np.flatnonzero(digests[np.minimum(at, len(digests) - 1)] == probes)
    for k in hits.tolist():
        j, i = int(at[k]), owners[k]
        while found[i] is None and j < len(digests) and digests[j] == probes[k]:  # equal digests lie side by side
            stored = strings[int(ends[j]): int(ends[j + 1])].tobytes()
            if stored[:-1] == keys[k]:
                found[i], blocks[i] = keys[k].decode(), stored.endswith(b"-")
            j += 1
    return found, blocks


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row with a ``url``.

    A rule fits its host and all hosts below it if the path begins with the rule's. A null
    URL or one without ``://`` has an empty host and path. Where no rule fits, ``rule`` is
    null and ``verdict`` is ``otherwise``: a URL that the list does not hold.
    """
    name = publish(pages.sparkSession, rules)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, blocks = find(batch.column("host").to_pylist(), batch.column("path").to_pylist(), name)
            verdicts = [otherwise if r is None else "block" if b else "allow" for r, b in zip(found, blocks, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("page_id", "host", "path")], pa.array(found, pa.string()),
                 pa.array(verdicts, pa.string())], names=["page_id", "host", "path", "rule", "verdict"])

    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    kind = dict(pages.dtypes)["page_id"]
    return parts.mapInArrow(look_up, f"page_id {kind}, host string, path string, rule string, verdict string")
