"""Packing tokenized texts into training sequences of a fixed length.

A text that is longer than a sequence is cut into full sequences and one shorter first
piece. The pieces that do not fill a sequence are packed best-two-fit: greedily, then the
smallest piece of a sequence gives way to two others that fill the gap better.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import text_arrays as T
from tollgate.session import cut_lineage

# How a byte-level tokenizer cuts a text before it joins letters; the last two cases differ
# only where blanks follow each other, and the shorter pattern is read faster.
_CUTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|"""
_BLANKS = (r"\s+(?!\S)|\s+", r"\s+")
_TWO_BLANKS = re.compile(r"\s\s")
_MAX_RUNS = 4_096  # of one partition; keeps sequence numbers within 63 bits
_loaded: dict[str, Callable[[str], list[int]]] = {}


def _encoder(data: bytes) -> Callable[[str], list[int]]:
    """Token ids of a text by the tokenizer file ``data``.

    A byte-level BPE whose ids follow its merges runs in ``tiktoken``, which gives the same
    ids in a fraction of the time. Any other tokenizer, and a text that holds one of the
    file's added tokens, is left to ``tokenizers``.
    """
    from tokenizers import Tokenizer

    whole = Tokenizer.from_buffer(data)
    file = json.loads(data)
    model, added = file["model"], [t["content"] for t in file["added_tokens"]]
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    vocab = model.get("vocab", {})
    vocab = {t: i for t, i in vocab.items() if t not in added} if isinstance(vocab, dict) else {}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", ())]
    in_order = [vocab.get(t) for t in merged] == list(range(256, 256 + len(merged))) and len(vocab) == 256 + len(merged)
    if not in_order or file["normalizer"] or not usual.items() <= (file["pre_tokenizer"] or {}).items():
        return lambda text: whole.encode(text, add_special_tokens=False).ids

    import tiktoken

    # Printable bytes stand for themselves in the file, the others for letters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printable))}
    ranks = {bytes(byte_of[ch] for ch in token): i for token, i in vocab.items()}
    exact, short = (tiktoken.Encoding(f"bytes-{k}", pat_str=_CUTS + end, mergeable_ranks=ranks, special_tokens={})
                    for k, end in enumerate(_BLANKS))

    def encode(text: str) -> list[int]:
        if any(t in text for t in added):
            return whole.encode(text, add_special_tokens=False).ids
        return (exact if _TWO_BLANKS.search(text) else short).encode_ordinary(text)

    return encode


def encode(texts: list[str], data: bytes) -> list[bytes]:
    """Token ids of each text, as little-endian 32-bit numbers."""
    name = hashlib.sha256(data).hexdigest()
    if name not in _loaded:  # once per worker process
        _loaded[name] = _encoder(data)
    return [np.array(_loaded[name](t), "<u4").tobytes() for t in texts]


def token_count(spark: SparkSession, tokenizer_file: str) -> Callable[[str], Column]:
    """A function of a column's name that gives the number of tokens in each text; none in a null one."""
    with open(tokenizer_file, "rb") as f:
        data_sent = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(i, 256).to_pylist() for i in range(0, len(texts), 256))
        return pa.array([len(ids) // 4 for part in parts for ids in encode([t or "" for t in part], data_sent.value)], pa.int64())

    return count


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the pieces of each text.

    Each text's ids are followed by ``end_id``; a null or empty text is that id alone.
    """
    with open(tokenizer_file, "rb") as f:
        data = f.read()
    data_sent = docs.sparkSession.sparkContext.broadcast(data)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            doc, piece, start, size, crc = [], [], [], [], []
            for i, ids in enumerate(encode(T.texts_of(batch), data_sent.value)):
                ids += end
                n = len(ids) // 4
                first = n % length or length
                for k, at in enumerate([0, *range(first, n, length)]):
                    to = first if k == 0 else at + length
                    doc.append(i)
                    piece.append(k)
                    start.append(at)
                    size.append(to - at)
                    crc.append(zlib.crc32(ids[4 * at: 4 * to]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_two_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``sizes``; every size is at most ``capacity``.

    Each bin takes the largest piece that fits until none does. If a gap is left, its
    smallest piece is exchanged for the two waiting pieces that fill the widened gap best.
    """
    waiting: dict[int, list[int]] = {}
    for i, size in enumerate(sizes):
        waiting.setdefault(size, []).append(i)
    present = sorted(waiting)  # at most ``capacity`` different sizes

    def take(size: int) -> int:
        i = waiting[size].pop()
        if not waiting[size]:
            del present[bisect_right(present, size) - 1]
        return i

    def put_back(i: int) -> None:
        if not waiting[sizes[i]]:
            insort(present, sizes[i])
        waiting[sizes[i]].append(i)

    bins = []
    while present:
        content, gap = [], capacity
        while present and present[0] <= gap:
            content.append(take(present[bisect_right(present, gap) - 1]))
            gap -= sizes[content[-1]]
        if gap and len(present) > 0:
            smallest = sizes[content[-1]]
            room, best = gap + smallest, (smallest, 0, 0)
            high = bisect_right(present, room) - 1
            low = 0
            while low <= high and best[0] < room:  # both ends move towards each other
                a, b = present[low], present[high]
                if a + b > room:
                    high -= 1
                    continue
                if (low != high or len(waiting[a]) > 1) and a + b > best[0]:
                    best = (a + b, a, b)
                low += 1
            if best[1]:
                put_back(content.pop())
                content += [take(best[2]), take(best[1])]
        bins.append(content)
    return bins


def _packed(pieces: pa.Table, length: int) -> pa.Table:
    """One group's pieces, sequence by sequence."""
    bins = best_two_fit(pieces.column("length").to_pylist(), length)
    order = np.array([i for content in bins for i in content])
    counts = np.array([len(content) for content in bins])
    sizes = pieces.column("length").to_numpy()[order]
    before = np.cumsum(sizes) - sizes
    offset = before - np.repeat(before[np.cumsum(counts) - counts], counts)
    # The group's number stands in front, so that groups never share a sequence.
    number = pieces.column("part")[0].as_py() * (1 << 32) + np.repeat(np.arange(len(bins)), counts)
    packed = pieces.drop_columns(["part"]).take(pa.array(order))
    return packed.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))


def pack(pieces: DataFrame, length: int = 1024, per_task: int = 100_000, in_order: bool = False) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).

    Pieces are dealt at random to groups of about ``per_task`` that are packed apart, so a
    group wastes one partly filled sequence at most; full pieces need no packing. With
    ``in_order`` a group is a run of up to ``per_task`` rows of one partition instead, so that
    a sequence holds pieces that lay near each other.
    """
    pieces = cut_lineage(pieces)
    n_groups = max(1, round(pieces.where(F.col("length") < length).count() / per_task))
    columns = [f.name for f in pieces.schema]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    part = F.pmod(F.xxhash64("doc_id", "ids_crc32", "piece"), F.lit(n_groups)).cast("long")
    if in_order:
        # The number holds the partition above its 33rd bit and the place in it below.
        number = F.monotonically_increasing_id()
        part = F.shiftright(number, 33) * _MAX_RUNS + F.floor(number.bitwiseAND((1 << 33) - 1) / per_task)
    short = (
        pieces.withColumn("part", part).where(F.col("length") < length)
        .groupBy("part").applyInArrow(lambda table: _packed(table, length), f"{types}, sequence_id long, offset long")
    )
    full = pieces.where(F.col("length") >= length).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.unionByName(full)
