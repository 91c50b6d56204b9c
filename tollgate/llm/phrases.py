"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are mined by a sample and a border. The sample proposes phrases. A pass over
all texts counts every phrase whose two parts (all words but the last, all but the first) are
proposed: these are the proposals and their border, the phrases just beyond them. It counts them
by fingerprints, which take little room. A second pass spells out the frequent ones and counts
them word for word; where a phrase of the border turned out frequent, it goes on to all that
lies beyond it, so that nothing is left to look for. The sample decides how much work is done,
never the result.

Tasks know phrases by a fixed number of bits, so that what they are sent does not grow with
the corpus. A phrase that shares its bit with another one is counted for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm import text_arrays as T
from tollgate.session import cut_lineage

_SLOT_BITS = 25  # 4 MB of bits
_SLICE = 3_000_000  # bytes of text whose phrases are counted at once
_U = np.uint64

_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: blank, 2: end of a piece
_KIND[[32, 9]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Of each word of all texts: the number of its text and of its piece, and its letters."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = _KIND[raw]
    begin, end = T.runs(kind == 0)
    offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int64)
    letters = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[kind == 0]])])
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return np.searchsorted(text_ends, begin, "right"), np.searchsorted(np.flatnonzero(kind == 2), begin), letters.dictionary_encode()


def _counts(batch: pa.RecordBatch, longest: int, known: np.ndarray, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Occurrences in a batch of the phrases both parts of which are ``known``, one length after the other.

    They are counted by fingerprint; given the ``frequent`` ones among them, these are spelled
    out, together with the phrases beyond them that were not counted before.
    """
    text, piece, letters = _words([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
    if not len(piece):
        return
    langs = batch.column("lang").dictionary_encode()
    of_text = langs.indices.to_numpy()
    n_letters = len(letters.dictionary)
    # Phrases are numbered within the batch. A number stands for language and words, so nothing is mixed up.
    word, different = pd.factorize(of_text[text] * np.int64(n_letters) + letters.indices.to_numpy())
    lang, words = different // n_letters, letters.dictionary.take(pa.array(different % n_letters))
    names = [x.encode() + b"\0" for x in langs.dictionary.to_pylist()]
    word_hash = np.array([xxhash.xxh3_64_intdigest(names[i] + w) for i, w in zip(lang.tolist(), words.to_pylist(), strict=True)], _U)
    code, n, name, hashes, counted = word, np.bincount(word), words, word_hash, np.ones(len(different), bool)

    def spelled(n_words: int, lang: np.ndarray, name: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), pa.array(np.full(len(n), n_words, np.int32)), name.cast(pa.binary()).view(pa.string()), pa.array(n)],
            names=["lang", "n_words", "phrase", "n"])

    if frequent is not None:
        total = np.bincount(lang, n, len(names)).astype(np.int64)
        yield spelled(0, np.arange(len(names)), pa.array([b""] * len(names), pa.large_binary()), total)
    for k in range(1, longest + 1):
        is_known = _has(known, hashes)
        if frequent is None:
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["print", "n"])
            goes_on = is_known
        else:
            goes_on = _has(frequent, hashes) | ~counted
            some = np.flatnonzero(goes_on)
            yield spelled(k, lang[some], name.take(pa.array(some)), n[some])
        if k == longest:
            return
        goes_on = np.append(goes_on, False)  # the last is for places where no phrase was counted
        at = np.flatnonzero(goes_on[code[:-1]] & goes_on[code[1:]] & (piece[: len(code) - 1] == piece[k:]))
        if not len(at):
            return
        found, different = pd.factorize(code[at] * np.int64(len(word_hash)) + word[at + k])
        n, head, last = np.bincount(found), different // len(word_hash), different % len(word_hash)
        if frequent is not None:
            first = np.empty(len(different), np.int64)
            first[found[::-1]] = at[::-1]
            was_known = counted & is_known
            counted = was_known[code[first]] & was_known[code[first + 1]]
            name = pc.binary_join_element_wise(name.take(pa.array(head)), words.take(pa.array(last)), pa.scalar(b" ", pa.large_binary()))
        hashes = (hashes[head] ^ (hashes[head] >> _U(29))) * _U(0x9E3779B97F4A7C15) + word_hash[last]
        hashes = (hashes ^ (hashes >> _U(32))) * _U(0xD6E8FEB86659FD93)
        lang = lang[head]
        code = np.full(len(code) - 1, -1)
        code[at] = found


def _added_up(counts: Iterator[pa.RecordBatch], most: int = 600_000) -> Iterator[pa.RecordBatch]:
    """The same counts with those of equal phrases added up, as far as ``most`` rows in memory go."""
    held: list[pa.RecordBatch] = []
    for rows in counts:
        held.append(rows)
        if sum(r.num_rows for r in held) > most:
            held = _sums(held)
            if sum(r.num_rows for r in held) > most / 2:
                yield from held
                held = []
    yield from _sums(held)


def _sums(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    names = counts[0].schema.names
    sums = pa.Table.from_batches(counts).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
    return sums.select([*names[:-1], "n_sum"]).rename_columns(names).to_batches()


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> _U(64 - _SLOT_BITS)
    return (bits[slot >> _U(6)] >> (slot & _U(63))) & _U(1) == 1


def _counted(docs: DataFrame, longest: int, known: np.ndarray, frequent: np.ndarray | None = None) -> DataFrame:
    """Counts over all texts, by fingerprint (``print``) or spelled out (``lang``, ``n_words``, ``phrase``)."""
    sent = docs.sparkSession.sparkContext.broadcast((known, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (rows for batch in T.slices(batches, _SLICE) for rows in _counts(batch, longest, *sent.value))
        # Most fingerprints of a slice are new, but frequent phrases are the same in each.
        return counts if frequent is None else _added_up(counts)

    by = ["print"] if frequent is None else ["lang", "n_words", "phrase"]
    schema = "print long, n long" if frequent is None else "lang string, n_words int, phrase string, n long"
    return docs.mapInArrow(count, schema).groupBy(*by).agg(F.sum("n").alias("n"))


def _frequent(docs: DataFrame, least: float, longest: int, known: np.ndarray) -> np.ndarray:
    """The bits of all phrases counted ``least`` times; 4 MB reach the driver at most, however many there are."""
    slot = F.shiftrightunsigned("print", 64 - _SLOT_BITS)
    often = _counted(docs, longest, known).where(F.col("n") >= least).select(F.shiftright(slot, 6).alias("i"), slot.alias("slot"))
    rows = often.groupBy("i").agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(2 ** (_SLOT_BITS - 6), _U)
    out[rows["i"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(_U)
    return out


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, sample: float = 1 / 16) -> DataFrame:
    """``lang``, ``n_words``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). A text is cut into pieces at
    ``.,;:!?`` and line breaks, a piece into words at blanks and tabs; A to Z are lower-cased.
    All occurrences within a piece count, overlapping ones too, and so does every repeated row.
    Each language also has a row with ``n_words`` 0 that gives the number of all its words.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    drawn = cut_lineage(docs.sample(sample, seed=11))
    proposed = np.zeros(2 ** (_SLOT_BITS - 6), _U)
    for _ in range(longest):  # each pass over the sample finds phrases a word longer
        before, proposed = proposed, _frequent(drawn, max(2.0, 0.6 * least * sample), longest, proposed)
        if (before == proposed).all():
            break
    frequent = _frequent(docs, least, longest, proposed)
    return cut_lineage(_counted(docs, longest, proposed, frequent).where((F.col("n") >= least) | (F.col("n_words") == 0)))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more of each language, by how far they exceed chance.

    Cut in two, a phrase that occurs ``a`` times has parts that occur ``l`` and ``r`` times; among
    ``n`` words its score is 1000 * a * n / (l * r), rounded down, at the cut where that is least (the first of equals).
    A phrase is left out if a longer one that holds it occurs at least ``share`` hundredths as often.
    Ties go to the more frequent phrase, then to the first in byte order.
    """
    counts = frequent_phrases(docs, least, longest)
    phrases = counts.where("n_words >= 2").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    # What a longer phrase covers, one a single word longer covers too: it is at least as frequent.
    inner = F.explode(F.array(F.array_join(F.slice(words, 1, F.col("n_words") - 1), " "), F.array_join(F.slice(words, 2, F.col("n_words") - 1), " ")))
    longer = phrases.where("n_words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True)))
    cuts = kept.select("lang", "phrase", "a", "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("n_words")), " ").alias("right"))

    def part(name: str, n: str) -> DataFrame:
        return counts.where("n_words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))

    totals = counts.where("n_words = 0").select("lang", "n")  # one row a language
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = "cast(1000 * cast(a as decimal(19)) * cast(n as decimal(19)) as decimal(38)) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("at"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "at.l", "at.r", "n", "at.score")
