"""Language of texts, and of the spans of mixed texts.

A model holds, per language, how likely each group of three letters is. Words get a score
per language; the scripts of their letters rule out languages that do not use them. The
best path through the words, with a penalty for each change of language, labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text_arrays as T

N_FEATURES = 1 << 15
UNKNOWN = "und"

# First code point of each range of letters and the script it belongs to.
SCRIPT_RANGES: tuple[tuple[int, str], ...] = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
    (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
    (0xD800, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))
_FIRST = np.array([first for first, _ in SCRIPT_RANGES])
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
_EXCLUDED = -20.0  # per letter of a script that the language does not use
_RAREST = np.log(1e-7)  # what is less likely counts as never seen when a text is held against its language


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    letters: np.ndarray  # language x feature: log-probabilities
    scripts: np.ndarray  # language x script: 0, or _EXCLUDED
    used: np.ndarray  # language x script: whether the language uses it
    usual: np.ndarray  # language: mean log-probability of the letters it was learned from
    unseen: np.ndarray  # language: log-probability of letters never seen


def _features(letters: np.ndarray) -> np.ndarray:
    """For each place the number of its three letters, counted from the letter before it."""
    before = np.concatenate([letters[:1] * 0, letters[:-1]])
    after = np.concatenate([letters[1:], letters[:1] * 0])
    mixed = (before * np.uint32(0x9E3779B1) + letters * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int32)


def _scripts(letters: np.ndarray) -> np.ndarray:
    return _SCRIPT[np.searchsorted(_FIRST, letters, side="right") - 1]


def fit(texts: DataFrame, script_share: float = 0.01, smoothing: float = 0.5) -> Model:
    """Learn from all rows of ``text`` and ``lang``; rows without either are left out.

    Tasks send one count per language and feature, so what reaches the driver is bounded
    by the number of languages. A language uses a script if at least ``script_share`` of its
    letters belong to it. Without any usable row the model has no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in T.slices(batches, 250_000):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            points, starts = T.code_points(T.texts_of(batch))
            letters = T.lower_letters(points)
            at = np.flatnonzero(letters)
            feature, script = _features(letters)[at], N_FEATURES + _scripts(letters[at])
            owner = np.searchsorted(starts, at, side="right") - 1
            for lang in set(langs):
                mine = (langs == lang)[owner]
                both = np.concatenate([feature[mine], script[mine]])
                found = np.bincount(both, minlength=N_FEATURES + len(SCRIPTS))
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(at), "feature": at.astype(np.int32), "n": found[at].astype(np.int64)}
            )

    rows = (
        texts.select("text", "lang").where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, feature int, n long")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.zeros((len(languages), N_FEATURES + len(SCRIPTS)))
    if languages:
        counts[np.searchsorted(languages, rows["lang"]), rows["feature"]] = rows["n"]
    seen, scripts = counts[:, :N_FEATURES] + smoothing, counts[:, N_FEATURES:]
    used = scripts >= script_share * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    narrowed = np.where(used | ~used.any(axis=0), 0.0, _EXCLUDED)  # a script nobody uses rules nobody out
    letters = np.log(seen / seen.sum(axis=1, keepdims=True))
    unseen = np.maximum(np.log(smoothing / seen.sum(axis=1)), _RAREST)
    usual = (counts[:, :N_FEATURES] * np.maximum(letters, unseen[:, None])).sum(axis=1) / np.maximum(scripts.sum(axis=1), 1)
    return Model(languages, letters.astype(np.float32), narrowed, used, usual, unseen)


def _best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """For each text (words x languages) the labels of the best path; texts advance side by side."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(scores)
    while order:
        size = len(scores[order[0]])
        group = [i for i in order if 2 * len(scores[i]) >= size][: max(1, 2_000_000 // max(size, 1))]
        order = order[len(group):]
        n_langs = scores[group[0]].shape[1]
        padded = np.zeros((size, len(group), n_langs))
        for k, i in enumerate(group):
            padded[: len(scores[i]), k] = scores[i]
        came_from = np.zeros((size, len(group), n_langs), np.int16)
        best, stay, rows = padded[0], np.arange(n_langs), np.arange(len(group))
        for t in range(1, size):
            top = best.argmax(axis=1)
            switched = (best[rows, top] - penalty)[:, None]
            moves = switched > best
            came_from[t] = np.where(moves, top[:, None], stay)
            best = np.where(moves, switched, best) + padded[t]
        path = np.zeros((size, len(group)), np.int64)
        path[-1] = best.argmax(axis=1)
        for t in range(size - 1, 0, -1):
            path[t - 1] = came_from[t, rows, path[t]]
        for k, i in enumerate(group):
            out[i] = path[: len(scores[i]), k]
    return out


def _label(texts: list[str], model: Model, penalty: float) -> list[tuple[str, float, list[dict]]]:
    """Language, share of letters and spans (characters from, to) of each text."""
    points, starts = T.code_points(texts)
    letters = T.lower_letters(points)
    begin, end = T.runs(letters > 0)
    at, script = _features(letters), _scripts(letters)
    at_end = np.empty((len(begin), len(model.languages)))
    at_begin = np.empty_like(at_end)
    for k in range(len(model.languages)):
        gained = np.zeros(len(points) + 1)
        np.cumsum(np.where(letters > 0, model.letters[k][at] + model.scripts[k][script], 0), out=gained[1:])
        at_end[:, k], at_begin[:, k] = gained[end], gained[begin]
    word_scores = at_end - at_begin
    first = np.searchsorted(begin, starts)
    out: list = [(UNKNOWN, 0.0, [])] * len(texts)
    mixed = []
    for i in range(len(texts)):
        words = slice(first[i], first[i + 1])
        if first[i] == first[i + 1] or not model.languages:
            continue
        gained = np.cumsum(word_scores[words], axis=0)
        lead = gained - gained[:, [gained[-1].argmax()]]
        low = np.minimum(np.minimum.accumulate(lead, axis=0), 0)
        if (lead - low).max() > penalty:  # a stretch exists where a change of language may pay
            mixed.append(i)
        else:
            a, b = int(begin[words][0] - starts[i]), int(end[words][-1] - starts[i])
            lang = model.languages[gained[-1].argmax()]
            out[i] = (lang, 1.0, [{"lang": lang, "begin": a, "end": b}])
    paths = _best_paths([word_scores[first[i]: first[i + 1]] for i in mixed], penalty)
    for i, path in zip(mixed, paths, strict=True):
        b, e = begin[first[i]: first[i + 1]] - starts[i], end[first[i]: first[i + 1]] - starts[i]
        share = np.bincount(path, weights=e - b, minlength=len(model.languages)) / (e - b).sum()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
        spans = [{"lang": model.languages[path[x]], "begin": int(b[x]), "end": int(e[y - 1])}
                 for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
        out[i] = (model.languages[share.argmax()], float(share.max()), spans)
    return out


def _likeness(texts: list[str], langs: list[str], model: Model) -> np.ndarray:
    """How much each text is like those its language was learned from: 1 as they are, 0 if nothing was ever seen."""
    out = np.zeros(len(texts))
    if not model.languages:
        return out
    points, starts = T.code_points(texts)
    letters = T.lower_letters(points)
    at = np.flatnonzero(letters)
    owner = np.searchsorted(starts, at, side="right") - 1
    number = np.array([model.languages.index(x) if x != UNKNOWN else 0 for x in langs])
    lang = number[owner]
    gained = np.maximum(model.letters[lang, _features(letters)[at]] - model.unseen[lang], 0)
    gained *= model.used[lang, _scripts(letters[at])]
    n = np.bincount(owner, minlength=len(texts))
    span = np.maximum(model.usual - model.unseen, 1e-9)[number]
    return np.bincount(owner, weights=gained, minlength=len(texts)) / np.maximum(n, 1) / span


def identify(docs: DataFrame, model: Model, penalty: float = 12.0, keep: tuple[str, ...] = ("doc_id",),
             likeness: bool = False) -> DataFrame:
    """Columns ``keep``, then ``lang_pred``, ``score`` (its share of the letters) and ``spans``.

    ``penalty`` is what a change of language must gain, in log-likelihood. A text that is
    null or has no letter gets ``und``, score 0 and no span, and so does every text if the
    model knows no language. One row comes out for each that goes in. With ``likeness`` a
    column of that name tells how well the text fits its language: about 1 for texts like
    those learned from, near 0 for other languages and scripts.
    """
    types = dict(docs.select(*keep).dtypes)
    named = ", ".join(f"k{i} {types[c]}" for i, c in enumerate(keep))
    schema = f"{named}, lang_pred string, score double, spans array<struct<lang:string, begin:int, end:int>>"
    schema += ", likeness double" if likeness else ""
    more = ("likeness",) if likeness else ()
    spans = pa.list_(pa.struct([("lang", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, 250_000):
            texts = T.texts_of(batch)
            found = _label(texts, model, penalty)
            fits = [pa.array(_likeness(texts, [x[0] for x in found], model))] if likeness else []
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f"k{i}") for i in range(len(keep))], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], spans), *fits],
                names=[*[f"k{i}" for i in range(len(keep))], "lang_pred", "score", "spans", *more],
            )

    rows = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], "text").mapInArrow(label, schema)
    return rows.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "lang_pred", "score", "spans", *more)
