"""Toxicity scores from a learned lexicon, found in spite of misspelling, and its context.

Labelled texts yield terms (whole words and stems) that mark abuse. A trie of the terms,
walked together with a Levenshtein automaton of one edit, becomes one transition table
that reads all words of a batch side by side. A sign inside a word ("vi1lain") is an edit
too. A term in quotation counts apart from one that is used, and a logistic model turns
both sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import text_arrays as T
from tollgate.session import cut_lineage

TABLE_TERMS = 200  # of one transition table; more terms take several
_MIN_STEM, _MAX_STEM, _MIN_FUZZY = 4, 9, 5
_EDITED_SHARE = 0.5  # of a term's weight, for its misspellings, as long as no text shows what they mean
_TRUST = 10  # texts with misspellings that count as much as this assumption
_CONTEXT = 60  # characters on each side of a term
_BLANK = np.array([chr(c).isspace() for c in range(0x3002)])  # the last one is no blank, nor is any later code point
_SIGN = " "  # stands for any character that is no letter
# Quotation marks; one between two letters is an apostrophe.
_QUOTE = re.compile(r"(?<!\w)[\"“”„«»‘’]|[\"“”„«»‘’](?!\w)")
# Words that name what follows within two further words. Those of saying report speech only with quotation marks.
_NAMING = re.compile(r"\b(called|calls|quote[sd]?|word|term|nannte|Wort|llamó|palabra|appelé|mot)(?:[^\w.,!?;]+\w+){0,2}[^\w.,!?;]+$")


@dataclass(frozen=True)
class Automaton:
    classes: np.ndarray  # letter -> column of moves; 0: no letter of any term; the last column is for signs
    moves: np.ndarray  # state x column -> state; state 0 is dead, 1 the start
    term: np.ndarray  # state -> term found if the word ends there, or -1
    edits: np.ndarray  # state -> edits of that term
    steps: int  # letters after which only found stems are left


@dataclass(frozen=True)
class Model:
    automata: tuple[Automaton, ...]
    weights: np.ndarray  # term x (exact, edited)
    ordinary: frozenset[str]  # words that only look like misspelled terms
    coefficients: np.ndarray


def automaton(terms: list[str], first: int = 0) -> Automaton:
    """Transition table of the trie of ``terms`` with one edit allowed; ``abc*`` is a stem.

    Terms of fewer than five letters must match exactly, but those of four may have a sign
    in place of a letter. Terms are numbered from ``first``.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, list[tuple[int, bool]]] = {}
    for i, term in enumerate(terms):
        node = 0
        for ch in term.rstrip("*"):
            if ch not in children[node]:
                children[node][ch] = len(children)
                children.append({})
            node = children[node][ch]
        ends.setdefault(node, []).append((i, term.endswith("*")))
    letters = sorted({ch for node in children for ch in node})
    length = [len(t.rstrip("*")) for t in terms]

    def allowed(i: int, edits: int) -> bool:
        """``edits`` is 2 if the one edit is a sign in place of a letter."""
        return edits == 0 or length[i] >= (_MIN_FUZZY if edits == 1 else _MIN_STEM)

    def closed(places: set) -> frozenset:
        """With the places reached by leaving a letter out, and found stems marked as such."""
        for place in [p for p in places if len(p) == 2 and p[1] == 0]:
            places.update((child, 1) for child in children[place[0]].values())
        for place in [p for p in places if len(p) == 2]:
            for i, stem in ends.get(place[0], ()):
                if stem and allowed(i, place[1]):
                    places.add((i, place[1], "found"))
        exact = [p for p in places if len(p) == 3 and p[1] == 0]
        return frozenset(exact[:1] or places)

    def moved(places: frozenset, ch: str) -> frozenset:
        after: set = set()
        for place in places:
            if len(place) == 3:
                after.add(place)
                continue
            node, edits = place
            if ch in children[node]:
                after.add((children[node][ch], edits))
            if edits == 0:
                after.add((node, 1))
                after.update((child, 2 if ch == _SIGN else 1) for child in children[node].values())
        return closed(after)

    states = {frozenset(): 0, closed({(0, 0)}): 1}
    queue, moves = list(states), []
    for places in queue:  # grows while it is read
        row = []
        for ch in ["", *letters, _SIGN]:
            after = moved(places, ch) if places else places
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row.append(states[after])
        moves.append(row)
    found = []
    for places in queue:
        hits = [(p[1], p[0]) for p in places if len(p) == 3]
        for node, edits in (p for p in places if len(p) == 2):
            hits += [(edits, i) for i, _ in ends.get(node, ()) if allowed(i, edits)]
        found.append(min(hits, default=(0, -1)))
    classes = np.zeros(0x33481, np.int32)
    for k, ch in enumerate(letters):
        classes[ord(ch)] = k + 1
    classes[0] = len(letters) + 1
    return Automaton(classes, np.array(moves, np.int32), np.array([i + first if i >= 0 else -1 for _, i in found]),
                     np.array([min(e, 1) for e, _ in found]), max(length, default=0) + 2)


def hits(texts: list[str], *automata: Automaton) -> tuple[np.ndarray, ...]:
    """Text, term, edits, and begin and end within the text, of each term found.

    A word counts for one term: an exact one if there is any.
    """
    points, starts = T.code_points(texts)
    letters = T.lower_letters(points)
    begin, end = T.runs(letters > 0)
    # Runs of letters with one sign between them are also read as one word.
    n_runs, first = len(begin), np.flatnonzero(begin[1:] == end[:-1] + 1)
    first = first[~_BLANK[np.minimum(points[end[first]], len(_BLANK) - 1)]]
    begin, end = np.concatenate([begin, begin[first]]), np.concatenate([end, end[first + 1]])
    term, edits = np.full(len(begin), -1), np.zeros(len(begin), np.int64)
    for auto in automata:
        state = np.ones(len(begin), np.int32)
        alive = np.arange(len(begin))
        for step in range(auto.steps):
            alive = alive[begin[alive] + step < end[alive]]
            after = auto.moves[state[alive], auto.classes[letters[begin[alive] + step]]]
            state[alive] = after
            alive = alive[after > 0]
        at = np.flatnonzero(auto.term[state] >= 0)
        at = at[(term[at] < 0) | (auto.edits[state[at]] < edits[at])]
        term[at], edits[at] = auto.term[state[at]], auto.edits[state[at]]
    found = term >= 0
    found[n_runs:] &= ~(found[first] | found[first + 1])
    at = np.flatnonzero(found)
    text = np.searchsorted(starts, begin[at], side="right") - 1
    return text, term[at], edits[at], begin[at] - starts[text], end[at] - starts[text]


def quoted(text: str, begin: int, end: int) -> bool:
    """Whether the window around a term shows it as somebody else's word.

    It does if the nearest mark before the term opens a quotation and the nearest one after it
    closes one, or if a word like "called" names the term.
    """
    first, last = max(0, begin - _CONTEXT), min(len(text), end + _CONTEXT)
    before = [m.start() for m in _QUOTE.finditer(text, first, begin)]
    after = _QUOTE.search(text, end, last)
    if before and after:
        opening, closing = before[-1], after.start()
        closed = text[opening - 1: opening].strip() != "" and text[opening + 1: opening + 2].isspace()
        opened = text[closing - 1].isspace() and text[closing + 1: closing + 2].strip() != ""
        if not closed and not opened:
            return True
    return _NAMING.search(text[first:begin]) is not None


def _sums(texts: list[str], automata: tuple[Automaton, ...], weights: np.ndarray, ordinary: frozenset[str]) -> np.ndarray:
    """Per text the summed weights of terms used and of terms quoted."""
    out = np.zeros((len(texts), 2))
    for i, term, edits, b, e in zip(*(x.tolist() for x in hits(texts, *automata)), strict=True):
        if weights[term, edits] > 0 and not (edits and texts[i][b:e].lower() in ordinary):
            out[i, int(quoted(texts[i], b, e))] += weights[term, edits]
    return out


def _inputs(sums: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(sums)), np.log1p(sums), sums > 0])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    b = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ b)
    return b


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 6_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``per_label`` documents of either label, by hash of the id.

    Of texts that are copies of each other or nearly so, about one stays: their shared words
    would else look like marks of their label.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = [marked.where(F.col("toxic") == k).orderBy(order).limit(per_label) for k in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    triples = F.transform("w", lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)))
    return (
        rows.withColumn("w", F.split("text", r"\s+")).withColumn("least", F.array_min(triples))
        .groupBy("least", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")
    )


def _terms(rows: DataFrame, n_labels: tuple[int, int]) -> list[str]:
    """Words and stems that toxic texts have far more often than others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(T.texts_of(batch), batch.column("toxic").to_pylist(), strict=True):
                words = set(re.findall(r"[^\W\d_]+", text.lower()))
                seen[toxic].update(words)
                seen[toxic].update({w[:k] + "*" for w in words for k in range(_MIN_STEM, min(len(w), _MAX_STEM) + 1)})
        terms = list(seen[1])
        yield pa.RecordBatch.from_pydict({"term": terms, "bad": [seen[1][t] for t in terms], "good": [0] * len(terms)},
                                         schema=pa.schema([("term", pa.string()), ("bad", pa.int64()), ("good", pa.int64())]))
        terms = list(seen[0])
        yield pa.RecordBatch.from_pydict({"term": terms, "bad": [0] * len(terms), "good": [seen[0][t] for t in terms]},
                                         schema=pa.schema([("term", pa.string()), ("bad", pa.int64()), ("good", pa.int64())]))

    # Twice the log-likelihood ratio against chance; 30 leaves none by chance among a million terms.
    total, share = F.col("bad") + F.col("good"), n_labels[1] / sum(n_labels)
    surprise = 2 * (F.col("bad") * F.log(F.col("bad") / (total * share))
                    + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (total * (1 - share)))).otherwise(0))
    rate = F.col("good") / n_labels[0]
    found = (
        rows.mapInArrow(count, "term string, bad long, good long")
        .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((F.col("bad") / n_labels[1] > 10 * rate) & (surprise > 30))
        .collect()
    )
    bad = {r["term"]: r["bad"] for r in found}
    longer: dict[str, list[str]] = {}
    for term in sorted(bad):
        if term.endswith("*"):
            longer.setdefault(term[:-2], []).append(term[:-1])
    chosen: dict[str, int] = {}
    passed: set[str] = set()
    for term in sorted(bad, key=lambda t: (t[-1] != "*", len(t), t)):
        word = term.rstrip("*")
        if term in passed or term in chosen or any(word[:k] + "*" in chosen for k in range(_MIN_STEM, len(word) + 1)):
            continue
        if term == word:
            chosen[word] = bad[word]
            continue
        # The shortest stem stands for its words, made longer as long as it loses few of them.
        stem = word
        while True:
            passed.add(stem + "*")
            best = max(longer.get(stem, ()), key=lambda t: bad[t + "*"], default="")
            if not best or 10 * bad[best + "*"] < 9 * bad[stem + "*"]:
                break
            stem = best
        whole = 10 * bad.get(stem, 0) >= 9 * bad[stem + "*"]
        chosen[stem if whole else stem + "*"] = bad[stem + "*"]
    return sorted(chosen, key=lambda t: (-chosen[t], t))


def fit(sample: DataFrame) -> Model:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1), a sample of bounded size.

    Without rows of both labels no term is learned, and every text gets the same score.
    """
    sample = cut_lineage(sample)
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_labels = (counts.get(0, 0), counts.get(1, 0))
    terms = _terms(sample, n_labels) if min(n_labels) else []
    automata = tuple(automaton(terms[i: i + TABLE_TERMS], i) for i in range(0, len(terms), TABLE_TERMS))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in T.slices(batches):
            texts, toxic = T.texts_of(batch), batch.column("toxic").to_pylist()
            once = {(i, term, texts[i][b:e].lower() if edits else "")
                    for i, term, edits, b, e in zip(*(x.tolist() for x in hits(texts, *automata)), strict=True)}
            for i, term, form in once:
                seen[toxic[i]][term, form] += 1
        keys = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.string()),
             *[pa.array([seen[toxic][k] for k in keys], pa.int64()) for toxic in (0, 1)]],
            names=["term", "form", "good", "bad"])

    forms = (
        sample.mapInArrow(found, "term long, form string, good long, bad long")
        .groupBy("term", "form").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).collect()
    )
    # Words near a term that other texts have about as often are no misspellings of it.
    ordinary = frozenset(r["form"] for r in forms if r["form"] and r["good"] + r["bad"] >= 3
                         and r["bad"] * n_labels[0] <= 2 * r["good"] * n_labels[1])
    seen = np.zeros((2, len(terms), 2))
    for r in forms:
        if r["form"] not in ordinary:
            seen[:, r["term"], int(r["form"] != "")] += r["good"], r["bad"]
    rates = (seen + 0.5) / (np.array(n_labels)[:, None, None] + 1)
    weights = np.maximum(np.log(rates[1] / rates[0]), 0) * (seen[1] >= 3)
    n_edited = seen[:, :, 1].sum(axis=0)
    weights[:, 1] = (n_edited * weights[:, 1] + _TRUST * _EDITED_SHARE * weights[:, 0]) / (n_edited + _TRUST)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            sums = _sums(T.texts_of(batch), automata, weights, ordinary)
            yield pa.RecordBatch.from_arrays([pa.array(sums[:, 0]), pa.array(sums[:, 1]), batch.column("toxic")],
                                             names=["used", "quoted", "toxic"])

    rows = np.array([tuple(r) for r in sample.mapInArrow(summed, "used double, quoted double, toxic int").collect()])
    if not min(n_labels):
        return Model(automata, weights, ordinary, np.array([-30.0 if not n_labels[1] else 30.0, 0, 0, 0, 0]))
    return Model(automata, weights, ordinary, _logistic(_inputs(rows[:, :2]), rows[:, 2]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the terms found: ``used`` and ``quoted``, as sums of weights.

    A null or empty text has no term and gets the score of such texts. One row for each
    input row; repeated rows give repeated results.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            sums = _sums(T.texts_of(batch), model.automata, model.weights, model.ordinary)
            p = 1 / (1 + np.exp(-np.clip(_inputs(sums) @ model.coefficients, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                names=["doc_id", "score", "used", "quoted"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double, used double, quoted double")
