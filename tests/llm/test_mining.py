"""Similar vectors, phrases and table proofs against plain versions of the same."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tollgate.llm import jobs, merkle, phrases, vector_duplicates


def _linked(rows, threshold=0.9):
    """Number of links and smallest reachable id of each vector, from all pairs of one size."""
    label, by_size = {i: i for i, _ in rows}, defaultdict(list)
    n = [0] * len(rows)
    for k, (_, v) in enumerate(rows):
        by_size[len(v)].append(k)
    for own in by_size.values():
        x = np.array([rows[k][1] for k in own], float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= threshold, 1)), strict=True):
            n[own[a]] += 1
            n[own[b]] += 1
            ends = {label[rows[own[a]][0]], label[rows[own[b]][0]]}
            label = {i: min(ends) if g in ends else g for i, g in label.items()}
    return sorted((i, n[k], label[i]) for k, (i, _) in enumerate(rows))


def test_similar_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(20, 16))
    rows = [(k, (x[k % 20] + r.normal(size=16) * 0.11 * (k % 7)).tolist()) for k in range(300)]
    rows += [(1000 + k, rows[5][1]) for k in range(40)]  # equal vectors
    rows += [(2000 + k, [1.0 + k / 10, 2.0]) for k in range(9)] + [(3000, [1e300] * 16), (3001, [1e-300] * 16)]
    nan = float("nan")
    unusable = [(5000, None), (5001, [0.0] * 16), (5002, [nan] * 16), (5003, []), (5004, [None, 1.0]), (None, rows[5][1])]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>").withColumn("n_links", F.lit("clash"))
    found = vector_duplicates.linked(table, block=150).collect()
    assert sorted(tuple(r)[:3] for r in found if r["vec_id"] is not None and r["vec_id"] < 5000) == _linked(rows)
    assert all(r["n_links"] == 0 and r["component_id"] == r["vec_id"] for r in found if r["vec_id"] is None or r["vec_id"] >= 5000)
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in found if r["vec_id"] is not None)
    assert vector_duplicates.linked(table.limit(0)).count() == 0


def test_rounding_bounds_hold():
    r = np.random.default_rng(2)
    x = r.standard_t(2, size=(400, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    code, step, lost = vector_duplicates.rounded(x)
    about = (code.astype(int) @ code.T.astype(int)) * step[:, None] * step
    assert (np.abs(about - x @ x.T) <= lost[:, None] * 1.0 + lost * (1 + lost[:, None]) + 1e-12).all()


def _collocations(rows, least, top, longest=5):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            w = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f[lang or "und"].update(tuple(w[i: i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, c in f.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {q[i: i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= c[q[i: i + k]]}
        best = []
        for p, a in often.items():
            if p not in inner:
                s, k = min((1000 * a * n[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                best.append((-s, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    r = random.Random(4)
    words = ["New", "york", "TIMES", "é", "the", "of", "a", "x\x00y", "don't", "日本"]
    rows = [(r.choice(["en", "en", "de", None]), "".join(r.choice(words[: r.randrange(2, 11)]) + r.choice([" ", " ", "\t ", " ", ", ", "\n"])
                                                         for _ in range(r.randrange(60)))) for _ in range(400)]
    rows += [("en", None), ("fr", ""), ("fr", " .,"), ("es", "z " * 3000), *[("en", "one two three four five six")] * 30]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("clash"))
    for top in (2000, 7):
        assert sorted(tuple(r) for r in phrases.collocations(docs, least=12, top=top).collect()) == _collocations(rows, 12, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(row, more=0):
    n = row["n_chars"]
    values = [row["doc_id"], row["source"], row["lang"], None if n is None else n + more, row["text"]]
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _top(nodes):
    """Root of a list of nodes, and what each meets on its way: (stands left, node), or nothing."""
    met, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, k in zip(met, at, strict=True):
            own.append(((k ^ 1) < k, nodes[k ^ 1]) if (k ^ 1) < len(nodes) else None)
        nodes, at = [_hash(*nodes[k: k + 2]) for k in range(0, len(nodes), 2)], [k // 2 for k in at]
    return nodes[0], met


def _proofs(rows):
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], _leaf(r))):
        trees[r["lang"]].append(r)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {x: _top([_leaf(r) for r in trees[x]]) for x in names}
    root, above = _top([tops[x][0] for x in names])
    out = []
    for name, rest in zip(names, above, strict=True):
        for r, own in zip(trees[name], tops[name][1], strict=True):
            node = _leaf(r, int(zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0))
            for step in own + rest:
                node = _hash(node) if step is None else _hash(step[1], node) if step[0] else _hash(node, step[1])
            out.append((r["doc_id"], _leaf(r), tops[name][0], root, _hash(*[s[1] for s in own + rest if s]), node, node == root))
    return sorted(out)


def test_proofs_equal_a_plain_tree(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert sorted(tuple(r) for r in jobs.document_proofs(spark, odd).collect()) == _proofs(docs.collect())


def test_trees_of_several_superblocks(spark):
    for n in (0, 1, 5, 8, 9, 70):
        rows = [(None if i % 3 else "a", i, _hash(str(i))) for i in range(n)] + [("b", 7, "x")] * 2 * (n > 1)
        table = spark.createDataFrame(rows, "tree string, id long, leaf string").withColumn("claimed", F.col("leaf"))
        proven = merkle.proofs(table, height=2).collect()
        trees = [[h for t, _, h in rows if t == name] for name in (None, "a", "b")]
        assert len(proven) == len(rows) and all(r["verified"] for r in proven)
        assert {r["root"] for r in proven} == ({_top([_top(t)[0] for t in trees if t])[0]} if rows else set())
