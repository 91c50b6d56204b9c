"""Quality rules, languages, toxicity and URL rules against plain versions of the same."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tollgate.llm import jobs, language_id, quality_rules, toxicity, url_rules

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "same line\nsame line\n\nsame line", "x" * 50_000, "É# $%\x0bz\x0c&"]


def _measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i: i + 8])].append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_a_plain_count(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    rows = docs.unionByName(odd)
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality_rules.ledger(rows).collect():
        assert tuple(r[n] for n in names) == _measured(texts[r["doc_id"]]), r["doc_id"]


def test_policies_and_ablation_read_the_ledger_only(spark):
    rows = spark.createDataFrame([(0b1,), (0b11,), (0b100,), (0,)], "failures long")
    assert [r[0] for r in rows.select(quality_rules.fails("base-1")).collect()] == [True, True, False, False]
    got = {r["rule"]: (r["n_failed"], r["n_only_this"]) for r in quality_rules.ablation(rows, "base-1").collect()}
    assert got == {"few_words": (2, 1), "repeated_passages": (1, 0)}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.judged(empty).count() == 0
    model = language_id.fit(empty)
    assert model.languages == ()
    odd = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert language_id.identify(odd, model).collect()[0]["lang_pred"] == "und"


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in jobs.document_languages(spark, sf001).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)


def test_spans_of_a_mixed_text(spark):
    # Invented sentences; the scripts alone tell two of the languages apart.
    known = [("the cat and the dog went to the house", "en"), ("der hund und die katze gehen nach haus", "de"),
             ("кошка и собака идут домой", "ru")] * 20
    model = language_id.fit(spark.createDataFrame(known, "text string, lang string"))
    text = "the dog went to the house кошка и собака идут домой"
    rows = spark.createDataFrame([(1, text), (2, "123 !?"), (3, None)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in language_id.identify(rows, model).collect()}
    assert [(s["lang"], text[s["begin"]: s["end"]]) for s in out[1]["spans"]] == [
        ("en", "the dog went to the house"), ("ru", "кошка и собака идут домой")]
    assert (out[2]["lang_pred"], out[3]["lang_pred"]) == ("und", "und")


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["villain", "knave", "oaf", "scound*"]  # mild words that stand for abuse in this test
    words = ["villain", "vilain", "villains", "villlain", "xillain", "knave", "knav", "naves", "oaf", "of", "oafs",
             "scoundrel", "scondrel", "scou", "vill", "knight"]
    auto = toxicity.automaton(terms)
    text, term, edits, begin, end = toxicity.hits([" ".join(words)], auto)
    got = {" ".join(words)[b:e]: (terms[t], int(d)) for t, d, b, e in zip(term, edits, begin, end, strict=True)}
    want = {}
    for w in words:
        options = []
        for t in terms:
            stem = t.rstrip("*")
            d = min(_distance(w[:k], stem) for k in range(len(w) + 1)) if t.endswith("*") else _distance(w, stem)
            if d == 0 or (d == 1 and len(stem) >= 5):
                options.append((d, terms.index(t)))
        if options:
            want[w] = (terms[min(options)[1]], min(options)[0])
    assert got == want


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r for r in rows if r["toxic"] == k] for k in (1, 0))
    assert sum(r["predicted"] for r in toxic) >= 0.85 * len(toxic)
    assert sum(r["predicted"] for r in clean) <= 0.02 * len(clean)


@pytest.mark.parametrize("misspelled", [lambda w: w[:2] + "*" + w[3:], lambda w: w[:3] + w[2:] if len(w) > 4 else w[:1] + "1" + w[2:]])
def test_misspelled_terms_of_held_out_documents(spark, data_root, misspelled):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.where(~held)))
    rows = docs.join(labels.where(held & (F.col("toxic") == 1)).select("doc_id"), "doc_id").select("doc_id", "text").collect()
    changed = []
    for r in rows:  # deliberately misspelled for this test
        text, found = r["text"] or "", toxicity.hits([r["text"] or ""], *model.automata)
        exact = sorted(((int(b), int(e)) for _, _, d, b, e in zip(*found, strict=True) if d == 0), reverse=True)
        for b, e in exact:
            text = text[:b] + misspelled(text[b:e]) + text[e:]
        if exact:
            changed.append((r["doc_id"], text))
    scores = [r["score"] for r in toxicity.score(spark.createDataFrame(changed, "doc_id long, text string"), model).collect()]
    assert len(scores) > 50 and sum(s >= 0.3 for s in scores) >= 0.85 * len(scores)


def test_a_sign_inside_a_word_is_an_edit():
    terms = ["villain", "oafs", "oaf"]  # mild words that stand for abuse in this test
    text = "vi1lain vil.lain v1lla1n o*fs o-afs o*f the-villain vil lain"
    found = toxicity.hits([text], toxicity.automaton(terms))
    assert sorted((text[b:e], int(d)) for _, _, d, b, e in zip(*found, strict=True)) == [
        ("o*fs", 1), ("vi1lain", 1), ("vil.lain", 1), ("villain", 0)]


def test_every_telling_term_is_learned(spark):
    r = random.Random(1)
    terms = ["oaf", *["".join(r.choice("bdfgklmnprstvz") + r.choice("aeiou") for _ in range(4)) for _ in range(300)]]  # invented words
    toxic = [" ".join(terms[(i + j) % len(terms)] for j in range(40)) for i in range(len(terms))]
    rows = [(t, 1) for t in toxic] + [(f"a calm text about the number {i}", 0) for i in range(len(terms))]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    alone = spark.createDataFrame([(i, f"a text with {t} in it") for i, t in enumerate(terms)], "doc_id long, text string")
    assert [terms[r["doc_id"]] for r in toxicity.score(alone, model).collect() if r["used"] == 0] == []


def test_quotation_counts_apart():
    text = 'He wrote "villain" there. You villain.'
    assert toxicity.quoted(text, 10, 17) and not toxicity.quoted("You villain.", 4, 11)


@pytest.mark.parametrize(("text", "quoted"), [
    # Made-up sentences around one term.
    ("You don't know, villain, you can't", False), ("You don’t know, villain, you can’t", False), ("I said you are a villain", False),
    ('"Fine." You villain, "go".', False), ("You forgot the word respect, you villain", False), ("villain", False),
    ("« villain » est un mot", True), ("der „villain“ kam", True), ("‘villain’ is rude", True), ("She called him a villain", True),
])
def test_apostrophes_and_speech_are_no_quotation(text, quoted):
    at = text.index("villain")
    assert toxicity.quoted(text, at, at + 7) == quoted


URLS = [None, "", "no scheme", "http://A.Org", "http://a.org/", "https://x.example.org/en/12?q#f", "http://example.org/es/1",
        "http://notexample.org/es/1", "a://b.com/fr/://c.org/", "http://com/de/", "http://x.com?/de/", "http://../", "http://y.net/\n/"]


def _fitting(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h), len(p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("n_more", [0, 3000])
def test_url_rules_equal_a_plain_search(spark, n_more):
    rules = [*jobs.URL_RULES, *[("block", f"h{i}.net", f"/{i}") for i in range(n_more)]]
    urls = URLS + [f"http://a.h{i}.net/{i}{i}" for i in range(0, n_more, 500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge(pages, rules).collect()}
    assert got == {i: _fitting(u, rules) for i, u in enumerate(urls)}


def test_rules_without_a_path_hold_for_the_whole_host(spark):
    urls = ["http://bad.com", "http://www.BAD.com/x?y", "http://bad.com/good/1", "http://notbad.com/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "bad.com", ""), ("allow", "bad.com", "/good/")]
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    assert got == {0: ("bad.com", "block"), 1: ("bad.com", "block"), 2: ("bad.com/good/", "allow"), 3: (None, "allow"), 4: (None, "allow")}
