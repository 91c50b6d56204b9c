"""Quality rules as a ledger: every rule is judged once, policies are bit masks over the result.

``ledger`` measures each text and stores which rules it fails as bits of one number.
A policy names the rules that count; applying another version of a policy, or asking what
a rule adds to it, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"
_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails`` holds over the measurements; ``bit`` never changes once stored."""

    name: str
    bit: int
    fails: str


RULES: tuple[Rule, ...] = (
    Rule("few_words", 0, "n_words < 20"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", 4, "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("capitals", 5, "2 * n_capitals > word_chars"),
    Rule("few_letters", 6, "2 * n_letters < word_chars"),
)

# Versions stay as they were released; a change of policy is a new entry.
POLICIES: Mapping[str, Sequence[str]] = {
    "base-1": ("few_words", "repeated_passages"),
    # Repeated lines are measured, but left to deduplication, which removes them and keeps the text.
    "web-1": ("few_words", "repeated_passages", "symbols", "word_length", "capitals", "few_letters"),
}


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    bits = {r.name: r.bit for r in RULES}
    return sum(1 << bits[name] for name in set(rules))


def ledger(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, the measurements and ``failures``, one row per input row.

    Words are runs of anything but blanks (space, tab to carriage return). A null text
    counts as empty: all measurements are 0 and it fails ``few_words``. Repeated rows give
    repeated results. Windows of eight words are compared by 64-bit hashes within a text.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(t, F.lit(_BLANKS))
    df = docs.select(
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)],
        t.alias("t"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BLANK_RUN)).alias("words"),
        F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "").alias("lines"),
    )
    df = df.select(
        *[f"k{i}" for i in range(len(keep))],
        F.size("words").alias("n_words"),
        F.length(F.regexp_replace("t", _BLANK_RUN, "")).alias("word_chars"),
        F.length(F.regexp_replace("t", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("t", r"\P{Lu}+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("t", r"\P{L}+", "")).alias("n_letters"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(_WINDOW)])
    df = df.withColumn(
        "windows",
        F.when(F.size("hashes") >= _WINDOW, F.transform(F.sequence(F.lit(0), F.size("hashes") - _WINDOW), window)),
    )
    # Only texts with a repeated window pay for finding out where it stands.
    df = df.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, k: (F.get("ordered", k - 1)["h"] == x["h"]) | (F.get("ordered", k + 1)["h"] == x["h"])
    df = df.withColumn("at", F.sort_array(F.transform(F.filter("ordered", same), lambda x: x["i"])))
    covered = F.transform(
        "at", lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(_WINDOW)))
    )
    df = df.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0))
    )
    numbers = (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters",
    )
    df = df.select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *[F.col(c).cast("long").alias(c) for c in numbers]
    )
    failures = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in RULES]
    total = failures[0]
    for bits in failures[1:]:
        total = total.bitwiseOR(bits)
    return df.withColumn("failures", total)


def fails(policy: str, failures: str = "failures") -> Column:
    """Whether the ledger row fails the policy version."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only this rule removes."""
    whole = mask(POLICIES[policy])
    counted = rows.select(F.col("failures").bitwiseAND(F.lit(whole)).alias("bits")).groupBy("bits").count()
    rules = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in RULES
             if r.name in POLICIES[policy]]
    return (
        counted.select("bits", "count", F.explode(F.array(*rules)).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
        )
    )


def judged(docs: DataFrame, policy: str = "web-1", base: str = "base-1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``; a text that fails the base policy is never kept."""
    rows = ledger(docs)
    return rows.select("*", fails(base).alias("base_failed"), (~fails(base) & ~fails(policy)).alias("kept"))
