"""Preference pairs as training text: one prompt, and two completions with masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def conversation(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns`` (role and text, by turn) of each conversation; one row per key.

    Equal rows are one turn. Different rows with the same number follow each other, ordered by
    role and text, and those without a number come first. Rows without a key belong to no
    conversation and are left out.
    """
    one = F.struct("turn", "role", "text")
    return turns.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(one)).alias("t")).select(
        key, F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def _segments(turns: Column, learned_role: str) -> Column:
    """Rendered text in pieces: what opens a turn, and its content with the end mark.

    ``learn`` marks the contents a model is trained on. Within a role or text, ``<|`` and ``|>``
    are written with a blank between, so that neither can end its turn or begin another.
    """
    role = lambda x: F.coalesce(x["role"], F.lit(""))
    plain = lambda c: F.replace(F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))
    opening = lambda x: F.struct(F.concat(F.lit("<|"), plain(x["role"]), F.lit("|>\n")).alias("text"), F.lit(False).alias("learn"))
    content = lambda x: F.struct(
        F.concat(plain(x["text"]), F.lit("<|end|>\n")).alias("text"), (role(x) == learned_role).alias("learn"))
    return F.flatten(F.transform(turns, lambda x: F.array(opening(x), content(x))))


def _text(segments: str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def formatted(pairs: DataFrame, key: str = "pair_id", learned_role: str = "assistant") -> DataFrame:
    """Render each pair of ``chosen`` and ``rejected`` conversations (arrays of role and text).

    The longest run of equal turns at the beginning is rendered once, as ``prompt``. What is
    left of either side becomes ``chosen`` and ``rejected``: pieces of text with ``learn``, true
    for the content of ``learned_role``. ``n_common`` counts the turns of the prompt. A null
    conversation counts as empty, a null role or text as an empty string in the output, though
    only equal nulls are equal turns. Equal conversations have empty completions and
    ``differs`` false: they show no preference.
    """
    sides = pairs.select(
        F.col(key).alias("k"), *[F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)).alias(c) for c in ("chosen", "rejected")])
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, False)
    sides = sides.withColumn("n", F.when(first_other == 0, F.size("chosen")).otherwise(first_other - 1).cast("int"))
    rest = lambda c: F.slice(c, F.col("n") + 1, F.greatest(F.size(c) - F.col("n"), F.lit(0)))
    rendered = sides.select(
        "k", "n", _segments(F.slice("chosen", F.lit(1), F.col("n")), learned_role).alias("p"),
        _segments(rest("chosen"), learned_role).alias("chosen"), _segments(rest("rejected"), learned_role).alias("rejected"))
    return rendered.select(
        F.col("k").alias(key), F.col("n").alias("n_common"), _text("p").alias("prompt"), "chosen", "rejected",
        ((F.size("chosen") > 0) | (F.size("rejected") > 0)).alias("differs"))
