"""Mixing sources by temperature: small sources are raised, within a limit of repetition.

Weights are the sources' shares of all tokens to some power, found by bisection. They are
realised as passes over each source. A pass visits the source's blocks in an order of its
own, and the last one ends with the block that reaches the source's budget.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import cut_lineage

MAX_BLOCKS = 4_096  # of one source; a budget is met to within one block
_BLOCK_TOKENS = 20_000


def _bisect(fits: Callable[[float], bool]) -> float:
    """The smallest power from 0 to 1 that fits; 1 fits always."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def weights(tokens: np.ndarray, power: float) -> np.ndarray:
    """Shares to the given power, made to add up to 1."""
    w = (tokens / tokens.sum()) ** power
    return w / w.sum()


def power_for_repetition(tokens: np.ndarray, limit: float) -> float:
    """The least power at which no source is seen more than ``limit`` times as often as another."""
    return _bisect(lambda a: (r := weights(tokens, a) / tokens).max() <= limit * r.min())


def power_for_entropy(tokens: np.ndarray, share: float) -> float:
    """The power at which the weights' entropy is ``share`` of its maximum, or 1 if it is higher anyway."""
    most = np.log(len(tokens))

    def at_most(a: float) -> bool:
        w = weights(tokens, a)
        return -(w * np.log(w)).sum() <= share * most

    return _bisect(lambda a: a == 1.0 or at_most(a))


def word_count(text: Column) -> Column:
    return F.size(F.split(F.coalesce(text, F.lit("")), r"\s+"))


def mixed(docs: DataFrame, repetition: float = 2.0, entropy: float | None = None, budget: int | None = None,
          tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as its ``source`` is due, with ``mix_pass`` and ``mix_place``.

    The power is the least that keeps ``repetition``, or the one that reaches ``entropy`` (a
    share of the maximum) if given. Without a ``budget`` of tokens, the mixture is as large as
    it takes to show every row at least once. Ordering by ``mix_place`` (0 to 1) mixes the
    sources evenly. ``tokens`` counts those of a row (default: words) and is evaluated once. A
    null source is a source of its own. Rows that are equal count as one each.
    One row per source must fit the driver.
    """
    size = (word_count(F.col("text")) if tokens is None else tokens).cast("long")
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    place = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", "text")])
    sizes = cut_lineage(docs.select(name.alias("mix_source"), place.alias("mix_hash"), F.greatest(size, F.lit(1)).alias("n")))
    sums = sizes.groupBy("mix_source").agg(F.sum("n").alias("n")).orderBy("mix_source").collect()
    if not sums:
        return docs.select("*", F.lit(0).alias("mix_pass"), F.lit(0.0).alias("mix_place"))
    have = np.array([r["n"] for r in sums], float)
    power = power_for_repetition(have, repetition) if entropy is None else power_for_entropy(have, entropy)
    due = weights(have, power)
    passes = due * (budget or (have / due).max()) / have
    passes = np.where(np.abs(passes - passes.round()) < 1e-9, passes.round(), passes)
    n_blocks = 2 ** np.ceil(np.log2(np.clip(have / _BLOCK_TOKENS, 1, MAX_BLOCKS))).astype(int)
    plan = docs.sparkSession.createDataFrame(
        [(r["mix_source"], float(p), int(p), int((p - int(p)) * r["n"]), int(b)) for r, p, b in zip(sums, passes, n_blocks, strict=True)],
        "mix_source string, mix_passes double, mix_whole int, mix_rest long, mix_blocks int")

    def planned(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(plan), "mix_source").withColumn("mix_block", F.pmod("mix_hash", F.col("mix_blocks")).cast("long"))


    def rank(number: Column) -> Column:
        """Place of the block in the order of a pass: an odd factor permutes a power of two."""
        factor = F.abs(F.hash(number, F.lit(seed))).cast("long") * 2 + 1
        return F.pmod(F.col("mix_block") * factor + F.pmod(F.xxhash64(number, F.lit(seed)), F.lit(1 << 20)), F.col("mix_blocks"))

    # How far the last pass goes: at most MAX_BLOCKS rows for each source.
    per_block = planned(sizes).groupBy("mix_source", "mix_block", "mix_whole", "mix_rest", "mix_blocks").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("mix_source").orderBy("r").rowsBetween(Window.unboundedPreceding, -1))
    cut = (
        per_block.withColumn("r", rank(F.col("mix_whole"))).withColumn("before", F.coalesce(before, F.lit(0)))
        .where(F.col("before") < F.col("mix_rest")).groupBy("mix_source").agg((F.max("r") + 1).alias("mix_cut"))
    )
    rows = planned(docs.withColumns({"mix_source": name, "mix_hash": place})).join(F.broadcast(cut), "mix_source", "left")
    more = F.when(rank(F.col("mix_whole")) < F.coalesce("mix_cut", F.lit(0)), 1).otherwise(0)
    times = F.col("mix_whole") + more
    rows = rows.where(times > 0).withColumn("mix_pass", F.explode(F.sequence(F.lit(0), times - 1)))
    within = F.pmod(F.xxhash64("mix_hash", "mix_pass"), F.lit(1 << 20)) / (1 << 20)
    at = (F.col("mix_pass") + (rank(F.col("mix_pass")) + within) / F.col("mix_blocks")) / F.greatest("mix_passes", F.lit(1e-9))
    return rows.select(*docs.columns, "mix_pass", F.least(at, F.lit(1.0)).alias("mix_place"))
