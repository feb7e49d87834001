"""Mixing sources to target weights: whole documents chosen to fit word budgets.

Each source has a weight, and the mix as a whole is as large as the input.  A source
whose target exceeds its size is repeated; what full passes leave over is a remaining
budget.  Documents are counted by exact length, a bounded-knapsack program over these
counts finds how many documents of each length fill the budget, and that many are
picked by a seeded hash.  Only counts meet in one place, never documents.

Defined results: a null or blank text has size 0 and is taken with its source's full
passes only, adding nothing; the null source is a source of its own, placed last;
repeated rows count each.  Reruns with the same seed pick the same documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: No source gives more than so many times its size.
MAX_PASSES = 3

#: Documents of one length and source are ranked in so many groups by hash, so that a
#: common length does not gather in one task.
RANK_GROUPS = 1024

#: The knapsack program covers the last so many words of a budget at least.
WINDOW_WORDS = 1 << 16


def word_count(text: str) -> F.Column:
    """Number of words between ASCII blanks."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float = MAX_PASSES) -> list[float]:
    """Split the total size by weight; what exceeds ``most`` times a size is shared again."""
    open_, left = set(range(len(sizes))), float(sum(sizes))
    target = [0.0] * len(sizes)
    while open_:
        rate = left / sum(weights[k] for k in open_)
        over = {k for k in open_ if rate * weights[k] > most * sizes[k]}
        for k in over or open_:
            target[k] = float(most * sizes[k]) if over else rate * weights[k]
            left -= target[k]
        open_ -= over or set(open_)
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that they add up to the budget.

    Most of the budget is filled with an equal share of every length, so that the pick
    looks like the source.  The rest is a subset-sum problem over the documents left,
    solved exactly; if no subset fits, the fullest one below the budget is taken.
    """
    share = max(0.0, 1 - 2 * WINDOW_WORDS / budget) * budget / max(1, int((lengths * counts).sum())) if budget > 0 else 0.0
    taken = np.floor(counts * share).astype(np.int64)
    left = int(budget - (taken * lengths).sum())
    for k in np.argsort(-lengths, kind="stable"):  # long documents first, down to the window
        more = min(int(counts[k] - taken[k]), max(0, left - WINDOW_WORDS) // max(1, int(lengths[k])))
        taken[k] += more
        left -= more * int(lengths[k])
    # via[s]: the length whose document last joined to reach the sum s.
    via = np.full(left + 1, -1, np.int64)
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    for k in np.argsort(lengths, kind="stable"):
        length, spare = int(lengths[k]), int(counts[k] - taken[k])
        if not 0 < length <= left or reached[left]:
            continue
        latest = reached.copy()
        for _ in range(min(spare, left // length)):
            fresh = np.zeros_like(reached)
            fresh[length:] = latest[:-length]
            fresh &= ~reached
            if not fresh.any():
                break
            via[fresh] = k
            reached |= fresh
            latest = fresh
    at = int(np.flatnonzero(reached)[-1])
    while at:
        taken[via[at]] += 1
        at -= int(lengths[via[at]])
    return taken


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), text: str = "text", source: str = "source",
        key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Choose how often the mix takes each document.

    ``weights`` go to the sources in code point order, repeating.  Returns one row per
    document: the key, ``size``, ``source_size``, ``target`` and ``taken`` (in words), and
    ``copies``, the times that the mix takes the document.
    """
    spark = documents.sparkSession
    place = F.xxhash64(F.lit(seed), F.col(key))
    sized = documents.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size"), place.alias("place")).checkpoint()

    # One row per source and per length within a source: counts, not documents.
    by_length = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).collect()
    totals.sort(key=lambda row: (row.source is None, (row.source or "").encode("utf-8", "replace")))
    sizes = [row.source_size for row in totals]
    goal = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))])
    plan = spark.createDataFrame(
        [(row.source, row.source_size, t, min(MAX_PASSES, int(t // row.source_size)) if row.source_size else 0) for row, t in zip(totals, goal, strict=True)],
        "source string, source_size long, target double, passes int")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        budget = int(round(first.target - first.passes * first.source_size))
        extra = fit_budget(group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64), budget if first.passes < MAX_PASSES else 0)
        return pd.DataFrame({"of": group["source"], "length": group["size"], "extra": extra, "passes": group["passes"],
                             "source_size": group["source_size"], "target": group["target"]})

    chosen = (by_length.join(plan, by_length["source"].eqNullSafe(plan["source"])).drop(plan["source"])
              .groupBy("source").applyInPandas(fit, "of string, length long, extra long, passes int, source_size long, target double"))

    # The first ``extra`` documents of each length in hash order: whole hash groups by
    # their counts, and a ranking only within the group where the count is reached.
    group = F.pmod(F.shiftrightunsigned("place", 20), F.lit(RANK_GROUPS)).alias("rank_group")
    grouped = sized.withColumn("rank_group", group)
    in_order = Window.partitionBy("source", "size").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (grouped.groupBy("source", "size", "rank_group").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0))))
    limits = before.join(chosen, before["source"].eqNullSafe(chosen["of"]) & (before["size"] == chosen["length"])).select(
        F.col("source").alias("of"), F.col("size").alias("length"), F.col("rank_group").alias("of_group"),
        (F.col("extra") - F.col("before")).alias("quota"), "n", "passes", "source_size", "target")
    ranked = Window.partitionBy("source", "size", "rank_group").orderBy("place", key)
    joined = grouped.join(limits, grouped["source"].eqNullSafe(limits["of"]) & (grouped["size"] == limits["length"])
                          & (grouped["rank_group"] == limits["of_group"]))
    partly = (F.col("quota") > 0) & (F.col("quota") < F.col("n"))
    split = joined.where(partly).withColumn("once", (F.row_number().over(ranked) <= F.col("quota")).cast("int"))
    whole = joined.where(~partly).withColumn("once", (F.col("quota") > 0).cast("int"))
    return whole.unionByName(split).select(
        key, "size", "source_size", "target", ((F.col("passes") + F.col("once")) * F.col("size")).alias("taken"),
        (F.col("passes") + F.col("once")).alias("copies"))
