"""Driver ratings across eras, from finishes against teammates.

Teammates drive the same car, so who finishes ahead says more about the driver than the
place does.  Careers overlap, which links drivers who never met.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.gold import head_to_head_frame
from pitlane.session import shared_dir
from pitlane.sources.tables import tables_of

#: Earlier steps that the next one takes into account.
MEMORY = 6


def written(df: DataFrame) -> DataFrame:
    """``df`` written below the shared folder and read again.

    Unlike a checkpoint, which keeps the estimated size of its plan, this has its real size:
    estimates would be squared by each step's join.
    """
    folder = f"{shared_dir(df.sparkSession)}/pitlane/ratings/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def driver_ratings(spark: SparkSession, source, tolerance: float = 1e-7) -> DataFrame:
    """Per driver with a contest: contests, score and the chance of beating an average driver.

    A contest is a season of two teammates in one team in which one finished ahead of the
    other at least once; each scores their share of these races.  Two further contests, one
    won and one lost against an average driver of strength 1, keep every rating between 0
    and 1.  Strengths are those under which everybody's expected score equals the real one.
    """
    t = tables_of(spark, source)
    ahead_a, ahead_b = F.col("driver_a_finished_ahead_count"), F.col("driver_b_finished_ahead_count")
    seasons = head_to_head_frame(t).where(ahead_a + ahead_b > 0).select(
        "driver_a_id", "driver_b_id", (ahead_a / (ahead_a + ahead_b)).alias("share"))

    def side(own: str, other: str, score: Column) -> Column:
        return F.struct(F.col(own).alias("driver_id"), F.col(other).alias("rival_id"), score.alias("score"))

    sides = F.explode(F.array(side("driver_a_id", "driver_b_id", F.col("share")), side("driver_b_id", "driver_a_id", 1 - F.col("share"))))
    rivals = written(seasons.select(sides.alias("side")).select("side.*").groupBy("driver_id", "rival_id").agg(
        F.count("*").alias("contests"), F.sum("score").alias("score")))
    totals = rivals.groupBy("driver_id").agg(F.sum("contests").alias("contests"), F.sum("score").alias("score"))
    names = t.drivers.select("driver_id", F.col("full_name").alias("driver_name"))
    rating = 1 / (1 + F.exp(-F.col("strength")))
    return (totals.join(log_strengths(rivals, tolerance), "driver_id").join(names, "driver_id")
            .select("driver_id", "driver_name", "contests", "score", rating.alias("rating")))


def log_strengths(rivals: DataFrame, tolerance: float) -> DataFrame:
    """The logarithm of every driver's strength: ``driver_id``, ``strength``.

    Each step sets a driver's strength to the score divided by what a unit of strength
    would have scored against the rivals' present strengths, which always leads to the
    solution, but slowly where many careers are linked.  So the next strengths combine the
    last few steps such that their remaining changes cancel as far as possible.  The driver
    program sees only the sums that this takes, never the strengths.
    """
    def stepped(state: DataFrame) -> DataFrame:
        """``state`` after one step: ``next`` and the change, with differences to earlier steps."""
        other = state.select(F.col("driver_id").alias("rival_id"), F.exp("strength").alias("rival"))
        own = F.exp(F.col("old.strength"))
        sums = (rivals.join(state.select("driver_id", F.struct("strength", "next", "change", "nexts", "changes").alias("old")), "driver_id")
                .join(other, "rival_id").groupBy("driver_id")
                .agg(F.any_value("old").alias("old"), F.sum("score").alias("score"), F.sum(F.col("contests") / (own + F.col("rival"))).alias("expected")))
        following = F.log((F.col("score") + 1) / (F.col("expected") + 2 / (own + 1)))
        moved = sums.select("driver_id", "old", following.alias("next"), (following - F.col("old.strength")).alias("change"))

        def remembered(name: str) -> Column:
            difference = F.array(F.col(name) - F.col(f"old.{name}"))
            return F.when(F.col(f"old.{name}").isNull(), F.col(f"old.{name}s")).otherwise(F.slice(F.concat(difference, f"old.{name}s"), 1, MEMORY))

        return written(moved.select("driver_id", "next", "change", remembered("next").alias("nexts"), remembered("change").alias("changes")))

    nothing = F.array().cast("array<double>")
    unknown = F.lit(None).cast("double")
    state = stepped(rivals.select("driver_id").distinct().select(
        "driver_id", F.lit(0.0).alias("strength"), unknown.alias("next"), unknown.alias("change"), nothing.alias("nexts"), nothing.alias("changes")))
    known, before = 0, np.inf
    while True:
        changes = [F.col("changes")[k] for k in range(known)]
        products = [F.sum(a * b) for k, a in enumerate(changes) for b in [*changes[k:], F.col("change")]]
        largest, size, *products = state.agg(F.max(F.abs("change")), F.sum(F.col("change") ** 2), *products).first()
        if largest is None or largest < tolerance:
            return state.select("driver_id", F.col("next").alias("strength"))
        if size > 4 * before:  # too bold: go on from the plain step, without memory
            known, before = 0, np.inf
            state = state.withColumns({"nexts": nothing, "changes": nothing, "strength": F.col("next")})
            state = stepped(state.withColumns({"next": unknown, "change": unknown}))
            continue
        before = size
        strength = F.col("next")
        if known:
            matrix, right = np.zeros((known, known)), np.zeros(known)
            values = iter(products)
            for row in range(known):
                for column in range(row, known):
                    matrix[row, column] = matrix[column, row] = next(values)
                right[row] = next(values)
            for k, weight in enumerate(np.linalg.lstsq(matrix, right, rcond=1e-12)[0].tolist()):
                strength = strength - weight * F.col("nexts")[k]
        state = stepped(state.withColumn("strength", strength))
        known = min(known + 1, MEMORY)
