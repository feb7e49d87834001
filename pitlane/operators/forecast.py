"""Forecasts before a race: every car's chance of a podium, learned from the races before it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.shared import season_results
from pitlane.sources.tables import tables_of

#: What is believed of a driver or team without results: so many results with this share of podiums.
PRIOR_RESULTS, PRIOR_SHARE = 5, 0.15

#: What bears on the chance, each as log odds.
EVIDENCE = ["grid", "driver", "constructor"]


def log_odds(podiums: Column, results: Column, prior_results: float, prior_share: float) -> Column:
    """Log odds of the share of podiums, with the prior's results added."""
    return F.log((podiums + prior_results * prior_share) / (results - podiums + prior_results * (1 - prior_share)))


def form_before(entries: DataFrame, key: str) -> DataFrame:
    """Per ``key``, season and round: log odds of a podium in all earlier seasons and rounds.

    Rounds are added up within their season first, so that no window holds more than one
    season's rounds or one row per season, however many results a driver has.  A race
    without a round number counts from the next season on.
    """
    rounds = entries.groupBy(key, "season", "round").agg(F.count("*").alias("n"), F.count_if("on_podium").alias("podiums"))
    earlier = Window.partitionBy(key).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    seasons = rounds.groupBy(key, "season").agg(F.sum("n").alias("n"), F.sum("podiums").alias("podiums")).select(
        key, "season", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_seasons") for name in ("n", "podiums")))
    before = Window.partitionBy(key, "season").orderBy(F.col("round").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    so_far = {name: F.when(F.col("round").isNotNull(), F.sum(name).over(before)) for name in ("n", "podiums")}
    sums = rounds.select(key, "season", "round", *(F.coalesce(c, F.lit(0)).alias(name) for name, c in so_far.items())).join(seasons, [key, "season"])
    odds = log_odds(F.col("podiums") + F.col("podiums_seasons"), F.col("n") + F.col("n_seasons"), PRIOR_RESULTS, PRIOR_SHARE)
    return sums.select(key, "season", "round", odds.alias("odds"))


def grid_before(entries: DataFrame) -> DataFrame:
    """Per grid position and season: log odds of a podium from there in all earlier seasons."""
    earlier = Window.partitionBy("grid_position").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    seasons = entries.groupBy("grid_position", "season").agg(F.count("*").alias("n"), F.count_if("on_podium").alias("podiums"))
    n, podiums = (F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in ("n", "podiums"))
    return seasons.select("grid_position", "season", log_odds(podiums, n, 2, 0.5).alias("odds"))


def season_weights(cells: pd.DataFrame) -> pd.DataFrame:
    """For every season but the first, a logistic regression on all seasons before it.

    ``cells`` counts results and podiums by season and rounded evidence.
    """
    cells = cells.sort_values(["season", *EVIDENCE])
    season, n, podiums = (cells[name].to_numpy() for name in ("season", "n", "podiums"))
    given = np.column_stack([np.ones(len(cells)), cells[EVIDENCE].to_numpy()])
    start = np.array([0.0, 1.0, 0.0, 0.0])  # the odds of the grid position alone
    weights, rows = start, []
    for year in np.unique(season)[1:]:
        known = season < year
        x, count, hits = given[known], n[known], podiums[known]
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (count * chance * (1 - chance))[:, None]).T @ x + np.eye(4)
            step = np.linalg.solve(curve, x.T @ (hits - count * chance) - (weights - start))
            weights = weights + step
            if np.abs(step).max() < 1e-9:
                break
        rows.append([year, *weights])
    return pd.DataFrame(rows, columns=["season", "base", *(f"{name}_weight" for name in EVIDENCE)]).astype({"season": "int32"})


def podium_forecast(spark: SparkSession, source) -> DataFrame:
    """Per result from the second season on: whether it was a podium, and its chance before the race.

    The chance follows from the grid position and from the podiums that the driver and the
    team had so far.  How much each counts is fitted anew for every season on those before.
    For this, results are counted by evidence rounded to halves between -4 and 4, so the
    fitting task gets 17 x 17 x 17 rows a season at most.  Races without a season can't be
    placed in time: they teach nothing, and their cars get the prior share.
    """
    t = tables_of(spark, source)
    results = season_results(t).select(
        "result_id", F.col("season_year").alias("season"), F.col("round_number").alias("round"), "race_id", "driver_id", "constructor_id", "grid_position",
        F.coalesce(F.col("finish_position") <= 3, F.lit(False)).alias("on_podium"))
    dated = results.where("season is not null")
    known = results
    for name, keys, evidence in (("grid", ["grid_position", "season"], grid_before(dated)),
                                 ("driver", ["driver_id", "season", "round"], form_before(dated, "driver_id")),
                                 ("constructor", ["constructor_id", "season", "round"], form_before(dated, "constructor_id"))):
        evidence = evidence.select(*(F.col(key).alias(f"of_{key}") for key in keys), F.col("odds").alias(name))
        same = [F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in keys]
        known = known.join(evidence, same, "left").drop(*(f"of_{key}" for key in keys))

    def rounded(name: str) -> Column:
        return (F.round(F.greatest(F.lit(-4), F.least(F.lit(4), F.col(name))) * 2) / 2).alias(name)

    cells = known.where("season is not null").groupBy("season", *map(rounded, EVIDENCE)).agg(F.count("*").alias("n"), F.count_if("on_podium").alias("podiums"))
    weights = cells.groupBy().applyInPandas(season_weights, "season int, base double, grid_weight double, driver_weight double, constructor_weight double")
    first = dated.agg(F.min("season").alias("first_season"))
    score = F.col("base") + sum(F.col(name) * F.col(f"{name}_weight") for name in EVIDENCE)
    chance = F.coalesce(1 / (1 + F.exp(-score)), F.lit(PRIOR_SHARE))
    return (known.join(weights, "season", "left").join(F.broadcast(first), F.col("season") == F.col("first_season"), "left_anti")
            .select("result_id", "season", "race_id", "driver_id", "on_podium", chance.alias("podium_probability")))
