"""Race strategy and titles: whether pit stops paid, phases of steady pace, champions under
other points, and the odds of the title during a season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.analytics import race_gap_chart
from pitlane.operators.silver import race_tasks
from pitlane.sources.tables import tables_of

#: A duel is fought with rivals who stop at most so many laps later.
DUEL_LAPS = 5

#: What one more phase must save in squared differences of pace.
PHASE_COST = 0.005

#: Numbers held at once while the rest of a season is drawn.
DRAWN_AT_ONCE = 1 << 20

#: Drivers whose totals are added up together.
DRIVERS_AT_ONCE = 32


def pit_stop_duels(spark: SparkSession, source) -> DataFrame:
    """Per pit stop: places and time won or lost against rivals who stopped within five laps.

    Two cars duel if one stops at lap a, the other up to five laps later at b, and neither
    stops again from a-1 to b+1; their order at lap a-1 is compared with that at b+1.

    Laps and stops are dealt by race once; all the rest happens within the task of a race.
    """
    t = tables_of(spark, source)
    times = race_gap_chart(spark, t).where("race_time_ms is not null").select("race_id", "driver_id", "lap_number", "race_time_ms", F.lit(None).cast("int").alias("pit_lap"))
    stops = t.pit_stops.where("lap is not null").select(
        "race_id", "driver_id", F.lit(None).cast("int").alias("lap_number"), F.lit(None).cast("bigint").alias("race_time_ms"), F.col("lap").alias("pit_lap"))
    # A car's times have no gaps: they begin with lap 1 and end before the first lap that is missing or untimed.
    cars = times.unionByName(stops).repartition(race_tasks(t.raw("lap_times")), "race_id").groupBy("race_id", "driver_id").agg(
        F.transform(F.sort_array(F.collect_list(F.when(F.col("lap_number").isNotNull(), F.struct("lap_number", "race_time_ms")))), lambda x: x["race_time_ms"]).alias("times"),
        F.sort_array(F.collect_set("pit_lap")).alias("pit_laps"))
    stops = cars.select("race_id", "driver_id", "times", "pit_laps", F.posexplode("pit_laps").alias("place", "pit_lap")).select(
        "race_id", "driver_id", "times", "pit_lap", F.get("pit_laps", F.col("place") - 1).alias("stop_before"), F.get("pit_laps", F.col("place") + 1).alias("stop_after"))

    # Every stop may be the first or the second of a duel, up to five laps apart; with itself (0 laps) it only keeps its row.
    apart = F.explode(F.sequence(F.lit(-DUEL_LAPS), F.lit(DUEL_LAPS)))
    sides = stops.select("*", apart.alias("apart")).select(
        "*", F.least("pit_lap", F.col("pit_lap") + F.col("apart")).alias("a"), F.greatest("pit_lap", F.col("pit_lap") + F.col("apart")).alias("b")).select(
        "race_id", "a", "b", "apart", "stop_before", "stop_after", F.struct(
            "driver_id", F.get("times", F.col("a") - 2).alias("start"), F.get("times", F.col("b")).alias("end")).alias("car"))
    free = F.coalesce(F.col("stop_before") < F.col("a") - 1, F.lit(True)) & F.coalesce(F.col("stop_after") > F.col("b") + 1, F.lit(True))
    met = sides.where((F.col("apart") == 0) | (free & F.col("car.start").isNotNull() & F.col("car.end").isNotNull())).groupBy("race_id", "a", "b").agg(
        F.collect_list(F.when(F.col("apart") >= 0, F.col("car"))).alias("first"), F.collect_list(F.when(F.col("apart") < 0, F.col("car"))).alias("second"))

    def view(car, rival, is_first):
        """A duel as one of its cars sees it; equal times go to the smaller id."""
        tie = F.when(car["driver_id"] < rival["driver_id"], -0.5).otherwise(0.5)
        before, after = car["start"] - rival["start"], car["end"] - rival["end"]
        return F.struct(
            car["driver_id"].alias("driver_id"), F.col("a" if is_first else "b").alias("pit_lap"), rival["driver_id"].alias("rival"), F.lit(is_first).alias("is_first"),
            ((before + tie > 0) & (after + tie < 0)).alias("won"), ((before + tie < 0) & (after + tie > 0)).alias("lost"), (before - after).alias("gain"))

    pairs = met.select("race_id", "a", "b", "second", F.explode("first").alias("one")).select("race_id", "a", "b", "one", F.explode_outer("second").alias("other"))
    one, other = F.col("one"), F.col("other")
    fought = other["driver_id"].isNotNull() & (one["driver_id"] != other["driver_id"])
    views = pairs.where(fought | (F.col("a") == F.col("b"))).select("race_id", F.explode(F.array(view(one, other, True), view(other, one, False))).alias("v")).select("race_id", "v.*")
    duel = F.col("rival").isNotNull()
    return views.where("driver_id is not null").groupBy("race_id", "driver_id", "pit_lap").agg(
        F.count_if(duel).alias("duels"), F.count_if(duel & F.col("is_first")).alias("stopped_first"), F.count_if(duel & F.col("won")).alias("places_won"),
        F.count_if(duel & F.col("lost")).alias("places_lost"), F.avg("gain").alias("mean_gain_ms"))


def steady_phases(pace: np.ndarray, cost: float = PHASE_COST) -> list[int]:
    """Where each phase ends, so that the cost per phase plus the squared differences from phase means is smallest."""
    total, squares = np.concatenate([[0.0], np.cumsum(pace)]), np.concatenate([[0.0], np.cumsum(pace * pace)])
    best, begin = np.zeros(len(pace) + 1), np.zeros(len(pace) + 1, np.int64)
    for end in range(1, len(pace) + 1):
        sums = total[end] - total[:end]
        spread = squares[end] - squares[:end] - sums * sums / (end - np.arange(end))
        sums = best[:end] + np.maximum(spread, 0) + cost
        begin[end] = int(np.argmin(sums))
        best[end] = sums[begin[end]]
    ends = [len(pace)]
    while begin[ends[-1]]:
        ends.append(int(begin[ends[-1]]))
    return ends[::-1]


def race_pace_phases(spark: SparkSession, source) -> DataFrame:
    """Each race cut into phases of steady pace; safety cars, rain and stoppages stand out as slow ones.

    A lap's pace is the cars' median time on it, relative to the race's median lap.
    """
    laps = tables_of(spark, source).lap_times.where("lap_time_ms > 0")
    field = laps.groupBy("race_id", "lap_number").agg(F.median("lap_time_ms").alias("field_ms"))

    def cut(race: pd.DataFrame) -> pd.DataFrame:
        race = race.sort_values("lap_number")
        pace, laps = (race["field_ms"] / race["field_ms"].median()).to_numpy(), race["lap_number"].to_numpy()
        ends = steady_phases(pace)
        starts = [0, *ends[:-1]]
        return pd.DataFrame({
            "race_id": race["race_id"].iloc[0], "phase": range(1, len(ends) + 1), "first_lap": laps[starts], "last_lap": laps[[end - 1 for end in ends]],
            "laps": np.diff([0, *ends]), "mean_pace": [pace[start:end].mean() for start, end in zip(starts, ends, strict=True)]})

    return field.groupBy("race_id").applyInPandas(cut, "race_id bigint, phase int, first_lap int, last_lap int, laps bigint, mean_pace double")


def titles_under_other_points(spark: SparkSession, source) -> DataFrame:
    """The champion of every season under every season's points for finishing positions.

    A season's system gives a position the points that it earned most often there.
    """
    t = tables_of(spark, source)
    results = t.results.join(t.races.select("race_id", F.col("season_year").alias("season")), "race_id").select(
        "season", "driver_id", "finish_position", F.col("points").cast("decimal(20,6)").alias("points"))
    counted = results.where("finish_position is not null and points is not null").groupBy("season", "finish_position", "points").agg(F.count("*").alias("n"))
    systems = counted.groupBy("season", "finish_position").agg(F.max(F.struct("n", "points"))["points"].alias("each")).select(
        F.col("season").alias("points_season"), "finish_position", "each")
    finishes = results.groupBy("season", "driver_id", "finish_position").agg(F.count("*").alias("n"))
    seasons = sorted(row.season for row in results.select("season").distinct().collect())  # as many as there are seasons
    if not seasons:
        seasons = [0]
    every = finishes.withColumn("points_season", F.explode(F.array(*map(F.lit, seasons))))
    totals = every.join(systems, ["points_season", "finish_position"], "left").groupBy("season", "points_season", "driver_id").agg(
        F.sum(F.coalesce(F.col("each") * F.col("n"), F.lit(0))).alias("total"), F.sum(F.when(F.col("finish_position") == 1, F.col("n")).otherwise(0)).alias("wins"))
    champions = totals.groupBy("season", "points_season").agg(F.max(F.struct("total", "wins", (-F.col("driver_id")).alias("least"))).alias("best")).select(
        "season", "points_season", (-F.col("best.least")).alias("champion_driver_id"), F.col("best.total").cast("double").alias("champion_points"))
    own = F.max(F.when(F.col("points_season") == F.col("season"), F.col("champion_driver_id"))).over(Window.partitionBy("season"))
    names = t.drivers.select(F.col("driver_id").alias("champion_driver_id"), F.col("full_name").alias("champion_driver_name"))
    return champions.withColumn("changes_champion", F.col("champion_driver_id") != own).join(names, "champion_driver_id", "left").select(
        "season", "points_season", "champion_driver_id", "champion_driver_name", "champion_points", "changes_champion")


def title_chances(rows: pd.DataFrame, draws: int) -> pd.DataFrame:
    """Every driver's chance of the highest final total of one season, from the points taken in
    its run races.  Totals are whole millionths of a point, so that ties are exact.

    A few drivers at a time are added up over the races in which any of them scored, so the
    work grows with the results and not with races times drivers.
    """
    races, race = np.unique(rows["race_id"], return_inverse=True)
    drivers, driver = np.unique(rows["driver_id"], return_inverse=True)
    hauls = np.rint(rows["points"].to_numpy() * 1e6)
    points = np.bincount(driver, hauls)
    blocks = []
    order = np.argsort(driver // DRIVERS_AT_ONCE, kind="stable")
    order = order[hauls[order] != 0]
    for own in np.split(order, np.flatnonzero(np.diff(driver[order] // DRIVERS_AT_ONCE)) + 1) if len(order) else []:
        scored, at = np.unique(race[own], return_inverse=True)
        begin = driver[own[0]] // DRIVERS_AT_ONCE * DRIVERS_AT_ONCE
        table = np.zeros((min(DRIVERS_AT_ONCE, len(drivers) - begin), len(scored)))
        table[driver[own] - begin, at] = hauls[own]
        blocks.append((begin, scored, table))

    left, season = int(rows["left"].iloc[0]), int(rows["season"].iloc[0])
    rng, wins = np.random.default_rng(season), np.zeros(len(drivers))
    size = max(1, min(1000, DRAWN_AT_ONCE // max(len(races), len(drivers), left)))
    for done in range(0, draws, size):
        each = min(size, draws - done)
        times = rng.multinomial(left, np.full(len(races), 1 / len(races)), size=each).T.astype(float, order="C")
        totals = np.repeat(points[:, None], each, axis=1)
        for begin, scored, table in blocks:
            totals[begin:begin + len(table)] += table @ times[scored]
        best = totals == totals.max(axis=0)
        wins += (best / best.sum(axis=0)).sum(axis=1)
    return pd.DataFrame({"season": season, "driver_id": drivers, "points": points / 1e6, "title_probability": wins / wins.sum()})


def title_odds(spark: SparkSession, source, share: float = 0.5, draws: int = 40_000) -> DataFrame:
    """Part-way through each season, every driver's chance of the title.

    Each remaining race gives the points of one of the races run so far, drawn at random.
    With 40,000 draws per season the chances are within about 0.01 of the exact ones.
    """
    t = tables_of(spark, source)
    season = Window.partitionBy("season")
    calendar = t.races.select("race_id", F.col("season_year").alias("season"), "round_number").select(
        "race_id", "season", F.row_number().over(season.orderBy("round_number", "race_id")).alias("place"), F.count("*").over(season).alias("races"))
    run = F.floor(F.lit(share) * F.col("races"))
    taken = t.results.join(calendar.where(F.col("place") <= run).withColumn("left", F.col("races") - run), "race_id").groupBy(
        "season", "left", "race_id", "driver_id").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))

    # A season takes long for its few rows, so small partitions are not to be joined into one task.
    odds = taken.repartition(100, "season").groupBy("season").applyInPandas(lambda rows: title_chances(rows, draws), "season int, driver_id bigint, points double, title_probability double")
    names = t.drivers.select("driver_id", F.col("full_name").alias("driver_name"))
    return odds.join(names, "driver_id", "left").select("season", "driver_id", "driver_name", "points", "title_probability")
