"""Analytics over the typed layer: championship progressions, qualifying gaps,
pit-stop strategy, lap-time statistics, position changes, champions, fastest
laps and lap-time quantiles.

The lap and pit tables are the large ones.  Every job here aggregates them
per race (or per race and driver) first, with partial aggregation before the
shuffle, and joins the calendar only to the much smaller aggregated rows.
Windows partition by (season, driver), (race, driver) or race, so no window
runs over an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.parse import lap_time_ms
from pitlane.operators.shared import final_race_per_season, season_results
from pitlane.sources.tables import Tables, tables_of


# --------------------------------------------------------------------------
# championship progression
# --------------------------------------------------------------------------
def _progression(t: Tables, entity: str) -> DataFrame:
    r = season_results(t)
    per_race = r.groupBy("season_year", "round_number", "race_id", entity).agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("race_points")
    )
    running = (
        Window.partitionBy("season_year", entity)
        .orderBy("round_number", "race_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_cum = per_race.withColumn("cumulative_points", F.sum("race_points").over(running))
    by_race = Window.partitionBy("race_id").orderBy(F.col("cumulative_points").desc())
    return with_cum.select(
        F.col("season_year").alias("season"),
        F.col("round_number").alias("round"),
        "race_id",
        entity,
        "race_points",
        "cumulative_points",
        F.rank().over(by_race).alias("standing_rank"),
    )


def standings_progression_drivers(spark: SparkSession, source) -> DataFrame:
    """Each driver's cumulative season points and championship rank after every race."""
    return _progression(tables_of(spark, source), "driver_id")


def standings_progression_constructors(spark: SparkSession, source) -> DataFrame:
    """Each constructor's cumulative season points and rank after every race."""
    return _progression(tables_of(spark, source), "constructor_id")


def driver_form_trend(spark: SparkSession, source, races: int = 5) -> DataFrame:
    """Each driver's points over their last ``races`` races of the season, after every race.

    One row per (race, driver) with a result; the window runs over the driver's
    own races of that season in round order (then race id), so it holds at most
    ``races`` rows and each window partition is one driver's season.
    """
    t = tables_of(spark, source)
    per_race = season_results(t).groupBy("season_year", "round_number", "race_id", "driver_id").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("race_points")
    )
    recent = (
        Window.partitionBy("season_year", "driver_id")
        .orderBy("round_number", "race_id")
        .rowsBetween(-(races - 1), Window.currentRow)
    )
    return per_race.select(
        F.col("season_year").alias("season"),
        F.col("round_number").alias("round"),
        "race_id",
        "driver_id",
        "race_points",
        F.sum("race_points").over(recent).alias("form_points"),
        F.count(F.lit(1)).over(recent).alias("races_in_form"),
    )


def standings_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Race/driver pairs whose supplied championship points are missing or differ
    (by more than 0.001) from the points recomputed from results."""
    t = tables_of(spark, source)
    computed = _progression(t, "driver_id").select("race_id", "driver_id", "cumulative_points")
    supplied = (
        t.driver_standings.groupBy("race_id", "driver_id")
        .agg(F.min_by("points", F.col("standings_id")).alias("supplied_points"))
    )
    joined = computed.join(supplied, ["race_id", "driver_id"], "left")
    return joined.where(
        F.col("supplied_points").isNull()
        | (F.abs(F.col("supplied_points") - F.col("cumulative_points")) > F.lit(0.001))
    ).select(
        "race_id", "driver_id", "supplied_points",
        F.col("cumulative_points").alias("computed_points"),
    )


# --------------------------------------------------------------------------
# qualifying gaps
# --------------------------------------------------------------------------
def qualifying_gaps(spark: SparkSession, source) -> DataFrame:
    """Each qualifier's best-session time (latest session reached) and gap to pole."""
    t = tables_of(spark, source)
    q = t.qualifying.join(t.races.select("race_id"), "race_id", "left_semi")
    best_text = F.coalesce("q3_time", "q2_time", "q1_time")
    timed = q.select("qualify_id", "race_id", "driver_id", lap_time_ms(best_text).alias("best_time_ms"))
    pole = timed.groupBy("race_id").agg(F.min("best_time_ms").alias("pole_time_ms"))
    gap = F.col("best_time_ms") - F.col("pole_time_ms")
    return timed.join(pole, "race_id", "left").select(
        "qualify_id",
        "race_id",
        "driver_id",
        "best_time_ms",
        F.when(F.col("best_time_ms").isNotNull(), F.col("pole_time_ms")).alias("pole_time_ms"),
        gap.alias("gap_to_pole_ms"),
        (F.try_divide(gap.cast("double"), F.col("pole_time_ms")) * F.lit(100.0)).alias("gap_to_pole_pct"),
    )


# --------------------------------------------------------------------------
# pit stops
# --------------------------------------------------------------------------
def pit_stop_strategy(spark: SparkSession, source) -> DataFrame:
    """Per race and driver: stops, laps pitted in stop order, and stop durations."""
    t = tables_of(spark, source)
    p = t.pit_stops
    laps_in_order = F.transform(
        F.sort_array(F.collect_list(F.struct("stop_number", "lap"))), lambda s: s["lap"]
    )
    # One typed row per (race, driver, stop): counting rows counts distinct stops.
    return p.groupBy("race_id", "driver_id").agg(
        F.count("stop_number").alias("stops"),
        F.filter(laps_in_order, lambda x: x.isNotNull()).alias("laps_pitted"),
        F.sum("duration_ms").cast("bigint").alias("total_duration_ms"),
        F.min("duration_ms").alias("min_duration_ms"),
        F.avg("duration_ms").alias("mean_duration_ms"),
    )


def circuit_stops_per_race(spark: SparkSession, source) -> DataFrame:
    """Per circuit: true pit stops per race and per car."""
    t = tables_of(spark, source)
    per_car = t.pit_stops.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("stops"))
    per_race = per_car.groupBy("race_id").agg(
        F.sum("stops").alias("stops"), F.count(F.lit(1)).alias("cars")
    )
    return (
        per_race.join(t.races.select("race_id", "circuit_id"), "race_id", "inner")
        .groupBy("circuit_id")
        .agg(
            F.count(F.lit(1)).alias("races_with_stops"),
            F.sum("stops").alias("total_stops"),
            F.sum("cars").alias("_cars"),
        )
        .select(
            "circuit_id",
            "races_with_stops",
            "total_stops",
            (F.col("total_stops") / F.col("races_with_stops")).alias("avg_stops_per_race"),
            (F.col("total_stops") / F.col("_cars")).alias("avg_stops_per_car"),
        )
    )


# --------------------------------------------------------------------------
# lap times
# --------------------------------------------------------------------------
def lap_time_stats(spark: SparkSession, source) -> DataFrame:
    """Per race and driver: laps, best/mean/spread of lap times, gap to the race's best."""
    t = tables_of(spark, source)
    # The typed lap table holds one row per (race, driver, lap), so counting rows
    # counts distinct laps without a distinct-aggregate expansion.
    per_car = t.lap_times.groupBy("race_id", "driver_id").agg(
        F.count("lap_number").alias("laps"),
        F.min("lap_time_ms").alias("best_lap_ms"),
        F.avg("lap_time_ms").alias("mean_lap_ms"),
        F.stddev_samp("lap_time_ms").alias("stddev_lap_ms"),
    )
    # Race best from the per-car rows (one per car), not from a second pass over laps.
    race_best = F.min("best_lap_ms").over(Window.partitionBy("race_id"))
    return per_car.withColumn("race_best_lap_ms", race_best).select(
        "race_id", "driver_id", "laps", "best_lap_ms", "mean_lap_ms", "stddev_lap_ms",
        "race_best_lap_ms",
        (F.col("best_lap_ms") - F.col("race_best_lap_ms")).alias("gap_to_race_best_ms"),
    )


def lap_position_changes(spark: SparkSession, source) -> DataFrame:
    """Per race and driver: first and last track position, net gain, and the number
    of consecutive-lap steps on which places were gained or lost.

    A car's laps are few, and all laps of a race are in one task already.
    """
    laps = tables_of(spark, source).lap_times.select("race_id", "driver_id", "lap_number", "track_position")
    car = Window.partitionBy("race_id", "driver_id").orderBy("lap_number")
    follows = F.lag("lap_number").over(car) == F.col("lap_number") - 1
    change = F.when(follows, F.col("track_position") - F.lag("track_position").over(car))
    agg = laps.withColumn("change", change).groupBy("race_id", "driver_id").agg(
        F.min_by("track_position", "lap_number").alias("first_position"),
        F.max_by("track_position", "lap_number").alias("last_position"),
        F.count_if(F.col("change") < 0).alias("laps_gaining"),
        F.count_if(F.col("change") > 0).alias("laps_losing"),
    )
    return agg.select(
        "race_id", "driver_id", "first_position", "last_position",
        (F.col("first_position") - F.col("last_position")).alias("net_gain"),
        "laps_gaining", "laps_losing",
    )


def race_stints(spark: SparkSession, source) -> DataFrame:
    """Per car and stint between pit stops: its laps, mean pace and loss of pace per lap.

    A lap on which the car pits ends its stint.  Pace is taken from clean laps: timed ones
    that neither start the stint nor end with a stop.  The loss is the least-squares slope
    of their times.
    """
    t = tables_of(spark, source)
    laps = t.lap_times.select("race_id", "driver_id", "lap_number", "lap_time_ms", F.lit(1).alias("driven"), F.lit(0).alias("pits"))
    stops = t.pit_stops.where(F.col("lap").isNotNull()).select(
        "race_id", "driver_id", F.col("lap").alias("lap_number"), F.lit(None).cast("int").alias("lap_time_ms"), F.lit(0).alias("driven"), F.lit(1).alias("pits"))
    # Stops stand beside the laps, so a stop on a lap that was not recorded counts too.
    both = laps.unionByName(stops).groupBy("race_id", "driver_id", "lap_number").agg(
        F.max("lap_time_ms").alias("lap_time_ms"), F.max("driven").alias("driven"), F.max("pits").alias("pits"))
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap_number").rowsBetween(Window.unboundedPreceding, -1)
    stint = (F.lit(1) + F.coalesce(F.sum("pits").over(earlier), F.lit(0))).cast("int")
    driven = both.withColumn("stint", stint).where("driven = 1").withColumn(
        "first", F.min("lap_number").over(Window.partitionBy("race_id", "driver_id", "stint")))
    clean = F.when((F.col("lap_number") > F.col("first")) & (F.col("pits") == 0), F.col("lap_time_ms"))
    return driven.withColumn("clean_ms", clean).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.count("clean_ms").alias("clean_laps"),
        F.avg("clean_ms").alias("mean_clean_lap_ms"),
        F.round(F.regr_slope("clean_ms", "lap_number"), 6).alias("pace_loss_ms_per_lap"),
    )


def race_position_chart(spark: SparkSession, source) -> DataFrame:
    """Per race and lap, every car's track position, with season, round and driver name."""
    t = tables_of(spark, source)
    races = t.races.select("race_id", F.col("season_year").alias("season"), F.col("round_number").alias("round"))
    drivers = t.drivers.select("driver_id", F.col("full_name").alias("driver_name"))
    return t.lap_times.join(races, "race_id", "left").join(drivers, "driver_id", "left").select(
        "season", "round", "race_id", "lap_number", "driver_id", "driver_name", "track_position")


def race_gap_chart(spark: SparkSession, source) -> DataFrame:
    """Per race and lap, every car's time since the start and its gaps to the leader and
    the car ahead; null once a lap of the car is missing or untimed."""
    laps = tables_of(spark, source).lap_times.select("race_id", "driver_id", "lap_number", "lap_time_ms")
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap_number")
    time = F.when(F.col("lap_number") >= 1, F.col("lap_time_ms").cast("bigint"))
    complete = (F.col("lap_number") >= 1) & (F.count(time).over(so_far) == F.col("lap_number"))
    timed = laps.withColumn("race_time_ms", F.when(complete, F.sum(time).over(so_far)))
    # Cars without a time stand last, so they are never the leader or the car ahead of a timed one.
    order = Window.partitionBy("race_id", "lap_number").orderBy(F.col("race_time_ms").asc_nulls_last(), "driver_id")
    return timed.select(
        "race_id", "lap_number", "driver_id", "race_time_ms",
        (F.col("race_time_ms") - F.first("race_time_ms").over(order)).alias("gap_to_leader_ms"),
        (F.col("race_time_ms") - F.lag("race_time_ms").over(order)).alias("gap_to_car_ahead_ms"))


def title_deciders(spark: SparkSession, source) -> DataFrame:
    """Per season: the race after which no other driver could still catch the leader.

    The most points a driver took in one race of the season bound what a race can bring.
    """
    t = tables_of(spark, source)
    per_race = t.results.groupBy("race_id", "driver_id").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
    points = per_race.join(t.races.select("race_id", F.col("season_year").alias("season"), "round_number"), "race_id")
    season = Window.partitionBy("season")
    rounds = points.select("season", "race_id", "round_number").distinct().select(
        "*", F.row_number().over(season.orderBy("round_number", "race_id")).alias("place"), F.count("*").over(season).alias("rounds"))
    drivers = points.groupBy("season", "driver_id").agg(F.max("points").alias("best"))
    drivers = drivers.withColumn("best_haul", F.max("best").over(season)).drop("best")
    # Every driver of a season after each of its races, also those who missed it.
    so_far = Window.partitionBy("season", "driver_id").orderBy("place")
    totals = rounds.join(drivers, "season").join(points.drop("round_number"), ["season", "race_id", "driver_id"], "left").withColumn(
        "total", F.sum(F.coalesce("points", F.lit(0.0))).over(so_far))
    standing = Window.partitionBy("season", "place").orderBy(F.desc("total"), "driver_id")
    lead = F.col("total") - F.lead("total").over(standing)
    left = F.col("rounds") - F.col("place")
    leaders = totals.withColumns({"rank": F.row_number().over(standing), "points_lead": lead, "races_left": left.cast("int")}).where("rank = 1")
    decided = F.coalesce(F.col("points_lead") > F.col("best_haul") * F.col("races_left"), F.lit(True))
    first = leaders.groupBy("season").agg(F.min_by(
        F.struct("race_id", F.col("round_number").alias("round"), "races_left", "driver_id", "points_lead"), F.when(decided, F.col("place"))).alias("d"))
    names = t.drivers.select("driver_id", F.col("full_name").alias("driver_name"))
    return first.select("season", "d.*").join(names, "driver_id", "left").select(
        "season", "race_id", "round", "races_left", "driver_id", "driver_name", "points_lead")


def race_fastest_laps(spark: SparkSession, source) -> DataFrame:
    """Per race: fastest recorded lap, its holder and lap, and whether the results'
    fastest-lap rank names the same driver."""
    t = tables_of(spark, source)
    # Only a minimum is taken, so repeated copies of a lap need no de-duplication.
    fastest = (
        t.lap_rows.where(F.col("lap_time_ms").isNotNull())
        .groupBy("race_id")
        .agg(F.min(F.struct("lap_time_ms", "driver_id", "lap_number")).alias("f"))
        .select(
            "race_id",
            F.col("f.lap_time_ms").alias("fastest_lap_ms"),
            F.col("f.driver_id").alias("driver_id"),
            F.col("f.lap_number").alias("lap_number"),
        )
    )
    ranked = (
        t.results.where(F.col("fastest_lap_rank") == "1")
        .groupBy("race_id")
        .agg(F.min_by("driver_id", F.col("result_id")).alias("results_fastest_driver_id"))
    )
    return fastest.join(ranked, "race_id", "left").select(
        "race_id", "fastest_lap_ms", "driver_id", "lap_number", "results_fastest_driver_id",
        F.when(
            F.col("results_fastest_driver_id").isNotNull(),
            F.col("driver_id") == F.col("results_fastest_driver_id"),
        ).alias("agrees"),
    )


def circuit_lap_records(spark: SparkSession, source) -> DataFrame:
    """Per circuit: the fastest lap ever recorded there, with its driver, race and season.

    Ties go to the earlier race id, then the smaller driver id, then the earlier
    lap.  The calendar join is a map-side lookup; the minimum is taken with
    partial aggregation, so a circuit with most of the laps is reduced in every
    task before the shuffle.
    """
    t = tables_of(spark, source)
    races = t.races.select("race_id", "circuit_id", "season_year")
    # Only a minimum is taken, so repeated copies of a lap need no de-duplication.
    laps = t.lap_rows.where(F.col("lap_time_ms").isNotNull()).join(races, "race_id", "inner")
    best = laps.groupBy("circuit_id").agg(
        F.min(F.struct("lap_time_ms", "race_id", "driver_id", "lap_number", "season_year")).alias("b")
    )
    names = t.drivers.select("driver_id", F.col("full_name").alias("driver_name"))
    return (
        best.select(
            "circuit_id",
            F.col("b.lap_time_ms").alias("record_lap_ms"),
            F.col("b.driver_id").alias("driver_id"),
            F.col("b.race_id").alias("race_id"),
            F.col("b.season_year").alias("season"),
            F.col("b.lap_number").alias("lap_number"),
        )
        .join(names, "driver_id", "left")
        .select("circuit_id", "record_lap_ms", "driver_id", "driver_name", "race_id", "season", "lap_number")
    )


def lap_time_quantiles_approx(spark: SparkSession, source, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    ``percentile_approx`` keeps a bounded sketch per circuit and merges partial
    sketches across tasks, so a circuit holding most of the laps does not need
    its laps in one place.  With ``accuracy`` = 1000 the rank error is at most
    n/1000, a tenth of the 0.01*n the report promises, and each sketch stays small.  The calendar join is a map-side lookup of the small races table.
    """
    t = tables_of(spark, source)
    laps = t.lap_times.where(F.col("lap_time_ms").isNotNull())
    per_race = laps.join(t.races.select("race_id", "circuit_id"), "race_id", "inner")
    return per_race.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("lap_time_ms", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "circuit_id",
        "laps",
        F.col("q")[0].cast("double").alias("p50_lap_ms"),
        F.col("q")[1].cast("double").alias("p90_lap_ms"),
    )


# --------------------------------------------------------------------------
# reliability and pit-stop ranking
# --------------------------------------------------------------------------
def constructor_reliability(spark: SparkSession, source) -> DataFrame:
    """Per constructor and season: entries, non-finishes (DNF flag), their share of the
    entries, and the most frequent status among the non-finishes (ties to the smaller
    status id; null without non-finishes)."""
    t = tables_of(spark, source)
    r = season_results(t)
    totals = r.groupBy("constructor_id", "season_year").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("is_dnf")).alias("dnfs")
    )
    top_status = (
        r.where(F.col("is_dnf"))
        .groupBy("constructor_id", "season_year", "status_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("constructor_id", "season_year")
        .agg(F.max_by("status_id", F.struct(F.col("n"), -F.col("status_id"))).alias("status_id"))
    )
    status = t.status_codes.select("status_id", F.col("status").alias("top_dnf_status"))
    return (
        totals.join(top_status, ["constructor_id", "season_year"], "left")
        .join(status, "status_id", "left")
        .select(
            "constructor_id",
            F.col("season_year").alias("season"),
            "entries",
            "dnfs",
            (F.col("dnfs") / F.col("entries")).alias("dnf_share"),
            F.col("status_id").alias("top_dnf_status_id"),
            "top_dnf_status",
        )
    )


def driver_pit_stop_ranking(
    spark: SparkSession, source, season: int | None = None, min_stops: int = 1
) -> DataFrame:
    """Per season, drivers ranked by mean pit-stop duration (fastest first).

    Stops count when their duration is known; drivers with fewer than
    ``min_stops`` such stops in the season are left out.  Equal means share a
    rank.  The ranking window is partitioned by season, so each window holds
    one season's drivers.  ``season`` restricts the report to one season.
    """
    t = tables_of(spark, source)
    races = t.races.select("race_id", "season_year")
    if season is not None:
        races = races.where(F.col("season_year") == F.lit(season))
    stops = t.pit_stops.where(F.col("duration_ms").isNotNull()).join(races, "race_id", "inner")
    per_driver = (
        stops.groupBy("season_year", "driver_id")
        .agg(F.count(F.lit(1)).alias("stops"), F.avg("duration_ms").alias("mean_duration_ms"))
        .where(F.col("stops") >= F.lit(min_stops))
    )
    by_season = Window.partitionBy("season_year").orderBy(F.col("mean_duration_ms").asc())
    names = t.drivers.select("driver_id", F.col("full_name").alias("driver_name"))
    return (
        per_driver.withColumn("duration_rank", F.rank().over(by_season))
        .join(names, "driver_id", "left")
        .select(
            F.col("season_year").alias("season"), "duration_rank", "driver_id", "driver_name",
            "stops", "mean_duration_ms",
        )
        .orderBy(F.col("season").desc(), "duration_rank", "driver_id")
    )


# --------------------------------------------------------------------------
# champions
# --------------------------------------------------------------------------
def season_champions(spark: SparkSession, source) -> DataFrame:
    """Per season: drivers' and constructors' champions at the season's final race."""
    t = tables_of(spark, source)
    finals = final_race_per_season(t).withColumnRenamed("final_race_id", "race_id")

    def champion(standings: DataFrame, entity: str, names: DataFrame, prefix: str) -> DataFrame:
        at_final = standings.join(finals, "race_id", "inner")
        present = at_final.select("season_year").distinct()
        leader = (
            at_final.where(F.col("position") == 1)
            .groupBy("season_year")
            .agg(F.min_by(F.struct(entity, "points"), F.col(entity)).alias("c"))
            .select(
                "season_year",
                F.col(f"c.{entity}").alias(f"{prefix}_id"),
                F.col("c.points").alias(f"{prefix}_points"),
            )
        )
        return (
            present.join(leader, "season_year", "left")
            .join(names, f"{prefix}_id", "left")
        )

    drivers = champion(
        t.driver_standings, "driver_id",
        t.drivers.select(F.col("driver_id").alias("champion_driver_id"), F.col("full_name").alias("champion_driver_name")),
        "champion_driver",
    )
    teams = champion(
        t.constructor_standings, "constructor_id",
        t.constructors.select(
            F.col("constructor_id").alias("champion_constructor_id"),
            F.col("constructor_name").alias("champion_constructor_name"),
        ),
        "champion_constructor",
    )
    return drivers.join(teams, "season_year", "full").select(
        F.col("season_year").alias("season"),
        "champion_driver_id", "champion_driver_name", "champion_driver_points",
        "champion_constructor_id", "champion_constructor_name", "champion_constructor_points",
    )
