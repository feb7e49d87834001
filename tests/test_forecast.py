"""Podium chances: better than grid shares, and blind to what comes later."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from rawtables import driver, race, result, team, write_raw

from pitlane.operators.forecast import podium_forecast
from pitlane.operators.shared import season_results
from pitlane.sources.tables import Tables


def loss(chance: float, hit: bool) -> float:
    chance = min(max(chance, 1e-6), 1 - 1e-6)
    return -math.log(chance if hit else 1 - chance)


def test_forecast_beats_grid_shares(spark, sf001):
    results = season_results(Tables(spark, sf001)).collect()
    found = {r.result_id: r for r in podium_forecast(spark, sf001).collect()}
    first = min(r.season_year for r in results)
    assert found.keys() == {r.result_id for r in results if r.season_year > first}
    by_season = defaultdict(list)
    for r in results:
        by_season[r.season_year].append(r)
    podiums, starts, ours, shares = defaultdict(int), defaultdict(int), [], []
    for season in sorted(by_season):
        for r in by_season[season]:
            hit = r.finish_position is not None and r.finish_position <= 3
            if season > first:
                assert found[r.result_id].on_podium == hit
            if season >= 1970:
                ours.append(loss(found[r.result_id].podium_probability, hit))
                shares.append(loss((podiums[r.grid_position] + 1) / (starts[r.grid_position] + 2), hit))
        for r in by_season[season]:
            podiums[r.grid_position] += r.finish_position is not None and r.finish_position <= 3
            starts[r.grid_position] += 1
    assert sum(ours) < 0.93 * sum(shares)


def season_tables(last_order: list[int]) -> dict[str, list[dict]]:
    """Three seasons of two rounds and four cars; ``last_order`` ends the first race of the third season."""
    races = [race(10 * season + rnd, 2000 + season, rnd) for season in range(3) for rnd in (1, 2)]
    rows = []
    for r in races:
        order = last_order if r["raceId"] == 21 else [1, 2, 3, 4]
        rows += [result(100 * r["raceId"] + car, r["raceId"], car, 1 + car % 2, str(place), grid=str(car)) for place, car in enumerate(order, 1)]
    return {"races": races, "results": rows, "drivers": [driver(k, "A", f"B{k}") for k in range(1, 5)], "constructors": [team(1, "One"), team(2, "Two")]}


def test_outcomes_bear_on_later_races_only(spark):
    def chances(order):
        return {(r.race_id, r.driver_id): r.podium_probability for r in podium_forecast(spark, write_raw(spark, season_tables(order))).collect()}

    usual, turned = chances([1, 2, 3, 4]), chances([4, 3, 2, 1])
    changed = {key for key in usual if usual[key] != pytest.approx(turned[key], abs=1e-12)}
    assert {race_id for race_id, _ in usual} == {11, 12, 21, 22}
    assert {race_id for race_id, _ in changed} == {22}


def test_forecast_of_odd_and_missing_rows(spark, odd):
    rows = podium_forecast(spark, odd).collect()
    seasons = [r.season_year for r in season_results(Tables(spark, odd)).collect()]
    assert len(rows) == sum(season != min(s for s in seasons if s is not None) for season in seasons)
    assert all(0 <= r.podium_probability <= 1 for r in rows)
    assert podium_forecast(spark, write_raw(spark, {})).collect() == []
