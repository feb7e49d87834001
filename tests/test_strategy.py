"""Pit-stop duels, phases of steady pace and titles under other points, against brute force."""

from __future__ import annotations

import itertools
import statistics
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from pitlane.operators.analytics import race_gap_chart
from pitlane.operators.strategy import PHASE_COST, pit_stop_duels, race_pace_phases, steady_phases, title_chances, title_odds, titles_under_other_points
from pitlane.sources.tables import Tables


@pytest.mark.parametrize("size", ["sf0001", "odd"])
def test_duels_equal_all_pairs_of_stops(spark, request, size):
    source = request.getfixturevalue(size)
    times = {(r.race_id, r.driver_id, r.lap_number): r.race_time_ms for r in race_gap_chart(spark, source).collect() if r.race_time_ms is not None}
    stops = defaultdict(lambda: defaultdict(set))
    for r in Tables(spark, source).pit_stops.collect():
        if r.lap is not None:
            stops[r.race_id][r.driver_id].add(r.lap)
    out = {(race, driver, lap): [0, 0, 0, 0, []] for race, cars in stops.items() for driver, laps in cars.items() for lap in laps}
    for race, cars in stops.items():
        for (a, own), (b, other) in itertools.permutations(cars.items(), 2):
            for x, y in itertools.product(own, other):
                if not 1 <= y - x <= 5 or any(x - 1 <= lap <= y + 1 for lap in (own - {x}) | (other - {y})):
                    continue
                four = [times.get((race, car, lap)) for lap in (x - 1, y + 1) for car in (a, b)]
                if None in four:
                    continue
                ahead = [(four[0], a) < (four[1], b), (four[2], a) < (four[3], b)]
                gain = (four[0] - four[1]) - (four[2] - four[3])
                for key, first, was, now, won in (((race, a, x), 1, ahead[0], ahead[1], gain), ((race, b, y), 0, not ahead[0], not ahead[1], -gain)):
                    row = out[key]
                    row[0] += 1
                    row[1] += first
                    row[2] += now and not was
                    row[3] += was and not now
                    row[4].append(won)
    found = {(r.race_id, r.driver_id, r.pit_lap): [r.duels, r.stopped_first, r.places_won, r.places_lost, r.mean_gain_ms] for r in pit_stop_duels(spark, source).collect()}
    assert {k: v[:4] for k, v in found.items()} == {k: v[:4] for k, v in out.items()}
    assert sum(v[0] for v in out.values()) > 0
    for key, (*_, gains) in out.items():
        assert found[key][4] == (pytest.approx(statistics.fmean(gains)) if gains else None)


def test_phases_cost_least():
    rng = np.random.default_rng(1)
    for size in range(1, 9):
        pace = 1 + rng.choice([0, 0.1, 0.4], size) + rng.normal(0, 0.02, size)

        def cost(ends, pace=pace):
            return sum(PHASE_COST + ((part := pace[a:b]) - part.mean()).__pow__(2).sum() for a, b in zip([0, *ends], ends, strict=False))

        every = [[*cut, size] for n in range(size) for cut in itertools.combinations(range(1, size), n)]
        assert cost(steady_phases(pace)) == pytest.approx(min(map(cost, every)))


def test_phases_cover_all_timed_laps(spark, sf0001):
    laps = defaultdict(set)
    for r in Tables(spark, sf0001).lap_times.where("lap_time_ms > 0").collect():
        laps[r.race_id].add(r.lap_number)
    phases = defaultdict(list)
    for r in race_pace_phases(spark, sf0001).orderBy("race_id", "phase").collect():
        phases[r.race_id].append(r)
    assert phases.keys() == laps.keys()
    for race, own in phases.items():
        assert [r.phase for r in own] == list(range(1, len(own) + 1))
        assert all(r.laps == sum(r.first_lap <= lap <= r.last_lap for lap in laps[race]) for r in own)
        assert sum(r.laps for r in own) == len(laps[race])


def test_champions_equal_brute_force(spark, sf0001):
    t = Tables(spark, sf0001)
    season_of, names = {r.race_id: r.season_year for r in t.races.collect()}, {r.driver_id: r.full_name for r in t.drivers.collect()}
    results = [(season_of[r.race_id], r.driver_id, r.finish_position, r.points) for r in t.results.collect() if r.race_id in season_of]
    seen = defaultdict(Counter)
    for season, _, position, points in results:
        if position is not None and points is not None:
            seen[season, position][points] += 1
    system = {key: max((n, points) for points, n in counts.items())[1] for key, counts in seen.items()}
    seasons, expected = sorted({season for season, *_ in results}), {}
    for season, of in itertools.product(seasons, seasons):
        totals, wins = defaultdict(float), Counter()
        for own, driver, position, _ in results:
            if own == season:
                totals[driver] += system.get((of, position), 0)
                wins[driver] += position == 1
        best = max(totals, key=lambda driver: (round(totals[driver], 6), wins[driver], -driver))
        expected[season, of] = best, names.get(best), round(totals[best], 6)
    found = {(r.season, r.points_season): r for r in titles_under_other_points(spark, sf0001).collect()}
    assert {k: (r.champion_driver_id, r.champion_driver_name, round(r.champion_points, 6)) for k, r in found.items()} == expected
    assert all(r.changes_champion == (expected[k][0] != expected[k[0], k[0]][0]) for k, r in found.items())


def test_title_odds_equal_all_possible_seasons(spark, sf0001):
    t = Tables(spark, sf0001)
    points = defaultdict(lambda: defaultdict(float))
    for r in t.results.collect():
        points[r.race_id][r.driver_id] += r.points or 0
    seasons = defaultdict(list)
    for r in t.races.collect():
        seasons[r.season_year].append((r.round_number, r.race_id))
    found = defaultdict(dict)
    for r in title_odds(spark, sf0001, share=0.5).collect():
        found[r.season][r.driver_id] = r.points, r.title_probability
    checked = 0
    for season, races in seasons.items():
        races = [race for _, race in sorted(races)]
        run = [points[race] for race in races[:len(races) // 2] if race in points]
        left = len(races) - len(races) // 2
        if not run:
            assert season not in found
            continue
        drivers = sorted({driver for race in run for driver in race})
        assert {d: p for d, (p, _) in found[season].items()} == pytest.approx({d: sum(race.get(d, 0) for race in run) for d in drivers})
        assert sum(p for _, p in found[season].values()) == pytest.approx(1)
        if len(run) ** left > 5000:
            continue
        checked += 1
        chance = dict.fromkeys(drivers, 0.0)
        for rest in itertools.product(run, repeat=left):
            totals = {d: round(sum(race.get(d, 0) for race in [*run, *rest]), 6) for d in drivers}
            best = [d for d in drivers if totals[d] == max(totals.values())]
            for d in best:
                chance[d] += 1 / len(best) / len(run) ** left
        assert all(abs(found[season][d][1] - chance[d]) < 0.02 for d in drivers)
    assert checked


def test_title_odds_of_a_season_with_many_races_and_drivers():
    """A made-up season in which each of 4000 drivers scores in one race of their own, the first in two."""
    races = list(range(4000))
    rows = pd.DataFrame({"season": 2000, "left": 0.0, "race_id": [*races, 1], "driver_id": [*races, 0], "points": 1.0})
    tracemalloc.start()
    odds = title_chances(rows, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert odds["title_probability"].tolist() == [1.0] + [0.0] * 3999
    assert odds["points"].tolist() == [2.0] + [1.0] * 3999
    assert peak < 60e6  # a table of all races and drivers takes 128 MB
