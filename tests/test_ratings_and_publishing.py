"""Driver ratings against a direct solution; published serving tables and their quarantine."""

from __future__ import annotations

import numpy as np
import pytest

from pitlane.operators.ratings import driver_ratings
from pitlane.plans import publish
from pitlane.plans.layers import gold_head_to_head_stats
from pitlane.schemas import GOLD_SCHEMAS

from rawtables import driver, race, result, team, write_raw


def direct_ratings(contests: list[tuple[int, int, float]]) -> dict[int, float]:
    """Newton's method on all strengths at once."""
    ids = sorted({k for a, b, _ in contests for k in (a, b)})
    place = {k: n for n, k in enumerate(ids)}
    a = np.array([place[x] for x, _, _ in contests])
    b = np.array([place[y] for _, y, _ in contests])
    share = np.array([s for _, _, s in contests])
    strength = np.zeros(len(ids))
    for _ in range(100):
        chance = 1 / (1 + np.exp(strength[b] - strength[a]))
        average = 1 / (1 + np.exp(-strength))
        slope = 1 - 2 * average
        np.add.at(slope, a, share - chance)
        np.add.at(slope, b, chance - share)
        curve = np.diag(2 * average * (1 - average))
        weight = chance * (1 - chance)
        np.add.at(curve, (a, a), weight)
        np.add.at(curve, (b, b), weight)
        np.add.at(curve, (a, b), -weight)
        np.add.at(curve, (b, a), -weight)
        step = np.linalg.solve(curve, slope)
        strength += step * min(1, 1 / np.abs(step).max())
        if np.abs(step).max() < 1e-12:
            break
    return dict(zip(ids, (1 / (1 + np.exp(-strength))).tolist(), strict=True))


@pytest.mark.parametrize("size", ["sf0001", "odd"])
def test_ratings_match_direct_solution(spark, size, request):
    source = request.getfixturevalue(size)
    pairs = [(r.driverAId, r.driverBId, r.driverAFinishedAheadCount, r.driverBFinishedAheadCount) for r in gold_head_to_head_stats(spark, source).collect()]
    expected = direct_ratings([(a, b, x / (x + y)) for a, b, x, y in pairs if x + y])
    found = {r.driver_id: r.rating for r in driver_ratings(spark, source).collect()}
    assert found.keys() == expected.keys()
    assert found == pytest.approx(expected, rel=1e-4)


def test_rating_of_a_single_pair(spark):
    """One contest, always won: s / (s + r) + 2 s / (s + 1) = 2 with r = 1 / s."""
    source = write_raw(spark, {
        "drivers": [driver(1, "Ana", "Lima"), driver(2, "Bo", "Kang")], "constructors": [team(1, "Alpha")],
        "races": [race(10, 2024, 1)], "results": [result(1, 10, 1, 1, "1"), result(2, 10, 2, 1, "2")]})
    first, second = sorted(driver_ratings(spark, source).collect())
    assert (first.driver_name, first.contests, first.score, second.score) == ("Ana Lima", 1, 1.0, 0.0)
    s = first.rating / (1 - first.rating)
    assert s / (s + 1 / s) + 2 * s / (s + 1) == pytest.approx(2, abs=1e-5)
    assert first.rating + second.rating == pytest.approx(1)


def test_no_contest_no_rating(spark):
    assert driver_ratings(spark, write_raw(spark, {})).count() == 0


def test_rules_name_what_a_row_breaks(spark):
    rows = [(1, "Alpha"), (2, None), (2, "Beta"), (None, "Gamma")]
    declared = spark.createDataFrame([], GOLD_SCHEMAS["gold_constructor_standings_current"])
    given = spark.createDataFrame([{"constructorId": i, "constructorName": n, "standingPosition": 1} for i, n in rows], declared.schema)
    found = publish.broken_rules(given, "gold_constructor_standings_current")
    assert sorted((r.constructorName or "", r.broken) for r in found.collect()) == [
        ("", ["repeated key", "constructorName is null"]), ("Alpha", []), ("Beta", ["repeated key"]), ("Gamma", ["null key"])]


def test_publishing_keeps_the_old_release_until_the_new_one_is_complete(spark, odd, scratch_dir, monkeypatch):
    folder = f"{scratch_dir}/published"
    report = {r.table_name: r for r in publish.publish_checked_gold(spark, odd, folder).collect()}
    assert report.keys() == GOLD_SCHEMAS.keys()
    for name, counts in report.items():
        assert publish.published(spark, folder, name).count() == counts.published_rows
        assert publish.quarantine(spark, folder, name).count() == counts.held_rows == counts.built_rows - counts.published_rows
    before = publish.published(spark, folder, "gold_race_results_detail").count()

    check = publish.broken_rules

    def stops_halfway(df, name):
        if name == "gold_season_schedule":
            raise RuntimeError("stopped")
        return check(df, name)

    monkeypatch.setattr(publish, "broken_rules", stops_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        publish.publish_checked_gold(spark, odd, folder)
    assert publish.published(spark, folder, "gold_race_results_detail").count() == before
