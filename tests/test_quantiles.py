"""Approximate lap-time quantiles against an exact brute-force ranking."""

from __future__ import annotations

import math
from collections import defaultdict

from pitlane.operators import analytics
from pitlane.sources.tables import Tables


def test_quantiles_are_actual_laps_within_rank_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    laps = t.lap_times.join(t.races.select("race_id", "circuit_id"), "race_id").where("lap_time_ms is not null")
    per_circuit = defaultdict(list)
    for r in laps.select("circuit_id", "lap_time_ms").collect():
        per_circuit[r.circuit_id].append(r.lap_time_ms)
    got = {r.circuit_id: r for r in analytics.lap_time_quantiles_approx(spark, t).collect()}
    assert set(got) == set(per_circuit)
    for circuit, values in per_circuit.items():
        values.sort()
        n = len(values)
        row = got[circuit]
        assert row.laps == n
        for q, value in ((0.5, row.p50_lap_ms), (0.9, row.p90_lap_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a lap time of circuit {circuit}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
