"""Queries give the same rows whether they type the raw tables or read a written silver layer."""

from __future__ import annotations

import tempfile

import pytest

from pitlane.operators import analytics, serving
from pitlane.plans import layers, pipeline
from pitlane.sources.tables import Tables

CHECKED = [
    serving.driver_season_stats, serving.head_to_head, serving.circuit_stats,
    serving.race_results_detail, analytics.lap_time_stats, analytics.lap_position_changes,
    analytics.race_fastest_laps, analytics.pit_stop_strategy, layers.gold_constructor_profile,
]


@pytest.fixture(scope="module")
def silver(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipeline.build_silver(spark, sf001, target)
    return target


def _rows(df):
    """Rows with floats rounded to 6 decimals (sums may add in a different order)."""
    return sorted(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()
    )


@pytest.mark.parametrize("query", CHECKED, ids=lambda q: q.__name__)
def test_same_rows_from_raw_and_from_silver(spark, sf001, silver, query):
    from_raw = query(spark, Tables(spark, sf001))
    from_silver = query(spark, Tables(spark, sf001, silver))
    assert from_raw.columns == from_silver.columns
    assert _rows(from_raw) == _rows(from_silver)
