"""Every query runs on raw tables that are present but empty."""

from __future__ import annotations

import pytest

from test_against_sql import QUERIES

from pitlane.operators import analytics

from rawtables import write_raw


@pytest.fixture(scope="module")
def empty(spark):
    return write_raw(spark, {})


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_empty_tables(spark, empty, name):
    df = QUERIES[name](spark, empty)
    rows = df.collect()
    if name not in {"table_row_counts", "notnull_violations", "check_violations", "ri_violations",
                    "cast_failures", "data_quality_report", "url_comma_repair", "build_silver",
                    "build_gold", "export_gold_json", "warehouse_refresh"}:
        assert rows == []


def test_quantiles_on_empty_tables(spark, empty):
    assert analytics.lap_time_quantiles_approx(spark, empty).count() == 0
