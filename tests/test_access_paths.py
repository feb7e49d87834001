"""Race results clustered on race and driver at once."""

from __future__ import annotations

from pitlane.operators.gold import gold_race_results_detail
from pitlane.plans.access_paths import results_access_paths
from pitlane.sources.tables import Tables


def test_either_page_reads_a_small_share(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/clustered"
    report = {r.access_path: r for r in results_access_paths(spark, sf001, folder, rows_per_file=4).collect()}
    assert all(row.files_per_season > 8 and row.share_read < 0.45 for row in report.values()), report
    expected = gold_race_results_detail(Tables(spark, sf001))
    assert sorted(map(str, spark.read.parquet(folder).select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
