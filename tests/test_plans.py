"""Physical plan shape: pushdown, pruning, partitioning and no Python evaluation."""

from __future__ import annotations

import re

from conftest import run_folder

from spikewatch.operators import conform, indicators, monitor
from spikewatch.plans import common, jobs
from spikewatch.sources import sinks, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_windows_never_partition_by_coin_alone(spark, tiny_dir):
    rows = indicators.add_indicators(conform.clean_snapshots(tables.raw_snapshots(spark, tiny_dir)), rate_col=None)
    p = plan(rows)
    # Row-level windows are partitioned by coin and time slice; only the small
    # per-slice table is windowed per coin.
    assert "windowspecdefinition(coin_id#" in p
    ranked = [line for line in p.splitlines() if "Window [" in line and "row_number()" in line]
    assert ranked and all(re.search(r"\], \[coin_id#\d+, _slice#\d+L?\], \[", line) for line in ranked)


def test_lookback_prunes_day_partitions(spark, tiny_dir):
    lake = jobs.Lake(run_folder(spark, "prune"))
    sinks.replace(common.clean_snapshots(spark, tiny_dir), lake.enriched)
    table = sinks.read(spark, lake.enriched)
    p = plan(monitor.lookback(table, common.DEFAULT_AS_OF))
    assert "PartitionFilters: [isnotnull(ingestion_date" in p and "ingestion_date#" in p
    assert table.select("ingestion_date").distinct().count() > 2
    kept = monitor.lookback(table, common.DEFAULT_AS_OF).select("ingestion_date").distinct().count()
    assert kept <= 2


def test_joins_broadcast_bounded_sides(spark, tiny_dir):
    p = plan(common.enriched_rows(spark, tiny_dir))
    assert p.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in p
