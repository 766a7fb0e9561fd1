"""The daily run: what it stores, what a second run leaves alone, and what failed checks and stops keep back."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from conftest import run_folder
from oracle import duck, same_rows
from pyspark.sql import functions as F

from spikewatch.operators import quality
from spikewatch.plans import daily, dashboard, jobs
from spikewatch.sources import tables

AS_OF = datetime(2026, 3, 5, tzinfo=timezone.utc)


def files(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, names in os.walk(path) for f in names}


def some(landed, condition):
    return daily.Landed(*[df.where(condition) for df in (landed.pages, landed.candles, landed.macro)])


@pytest.fixture(scope="module")
def grown(spark, tiny_dir):
    """A folder with the raw tables and all valid landed rows together, stamps as text."""
    folder = run_folder(spark, "grown")
    for name, rows, read in (
        ("market_snapshots", jobs.snapshot_rows, tables.market_pages),
        ("price_candles", jobs.candle_rows, tables.candle_responses),
        ("macro_observations", jobs.macro_rows, tables.macro_responses),
    ):
        given, landed = tables.read_table(spark, tiny_dir, name), rows(read(spark, tiny_dir)).drop("response_id")
        text = {c: F.col(c).cast("string") for c in ("ingestion_date", "date") if c in landed.columns}
        landed = landed.withColumns(text | {"ingested_at": F.concat(F.col("ingested_at").cast("string"), F.lit("+00:00"))})
        given.unionByName(landed, allowMissingColumns=True).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_runs_take_in_every_response_once_and_publish(spark, tiny_dir, grown):
    lake, landed = jobs.Lake(run_folder(spark, "daily")), daily.landed_responses(spark, tiny_dir)
    daily.refresh(spark, tiny_dir, some(landed, "response_id % 2 = 0"), lake, AS_OF)
    first = daily.published_folder(spark, lake)
    found = daily.refresh(spark, tiny_dir, landed, lake, AS_OF)
    views = {name: f"{grown}/{name}.parquet/*.parquet" for name in ("market_snapshots", "price_candles", "macro_observations")}
    ok, message = same_rows(found.toPandas(), duck(tiny_dir, jobs.REBUILD_FEATURES_SQL, views))
    assert ok, message
    assert daily.published_folder(spark, lake) != first
    for name, panel in dashboard.PANELS.items():
        shown = spark.read.parquet(os.path.join(daily.published_folder(spark, lake), name))
        assert sorted(map(str, shown.collect())) == sorted(map(str, panel(found, AS_OF).collect()))
    aside = spark.read.parquet(lake.quarantine).select("source", "response_id", "reason")
    assert sorted(map(tuple, aside.collect())) == sorted(map(tuple, jobs.quarantine_bad_payloads(spark, tiny_dir).select(*aside.columns).collect()))
    assert {r["check"] for r in daily.check_results(spark, lake).where("run = 2 and passed").collect()} >= {"rows_features", "rsi_out_of_range", "share_total_deviation"}

    before = files(lake.root)
    daily.refresh(spark, tiny_dir, landed, lake, AS_OF)
    assert files(lake.root) == before


def test_failed_checks_and_stops_keep_earlier_datasets(spark, tiny_dir, monkeypatch):
    lake, landed = jobs.Lake(run_folder(spark, "daily")), daily.landed_responses(spark, tiny_dir)
    daily.refresh(spark, tiny_dir, some(landed, "response_id % 3 = 0"), lake, AS_OF)
    first = daily.published_folder(spark, lake)
    with monkeypatch.context() as m:
        m.setattr(quality, "bounds_check", lambda features, check=quality.bounds_check: check(features, lo=101.0))
        daily.refresh(spark, tiny_dir, some(landed, "response_id % 3 < 2"), lake, AS_OF)
    assert daily.published_folder(spark, lake) == first
    assert [r["check"] for r in daily.check_results(spark, lake).where("not passed").collect()] == ["rsi_out_of_range"]

    with monkeypatch.context() as m:
        m.setattr(dashboard, "publish_datasets", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            daily.refresh(spark, tiny_dir, landed, lake, AS_OF)
    assert daily.published_folder(spark, lake) == first
    derived = files(lake.enriched) | files(lake.features)
    daily.refresh(spark, tiny_dir, landed, lake, AS_OF)
    assert daily.published_folder(spark, lake).endswith("run-3")
    assert files(lake.enriched) | files(lake.features) == derived  # the next run only published


def test_a_stop_while_taking_in_doubles_nothing(spark, tiny_dir, monkeypatch):
    lake, landed = jobs.Lake(run_folder(spark, "daily")), daily.landed_responses(spark, tiny_dir)
    with monkeypatch.context() as m:
        m.setattr(jobs, "ingest_macro_into", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            daily.refresh(spark, tiny_dir, landed, lake, AS_OF)
    daily.refresh(spark, tiny_dir, landed, lake, AS_OF)
    assert spark.read.parquet(lake.raw_snapshots).count() == jobs.snapshot_rows(landed.pages).count()


def test_every_panel_reads_only_the_days_it_shows(spark, tiny_dir):
    lake = jobs.Lake(run_folder(spark, "panels"))
    jobs.refresh_into(spark, *jobs.read_raw(spark, tiny_dir), lake)
    for name in dashboard.PANELS:
        plan = dashboard.stored_panel(spark, lake, name, datetime(2026, 3, 1, 12, tzinfo=timezone.utc))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
        assert "PartitionFilters: [isnotnull(ingestion_date" in plan, name
    assert dashboard.stored_panel(spark, lake, "price_tracker").count() == 0  # nothing is as new as now
