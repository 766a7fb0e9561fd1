"""Jobs that were stopped half-way, feeds with nothing to set aside, and outages of whole days."""

from __future__ import annotations

import uuid

import pytest
from conftest import run_folder
from pyspark.sql import functions as F

from spikewatch.operators import quality
from spikewatch.plans import jobs
from spikewatch.sources import sinks, tables


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rebuild_completes_after_a_stop_between_its_tables(spark, tiny_dir, monkeypatch):
    lake = jobs.Lake(run_folder(spark, "stopped"))
    raw = (tables.raw_snapshots(spark, tiny_dir), tables.raw_candles(spark, tiny_dir), tables.raw_macro(spark, tiny_dir))
    jobs.refresh_into(spark, *[df.where(F.col("ingestion_date") < "2026-02-20") for df in raw], lake)
    with monkeypatch.context() as m:
        m.setattr(jobs, "_affected_features", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            jobs.incremental_refresh(spark, *raw, lake)
    got = jobs.incremental_refresh(spark, *raw, lake)
    assert content(got) == content(jobs.refresh_into(spark, *raw, jobs.Lake(run_folder(spark, "full"))))


def test_feeds_without_rejects_or_rows_are_reported(spark, tiny_dir):
    pages = tables.market_pages(spark, tiny_dir)
    good = jobs.payloads.classify_market_pages(pages).where("reason is null").select(pages.columns)
    lake = jobs.Lake(run_folder(spark, f"clean-{uuid.uuid4().hex}"))
    none = [read(spark, tiny_dir).limit(0) for read in (tables.candle_responses, tables.macro_responses)]
    report = {r["feed"]: (r["rows_appended"], r["responses_rejected"]) for r in jobs.ingest_all(spark, good, *none, lake).collect()}
    assert report["snapshots"][0] > 0 and report["snapshots"][1] == 0
    assert report["candles"] == report["macro"] == (0, 0)
    assert sinks.exists(spark, lake.raw_snapshots)


def test_days_without_candles_are_gaps(spark):
    hours = [h for h in range(5 * 24) if not 24 <= h < 72]
    rows = spark.createDataFrame([("BTCUSDT", "1h", h * 3_600_000) for h in hours], "symbol string, interval string, open_time bigint")
    found = {str(r["day"]): (r["expected"], r["present"], r["missing"]) for r in quality.candle_gaps(rows).collect()}
    assert found["1970-01-02"] == found["1970-01-03"] == (24, 0, 24) and len(found) == 5
