"""Ingest, rebuild and refresh jobs: exactly-once appends, quarantine, partition rewrites."""

from __future__ import annotations

import os

import pytest
from conftest import run_folder
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spikewatch.plans import jobs
from spikewatch.sources import sinks, tables


def fresh(spark):
    return jobs.Lake(run_folder(spark, "lake"))


def test_ingest_is_exactly_once(spark, tiny_dir):
    lake = fresh(spark)
    pages = tables.market_pages(spark, tiny_dir)
    report1 = {r.feed: (r.rows_appended, r.responses_rejected) for r in jobs.ingest_all(
        spark, pages, tables.candle_responses(spark, tiny_dir), tables.macro_responses(spark, tiny_dir), lake).collect()}
    # Running again over the same landed rows (as after a restart) appends nothing.
    report2 = {r.feed: (r.rows_appended, r.responses_rejected) for r in jobs.ingest_all(
        spark, pages, tables.candle_responses(spark, tiny_dir), tables.macro_responses(spark, tiny_dir), lake).collect()}
    assert report2 == {"snapshots": (0, 0), "candles": (0, 0), "macro": (0, 0)}
    raw = sinks.read(spark, lake.raw_snapshots)
    assert raw.count() == report1["snapshots"][0] == jobs.snapshot_rows(pages).count()
    q = sinks.read(spark, lake.quarantine)
    assert q.count() == sum(v[1] for v in report1.values())
    assert q.groupBy("source", "response_id").count().where("count > 1").count() == 0


def test_ingest_stamps(spark, tiny_dir):
    rows = jobs.snapshot_rows(tables.market_pages(spark, tiny_dir))
    bad = rows.where(F.col("ingestion_date") != F.to_date(F.col("ingested_at")))
    assert bad.count() == 0


def test_quarantine_matches_classification(spark, odd_dir):
    q = jobs.quarantine_bad_payloads(spark, odd_dir)
    assert set(q.columns) == {"source", "response_id", "landed_at", "reason"}
    pages = tables.market_pages(spark, odd_dir)
    valid_ids = jobs.decode_snapshots(spark, odd_dir).select("response_id").distinct()
    rejected = q.where("source = 'market_pages'").select("response_id")
    assert rejected.join(valid_ids, "response_id").count() == 0
    assert rejected.count() + valid_ids.count() <= pages.count()


def test_refresh_is_repeatable_and_incremental_rewrites_only_changes(spark, tiny_dir):
    lake = fresh(spark)
    raw = (tables.raw_snapshots(spark, tiny_dir), tables.raw_candles(spark, tiny_dir), tables.raw_macro(spark, tiny_dir))
    first = jobs.refresh_into(spark, *raw, lake)
    n1 = first.count()
    snapshot = sorted(map(tuple, first.collect()), key=str)
    second = jobs.refresh_into(spark, *raw, lake)
    assert sorted(map(tuple, second.collect()), key=str) == snapshot and second.count() == n1

    def mtimes(path):
        out = {}
        for root, _, files in os.walk(path):
            for f in files:
                if f.endswith(".parquet"):
                    out[os.path.join(root, f)] = os.path.getmtime(os.path.join(root, f))
        return out

    before = mtimes(lake.features)
    final = jobs.incremental_refresh(spark, *raw, lake)
    assert mtimes(lake.features) == before  # nothing changed, nothing rewritten
    assert sorted(map(tuple, final.collect()), key=str) == snapshot


def test_incremental_catches_up_from_early_days(spark, tiny_dir):
    lake = fresh(spark)
    raw = (tables.raw_snapshots(spark, tiny_dir), tables.raw_candles(spark, tiny_dir), tables.raw_macro(spark, tiny_dir))
    early = [df.where(F.col("ingestion_date") < "2026-02-20") for df in raw]
    jobs.refresh_into(spark, *early, lake)
    got = jobs.incremental_refresh(spark, *raw, lake)
    want = jobs.refresh_into(spark, *raw, fresh(spark))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_feature_table_untouched_when_enriched_write_fails(spark, tiny_dir):
    lake = fresh(spark)
    raw = (tables.raw_snapshots(spark, tiny_dir), tables.raw_candles(spark, tiny_dir), tables.raw_macro(spark, tiny_dir))
    jobs.refresh_into(spark, *raw, lake)
    before = sorted(map(str, jobs.read_features(spark, lake).collect()))
    broken = raw[0].withColumn("ingested_at", F.lit("not a time"))  # made-up corrupt stamp
    with pytest.raises(PySparkException):
        jobs.refresh_into(spark, broken, raw[1], raw[2], lake)
    assert sorted(map(str, jobs.read_features(spark, lake).collect())) == before


def test_incremental_absorbs_late_rows_on_old_days(spark, tiny_dir):
    """Rows held back from every day arrive later; the catch-up equals a full rebuild."""
    lake = fresh(spark)
    raw = (tables.raw_snapshots(spark, tiny_dir), tables.raw_candles(spark, tiny_dir), tables.raw_macro(spark, tiny_dir))
    held_back = [df.where(F.xxhash64(*df.columns) % 7 != 0) for df in raw]
    jobs.refresh_into(spark, *held_back, lake)
    got = jobs.incremental_refresh(spark, *raw, lake)
    want = jobs.refresh_into(spark, *raw, fresh(spark))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_incremental_computes_changed_features_once(spark, tiny_dir, monkeypatch):
    """Changed days are found and written from stored rows, not by two runs of the indicators."""
    lake = fresh(spark)
    raw = (tables.raw_snapshots(spark, tiny_dir), tables.raw_candles(spark, tiny_dir), tables.raw_macro(spark, tiny_dir))
    jobs.refresh_into(spark, *[df.where(F.col("ingestion_date") < "2026-02-20") for df in raw], lake)
    plans = []

    def write(spark, new, path, real=jobs._write_changed):
        plans.append(new._jdf.queryExecution().executedPlan().toString())
        real(spark, new, path)

    monkeypatch.setattr(jobs, "_write_changed", write)
    jobs.incremental_refresh(spark, *raw, lake)
    assert len(plans) == 1 and "Window" not in plans[0]
