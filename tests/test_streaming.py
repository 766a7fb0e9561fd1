"""Streaming jobs: restarts, late fetches and late pages.

Input files are written by the tests into fresh folders, one file per arrival.
"""

from __future__ import annotations

import os
import time
from datetime import date

import pytest
from conftest import run_folder
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spikewatch import schemas
from spikewatch.operators import conform, indicators
from spikewatch.plans import jobs
from spikewatch.sources import sinks, tables
from spikewatch.streaming import alerts, coin_days, ingest, revisions, runs, upsert


def scratch(spark, name):
    return run_folder(spark, name)


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def candle(sym, open_time, close, vol, at):
    return (sym, "1h", open_time, 1.0, 2.0, 0.5, close, vol, open_time + 3_599_999, 9.0, 1, at, at[:10])


def test_upsert_ignores_older_and_volumeless_fetches(spark):
    root = scratch(spark, "upsert")
    folder, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))

    def mk(rows):
        return spark.createDataFrame(rows, schemas.RAW_CANDLES)

    def run():
        stream = spark.readStream.schema(schemas.RAW_CANDLES).parquet(folder)
        upsert.start_clean_candle_upsert(spark, stream, table, ckpt, available_now=True).awaitTermination()

    land(mk([candle("BTCUSDT", 0, 10.0, 5.0, "2026-01-02T00:10:00+00:00")]), folder)
    run()
    # A late, older fetch and a newer fetch without volume arrive after a restart.
    land(mk([candle("BTCUSDT", 0, 9.0, 4.0, "2026-01-01T00:10:00+00:00"),
             candle("BTCUSDT", 0, 8.0, None, "2026-01-03T00:10:00+00:00")]), folder)
    run()
    rows = upsert.clean_candles(spark, table).collect()
    assert [(r.close, str(r.ingestion_date)) for r in rows] == [(10.0, "2026-01-02")]
    # A newer fetch with volume moves the candle to its day.
    land(mk([candle("BTCUSDT", 0, 11.0, 6.0, "2026-01-04T00:10:00+00:00")]), folder)
    run()
    rows = upsert.clean_candles(spark, table).collect()
    assert [(r.close, str(r.ingestion_date)) for r in rows] == [(11.0, "2026-01-04")]


def test_page_ingest_survives_restarts(spark, tiny_dir):
    root = scratch(spark, "pages")
    folder, ckpt = os.path.join(root, "in"), os.path.join(root, "ckpt")
    lake = jobs.Lake(os.path.join(root, "lake"))
    pages = tables.market_pages(spark, tiny_dir).orderBy("landed_at").collect()
    half = len(pages) // 2
    for part in (pages[:half], pages[half:]):
        land(spark.createDataFrame(part, schemas.MARKET_PAGES), folder)
        stream = ingest.read_landing(spark, folder, schemas.MARKET_PAGES, files_per_batch=1)
        ingest.start_page_ingest(spark, stream, lake, ckpt, available_now=True).awaitTermination()
    # A restart with nothing new appends nothing.
    stream = ingest.read_landing(spark, folder, schemas.MARKET_PAGES)
    ingest.start_page_ingest(spark, stream, lake, ckpt, available_now=True).awaitTermination()
    got = sinks.read(spark, lake.raw_snapshots).count()
    assert got == jobs.snapshot_rows(tables.market_pages(spark, tiny_dir)).count()


def test_alerts_follow_late_pages(spark, tiny_dir):
    root = scratch(spark, "alerts")
    folder, store, table, ckpt = (os.path.join(root, x) for x in ("in", "store", "alerts", "ckpt"))
    raw = tables.raw_snapshots(spark, tiny_dir)
    # Land the newest half first, then the older half: every page of the
    # second leg is late and changes baselines of already alerted rows.
    cut = "2026-02-01"
    for part in (raw.where(F.col("ingestion_date") >= cut), raw.where(F.col("ingestion_date") < cut)):
        land(part, folder)
        stream = spark.readStream.schema(schemas.RAW_SNAPSHOTS).parquet(folder)
        alerts.start_spike_alerts(spark, stream, store, table, ckpt, available_now=True).awaitTermination()
    got = sorted((r.coin_id, r.ingested_at, round(r.vol_spike_ratio, 9)) for r in alerts.active_alerts(spark, table).collect())
    feats = indicators.add_indicators(conform.clean_snapshots(raw), rate_col=None)
    want = sorted((r.coin_id, r.ingested_at, round(r.vol_spike_ratio, 9)) for r in feats.where("vol_spike_ratio > 2.5").collect())
    assert got == want


def test_a_stop_while_alerts_are_written_loses_nothing(spark, tiny_dir, monkeypatch):
    root = scratch(spark, "stopped-alerts")
    folder, store, table, ckpt = (os.path.join(root, x) for x in ("in", "store", "alerts", "ckpt"))
    raw = tables.raw_snapshots(spark, tiny_dir)

    def run():
        stream = spark.readStream.schema(schemas.RAW_SNAPSHOTS).parquet(folder)
        alerts.start_spike_alerts(spark, stream, store, table, ckpt, available_now=True).awaitTermination()

    land(raw.where(F.xxhash64("id") % 2 == 0), folder)
    run()
    before = sorted(map(tuple, alerts.active_alerts(spark, table).collect()))
    land(raw.where(F.xxhash64("id") % 2 != 0), folder)
    with monkeypatch.context() as m:
        m.setattr(revisions, "append", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(StreamingQueryException):
            run()
    assert before and sorted(map(tuple, alerts.active_alerts(spark, table).collect())) == before
    run()
    want = runs.stream_spike_alerts(spark, tiny_dir).collect()
    assert sorted(map(tuple, alerts.active_alerts(spark, table).collect())) == sorted(map(tuple, want))


def test_coin_days_follow_late_and_repeated_pages_and_stops(spark, monkeypatch):
    root = scratch(spark, "coin-days")
    folder, store, table, ckpt = (os.path.join(root, x) for x in ("in", "store", "days", "ckpt"))

    def page(at, price, volume, symbol="a"):
        row = {"id": "acoin", "symbol": symbol, "current_price": price, "total_volume": volume, "ingested_at": f"2026-01-{at}:00:00+00:00", "ingestion_date": f"2026-01-{at[:2]}"}
        return tuple(row.get(c) for c in schemas.RAW_SNAPSHOTS.names)

    def arrive(*rows):
        if rows:
            land(spark.createDataFrame(rows, schemas.RAW_SNAPSHOTS), folder)
        stream = spark.readStream.schema(schemas.RAW_SNAPSHOTS).parquet(folder)
        coin_days.start_coin_days(spark, stream, store, table, ckpt, available_now=True).awaitTermination()
        return {r.day.day: tuple(r)[2:] for r in coin_days.coin_days(spark, table).collect()}

    noon, night = page("05T12", 4.0, 10.0), page("06T01", 9.0, None)
    first = arrive(noon, night)
    assert first == {5: (1, 1, 10.0, 4.0, 4.0, 4.0, 4.0), 6: (1, 0, None, 9.0, 9.0, 9.0, 9.0)}
    assert arrive(noon, noon) == first
    late = page("05T08", 6.0, 1.0)
    with monkeypatch.context() as m:
        m.setattr(revisions, "append", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(StreamingQueryException):
            arrive(late)
    assert arrive() == first | {5: (2, 2, 11.0, 6.0, 6.0, 4.0, 4.0)}
    # The same instant again under a later ticker replaces the snapshot.
    assert arrive(page("05T12", 7.0, 2.0, "b"))[5] == (2, 2, 3.0, 6.0, 7.0, 6.0, 7.0)
