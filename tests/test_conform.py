"""Cleaning rules of the three feeds, the macro pivot and the two joins."""

from __future__ import annotations

import math

from spikewatch import schemas
from spikewatch.operators import conform, enrich

SNAP = schemas.RAW_SNAPSHOTS


def snap_row(id_, at, price, vol=1.0, cap=1.0, symbol="x", day=None):
    vals = {f.name: None for f in SNAP.fields}
    vals.update(id=id_, symbol=symbol, name=id_, current_price=price, total_volume=vol, market_cap=cap,
                ingested_at=at, ingestion_date=day or at[:10])
    return tuple(vals[f.name] for f in SNAP.fields)


def test_clean_snapshots_survivor_and_drops(spark):
    rows = [
        snap_row("btc", "2026-01-01T00:00:00+00:00", 10.0),
        snap_row("btc", "2026-01-01T00:00:00+00:00", 12.0),  # revised price wins (greater)
        snap_row("btc", "2026-01-01T00:00:00+00:00", None),
        snap_row("eth", "2026-01-01T00:00:00.5+00:00", None),  # never priced: dropped
        snap_row("eth", "2026-01-01T00:00:00.5+00:00", float("nan")),  # NaN counts as missing
        snap_row("Eth", "2026-01-01T01:00:00+01:00", 3.0),  # case matters; offset honoured
    ]
    out = conform.clean_snapshots(spark.createDataFrame(rows, SNAP)).orderBy("coin_id").collect()
    assert [(r.coin_id, r.current_price) for r in out] == [("Eth", 3.0), ("btc", 12.0)]
    assert out[0].ingested_at.isoformat().startswith("2026-01-01T00:00")


def test_clean_snapshots_nan_measures_become_null(spark):
    rows = [snap_row("a", "2026-01-01T00:00:00+00:00", 1.0, vol=float("nan"))]
    out = conform.clean_snapshots(spark.createDataFrame(rows, SNAP)).collect()
    assert out[0].total_volume is None


def test_typed_snapshots_keep_everything_and_fail_on_bad_stamp(spark):
    rows = [snap_row("a", "2026-01-01T00:00:00Z", float("nan")), snap_row("a", "2026-01-01T00:00:00Z", float("nan"))]
    out = conform.typed_snapshots(spark.createDataFrame(rows, SNAP)).collect()
    assert len(out) == 2 and math.isnan(out[0].current_price)
    bad = [snap_row("a", "yesterday", 1.0, day="2026-01-01")]
    try:
        conform.typed_snapshots(spark.createDataFrame(bad, SNAP)).collect()
    except Exception as e:  # the job fails instead of producing a NULL stamp
        assert "unparseable" in str(e)
    else:
        raise AssertionError("a malformed stamp must fail the job")


CANDLE = schemas.RAW_CANDLES


def candle(sym, interval, open_time, close, vol, at, trades=1):
    return (sym, interval, open_time, 1.0, 2.0, 0.5, close, vol, open_time + 3_599_999, 9.0, trades, at, at[:10])


def test_clean_candles_latest_revision_and_day_move(spark):
    rows = [
        candle("BTCUSDT", "1h", 0, 10.0, 5.0, "2026-01-01T00:10:00+00:00"),
        candle("BTCUSDT", "1h", 0, 11.0, 7.0, "2026-01-02T00:10:00+00:00"),  # newer fetch, next day
        candle("BTCUSDT", "1h", 0, 12.0, None, "2026-01-03T00:10:00+00:00"),  # no volume: ignored
        candle("ETHUSDT", "1h", 0, 3.0, None, "2026-01-01T00:10:00+00:00"),  # key without volume: dropped
        candle("btcusdt", "1h", 0, 3.0, 1.0, "2026-01-01T00:10:00+00:00"),  # outside the map
        candle("BTCUSDT", "1m", 0, 3.0, 1.0, "2026-01-01T00:10:00+00:00"),  # other interval
    ]
    out = conform.clean_candles(spark.createDataFrame(rows, CANDLE)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.coin_id, r.close, r.volume, str(r.ingestion_date)) == ("bitcoin", 11.0, 7.0, "2026-01-02")


def test_latest_revisions_keep_every_key(spark):
    rows = [
        candle("ETHUSDT", "1h", 0, 3.0, None, "2026-01-02T00:10:00+00:00"),
        candle("ETHUSDT", "1h", 0, 2.0, None, "2026-01-01T00:10:00+00:00"),
        candle("SOLUSDT", "1m", 60_000, 1.0, 4.0, "2026-01-01T00:10:00+00:00"),
        candle("SOLUSDT", "1m", 60_000, 1.5, None, "2026-01-03T00:10:00+00:00"),
    ]
    out = {(r.symbol, r.open_time): r for r in conform.latest_candle_revisions(spark.createDataFrame(rows, CANDLE)).collect()}
    assert out[("ETHUSDT", 0)].close == 3.0  # no volume anywhere: newest fetch
    assert out[("SOLUSDT", 60_000)].volume == 4.0  # known volume beats a newer missing one


def test_map_candle_pairs_exact_text(spark):
    rows = [candle(s, "1m", 0, 1.0, 1.0, "2026-01-01T00:00:00+00:00") for s in ("BTCUSDT", " BTCUSDT", "ethusdt", "ETHUSDT")]
    out = conform.map_candle_pairs(spark.createDataFrame(rows + rows, CANDLE)).collect()
    assert sorted(r.coin_id for r in out) == ["bitcoin", "bitcoin", "ethereum", "ethereum"]


MACRO = schemas.RAW_MACRO


def test_clean_macro_newest_known_value(spark):
    rows = [
        ("FEDFUNDS", "fed_funds_rate", "2026-01-01", 5.0, "2026-01-05T00:00:00+00:00", "2026-01-05"),
        ("FEDFUNDS", "fed_funds_rate", "2026-01-01", 5.1, "2026-01-06T00:00:00+00:00", "2026-01-06"),
        ("FEDFUNDS", "fed_funds_rate", "2026-01-01", None, "2026-01-07T00:00:00+00:00", "2026-01-07"),
        ("DGS10", "treasury_10y", "2026-01-03", float("nan"), "2026-01-07T00:00:00+00:00", "2026-01-07"),
    ]
    out = conform.clean_macro(spark.createDataFrame(rows, MACRO)).collect()
    assert [(r.indicator, str(r.date), r.value) for r in out] == [("fed_funds_rate", "2026-01-01", 5.1)]


def test_pivot_and_exact_date_join(spark):
    clean = spark.createDataFrame(
        [("cpi", 300.0, "2026-01-01"), ("fed_funds_rate", 5.0, "2026-01-01"), ("other", 1.0, "2026-01-01"),
         ("treasury_10y", 4.1, "2026-01-02")],
        "indicator string, value double, date string",
    ).selectExpr("indicator", "CAST(date AS DATE) AS date", "value")
    wide = enrich.pivot_macro(clean)
    assert wide.columns == ["date", "cpi", "fed_funds_rate", "treasury_10y"]
    got = {str(r.date): (r.cpi, r.fed_funds_rate, r.treasury_10y) for r in wide.collect()}
    assert got == {"2026-01-01": (300.0, 5.0, None), "2026-01-02": (None, None, 4.1)}
    snaps = conform.clean_snapshots(
        spark.createDataFrame([snap_row("a", "2026-01-02T05:00:00+00:00", 1.0), snap_row("a", "2026-01-03T05:00:00+00:00", 1.0)], SNAP)
    )
    joined = {str(r.ingestion_date): r.fed_funds_rate for r in enrich.attach_macro(snaps, wide).collect()}
    assert joined == {"2026-01-02": None, "2026-01-03": None}


def test_attach_candles_multiplies_rows(spark):
    snaps = conform.clean_snapshots(
        spark.createDataFrame(
            [snap_row("bitcoin", "2026-01-01T05:00:00+00:00", 1.0), snap_row("solana", "2026-01-01T05:00:00+00:00", 1.0)], SNAP
        )
    )
    candles = conform.clean_candles(
        spark.createDataFrame([candle("BTCUSDT", "1h", h * 3_600_000, 1.0, 1.0, "2026-01-01T06:00:00+00:00") for h in range(3)], CANDLE)
    )
    out = enrich.attach_candles(snaps, candles).collect()
    assert sorted((r.coin_id, r.open_time) for r in out) == [
        ("bitcoin", 0), ("bitcoin", 3_600_000), ("bitcoin", 7_200_000), ("solana", None)
    ]


def test_widen_numerics_and_union(spark):
    a = spark.createDataFrame([(1, 2**40, "x", 1.5)], "i int, l long, s string, d double")
    w = conform.widen_numerics(a)
    assert [f.dataType.simpleString() for f in w.schema.fields] == ["double", "double", "string", "double"]
    assert w.first().l == float(2**40)
    u = conform.union_batches(w, w, w.select("s", "d", "i", "l"))
    assert u.count() == 3 and u.columns == w.columns
