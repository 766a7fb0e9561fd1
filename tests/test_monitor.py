"""Severity grades, alert tables, heatmaps and lookback windows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from spikewatch.functions.codes import severity
from spikewatch.operators import monitor

AS_OF = datetime(2026, 3, 2, tzinfo=timezone.utc)
FEAT = ("coin_id string, symbol string, ingested_at timestamp, ingestion_date date, vol_spike_ratio double, "
        "price_change_percentage_24h double, current_price double, rsi_14 double, mcap_dominance_pct double, open_time long")


def feats(spark, rows):
    data = [(c, s, AS_OF - ago, (AS_OF - ago).date(), r, pct, 1.0, rsi, dom, ot) for c, s, ago, r, pct, rsi, dom, ot in rows]
    return spark.createDataFrame(data, FEAT)


def test_severity_thresholds(spark):
    df = spark.createDataFrame([(2.5,), (5.0,), (5.01,), (None,)], "r double")
    assert [r[0] for r in df.select(severity("r")).collect()] == ["none", "amber", "red", "none"]


def test_alert_threshold_and_rounding(spark):
    m = timedelta(minutes=1)
    rows = [("a", "a", m, 2.5, 1.005, 50.04, 1.0, None), ("b", "b", 2 * m, 2.501, -1.234, 50.05, 1.0, None)]
    raw = monitor.spike_alerts(feats(spark, rows), AS_OF).collect()
    assert [r.coin_id for r in raw] == ["b"] and raw[0].vol_spike_ratio == 2.501 and raw[0].price_delta_pct_24h == -1.23
    shown = monitor.spike_alerts(feats(spark, rows), AS_OF, rounded=True).collect()
    assert [(r.coin_id, r.vol_spike_ratio, r.rsi_14) for r in shown] == [("b", 2.5, 50.1)]


def test_alert_order_and_limit(spark):
    rows = [("c%d" % i, "s", timedelta(minutes=i % 7), 3.0 + i / 100, 0.0, 50.0, 1.0, i) for i in range(150)]
    out = monitor.spike_alerts(feats(spark, rows), AS_OF).collect()
    assert len(out) == 100
    keys = [(-r.ingested_at.timestamp(), -r.vol_spike_ratio) for r in out]
    assert keys == sorted(keys)


def test_lookback_bounds(spark):
    rows = [("a", "a", timedelta(hours=24), 1.0, 0.0, 1.0, 1.0, None),
            ("b", "b", timedelta(hours=24, seconds=1), 1.0, 0.0, 1.0, 1.0, None),
            ("c", "c", timedelta(0), 1.0, 0.0, 1.0, 1.0, None),
            ("d", "d", -timedelta(seconds=1), 1.0, 0.0, 1.0, 1.0, None)]
    got = sorted(r.coin_id for r in monitor.lookback(feats(spark, rows), AS_OF).collect())
    assert got == ["a", "c"]
    pruned = sorted(r.coin_id for r in monitor.lookback(feats(spark, rows), AS_OF).collect())
    assert pruned == got


def test_heatmap_maxima_and_nulls_last(spark):
    rows = [("a", "a", timedelta(minutes=30), 2.0, 0.0, 1.0, 1.0, None),
            ("a", "a", timedelta(hours=3), 9.0, 0.0, 1.0, 1.0, None),
            ("b", "b", timedelta(hours=2), 4.0, 0.0, 1.0, 1.0, None)]
    out = monitor.spike_heatmap(feats(spark, rows), AS_OF).collect()
    assert [(r.coin_id, r.spike_1h, r.spike_4h, r.spike_24h) for r in out] == [("a", 2.0, 9.0, 9.0), ("b", None, 4.0, 4.0)]
    latest = monitor.spike_heatmap_latest(feats(spark, rows), AS_OF).collect()
    assert [(r.coin_id, r.spike_1h, r.spike_4h) for r in latest] == [("a", 2.0, 2.0), ("b", None, 4.0)]


def test_dominance_trend_hours(spark):
    rows = [("bitcoin", "btc", timedelta(minutes=10), 1.0, 0.0, 1.0, 60.0, None),
            ("bitcoin", "btc", timedelta(minutes=50), 1.0, 0.0, 1.0, 40.0, None),
            ("solana", "sol", timedelta(minutes=10), 1.0, 0.0, 1.0, 5.0, None)]
    out = monitor.dominance_trend(feats(spark, rows), AS_OF).collect()
    assert [(r.coin_id, r.hour.replace(tzinfo=None) if r.hour.tzinfo else r.hour, r.avg_dominance_pct) for r in out] == [
        ("bitcoin", datetime(2026, 3, 1, 23, 0), 50.0)
    ]


def test_daily_counts(spark):
    rows = [("a", "a", timedelta(hours=1), 6.0, 0.0, 1.0, 1.0, None),
            ("a", "a", timedelta(hours=2), 3.0, 0.0, 1.0, 1.0, None),
            ("b", "b", timedelta(hours=3), 1.0, 0.0, 1.0, 1.0, None),
            ("b", "b", timedelta(days=2), None, 0.0, 1.0, 1.0, None)]
    out = {str(r.day): (r.alerts, r.red, r.coins) for r in monitor.daily_alert_counts(feats(spark, rows)).collect()}
    assert out == {"2026-03-01": (2, 1, 1), "2026-02-28": (0, 0, 0)}
