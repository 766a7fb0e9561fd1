"""Queries without an exact SQL statement, checked against brute-force versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import duck
from spikewatch.plans import common, dashboard, jobs, quality
from spikewatch.plans.oracle_sql import FEATURES_CTE


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_coins_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    est = {r.day: r.coins_estimate for r in quality.approx_distinct_coins_per_day(spark, d).collect()}
    exact = {
        r.day: r.n
        for r in common.clean_snapshots(spark, d)
        .groupBy(F.to_date("ingested_at").alias("day"))
        .agg(F.count_distinct("coin_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_spike_ratio_quantiles_rank_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.coin_id: r for r in quality.approx_spike_ratio_quantiles(spark, d).collect()}
    ratios: dict[str, list[float]] = {}
    for r in common.snapshot_features(spark, d).where("vol_spike_ratio IS NOT NULL").select("coin_id", "vol_spike_ratio").collect():
        ratios.setdefault(r.coin_id, []).append(r.vol_spike_ratio)
    assert got.keys() == ratios.keys()
    for coin, values in ratios.items():
        n = len(values)
        assert got[coin].n == n
        for q, v in ((0.5, got[coin].p50), (0.9, got[coin].p90), (0.99, got[coin].p99)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert (q - 0.01) * n <= at_or_below <= (q + 0.01) * n + 1


def test_share_totals_against_exact_sums(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    r = quality.check_share_totals(spark, d).collect()[0]
    want = duck(d, f"""WITH {FEATURES_CTE}, t AS (SELECT ingested_at, sum(mcap_dominance_pct) AS s FROM features
                       WHERE mcap_dominance_pct IS NOT NULL GROUP BY 1) SELECT max(abs(s - 100)) AS m FROM t""")["m"][0]
    assert r.check == "share_total_deviation" and r.passed is True
    assert abs(r.observed - want) < 1e-9


def test_publish_sizes_equal_the_queries(spark, tiny_dir):
    got = {r.dataset: r.rows for r in dashboard.publish_dashboard_datasets(spark, tiny_dir).collect()}
    assert got == {
        "price_tracker": dashboard.price_history(spark, tiny_dir).count(),
        "volume_spikes": dashboard.spike_heatmap(spark, tiny_dir).count(),
        "mcap_dominance": dashboard.dominance_trend(spark, tiny_dir).count(),
        "spike_alerts": dashboard.spike_alerts_rounded(spark, tiny_dir).count(),
    }


def test_ingest_report_counts(spark, tiny_dir):
    got = {r.feed: (r.rows_appended, r.responses_rejected) for r in jobs.ingest_all_feeds(spark, tiny_dir).collect()}
    rejects = {r.source: r["count"] for r in jobs.quarantine_bad_payloads(spark, tiny_dir).groupBy("source").count().collect()}
    assert got == {
        "snapshots": (jobs.decode_snapshots(spark, tiny_dir).count(), rejects.get("market_pages", 0)),
        "candles": (jobs.decode_candles(spark, tiny_dir).count(), rejects.get("candle_responses", 0)),
        "macro": (jobs.decode_macro(spark, tiny_dir).count(), rejects.get("macro_responses", 0)),
    }
