"""Indicator definitions: hand-worked cases, edge cases and brute-force agreement."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from spikewatch.operators import indicators
from spikewatch.operators.indicators import add_indicators

T0 = datetime(2026, 1, 15, tzinfo=timezone.utc)
SCHEMA = "coin_id string, ingested_at timestamp, current_price double, total_volume double, market_cap double, fed_funds_rate double"


def frame(spark, rows):
    """rows: (coin, offset, price, volume, cap, rate); offset is a timedelta from T0."""
    data = [(c, T0 + off, p, v, m, r) for c, off, p, v, m, r in rows]
    return spark.createDataFrame(data, SCHEMA)


def run(spark, rows, **kw):
    out = add_indicators(frame(spark, rows), **kw).orderBy("coin_id", "ingested_at").collect()
    return out


def col(out, name, coin=None):
    return [r[name] for r in out if coin is None or r["coin_id"] == coin]


H = timedelta(hours=1)


def test_ratio_hourly_volumes(spark):
    out = run(spark, [("a", i * H, 100.0, v, 1.0, None) for i, v in enumerate([1000.0, 2000.0, 3000.0])])
    assert col(out, "vol_spike_ratio")[-1] == pytest.approx(1.5)


def test_ratio_single_row_is_one(spark):
    out = run(spark, [("a", 0 * H, 100.0, 5000.0, 1.0, None)])
    assert col(out, "vol_spike_ratio") == [pytest.approx(1.0)]


def test_ratio_per_coin(spark):
    rows = [("a", 0 * H, 1.0, 1000.0, 1.0, None), ("a", H, 1.0, 3000.0, 1.0, None), ("b", 0 * H, 1.0, 500.0, 1.0, None)]
    out = run(spark, rows)
    assert col(out, "vol_spike_ratio", "a")[-1] == pytest.approx(1.5)
    assert col(out, "vol_spike_ratio", "b") == [pytest.approx(1.0)]


@pytest.mark.parametrize("gap,expected", [(timedelta(days=30), 1.5), (timedelta(days=30, seconds=1), 1.0)])
def test_ratio_frame_edge(spark, gap, expected):
    out = run(spark, [("a", timedelta(0), 1.0, 100.0, 1.0, None), ("a", gap, 1.0, 300.0, 1.0, None)])
    assert col(out, "vol_spike_ratio")[-1] == pytest.approx(expected)


def test_ratio_zero_and_null_volumes(spark):
    out = run(spark, [("a", 0 * H, 1.0, 0.0, 1.0, None), ("a", H, 1.0, 0.0, 1.0, None)])
    assert col(out, "vol_spike_ratio") == [None, None]
    out = run(spark, [("b", i * H, 1.0, v, 1.0, None) for i, v in enumerate([100.0, None, 300.0])])
    got = col(out, "vol_spike_ratio")
    assert got[0] == pytest.approx(1.0) and got[1] is None and got[2] == pytest.approx(1.5)


def test_velocity(spark):
    m15 = timedelta(minutes=15)
    out = run(spark, [("a", 0 * m15, 100.0, 1.0, 1.0, None), ("a", m15, 110.0, 1.0, 1.0, None)])
    assert col(out, "price_velocity") == [None, pytest.approx(10 / 15)]
    out = run(spark, [("a", 0 * m15, 100.0, 1.0, 1.0, None), ("a", m15, 90.0, 1.0, 1.0, None)])
    assert col(out, "price_velocity")[-1] < 0
    assert col(run(spark, [("a", 0 * H, 100.0, 1.0, 1.0, None)]), "price_velocity") == [None]


def test_velocity_null_cases(spark):
    out = run(spark, [("a", 0 * H, 0.0, 1.0, 1.0, None), ("a", H, 5.0, 1.0, 1.0, None)])
    assert col(out, "price_velocity") == [None, None]
    ms = timedelta(milliseconds=300)
    out = run(spark, [("a", 0 * H, 10.0, 1.0, 1.0, None), ("a", ms, 12.0, 1.0, 1.0, None)])
    assert col(out, "price_velocity") == [None, None]


def test_rsi_rising_falling_and_start(spark):
    up = run(spark, [("a", i * H, 100.0 + 10 * i, 1.0, 1.0, None) for i in range(15)])
    assert col(up, "rsi_14")[-1] == pytest.approx(100.0)
    down = run(spark, [("a", i * H, 240.0 - 10 * i, 1.0, 1.0, None) for i in range(15)])
    assert col(down, "rsi_14")[-1] == pytest.approx(0.0)
    two = run(spark, [("a", 0 * H, 100.0, 1.0, 1.0, None), ("a", H, 110.0, 1.0, 1.0, None)])
    assert col(two, "rsi_14")[0] == pytest.approx(100.0)


def test_rsi_simple_means(spark):
    out = run(spark, [("a", i * H, p, 1.0, 1.0, None) for i, p in enumerate([100.0, 110.0, 105.0])])
    assert col(out, "rsi_14") == [pytest.approx(100.0), pytest.approx(100.0), pytest.approx(66.6666667)]


def test_rsi_window_slides(spark):
    prices = [100.0, 90.0] + [90.0] * 14
    out = col(run(spark, [("a", i * H, p, 1.0, 1.0, None) for i, p in enumerate(prices)]), "rsi_14")
    assert out[0] == pytest.approx(100.0)
    assert all(x == pytest.approx(0.0) for x in out[1:15])
    assert out[15] == pytest.approx(100.0)


def test_rsi_bounded_random(spark):
    rnd = random.Random(7)
    out = col(run(spark, [("a", i * H, rnd.uniform(50, 150), 1.0, 1.0, None) for i in range(20)]), "rsi_14")
    assert all(0.0 <= x <= 100.0 for x in out)


def test_rate_delta_cases(spark):
    rows = [("a", -200 * H, 1.0, 1.0, 1.0, 5.0), ("a", -144 * H, 1.0, 1.0, 1.0, 5.25), ("a", 0 * H, 1.0, 1.0, 1.0, 5.25)]
    assert col(run(spark, rows), "macro_delta_rate")[-1] == pytest.approx(0.0)
    assert col(run(spark, [("a", 0 * H, 1.0, 1.0, 1.0, 5.0)]), "macro_delta_rate") == [None]
    rows = [("a", -192 * H, 1.0, 1.0, 1.0, 5.0), ("a", -168 * H, 1.0, 1.0, 1.0, 5.0), ("a", 0 * H, 1.0, 1.0, 1.0, 5.5)]
    assert col(run(spark, rows), "macro_delta_rate")[-1] == pytest.approx(0.5)


def test_rate_delta_latest_not_oldest(spark):
    d = timedelta(days=1)
    rows = [("a", -6 * d, 1.0, 1.0, 1.0, 5.0), ("a", -1 * d, 1.0, 1.0, 1.0, 5.25), ("a", 0 * d, 1.0, 1.0, 1.0, 5.5)]
    assert col(run(spark, rows), "macro_delta_rate")[-1] == pytest.approx(0.25)
    rows = [("a", -(7 * d + timedelta(seconds=1)), 1.0, 1.0, 1.0, 5.0), ("a", 0 * d, 1.0, 1.0, 1.0, 5.5)]
    assert col(run(spark, rows), "macro_delta_rate")[-1] is None


def test_dominance(spark):
    out = run(spark, [(c, 0 * H, 1.0, 1.0, m, None) for c, m in [("a", 1000.0), ("b", 500.0), ("c", 500.0)]])
    assert sum(col(out, "mcap_dominance_pct")) == pytest.approx(100.0)
    out = run(spark, [("a", 0 * H, 1.0, 1.0, 900.0, None), ("b", 0 * H, 1.0, 1.0, 100.0, None)])
    assert col(out, "mcap_dominance_pct") == [pytest.approx(90.0), pytest.approx(10.0)]
    rows = [("a", 0 * H, 1.0, 1.0, 800.0, None), ("b", 0 * H, 1.0, 1.0, 200.0, None),
            ("a", H, 1.0, 1.0, 600.0, None), ("b", H, 1.0, 1.0, 400.0, None)]
    assert all(0 < x < 100 for x in col(run(spark, rows), "mcap_dominance_pct"))


def _random_rows(seed: int, n: int):
    """Made-up market rows: a hot coin, sparse coins, same-second ties, gaps of days."""
    rnd = random.Random(seed)
    rows = []
    t = timedelta(0)
    for i in range(n):
        coin = rnd.choice(["hot", "hot", "hot", "b", "c", "d"])
        t += rnd.choice([timedelta(seconds=0.4), timedelta(minutes=7), H, 5 * H, timedelta(days=3)])
        vol = rnd.choice([None, 0.0, rnd.uniform(0, 1e9), rnd.uniform(0, 10), 123456789012.345])
        rate = rnd.choice([None, None, None, round(rnd.uniform(4, 6), 2)])
        rows.append((coin, t, rnd.choice([0.0, rnd.uniform(1, 100)]), vol, rnd.choice([None, rnd.uniform(1, 1e6)]), rate))
    return rows


def test_independent_of_input_partitioning(spark):
    df = frame(spark, _random_rows(9, 300))
    cols = ["coin_id", "ingested_at", "vol_spike_ratio", "price_velocity", "rsi_14", "macro_delta_rate", "mcap_dominance_pct"]

    def result(d):
        return sorted(tuple(r) for r in add_indicators(d).select(*cols).collect())

    base = result(df)
    assert result(df.repartition(7)) == base
    assert result(df.orderBy(F.rand(3)).coalesce(1)) == base


def test_ratios_stay_the_same_for_volumes_of_any_size(spark):
    rnd = random.Random(9)
    rows = [("a", timedelta(hours=7 * i), 1.0, rnd.uniform(1, 1000), 1.0, None) for i in range(200)]
    huge = [(c, at, p, v * 1e20, m, r) for c, at, p, v, m, r in rows]
    assert col(run(spark, huge), "vol_spike_ratio") == pytest.approx(col(run(spark, rows), "vol_spike_ratio"), rel=1e-12)


def test_rows_are_dealt_by_batch_before_they_carry_earlier_rows(spark):
    rows = spark.createDataFrame([], "coin_id string, ingested_at timestamp, current_price double, total_volume double, market_cap double")
    plan = indicators.add_indicators(rows, rate_col=None, keep=["recent"], slice_seconds=3600)._jdf.queryExecution().sparkPlan().toString()
    # A plan shows its last step first.
    last_window = next(line for line in plan.splitlines() if "Window [" in line)
    assert "coin_id" in last_window.rpartition("], [")[0].rpartition("[")[2], last_window


def test_strengths_of_repeated_rows_are_found_once(spark):
    recent = [(float(p), 60 * i, w) for i, (p, w) in enumerate([(5, 1), (9, 3), (4, 2), (8, 1), (7, 4), (6, 1)])]
    schema = "recent array<struct<price: double, t: bigint, weight: bigint>>, price double, weight int"
    rows = spark.createDataFrame([(recent, 7.5, 24), (recent, 7.5, 3), (recent, 7.5, 1), ([], 7.5, 2)], schema)
    one_by_one = F.transform(F.sequence(F.lit(1), F.lit(13)), lambda k: indicators.relative_strength(F.col("recent"), F.col("price"), k))
    got = rows.select(indicators.repeated_strengths(F.col("recent"), F.col("price"), F.col("weight")), one_by_one).collect()
    assert got[0][0] == got[0][1] and got[1][0] == got[1][1][:2]
    assert got[2][0] is None and got[3][0] == [100.0]
