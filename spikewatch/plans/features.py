"""Indicator queries, the snapshot-grain serving table and the flagship alert query."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.codes import AMBER_RATIO, severity
from spikewatch.operators import anomaly, monitor
from spikewatch.plans import common
from spikewatch.plans.oracle_sql import (
    CLEAN_CANDLES_CTE,
    CLEAN_SNAPSHOTS_CTE,
    SNAPSHOT_FEATURES_CTE,
    SNAPSHOT_INDICATORS_CTE,
    window,
)


# Snapshots of the last two weeks before ``as_of`` are scored, not trained on.
ANOMALY_HOLDOUT = timedelta(days=14)


def _one(spark: SparkSession, data_dir: str, col: str, with_macro: bool = False) -> DataFrame:
    df = common.snapshot_features(spark, data_dir) if with_macro else common.snapshot_indicators(spark, data_dir)
    return df.select("coin_id", "ingested_at", col)


def vol_spike_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's volume over its coin's mean volume of the 30 days up to it."""
    return _one(spark, data_dir, "vol_spike_ratio")


def price_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent price change per minute since the coin's previous snapshot."""
    return _one(spark, data_dir, "price_velocity")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple-mean relative strength over each coin's last 14 snapshots."""
    return _one(spark, data_dir, "rsi_14")


def macro_delta_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-date fed funds rate minus the coin's latest earlier rate within 7 days."""
    return _one(spark, data_dir, "macro_delta_rate", with_macro=True)


def mcap_dominance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's share of its ingest batch's total market cap, in percent."""
    return _one(spark, data_dir, "mcap_dominance_pct")


def _ind_sql(col: str, cte: str = SNAPSHOT_INDICATORS_CTE, name: str = "snapshot_ind") -> str:
    return f"WITH {cte} SELECT coin_id, ingested_at, {col} FROM {name}"


VOL_SPIKE_RATIO_SQL = _ind_sql("vol_spike_ratio")
PRICE_VELOCITY_SQL = _ind_sql("price_velocity")
RSI_14_SQL = _ind_sql("rsi_14")
MACRO_DELTA_RATE_SQL = _ind_sql("macro_delta_rate", SNAPSHOT_FEATURES_CTE, "snapshot_features")
MCAP_DOMINANCE_PCT_SQL = _ind_sql("mcap_dominance_pct")


def spike_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's spike ratio graded red (> 5), amber (> 2.5) or none."""
    return common.snapshot_indicators(spark, data_dir).select(
        "coin_id", "ingested_at", "vol_spike_ratio", severity("vol_spike_ratio").alias("severity")
    )


SPIKE_SEVERITY_SQL = f"""
WITH {SNAPSHOT_INDICATORS_CTE}
SELECT coin_id, ingested_at, vol_spike_ratio,
       CASE WHEN vol_spike_ratio > 5 THEN 'red' WHEN vol_spike_ratio > 2.5 THEN 'amber' ELSE 'none' END AS severity
FROM snapshot_ind"""


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows: one per coin and instant, with exact-date macro values and indicators."""
    return common.snapshot_features(spark, data_dir)


SNAPSHOT_FEATURES_SQL = f"WITH {SNAPSHOT_FEATURES_CTE} SELECT * FROM snapshot_features"


def latest_features_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot of every coin with its indicators.

    A per-coin ``max(struct(ingested_at, ...))``: a plain aggregate, combined
    map-side, so a coin with a huge history costs one row per map task.
    """
    cols = ["symbol", "current_price", "total_volume", "vol_spike_ratio", "price_velocity", "rsi_14", "mcap_dominance_pct"]
    best = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in cols])).alias("_b")
    return (
        common.snapshot_indicators(spark, data_dir)
        .groupBy("coin_id")
        .agg(best)
        .select(
            "coin_id",
            F.col("_b.symbol").alias("symbol"),
            F.col("_b.ingested_at").alias("ingested_at"),
            *[F.col(f"_b.{c}").alias(c) for c in cols if c != "symbol"],
        )
    )


LATEST_FEATURES_PER_COIN_SQL = f"""
WITH {SNAPSHOT_FEATURES_CTE}
SELECT coin_id, symbol, ingested_at, current_price, total_volume, vol_spike_ratio, price_velocity,
       rsi_14, mcap_dominance_pct
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY ingested_at DESC) AS rn FROM snapshot_features)
WHERE rn = 1"""


def flagship_spike_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = common.DEFAULT_AS_OF
) -> DataFrame:
    """Coins that traded at more than 2.5x their normal volume in the 7 days up to ``as_of``.

    Reads only the snapshot feed: clean snapshots, spike ratio and RSI, then
    the 100 newest alerts (highest ratio first among equal stamps).
    """
    rows = common.snapshot_indicators_since(spark, data_dir, as_of - monitor.WEEK)
    return monitor.spike_alerts(rows, as_of, span=monitor.WEEK)


FLAGSHIP_SPIKE_ALERTS_SQL = f"""
WITH {SNAPSHOT_INDICATORS_CTE}
SELECT coin_id, symbol, ingested_at, vol_spike_ratio, round(price_change_percentage_24h, 2) AS price_delta_pct_24h,
       current_price, rsi_14
FROM snapshot_ind
WHERE vol_spike_ratio > {AMBER_RATIO} AND {window("7 DAY")}
ORDER BY ingested_at DESC, vol_spike_ratio DESC, coin_id ASC
LIMIT 100"""


def volume_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = common.DEFAULT_AS_OF
) -> DataFrame:
    """Learned anomaly score of every snapshot.

    The per-coin model is fitted on the snapshots stamped more than two weeks
    before ``as_of`` and applied to every snapshot, so the last two weeks are
    scored out of sample.
    """
    # Written once: the model is fitted on these rows and then scores them.
    rows = common.materialize(
        anomaly.feature_rows(common.snapshot_indicators(spark, data_dir), common.clean_candles(spark, data_dir))
    )
    per_coin, pooled = anomaly.fit(rows, monitor.utc(as_of) - ANOMALY_HOLDOUT)
    return anomaly.score(rows, per_coin, pooled)


def coin_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and UTC hour of day: snapshots, mean volume, mean and max spike ratio, alert share."""
    return monitor.activity_profile(common.snapshot_indicators(spark, data_dir))


COIN_ACTIVITY_PROFILE_SQL = f"""
WITH {SNAPSHOT_INDICATORS_CTE}
SELECT coin_id, CAST(hour(ingested_at) AS INTEGER) AS hour_of_day, count(*) AS snapshots,
       avg(total_volume) AS mean_volume, avg(vol_spike_ratio) AS mean_ratio, max(vol_spike_ratio) AS max_ratio,
       count(*) FILTER (WHERE vol_spike_ratio > {AMBER_RATIO}) / count(*) AS alert_share
FROM snapshot_ind GROUP BY 1, 2"""


def price_divergence_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin priced by candles and hour: snapshot prices against the exchange candle close."""
    return monitor.price_divergence(common.clean_snapshots(spark, data_dir), common.clean_candles(spark, data_dir))


PRICE_DIVERGENCE_MONITOR_SQL = f"""
WITH {CLEAN_SNAPSHOTS_CTE}, {CLEAN_CANDLES_CTE},
s AS (SELECT *, CAST(floor(epoch(ingested_at) / 3600) AS BIGINT) * 3600000 AS hour_ms FROM clean_snapshots
      WHERE coin_id IN (SELECT DISTINCT coin_id FROM clean_candles))
SELECT s.coin_id, to_timestamp(s.hour_ms / 1000)::TIMESTAMP AS hour, count(*) AS snapshots, min(s.current_price) AS min_price, max(s.current_price) AS max_price,
       c.close AS candle_close,
       max(CASE WHEN c.close > 0 THEN abs(s.current_price - c.close) / c.close * 100.0 END) AS max_gap_pct
FROM s LEFT JOIN clean_candles c ON c.coin_id = s.coin_id AND c.open_time = s.hour_ms
GROUP BY s.coin_id, s.hour_ms, c.close"""
