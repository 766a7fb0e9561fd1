"""Dashboard datasets and alert feeds, evaluated as of a moment.

The four dashboard panels (price tracker, spike heatmap, dominance trend,
spike alert table) read the joined-grain feature rows, where a snapshot is
repeated once per hourly candle of its day.  The ``*_snapshot_grain`` and
``*_latest`` variants and the alert feeds read the snapshot-grain serving rows.

Panels over a window compute indicators only from the raw rows that window can
reach (see ``common.raw_snapshots_since``), so their cost follows the window,
not the length of the history.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch import session
from spikewatch.functions.codes import AMBER_RATIO, RED_RATIO
from spikewatch.operators import conform, indicators, monitor
from spikewatch.plans import common, jobs
from spikewatch.plans.oracle_sql import FEATURES_CTE, SNAPSHOT_FEATURES_CTE, window
from spikewatch.sources import sinks

AS_OF = common.DEFAULT_AS_OF


def price_history(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Price tracker: every feature row of the last 24 hours, oldest first.

    Reads no indicator, so it reads the enriched rows the features are built on.
    """
    return monitor.price_history(common.recent_enriched_rows(spark, data_dir, as_of, monitor.DAY), as_of)


PRICE_HISTORY_SQL = f"""
WITH {FEATURES_CTE}
SELECT coin_id, symbol, ingested_at, current_price FROM features
WHERE {window("24 HOUR")} ORDER BY ingested_at"""


def spike_heatmap(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per coin and symbol seen in 24 h, the highest spike ratio over 1, 4 and 24 hours."""
    return monitor.spike_heatmap(common.feature_rows_since(spark, data_dir, as_of - monitor.DAY), as_of)


def _heatmap_sql(cte: str, src: str, agg: str) -> str:
    return f"""
WITH {cte}
SELECT coin_id, symbol,
       {agg.format(span="1 HOUR")} AS spike_1h,
       {agg.format(span="4 HOUR")} AS spike_4h,
       {agg.format(span="24 HOUR")} AS spike_24h
FROM {src} WHERE {window("24 HOUR")}
GROUP BY coin_id, symbol ORDER BY spike_1h DESC NULLS LAST"""


SPIKE_HEATMAP_SQL = _heatmap_sql(
    FEATURES_CTE, "features", "max(CASE WHEN ingested_at >= " + "TIMESTAMP '2026-03-02 00:00:00' - INTERVAL {span} THEN vol_spike_ratio END)"
)


def spike_heatmap_latest(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per coin and symbol, the ratio of its latest snapshot within 1, 4 and 24 hours."""
    return monitor.spike_heatmap_latest(common.snapshot_indicators_since(spark, data_dir, as_of - monitor.DAY), as_of)


SPIKE_HEATMAP_LATEST_SQL = _heatmap_sql(
    SNAPSHOT_FEATURES_CTE,
    "snapshot_features",
    "arg_max(vol_spike_ratio, CASE WHEN ingested_at >= TIMESTAMP '2026-03-02 00:00:00' - INTERVAL {span} THEN ingested_at END)",
)


def dominance_trend(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Hourly mean dominance of bitcoin and ethereum over 7 days (joined-grain rows)."""
    rows = common.recent_enriched_rows(spark, data_dir, as_of, monitor.WEEK)
    return monitor.dominance_trend(indicators.add_mcap_dominance(rows), as_of)


def dominance_trend_snapshot_grain(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Hourly mean dominance of bitcoin and ethereum over 7 days, each snapshot counted once.

    Reads no indicator but the batch share, so only that one is computed.
    """
    snapshots = conform.clean_snapshots(common.raw_snapshots_of(spark, data_dir, as_of, monitor.WEEK))
    shares = indicators.add_mcap_dominance(snapshots)
    return monitor.dominance_trend(shares, as_of)


def _dominance_sql(cte: str, src: str) -> str:
    return f"""
WITH {cte}
SELECT coin_id, symbol, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour, avg(mcap_dominance_pct) AS avg_dominance_pct
FROM {src} WHERE coin_id IN ('bitcoin', 'ethereum') AND {window("7 DAY")}
GROUP BY ALL ORDER BY hour"""


DOMINANCE_TREND_SQL = _dominance_sql(FEATURES_CTE, "features")
DOMINANCE_TREND_SNAPSHOT_GRAIN_SQL = _dominance_sql(SNAPSHOT_FEATURES_CTE, "snapshot_features")


def spike_alerts(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The 100 newest feature rows of the last day whose spike ratio exceeds 2.5."""
    return monitor.spike_alerts(common.feature_rows_since(spark, data_dir, as_of - monitor.DAY), as_of)


def spike_alerts_rounded(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Deployed alert table: ratio and RSI also rounded for display."""
    return monitor.spike_alerts(common.feature_rows_since(spark, data_dir, as_of - monitor.DAY), as_of, rounded=True)


SPIKE_ALERTS_SQL = f"""
WITH {FEATURES_CTE}
SELECT coin_id, symbol, ingested_at, vol_spike_ratio, round(price_change_percentage_24h, 2) AS price_delta_pct_24h,
       current_price, rsi_14
FROM features WHERE vol_spike_ratio > {AMBER_RATIO} AND {window("24 HOUR")}
ORDER BY ingested_at DESC, vol_spike_ratio DESC, coin_id ASC, open_time ASC NULLS FIRST
LIMIT 100"""

SPIKE_ALERTS_ROUNDED_SQL = f"""
WITH {FEATURES_CTE}
SELECT coin_id, symbol, ingested_at, round(vol_spike_ratio, 2) AS vol_spike_ratio,
       round(price_change_percentage_24h, 2) AS price_delta_pct_24h, current_price, round(rsi_14, 1) AS rsi_14
FROM features WHERE features.vol_spike_ratio > {AMBER_RATIO} AND {window("24 HOUR")}
ORDER BY ingested_at DESC, round(features.vol_spike_ratio, 2) DESC, coin_id ASC, open_time ASC NULLS FIRST
LIMIT 100"""


def alert_severity_feed(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every amber or red snapshot of the last 24 hours, graded, without a row limit."""
    return monitor.alert_severity_feed(common.snapshot_indicators_since(spark, data_dir, as_of - monitor.DAY), as_of)


ALERT_SEVERITY_FEED_SQL = f"""
WITH {SNAPSHOT_FEATURES_CTE}
SELECT coin_id, symbol, ingested_at, vol_spike_ratio,
       CASE WHEN vol_spike_ratio > {RED_RATIO} THEN 'red' ELSE 'amber' END AS severity
FROM snapshot_features WHERE vol_spike_ratio > {AMBER_RATIO} AND {window("24 HOUR")}"""


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest: per UTC day, alerts, red alerts and distinct alerting coins."""
    return monitor.daily_alert_counts(common.snapshot_indicators(spark, data_dir))


DAILY_ALERT_COUNTS_SQL = f"""
WITH {SNAPSHOT_FEATURES_CTE}
SELECT CAST(ingested_at AS DATE) AS day,
       count(*) FILTER (WHERE vol_spike_ratio > {AMBER_RATIO}) AS alerts,
       count(*) FILTER (WHERE vol_spike_ratio > {RED_RATIO}) AS red,
       count(DISTINCT coin_id) FILTER (WHERE vol_spike_ratio > {AMBER_RATIO}) AS coins
FROM snapshot_features GROUP BY 1 ORDER BY 1"""


#: The four panels of the dashboard, each a function of feature rows and a moment.
PANELS = {
    "price_tracker": monitor.price_history,
    "volume_spikes": monitor.spike_heatmap,
    "mcap_dominance": monitor.dominance_trend,
    "spike_alerts": partial(monitor.spike_alerts, rounded=True),
}


def stored_panel(spark: SparkSession, lake: jobs.Lake, name: str, as_of: datetime | None = None) -> DataFrame:
    """One of the ``PANELS`` over the feature table stored in ``lake``, as of now unless a moment is given.

    Only the days that the panel shows are read.
    """
    return PANELS[name](jobs.read_features(spark, lake), as_of or datetime.now(timezone.utc))


def publish_datasets(spark: SparkSession, features: DataFrame, out_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Write the four dashboard datasets of ``features`` under ``out_dir``; return their sizes.

    All four read the same feature rows.  Each dataset replaces its table.
    """
    sizes = []
    for name, panel in PANELS.items():
        path = os.path.join(out_dir, name)
        sinks.replace(panel(features, as_of), path, partition=None)
        sizes.append((name, sinks.read(spark, path).count()))
    return spark.createDataFrame(sizes, "dataset string, rows bigint")


def publish_dashboard_datasets(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rebuild the feature table once, then publish the four datasets from it.

    The feature rows are written first, so every dataset is computed from one
    consistent table rather than from four separate recomputations.
    """
    run = session.new_run_dir(spark, "publish")
    features_path = os.path.join(run, "features")
    sinks.replace(common.feature_rows(spark, data_dir), features_path)
    features = sinks.read(spark, features_path)
    return publish_datasets(spark, features, os.path.join(run, "serving"), as_of)
