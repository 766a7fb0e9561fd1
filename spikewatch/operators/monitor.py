"""Monitoring queries over feature rows: lookbacks, severity and dashboard panels.

All take an explicit ``as_of`` instant; windows are ``[as_of - d, as_of]`` with
both ends included, so a replay never sees rows stamped after ``as_of``.  When
the input carries ``ingestion_date`` (the UTC day of ``ingested_at``), the
lookback also filters on it, which lets a date-partitioned table prune whole
partitions at the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.codes import AMBER_RATIO, DOMINANCE_COINS, RED_RATIO, severity
from spikewatch.functions.stamps import utc_date, utc_hour

DAY = timedelta(hours=24)
WEEK = timedelta(days=7)
ALERT_LIMIT = 100


def _ts(x: datetime) -> Column:
    return F.lit(utc(x)).cast("timestamp")


def in_window(as_of: datetime, span: timedelta, col: str = "ingested_at") -> Column:
    """``col`` within ``[as_of - span, as_of]``, both ends included."""
    return F.col(col).between(_ts(as_of - span), _ts(as_of))


def utc(x: datetime) -> datetime:
    """An aware UTC datetime; naive input is taken to be UTC already."""
    return x.replace(tzinfo=timezone.utc) if x.tzinfo is None else x.astimezone(timezone.utc)


def lookback(df: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Rows stamped within ``span`` up to ``as_of``, both ends included.

    If ``df`` has an ``ingestion_date`` (the UTC day of the stamp), the window
    is stated on it too, so a table partitioned by day is pruned at the scan.
    """
    as_of = utc(as_of)
    cond = in_window(as_of, span)
    if "ingestion_date" in df.columns:
        cond = cond & F.col("ingestion_date").between(F.lit((as_of - span).date()), F.lit(as_of.date()))
    return df.where(cond)


def with_severity(df: DataFrame, ratio: str = "vol_spike_ratio") -> DataFrame:
    """Grade each row: red above 5, amber above 2.5, otherwise none."""
    return df.withColumn("severity", severity(ratio))


def _round_half_up(c: Column, places: int) -> Column:
    # Spark's round() on doubles rounds half away from zero.
    return F.round(c, places)


def price_history(features: DataFrame, as_of: datetime) -> DataFrame:
    """Price tracker panel: every row of the last 24 hours, oldest first."""
    return (
        lookback(features, as_of, DAY)
        .select("coin_id", "symbol", "ingested_at", "current_price")
        .orderBy("ingested_at")
    )


def spike_heatmap(features: DataFrame, as_of: datetime) -> DataFrame:
    """Per (coin, symbol) seen in 24 h, the highest ratio over the last 1, 4 and 24 hours."""
    rows = lookback(features, as_of, DAY)
    r = F.col("vol_spike_ratio")
    return (
        rows.groupBy("coin_id", "symbol")
        .agg(
            F.max(F.when(in_window(as_of, timedelta(hours=1)), r)).alias("spike_1h"),
            F.max(F.when(in_window(as_of, timedelta(hours=4)), r)).alias("spike_4h"),
            F.max(r).alias("spike_24h"),
        )
        .orderBy(F.col("spike_1h").desc_nulls_last(), "coin_id", "symbol")
    )


def spike_heatmap_latest(snapshot_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Per (coin, symbol), the ratio of its latest row inside the last 1, 4 and 24 hours."""
    rows = lookback(snapshot_rows, as_of, DAY)

    def latest(span: timedelta) -> Column:
        hit = F.when(
            in_window(as_of, span),
            F.struct(F.col("ingested_at").alias("at"), F.col("vol_spike_ratio").alias("r")),
        )
        return F.max(hit)["r"]

    return (
        rows.groupBy("coin_id", "symbol")
        .agg(
            latest(timedelta(hours=1)).alias("spike_1h"),
            latest(timedelta(hours=4)).alias("spike_4h"),
            latest(DAY).alias("spike_24h"),
        )
        .orderBy(F.col("spike_1h").desc_nulls_last(), "coin_id", "symbol")
    )


def dominance_trend(features: DataFrame, as_of: datetime, coins=DOMINANCE_COINS) -> DataFrame:
    """Hourly mean dominance of the listed coins over 7 days; empty hours give no row."""
    rows = lookback(features, as_of, WEEK).where(F.col("coin_id").isin(list(coins)))
    return (
        rows.groupBy("coin_id", "symbol", utc_hour("ingested_at").alias("hour"))
        .agg(F.avg("mcap_dominance_pct").alias("avg_dominance_pct"))
        .orderBy("hour", "coin_id", "symbol")
    )


def _alert_rows(features: DataFrame, as_of: datetime, span: timedelta) -> DataFrame:
    return lookback(features, as_of, span).where(F.col("vol_spike_ratio") > AMBER_RATIO)


def spike_alerts(
    features: DataFrame,
    as_of: datetime,
    span: timedelta = DAY,
    limit: int = ALERT_LIMIT,
    rounded: bool = False,
) -> DataFrame:
    """Newest rows whose spike ratio exceeds 2.5, newest first, highest ratio first.

    ``rounded`` gives the deployed form: the filter uses the raw ratio, then the
    ratio (2 places) and RSI (1 place) are rounded, and the sort uses the rounded
    ratio.  Remaining ties go to ``coin_id`` and then ``open_time`` (NULL first)
    so the first ``limit`` rows are repeatable.
    """
    rows = _alert_rows(features, as_of, span)
    has_open = "open_time" in rows.columns
    ratio = _round_half_up(F.col("vol_spike_ratio"), 2) if rounded else F.col("vol_spike_ratio")
    rsi = _round_half_up(F.col("rsi_14"), 1) if rounded else F.col("rsi_14")
    out = rows.select(
        "coin_id",
        "symbol",
        "ingested_at",
        ratio.alias("vol_spike_ratio"),
        _round_half_up(F.col("price_change_percentage_24h"), 2).alias("price_delta_pct_24h"),
        "current_price",
        rsi.alias("rsi_14"),
        *(["open_time"] if has_open else []),
    )
    keys = [F.col("ingested_at").desc(), F.col("vol_spike_ratio").desc(), F.col("coin_id").asc()]
    if has_open:
        keys.append(F.col("open_time").asc_nulls_first())
    out = out.orderBy(*keys).limit(limit)
    return out.drop("open_time") if has_open else out


def alert_severity_feed(snapshot_rows: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Every amber or red snapshot of the window, graded; no row limit."""
    rows = _alert_rows(snapshot_rows, as_of, span)
    return rows.select(
        "coin_id",
        "symbol",
        "ingested_at",
        "vol_spike_ratio",
        F.when(F.col("vol_spike_ratio") > RED_RATIO, F.lit("red")).otherwise(F.lit("amber")).alias("severity"),
    )


def daily_alert_counts(snapshot_rows: DataFrame) -> DataFrame:
    """Per UTC day: alerts (> 2.5), red alerts (> 5) and distinct alerting coins."""
    r = F.col("vol_spike_ratio")
    return (
        snapshot_rows.groupBy(utc_date("ingested_at").alias("day"))
        .agg(
            F.count(F.when(r > AMBER_RATIO, 1)).alias("alerts"),
            F.count(F.when(r > RED_RATIO, 1)).alias("red"),
            F.count_distinct(F.when(r > AMBER_RATIO, F.col("coin_id"))).alias("coins"),
        )
        .orderBy("day")
    )


def activity_profile(snapshot_rows: DataFrame) -> DataFrame:
    """Per coin and UTC hour of day: how busy the coin usually is and how often it spikes.

    ``snapshots`` and ``mean_volume`` describe the coin's daily rhythm;
    ``mean_ratio``, ``max_ratio`` and ``alert_share`` (share of snapshots
    with a ratio above 2.5) show whether spikes cluster at certain hours.
    Plain aggregates, combined map-side.
    """
    r = F.col("vol_spike_ratio")
    hour = (F.floor(F.unix_seconds("ingested_at") / 3600) % 24).cast("int")
    return snapshot_rows.groupBy("coin_id", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("total_volume").alias("mean_volume"),
        F.avg(r).alias("mean_ratio"),
        F.max(r).alias("max_ratio"),
        (F.count(F.when(r > AMBER_RATIO, 1)) / F.count(F.lit(1))).alias("alert_share"),
    )


def price_divergence(snapshots: DataFrame, candles: DataFrame) -> DataFrame:
    """Per coin priced by candles and UTC hour: snapshot prices against the hour's candle close.

    ``candles`` are clean hourly candles (one row per pair and hour, a bounded
    table, so it is broadcast).  ``max_gap_pct`` is the largest absolute gap
    between a snapshot price of the hour and the close, in percent of the
    close; NULL when the hour has no candle or its close is not positive.
    """
    hour_ms = F.floor(F.unix_seconds("ingested_at") / 3600) * 3_600_000
    c = candles.select("coin_id", F.col("open_time").alias("hour_ms"), F.col("close").alias("candle_close"))
    priced_by_candles = candles.select("coin_id").distinct()
    rows = snapshots.join(F.broadcast(priced_by_candles), "coin_id", "left_semi").withColumn("hour_ms", hour_ms)
    gap = F.when(F.col("candle_close") > 0, F.abs(F.col("current_price") - F.col("candle_close")) / F.col("candle_close") * 100.0)
    return (
        rows.join(F.broadcast(c), ["coin_id", "hour_ms"], "left")
        .groupBy("coin_id", "hour_ms", "candle_close")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
            F.max(gap).alias("max_gap_pct"),
        )
        .select(
            "coin_id",
            F.timestamp_seconds((F.col("hour_ms") / 1000).cast("long")).alias("hour"),
            "snapshots",
            "min_price",
            "max_price",
            "candle_close",
            "max_gap_pct",
        )
    )
