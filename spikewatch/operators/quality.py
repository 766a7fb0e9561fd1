"""Data-quality checks and audits of the raw feeds.

Checks return ``(check, observed, passed)`` rows.  Each is one aggregate over
its table (partial aggregation map-side, a single-row result), so a check
costs one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.stamps import utc_date


def _check(df: DataFrame, name: str, observed: Column, passed) -> DataFrame:
    obs = observed.cast("double")
    return df.agg(obs.alias("observed")).select(
        F.lit(name).alias("check"), "observed", F.coalesce(passed(F.col("observed")), F.lit(False)).alias("passed")
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``rows_<name>``: each table has rows."""
    return union_all([_check(df, f"rows_{n}", F.count(F.lit(1)), lambda o: o > 0) for n, df in tables.items()])


def null_checks(enriched: DataFrame, features: DataFrame) -> DataFrame:
    """No enriched row lacks a price; at least one feature row has a spike ratio."""
    return union_all(
        [
            _check(enriched, "enriched_null_price", F.count_if(F.col("current_price").isNull()), lambda o: o == 0),
            _check(features, "features_ratio_present", F.count("vol_spike_ratio"), lambda o: o > 0),
        ]
    )


def bounds_check(features: DataFrame, col: str = "rsi_14", lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """No value outside ``[lo, hi]``; NULL is not a violation."""
    x = F.col(col)
    return _check(features, "rsi_out_of_range", F.count_if((x < lo) | (x > hi)), lambda o: o == 0)


def share_totals_check(features: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Dominance shares of each batch add up to 100: worst absolute deviation < tolerance."""
    per_batch = (
        features.where(F.col("mcap_dominance_pct").isNotNull())
        .groupBy("ingested_at")
        .agg(F.sum("mcap_dominance_pct").alias("total"))
    )
    return _check(per_batch, "share_total_deviation", F.max(F.abs(F.col("total") - 100.0)), lambda o: o < tolerance)


# ------------------------------------------------------------------- audits


def snapshot_duplicates(typed: DataFrame) -> DataFrame:
    """Per UTC day: raw rows, keys, repeated keys, price conflicts and unpriced keys.

    Key = (id, ingested_at instant).  Prices compare with NULL equal only to
    NULL and NaN equal only to NaN.
    """
    p = F.col("current_price")
    per_key = typed.groupBy("id", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p.isNull()).alias("nulls"),
        F.count(p).alias("known"),
        F.min(p).alias("lo"),
        F.max(p).alias("hi"),
        F.count_if(p.isNotNull() & ~F.isnan(p)).alias("priced"),
    )
    conflicting = ((F.col("nulls") > 0) & (F.col("known") > 0)) | (F.col("lo") != F.col("hi"))
    return per_key.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") >= 2).alias("repeated_keys"),
        F.count_if(F.coalesce(conflicting, F.lit(False))).alias("conflicting_keys"),
        F.count_if(F.col("priced") == 0).alias("unpriced_keys"),
    )


def candle_revisions(typed: DataFrame) -> DataFrame:
    """Per candle key: fetches, distinct versions, first and last fetch, and day moves."""
    version = F.struct("open", "high", "low", "close", "volume", "num_trades")
    return (
        typed.groupBy("symbol", "interval", "open_time")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_distinct(version).alias("versions"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("day_moved", utc_date("first_seen") != utc_date("last_seen"))
    )


def macro_revisions(typed: DataFrame) -> DataFrame:
    """Per (series, date): deliveries, distinct values, first and final value, revised flag."""
    v = F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    known = F.when(v.isNotNull(), F.struct(F.col("ingested_at").alias("at"), v.alias("v")))
    return (
        typed.groupBy("series_id", "date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(v).alias("values"),
            F.min(known)["v"].alias("first_value"),
            F.max(known)["v"].alias("final_value"),
        )
        .withColumn("revised", F.coalesce(F.col("first_value") != F.col("final_value"), F.lit(False)))
    )


def ingest_cadence(runs_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and UTC day: distinct ingest runs and the longest gap to the feed's previous run.

    Runs are reduced to distinct instants first.  Gaps inside a day come from
    a window partitioned by (feed, day); the gap before a day's first run uses
    the last run of the feed's previous day with runs, carried over a per-day
    table (one row per feed and day), so no feed's whole history is ordered
    in one task.
    """
    runs = union_all(
        [df.select(F.lit(feed).alias("feed"), "ingested_at").distinct() for feed, df in runs_by_feed.items()]
    ).withColumn("day", utc_date("ingested_at"))
    micros = F.unix_micros("ingested_at")
    in_day = Window.partitionBy("feed", "day").orderBy("ingested_at")
    per_day = (
        runs.withColumn("_gap", (micros - F.unix_micros(F.lag("ingested_at").over(in_day))) / 1e6)
        .groupBy("feed", "day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max("_gap").alias("_inner"),
            F.min("ingested_at").alias("_first"),
            F.max("ingested_at").alias("_last"),
        )
    )
    by_day = Window.partitionBy("feed").orderBy("day")
    before = (F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_day))) / 1e6
    return per_day.select(
        "feed", "day", "runs", F.greatest(F.col("_inner"), before).alias("max_gap_seconds")
    )


INTERVAL_MS = {"1m": 60_000, "1h": 3_600_000}
DAY_MS = 86_400_000


def candle_gaps(revisions: DataFrame, intervals: dict[str, int] = INTERVAL_MS) -> DataFrame:
    """Per pair, interval and UTC day of open time: expected, present and missing candles.

    Expected candles are the interval starts of the day that lie between the
    pair's first and last candle of that interval, so a pair's history is not
    charged for days before it was listed or after its last fetch.  Counts are
    aggregates, so no pair's history is ordered in one task.
    """
    step_of = F.create_map(*[x for k, v in intervals.items() for x in (F.lit(k), F.lit(v))])
    rows = revisions.where(F.col("interval").isin(list(intervals))).withColumn("_step", step_of[F.col("interval")])
    span = rows.groupBy("symbol", "interval").agg(F.min("open_time").alias("_lo"), F.max("open_time").alias("_hi"))
    per_day = rows.groupBy("symbol", "interval", "_step", F.floor(F.col("open_time") / DAY_MS).alias("_d")).agg(
        F.count_distinct("open_time").alias("present")
    )
    # Every day of the span has a row, those without any candle too.
    days = span.withColumn("_step", step_of[F.col("interval")]).withColumn(
        "_d", F.explode(F.sequence(F.floor(F.col("_lo") / DAY_MS), F.floor(F.col("_hi") / DAY_MS)))
    )
    j = days.join(per_day, ["symbol", "interval", "_step", "_d"], "left").fillna(0, ["present"])
    day_lo = F.greatest(F.col("_d") * DAY_MS, F.col("_lo"))
    day_hi = F.least(F.col("_d") * DAY_MS + DAY_MS - 1, F.col("_hi"))
    # Interval starts in [day_lo, day_hi], counted on the pair's own grid.
    first = F.col("_lo") + F.ceil((day_lo - F.col("_lo")) / F.col("_step")) * F.col("_step")
    expected = F.floor((day_hi - first) / F.col("_step")) + 1
    return j.select(
        "symbol",
        "interval",
        F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        expected.cast("long").alias("expected"),
        F.col("present"),
        (expected - F.col("present")).cast("long").alias("missing"),
    )


def rejection_trend(rejected: DataFrame) -> DataFrame:
    """Per landing day, source and reason: how many landed responses were set aside."""
    return rejected.groupBy(utc_date("landed_at").alias("day"), "source", "reason").agg(
        F.count(F.lit(1)).alias("responses")
    )
