"""Data-quality checks, feed audits and sketch statistics as ``(spark, data_dir)`` queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators import approx, conform
from spikewatch.operators import quality as q
from spikewatch.plans import common, jobs
from spikewatch.plans.oracle_sql import FEATURES_CTE
from spikewatch.sources import tables


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw table and both rebuilt tables have rows."""
    return q.row_counts(
        {
            "snapshots": tables.raw_snapshots(spark, data_dir),
            "candles": tables.raw_candles(spark, data_dir),
            "macro": tables.raw_macro(spark, data_dir),
            "enriched": common.enriched_rows(spark, data_dir),
            "features": common.feature_rows(spark, data_dir),
        }
    )


CHECK_ROW_COUNTS_SQL = f"""
WITH {FEATURES_CTE},
c AS (
  SELECT 'rows_snapshots' AS "check", (SELECT count(*) FROM market_snapshots) AS n
  UNION ALL SELECT 'rows_candles', (SELECT count(*) FROM price_candles)
  UNION ALL SELECT 'rows_macro', (SELECT count(*) FROM macro_observations)
  UNION ALL SELECT 'rows_enriched', (SELECT count(*) FROM enriched)
  UNION ALL SELECT 'rows_features', (SELECT count(*) FROM features))
SELECT "check", CAST(n AS DOUBLE) AS observed, n > 0 AS passed FROM c"""


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """No enriched row lacks a price; some feature row has a spike ratio."""
    return q.null_checks(common.enriched_rows(spark, data_dir), common.feature_rows(spark, data_dir))


CHECK_NULLS_SQL = f"""
WITH {FEATURES_CTE},
c AS (
  SELECT 'enriched_null_price' AS "check", (SELECT count(*) FROM enriched WHERE current_price IS NULL) AS n
  UNION ALL SELECT 'features_ratio_present', (SELECT count(vol_spike_ratio) FROM features))
SELECT "check", CAST(n AS DOUBLE) AS observed,
       CASE WHEN "check" = 'enriched_null_price' THEN n = 0 ELSE n > 0 END AS passed FROM c"""


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """No relative strength value outside 0 to 100."""
    return q.bounds_check(common.feature_rows(spark, data_dir))


CHECK_BOUNDS_SQL = f"""
WITH {FEATURES_CTE},
c AS (SELECT count(*) FILTER (WHERE rsi_14 < 0 OR rsi_14 > 100) AS n FROM features)
SELECT 'rsi_out_of_range' AS "check", CAST(n AS DOUBLE) AS observed, n = 0 AS passed FROM c"""


def check_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominance shares of every ingest batch add up to 100 percent."""
    return q.share_totals_check(common.enriched_with_dominance(spark, data_dir))


CHECK_SHARE_TOTALS_SQL = f"""
WITH {FEATURES_CTE},
t AS (SELECT ingested_at, sum(mcap_dominance_pct) AS total FROM features
      WHERE mcap_dominance_pct IS NOT NULL GROUP BY ingested_at),
c AS (SELECT max(abs(total - 100)) AS d FROM t)
SELECT 'share_total_deviation' AS "check", d AS observed, coalesce(d < 0.01, false) AS passed FROM c"""


def snapshot_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: repeated, conflicting and unpriced raw snapshot keys."""
    return q.snapshot_duplicates(conform.typed_snapshots(tables.raw_snapshots(spark, data_dir)))


SNAPSHOT_DUPLICATE_REPORT_SQL = """
WITH k AS (
  SELECT id, timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS stamp, count(*) AS n,
         count(*) FILTER (WHERE current_price IS NULL) AS nulls, count(current_price) AS known,
         count(DISTINCT CASE WHEN isnan(current_price) THEN 'nan' ELSE CAST(current_price AS VARCHAR) END) AS kinds,
         count(*) FILTER (WHERE current_price IS NOT NULL AND NOT isnan(current_price)) AS priced
  FROM market_snapshots GROUP BY 1, 2)
SELECT CAST(stamp AS DATE) AS day, sum(n) AS rows, count(*) AS keys,
       count(*) FILTER (WHERE n >= 2) AS repeated_keys,
       count(*) FILTER (WHERE (nulls > 0 AND known > 0) OR kinds > 1) AS conflicting_keys,
       count(*) FILTER (WHERE priced = 0) AS unpriced_keys
FROM k GROUP BY 1"""


def candle_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candle: fetches, distinct versions, first/last fetch and whether its day moved."""
    return q.candle_revisions(conform.typed_candles(tables.raw_candles(spark, data_dir)))


CANDLE_REVISION_AUDIT_SQL = """
WITH t AS (SELECT *, timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS stamp FROM price_candles)
SELECT symbol, "interval", open_time, count(*) AS fetches,
       count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 'n': num_trades}) AS versions,
       min(stamp) AS first_seen, max(stamp) AS last_seen,
       CAST(min(stamp) AS DATE) <> CAST(max(stamp) AS DATE) AS day_moved
FROM t GROUP BY symbol, "interval", open_time"""


def macro_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per macro observation: deliveries, distinct values, first and final value."""
    return q.macro_revisions(conform.typed_macro(tables.raw_macro(spark, data_dir)))


MACRO_REVISION_HISTORY_SQL = """
WITH t AS (SELECT series_id, CAST(date AS DATE) AS date,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
                  timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS stamp FROM macro_observations),
a AS (SELECT series_id, date, count(*) AS deliveries, count(DISTINCT v) AS "values",
             arg_min(v, stamp) FILTER (WHERE v IS NOT NULL) AS first_value,
             max({'at': stamp, 'v': v}) FILTER (WHERE v IS NOT NULL) AS fin
      FROM t GROUP BY series_id, date)
SELECT series_id, date, deliveries, "values", first_value, fin.v AS final_value,
       coalesce(first_value <> fin.v, false) AS revised FROM a"""


def ingest_cadence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: ingest runs and the longest silence before a run."""
    return q.ingest_cadence(
        {
            "snapshots": conform.typed_snapshots(tables.raw_snapshots(spark, data_dir)),
            "candles": conform.typed_candles(tables.raw_candles(spark, data_dir)),
            "macro": conform.typed_macro(tables.raw_macro(spark, data_dir)),
        }
    )


INGEST_CADENCE_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT 'snapshots' AS feed, timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS stamp FROM market_snapshots
  UNION SELECT DISTINCT 'candles', timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) FROM price_candles
  UNION SELECT DISTINCT 'macro', timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) FROM macro_observations),
g AS (SELECT feed, stamp, (epoch_us(stamp) - epoch_us(lag(stamp) OVER (PARTITION BY feed ORDER BY stamp))) / 1e6 AS gap FROM r)
SELECT feed, CAST(stamp AS DATE) AS day, count(*) AS runs, max(gap) AS max_gap_seconds FROM g GROUP BY 1, 2"""


def approx_distinct_coins_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct coins per day (HyperLogLog++, within a few percent)."""
    return approx.distinct_coins_per_day(common.clean_snapshots(spark, data_dir))


def approx_spike_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each coin's spike ratio, with the exact count."""
    return approx.spike_ratio_quantiles(common.snapshot_indicators(spark, data_dir))


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, interval and day: candles expected on the pair's grid, present and missing."""
    return q.candle_gaps(conform.latest_candle_revisions(tables.raw_candles(spark, data_dir)))


CANDLE_GAP_REPORT_SQL = """
WITH c AS (SELECT DISTINCT symbol, "interval", open_time,
                  CASE "interval" WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 END AS step
           FROM price_candles WHERE "interval" IN ('1m', '1h')),
s AS (SELECT symbol, "interval", min(open_time) AS lo, max(open_time) AS hi FROM c GROUP BY ALL),
d AS (SELECT symbol, "interval", floor(open_time / 86400000) AS dn, count(*) AS n FROM c GROUP BY ALL),
a AS (SELECT *, CASE "interval" WHEN '1m' THEN 60000 ELSE 3600000 END AS step,
             unnest(range(lo // 86400000, hi // 86400000 + 1)) AS dn FROM s),
e AS (SELECT a.*, coalesce(d.n, 0) AS present,
             greatest(a.dn * 86400000, lo) AS day_lo, least(a.dn * 86400000 + 86399999, hi) AS day_hi
      FROM a LEFT JOIN d USING (symbol, "interval", dn)),
f AS (SELECT *, lo + ceil((day_lo - lo) / step) * step AS first_start FROM e)
SELECT symbol, "interval", CAST(to_timestamp(dn * 86400) AS DATE) AS day,
       CAST(floor((day_hi - first_start) / step) + 1 AS BIGINT) AS expected, present,
       CAST(floor((day_hi - first_start) / step) + 1 - present AS BIGINT) AS missing
FROM f"""


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, source and reason: responses set aside by the ingest jobs."""
    return q.rejection_trend(jobs.quarantine_bad_payloads(spark, data_dir))


QUARANTINE_TREND_SQL = f"""
WITH qb AS ({jobs.QUARANTINE_BAD_PAYLOADS_SQL})
SELECT CAST(landed_at AS DATE) AS day, source, reason, count(*) AS responses FROM qb GROUP BY ALL"""
