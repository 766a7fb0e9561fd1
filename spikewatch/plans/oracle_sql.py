"""Independent SQL statements (DuckDB dialect) stating what each query returns; the tests compare.

Each statement reads the raw tables registered as views under their own names
(``market_snapshots``, ``price_candles``, ``macro_observations``) and states the
result of one query directly with plain window functions and joins.  The
shared pieces below are common table expressions composed into the statements.
"""

from __future__ import annotations


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _instant(c: str) -> str:
    return f"timezone('UTC', CAST({c} AS TIMESTAMPTZ))"


CLEAN_SNAPSHOTS_CTE = f"""
snap_typed AS (
  SELECT id AS coin_id, symbol,
         {_nan('current_price')} AS current_price, {_nan('market_cap')} AS market_cap,
         {_nan('total_volume')} AS total_volume,
         {_nan('price_change_percentage_24h')} AS price_change_percentage_24h,
         {_nan('circulating_supply')} AS circulating_supply,
         {_instant('ingested_at')} AS ingested_at, CAST(ingestion_date AS DATE) AS ingestion_date
  FROM market_snapshots),
clean_snapshots AS (
  SELECT coin_id, symbol, current_price, market_cap, total_volume, price_change_percentage_24h,
         circulating_supply, ingested_at, ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_id, ingested_at ORDER BY
          symbol DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST,
          total_volume DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST,
          circulating_supply DESC NULLS LAST) AS rn
        FROM snap_typed WHERE current_price IS NOT NULL) WHERE rn = 1)"""

CANDLES_TYPED_CTE = f"""
candle_typed AS (
  SELECT symbol, "interval", open_time, open, high, low, close, {_nan('volume')} AS volume,
         close_time, quote_asset_volume, num_trades,
         {_instant('ingested_at')} AS ingested_at, CAST(ingestion_date AS DATE) AS ingestion_date
  FROM price_candles)"""

CLEAN_CANDLES_CTE = CANDLES_TYPED_CTE + """,
clean_candles AS (
  SELECT CASE symbol WHEN 'BTCUSDT' THEN 'bitcoin' WHEN 'ETHUSDT' THEN 'ethereum' END AS coin_id,
         symbol, open_time, open, high, low, close, volume, num_trades, ingestion_date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingested_at DESC,
          open DESC, high DESC, low DESC, close DESC, volume DESC, num_trades DESC) AS rn
        FROM candle_typed
        WHERE "interval" = '1h' AND symbol IN ('BTCUSDT', 'ETHUSDT') AND volume IS NOT NULL)
  WHERE rn = 1)"""

CLEAN_MACRO_CTE = f"""
macro_typed AS (
  SELECT series_id, indicator, CAST(date AS DATE) AS date, {_nan('value')} AS value,
         {_instant('ingested_at')} AS ingested_at
  FROM macro_observations),
clean_macro AS (
  SELECT indicator, date, value
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY ingested_at DESC, value DESC) AS rn
        FROM macro_typed WHERE value IS NOT NULL) WHERE rn = 1)"""

WIDE_MACRO_CTE = CLEAN_MACRO_CTE + """,
wide_macro AS (
  SELECT date,
         max(CASE WHEN indicator = 'cpi' THEN value END) AS cpi,
         max(CASE WHEN indicator = 'fed_funds_rate' THEN value END) AS fed_funds_rate,
         max(CASE WHEN indicator = 'treasury_10y' THEN value END) AS treasury_10y
  FROM clean_macro GROUP BY date)"""

ENRICHED_CTE = CLEAN_SNAPSHOTS_CTE + "," + CLEAN_CANDLES_CTE + "," + WIDE_MACRO_CTE + """,
enriched AS (
  SELECT s.coin_id, s.symbol, s.current_price, s.market_cap, s.total_volume,
         s.price_change_percentage_24h, s.circulating_supply, s.ingested_at, s.ingestion_date,
         c.open_time, c.open, c.high, c.low, c.close, c.volume, c.num_trades,
         m.cpi, m.fed_funds_rate, m.treasury_10y
  FROM clean_snapshots s
  LEFT JOIN clean_candles c ON c.coin_id = s.coin_id AND c.ingestion_date = s.ingestion_date
  LEFT JOIN wide_macro m ON m.date = s.ingestion_date)"""

SNAPSHOT_MACRO_CTE = CLEAN_SNAPSHOTS_CTE + "," + WIDE_MACRO_CTE + """,
snapshot_macro AS (
  SELECT s.*, m.cpi, m.fed_funds_rate, m.treasury_10y
  FROM clean_snapshots s LEFT JOIN wide_macro m ON m.date = s.ingestion_date)"""


def indicators_cte(name: str, src: str, tie: str = "", rate: str = "fed_funds_rate") -> str:
    """CTE ``name``: ``src`` plus the five indicators, with plain per-coin windows."""
    order = "ingested_at" + (f", {tie}" if tie else "")
    rate_expr = rate if rate else "CAST(NULL AS DOUBLE)"
    return f"""
{name}_t AS (SELECT *, CAST(floor(epoch(ingested_at)) AS BIGINT) AS _t, {rate_expr} AS _rate FROM {src}),
{name}_w AS (
  SELECT *,
    avg(total_volume) OVER (PARTITION BY coin_id ORDER BY _t RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW) AS _m30,
    lag(current_price) OVER w AS _pp, lag(_t) OVER w AS _pt,
    current_price - lag(current_price) OVER w AS _chg,
    max(CASE WHEN _rate IS NOT NULL THEN {{'t': _t, 'a': ingested_at, 'r': _rate}} END)
      OVER (PARTITION BY coin_id ORDER BY _t RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS _prate,
    sum(market_cap) OVER (PARTITION BY ingested_at) AS _cap
  FROM {name}_t WINDOW w AS (PARTITION BY coin_id ORDER BY {order})),
{name}_g AS (
  SELECT *, CASE WHEN _chg > 0 THEN _chg ELSE 0.0 END AS _gain,
            CASE WHEN _chg < 0 THEN -_chg ELSE 0.0 END AS _loss
  FROM {name}_w),
{name}_a AS (
  SELECT *, avg(_gain) OVER r AS _ag, avg(_loss) OVER r AS _al
  FROM {name}_g WINDOW r AS (PARTITION BY coin_id ORDER BY {order} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
{name} AS (
  SELECT * EXCLUDE (_t, _rate, _m30, _pp, _pt, _chg, _prate, _cap, _gain, _loss, _ag, _al),
    CASE WHEN total_volume IS NOT NULL AND _m30 > 0 THEN total_volume / _m30 END AS vol_spike_ratio,
    CASE WHEN _pp IS NOT NULL AND _pp > 0 AND (_t - _pt) > 0
         THEN (current_price - _pp) / _pp * 100.0 / ((_t - _pt) / 60.0) END AS price_velocity,
    CASE WHEN _al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + _ag / _al) END AS rsi_14,
    CASE WHEN _rate IS NOT NULL AND _prate IS NOT NULL THEN _rate - _prate.r END AS macro_delta_rate,
    CASE WHEN market_cap IS NOT NULL AND _cap > 0 THEN market_cap / _cap * 100.0 END AS mcap_dominance_pct
  FROM {name}_a)"""


FEATURES_CTE = ENRICHED_CTE + "," + indicators_cte("features", "enriched", tie="open_time ASC NULLS FIRST")

SNAPSHOT_FEATURES_CTE = SNAPSHOT_MACRO_CTE + "," + indicators_cte("snapshot_features", "snapshot_macro")

AS_OF = "TIMESTAMP '2026-03-02 00:00:00'"


def window(span: str, col: str = "ingested_at") -> str:
    return f"{col} BETWEEN {AS_OF} - INTERVAL {span} AND {AS_OF}"
