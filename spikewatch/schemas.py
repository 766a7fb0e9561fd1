"""Declared schemas of every table the jobs read or write.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
L = T.LongType()

ROI = T.StructType(
    [
        T.StructField("times", D),
        T.StructField("currency", S),
        T.StructField("percentage", D),
    ]
)

# Numeric fields of a market page element, all widened to double.
SNAPSHOT_PAYLOAD_NUMERICS = (
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_percentage_24h",
    "circulating_supply",
)

SNAPSHOT_PAYLOAD_TEXT = ("id", "symbol", "name", "image")

# Raw snapshot table as landed by the ingest runs (stamps still text).
RAW_SNAPSHOTS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("symbol", S),
        T.StructField("name", S),
        T.StructField("image", S),
        T.StructField("current_price", D),
        T.StructField("market_cap", D),
        T.StructField("market_cap_rank", D),
        T.StructField("fully_diluted_valuation", D),
        T.StructField("total_volume", D),
        T.StructField("high_24h", D),
        T.StructField("low_24h", D),
        T.StructField("price_change_percentage_24h", D),
        T.StructField("circulating_supply", D),
        T.StructField("total_supply", D),
        T.StructField("max_supply", D),
        T.StructField("roi", ROI),
        T.StructField("last_updated", S),
        T.StructField("ingested_at", S),
        T.StructField("ingestion_date", S),
    ]
)

RAW_CANDLES = T.StructType(
    [
        T.StructField("symbol", S),
        T.StructField("interval", S),
        T.StructField("open_time", L),
        T.StructField("open", D),
        T.StructField("high", D),
        T.StructField("low", D),
        T.StructField("close", D),
        T.StructField("volume", D),
        T.StructField("close_time", L),
        T.StructField("quote_asset_volume", D),
        T.StructField("num_trades", L),
        T.StructField("ingested_at", S),
        T.StructField("ingestion_date", S),
    ]
)

RAW_MACRO = T.StructType(
    [
        T.StructField("series_id", S),
        T.StructField("indicator", S),
        T.StructField("date", S),
        T.StructField("value", D),
        T.StructField("ingested_at", S),
        T.StructField("ingestion_date", S),
    ]
)

MARKET_PAGES = T.StructType(
    [
        T.StructField("response_id", L),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("payload", S),
    ]
)

CANDLE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", L),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("symbol", S),
        T.StructField("interval", S),
        T.StructField("payload", S),
    ]
)

MACRO_RESPONSES = T.StructType(
    [
        T.StructField("response_id", L),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("series_id", S),
        T.StructField("payload", S),
    ]
)

PAGE_LANDINGS = T.StructType(
    [
        T.StructField("landing_id", L),
        T.StructField("ingested_at", S),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RAW_TABLES = {
    "market_snapshots": RAW_SNAPSHOTS,
    "page_landings": PAGE_LANDINGS,
    "price_candles": RAW_CANDLES,
    "macro_observations": RAW_MACRO,
    "market_pages": MARKET_PAGES,
    "candle_responses": CANDLE_RESPONSES,
    "macro_responses": MACRO_RESPONSES,
}

# Column order of the clean and derived tables.
CLEAN_SNAPSHOT_COLUMNS = (
    "coin_id",
    "symbol",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "circulating_supply",
    "ingested_at",
    "ingestion_date",
)
CANDLE_ATTACH_COLUMNS = ("open_time", "open", "high", "low", "close", "volume", "num_trades")
MACRO_VALUE_COLUMNS = ("cpi", "fed_funds_rate", "treasury_10y")
INDICATOR_COLUMNS = (
    "vol_spike_ratio",
    "price_velocity",
    "rsi_14",
    "macro_delta_rate",
    "mcap_dominance_pct",
)
ENRICHED_COLUMNS = CLEAN_SNAPSHOT_COLUMNS + CANDLE_ATTACH_COLUMNS + MACRO_VALUE_COLUMNS
FEATURE_COLUMNS = ENRICHED_COLUMNS + INDICATOR_COLUMNS
