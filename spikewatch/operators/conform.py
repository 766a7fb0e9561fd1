"""Typed reads and cleaning of the three raw feeds.

Every cleaning step settles repeated keys deterministically.  The survivor of a
key is chosen with ``max(struct(preference..., row))`` grouped by the key: a
plain aggregate, so Spark combines repeated rows map-side before the shuffle and
a key repeated millions of times costs one row per map task downstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.codes import PAIR_TO_COIN, lookup
from spikewatch.functions.stamps import nan_to_null, parse_day, parse_instant


def keep_one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One whole row per key: the row with the greatest ``prefer`` tuple.

    ``prefer`` is compared left to right; NULL sorts below every value, so a
    known value beats a missing one.  Rows equal in every preference and in
    every column are indistinguishable, so the choice among them is moot.
    """
    rest = [c for c in df.columns if c not in keys]
    pref = [p.alias(f"_p{i}") for i, p in enumerate(prefer)]
    # The whole row rides along as the last field so full ties are broken by
    # the row's own values, making the survivor repeatable.
    best = F.max(F.struct(*pref, F.struct(*[F.col(c) for c in rest]).alias("_row")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def widen_numerics(df: DataFrame) -> DataFrame:
    """Cast every top-level numeric column to double and leave the others as they are.

    Keeps a batch of whole numbers from giving a column an integer type that a
    later batch with fractions would contradict.  Integers up to 2**53 widen
    exactly.
    """
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.NumericType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate per-request batches by column name, keeping every row (duplicates too)."""
    return reduce(DataFrame.unionByName, batches)


def typed_snapshots(raw: DataFrame) -> DataFrame:
    """Raw snapshots with ``ingested_at`` as an instant and ``ingestion_date`` as a date.

    Keeps every row and value (NaN included); an unparseable stamp fails the job.
    """
    return raw.withColumns(
        {
            "ingested_at": parse_instant("ingested_at", "ingested_at"),
            "ingestion_date": parse_day("ingestion_date", "ingestion_date"),
        }
    )


def typed_candles(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "ingested_at": parse_instant("ingested_at", "ingested_at"),
            "ingestion_date": parse_day("ingestion_date", "ingestion_date"),
        }
    )


def typed_macro(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "date": parse_day("date", "observation date"),
            "ingested_at": parse_instant("ingested_at", "ingested_at"),
            "ingestion_date": parse_day("ingestion_date", "ingestion_date"),
        }
    )


SNAPSHOT_MEASURES = (
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "circulating_supply",
)


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (coin, ingest instant) that has a known price.

    NaN counts as missing.  Among a key's priced rows the survivor is the
    greatest by symbol, then the five measures (descending, missing last).
    Text is kept exactly, so ids differing only in case are different coins.
    """
    measures = {m: nan_to_null(F.col(m).cast("double")) for m in SNAPSHOT_MEASURES}
    priced = (
        raw.select(
            F.col("id").alias("coin_id"),
            "symbol",
            *[v.alias(k) for k, v in measures.items()],
            parse_instant("ingested_at", "ingested_at").alias("ingested_at"),
            parse_day("ingestion_date", "ingestion_date").alias("ingestion_date"),
        )
        .where(F.col("current_price").isNotNull())
    )
    return keep_one_per_key(
        priced,
        ["coin_id", "ingested_at"],
        [F.col("symbol"), *[F.col(m) for m in SNAPSHOT_MEASURES]],
    )


CANDLE_VALUES = ("open", "high", "low", "close", "volume", "num_trades")


def latest_candle_revisions(raw: DataFrame) -> DataFrame:
    """One whole row per (symbol, interval, open_time): the candle's latest revision.

    Rows with a known volume win, then the newest fetch, then the greatest
    open, high, low, close, volume, trades, quote volume and close time.  No key
    is dropped; NaN volume counts as missing.
    """
    typed = typed_candles(raw).withColumn("volume", nan_to_null("volume"))
    return keep_one_per_key(
        typed,
        ["symbol", "interval", "open_time"],
        [
            F.col("volume").isNotNull(),
            F.col("ingested_at"),
            *[F.col(c) for c in CANDLE_VALUES],
            F.col("quote_asset_volume"),
            F.col("close_time"),
        ],
    )


def map_candle_pairs(raw: DataFrame, pairs: dict[str, str] = PAIR_TO_COIN) -> DataFrame:
    """Label candles with the coin their pair prices; pairs outside the map are dropped.

    The membership test is an ``IN`` list on the raw symbol, so it reaches the
    Parquet scan as a pushed filter.
    """
    typed = typed_candles(raw.where(F.col("symbol").isin(list(pairs))))
    return typed.select(lookup(pairs, "symbol").alias("coin_id"), *raw.columns)


def clean_candles(raw: DataFrame, pairs: dict[str, str] = PAIR_TO_COIN, interval: str = "1h") -> DataFrame:
    """Latest revision of each hourly candle of the mapped pairs, keyed by (symbol, open_time).

    Only rows with a known volume compete (keys without one are dropped); the
    newest fetch wins, then the greatest open, high, low, close, volume and
    trades.  ``ingestion_date`` is the winning fetch's day, so a candle fetched
    again on a later day moves to that day.
    """
    rows = (
        raw.where((F.col("interval") == interval) & F.col("symbol").isin(list(pairs)))
        .select(
            "symbol",
            "open_time",
            *[F.col(c) for c in CANDLE_VALUES if c != "volume"],
            nan_to_null("volume").alias("volume"),
            parse_instant("ingested_at", "ingested_at").alias("ingested_at"),
            parse_day("ingestion_date", "ingestion_date").alias("ingestion_date"),
        )
        .where(F.col("volume").isNotNull())
    )
    best = keep_one_per_key(
        rows,
        ["symbol", "open_time"],
        [F.col("ingested_at"), *[F.col(c) for c in CANDLE_VALUES]],
    )
    return best.select(
        lookup(pairs, "symbol").alias("coin_id"),
        "symbol",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "num_trades",
        "ingestion_date",
    )


def clean_macro(raw: DataFrame) -> DataFrame:
    """Newest delivered value of each (series, date); keys with no value are dropped.

    NaN counts as missing.  Ties on the stamp go to the greatest value.
    """
    rows = raw.select(
        "series_id",
        "indicator",
        parse_day("date", "observation date").alias("date"),
        nan_to_null("value").alias("value"),
        parse_instant("ingested_at", "ingested_at").alias("ingested_at"),
    ).where(F.col("value").isNotNull())
    best = keep_one_per_key(rows, ["series_id", "date"], [F.col("ingested_at"), F.col("value")])
    return best.select("indicator", "date", "value")
