"""Long-to-wide macro pivot and the two left joins that build the enriched table.

Both right-hand sides have a size bound that does not grow with the data:

* the wide macro table holds at most one row per calendar date;
* the clean candle table holds at most one row per (mapped pair, hour), i.e.
  ``len(PAIR_TO_COIN) * 24`` rows per day of history, however many snapshots,
  coins or fetches arrive.

So they are broadcast and the snapshot side is never shuffled for the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch import schemas
from spikewatch.functions.codes import MACRO_COLUMNS


def pivot_macro(clean_macro: DataFrame, indicators: tuple[str, ...] = MACRO_COLUMNS) -> DataFrame:
    """One row per date with one column per indicator (NULL where it has no value).

    Conditional aggregation over a fixed list of values: one shuffle and no
    value discovery pass.  Other indicators get no column.
    """
    return (
        clean_macro.where(F.col("indicator").isin(list(indicators)))
        .groupBy("date")
        .agg(*[F.max(F.when(F.col("indicator") == i, F.col("value"))).alias(i) for i in indicators])
    )


def attach_candles(snapshots: DataFrame, candles: DataFrame) -> DataFrame:
    """Left-join each clean snapshot to every clean hourly candle of its coin and day.

    One-to-many: a snapshot is repeated once per candle of its day, and kept
    once with NULL candle columns when there is none.  The snapshot's own
    ``symbol`` is kept.
    """
    right = candles.select("coin_id", "ingestion_date", *schemas.CANDLE_ATTACH_COLUMNS)
    return snapshots.join(F.broadcast(right), ["coin_id", "ingestion_date"], "left").select(
        *schemas.CLEAN_SNAPSHOT_COLUMNS, *schemas.CANDLE_ATTACH_COLUMNS
    )


def attach_macro(rows: DataFrame, wide_macro: DataFrame) -> DataFrame:
    """Left-join rows to the macro values dated exactly on their ingestion date.

    Exact date only: nothing is carried forward, so a monthly series dated the
    1st fills only the rows ingested on the 1st.
    """
    right = wide_macro.select(F.col("date").alias("ingestion_date"), *MACRO_COLUMNS)
    return rows.join(F.broadcast(right), "ingestion_date", "left").select(
        *[c for c in rows.columns], *MACRO_COLUMNS
    )


def enriched(snapshots: DataFrame, candles: DataFrame, wide_macro: DataFrame) -> DataFrame:
    """Clean snapshots x their day's hourly candles x that day's macro values (19 columns)."""
    return attach_macro(attach_candles(snapshots, candles), wide_macro).select(*schemas.ENRICHED_COLUMNS)
