"""Ingest and rebuild jobs: landed responses -> raw tables -> enriched -> features.

A ``Lake`` names the table folders under one root.  Jobs with side effects
take a lake; the ``(spark, data_dir)`` query functions run them in a fresh
folder under the session's lake (see ``spikewatch.session``) and return what
they wrote.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch import schemas, session
from spikewatch.functions.stamps import utc_date
from spikewatch.operators import conform, enrich, indicators
from spikewatch.plans import common
from spikewatch.plans.oracle_sql import CLEAN_CANDLES_CTE, FEATURES_CTE, SNAPSHOT_FEATURES_CTE
from spikewatch.sources import payloads, sinks, tables

FEEDS = ("snapshots", "candles", "macro")


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def raw_snapshots(self) -> str:
        return self.path("bronze/market_snapshots")

    @property
    def raw_candles(self) -> str:
        return self.path("bronze/price_candles")

    @property
    def raw_macro(self) -> str:
        return self.path("bronze/macro_observations")

    @property
    def quarantine(self) -> str:
        return self.path("bronze/quarantine")

    @property
    def enriched(self) -> str:
        return self.path("silver/enriched")

    @property
    def features(self) -> str:
        return self.path("gold/features")

    @property
    def serving(self) -> str:
        return self.path("serving")


def fresh_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(session.new_run_dir(spark, name))


# ------------------------------------------------------------------ decoding

SNAPSHOT_ROW_COLUMNS = (
    "response_id",
    *schemas.SNAPSHOT_PAYLOAD_TEXT,
    *schemas.SNAPSHOT_PAYLOAD_NUMERICS,
    "roi",
    "last_updated",
)
CANDLE_ROW_COLUMNS = (
    "response_id",
    "symbol",
    "interval",
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "num_trades",
)
MACRO_ROW_COLUMNS = ("response_id", "series_id", "indicator", "date", "value")
STAMP = ("ingested_at", "ingestion_date")


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed market pages -> one typed row per coin (no stamp, no write)."""
    d = payloads.decode_market_pages(tables.market_pages(spark, data_dir))
    return d.select("response_id", "position", *SNAPSHOT_ROW_COLUMNS[1:])


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed candle responses -> one typed candle per array element."""
    d = payloads.decode_candle_responses(tables.candle_responses(spark, data_dir))
    return d.select("response_id", "position", *CANDLE_ROW_COLUMNS[1:])


def decode_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed macro responses -> one typed observation per element."""
    d = payloads.decode_macro_responses(tables.macro_responses(spark, data_dir))
    return d.select("response_id", "position", *MACRO_ROW_COLUMNS[1:])


def rejected_responses(pages: DataFrame, candles: DataFrame, macro: DataFrame) -> DataFrame:
    return (
        payloads.rejected(payloads.classify_market_pages(pages), "market_pages")
        .unionByName(payloads.rejected(payloads.classify_candle_responses(candles), "candle_responses"))
        .unionByName(payloads.rejected(payloads.classify_macro_responses(macro), "macro_responses"))
    )


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response the ingest jobs set aside, with the first reason it fails."""
    return rejected_responses(
        tables.market_pages(spark, data_dir),
        tables.candle_responses(spark, data_dir),
        tables.macro_responses(spark, data_dir),
    )


# -------------------------------------------------------------------- ingest


def snapshot_rows(pages: DataFrame) -> DataFrame:
    """Stamped raw snapshot rows of the valid pages in ``pages``."""
    return payloads.stamp(payloads.decode_market_pages(pages)).select(*SNAPSHOT_ROW_COLUMNS, *STAMP)


def candle_rows(responses: DataFrame) -> DataFrame:
    return payloads.stamp(payloads.decode_candle_responses(responses)).select(*CANDLE_ROW_COLUMNS, *STAMP)


def macro_rows(responses: DataFrame) -> DataFrame:
    return payloads.stamp(payloads.decode_macro_responses(responses)).select(*MACRO_ROW_COLUMNS, *STAMP)


def _ingest(spark: SparkSession, rows: DataFrame, rejects: DataFrame, table: str, quarantine: str) -> None:
    sinks.append_once(spark, rows, table)
    q = rejects.withColumn("ingestion_date", utc_date("landed_at"))
    sinks.append_once(spark, q, quarantine, key=["source", "response_id"])


def ingest_pages_into(spark: SparkSession, pages: DataFrame, lake: Lake) -> None:
    """Append valid pages to the raw snapshot table and quarantine the rest, each once."""
    _ingest(
        spark,
        snapshot_rows(pages),
        payloads.rejected(payloads.classify_market_pages(pages), "market_pages"),
        lake.raw_snapshots,
        lake.quarantine,
    )


def ingest_candles_into(spark: SparkSession, responses: DataFrame, lake: Lake) -> None:
    _ingest(
        spark,
        candle_rows(responses),
        payloads.rejected(payloads.classify_candle_responses(responses), "candle_responses"),
        lake.raw_candles,
        lake.quarantine,
    )


def ingest_macro_into(spark: SparkSession, responses: DataFrame, lake: Lake) -> None:
    _ingest(
        spark,
        macro_rows(responses),
        payloads.rejected(payloads.classify_macro_responses(responses), "macro_responses"),
        lake.raw_macro,
        lake.quarantine,
    )


def _read_raw(rows: DataFrame, path: str) -> DataFrame:
    """The stored table, which may have no file yet; ``rows`` are what the ingest appends to it."""
    return sinks.read(rows.sparkSession, path, rows.schema)


def appended_rows(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The rows that ingests appended for a raw ``table`` at ``path``."""
    made, responses = {
        "market_snapshots": (snapshot_rows, "market_pages"),
        "price_candles": (candle_rows, "candle_responses"),
        "macro_observations": (macro_rows, "macro_responses"),
    }[table]
    return _read_raw(made(spark.createDataFrame([], schemas.RAW_TABLES[responses])), path)


def ingest_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed market pages into a fresh lake; return the appended rows."""
    lake = fresh_lake(spark, "ingest-pages")
    ingest_pages_into(spark, tables.market_pages(spark, data_dir), lake)
    return _read_raw(snapshot_rows(tables.market_pages(spark, data_dir)), lake.raw_snapshots)


def ingest_candle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed candle responses into a fresh lake; return the appended rows."""
    lake = fresh_lake(spark, "ingest-candles")
    ingest_candles_into(spark, tables.candle_responses(spark, data_dir), lake)
    return _read_raw(candle_rows(tables.candle_responses(spark, data_dir)), lake.raw_candles)


def ingest_macro_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed macro responses into a fresh lake; return the appended rows."""
    lake = fresh_lake(spark, "ingest-macro")
    ingest_macro_into(spark, tables.macro_responses(spark, data_dir), lake)
    return _read_raw(macro_rows(tables.macro_responses(spark, data_dir)), lake.raw_macro)


def ingest_all(spark: SparkSession, pages: DataFrame, candles: DataFrame, macro: DataFrame, lake: Lake) -> DataFrame:
    """Run the three ingests in order (snapshots first); report rows appended and rejects per feed."""
    before = {f: _count(spark, p) for f, p in _feed_paths(lake).items()}
    rejected_before = _rejects(spark, lake)
    ingest_pages_into(spark, pages, lake)
    ingest_candles_into(spark, candles, lake)
    ingest_macro_into(spark, macro, lake)
    after = {f: _count(spark, p) for f, p in _feed_paths(lake).items()}
    rejected_after = _rejects(spark, lake)
    source = {"snapshots": "market_pages", "candles": "candle_responses", "macro": "macro_responses"}
    report = [
        (f, after[f] - before[f], rejected_after.get(source[f], 0) - rejected_before.get(source[f], 0))
        for f in FEEDS
    ]
    return spark.createDataFrame(report, "feed string, rows_appended bigint, responses_rejected bigint")


def _feed_paths(lake: Lake) -> dict[str, str]:
    return {"snapshots": lake.raw_snapshots, "candles": lake.raw_candles, "macro": lake.raw_macro}


def _count(spark: SparkSession, path: str) -> int:
    # With a schema, since a folder to which nothing was appended has no file to take it from.
    return sinks.read(spark, path, T.StructType.fromDDL("ingested_at timestamp")).count() if sinks.exists(spark, path) else 0


def _rejects(spark: SparkSession, lake: Lake) -> dict[str, int]:
    if not sinks.exists(spark, lake.quarantine):
        return {}
    rows = sinks.read(spark, lake.quarantine, T.StructType.fromDDL("source string")).groupBy("source").count().collect()
    return {r["source"]: r["count"] for r in rows}


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion entry point over all landed responses, into a fresh lake."""
    return ingest_all(
        spark,
        tables.market_pages(spark, data_dir),
        tables.candle_responses(spark, data_dir),
        tables.macro_responses(spark, data_dir),
        fresh_lake(spark, "ingest-all"),
    )


# ------------------------------------------------------------------- rebuild


def rebuild_enriched_into(spark: SparkSession, snapshots: DataFrame, candles: DataFrame, macro: DataFrame, lake: Lake) -> DataFrame:
    """Replace the enriched table (and its schema) from all raw rows; return it as written."""
    sinks.replace(common.enriched_from_raw(snapshots, candles, macro), lake.enriched)
    return read_enriched(spark, lake)


def read_enriched(spark: SparkSession, lake: Lake) -> DataFrame:
    return sinks.read(spark, lake.enriched).select(*schemas.ENRICHED_COLUMNS)


def read_features(spark: SparkSession, lake: Lake) -> DataFrame:
    return sinks.read(spark, lake.features).select(*schemas.FEATURE_COLUMNS)


def rebuild_features_into(spark: SparkSession, enriched: DataFrame, lake: Lake) -> DataFrame:
    """Replace the feature table with the indicators computed over ``enriched`` rows."""
    sinks.replace(common.joined_grain_features(enriched), lake.features)
    return read_features(spark, lake)


def refresh_into(spark: SparkSession, snapshots: DataFrame, candles: DataFrame, macro: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild enriched, then features from the enriched table as written.

    If the enriched write fails the exception propagates before the feature
    table is touched.
    """
    enriched = rebuild_enriched_into(spark, snapshots, candles, macro, lake)
    features = rebuild_features_into(spark, enriched, lake)
    # Raw-day fingerprints let a later incremental run find what changed.
    sinks.replace(raw_day_fingerprints(snapshots, candles, macro), lake.path("state/raw_days"), partition=None)
    return features


def read_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.raw_snapshots(spark, data_dir),
        tables.raw_candles(spark, data_dir),
        tables.raw_macro(spark, data_dir),
    )


def rebuild_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched table from all raw rows (in a fresh lake) and return it."""
    return rebuild_enriched_into(spark, *read_raw(spark, data_dir), fresh_lake(spark, "enriched"))


def rebuild_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table (indicators over the enriched rows) and return it."""
    lake = fresh_lake(spark, "features")
    sinks.replace(common.feature_rows(spark, data_dir), lake.features)
    return read_features(spark, lake)


def rebuild_features_snapshot_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table whose indicators count each snapshot once (computed before candles attach)."""
    lake = fresh_lake(spark, "features-snapshot-grain")
    rows = common.snapshot_grain_features_from(
        common.snapshot_features(spark, data_dir), common.clean_candles(spark, data_dir)
    )
    sinks.replace(rows, lake.features)
    return read_features(spark, lake)


def refresh_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform entry point: enriched, then features from it, in one run."""
    return refresh_into(spark, *read_raw(spark, data_dir), fresh_lake(spark, "refresh"))


# --------------------------------------------------------------- incremental


def _row_hash(df: DataFrame, skip: tuple[str, ...] = ()) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in skip]).cast("decimal(38,0)")


def _fingerprints(df: DataFrame, keys: tuple[str, ...] = (sinks.PARTITION,)) -> DataFrame:
    """Per key (a day by default): row count and an order-independent hash of its rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(_row_hash(df)).alias("_h"))


def _differing(new: DataFrame, old: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """Keys whose rows differ between ``new`` and ``old`` (present in ``new``)."""
    fn = _fingerprints(new, keys)
    if old is None:
        return fn.select(*keys)
    fo = _fingerprints(old, keys).withColumnsRenamed({"_n": "_on", "_h": "_oh"})
    j = fn.join(fo, list(keys), "left")
    return j.where(
        F.col("_on").isNull() | (F.col("_n") != F.col("_on")) | (F.col("_h") != F.col("_oh"))
    ).select(*keys)


def changed_partitions(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Days whose rows differ between ``new`` and ``old`` (one row per day, small)."""
    return _differing(new, old, (sinks.PARTITION,))


def _write_changed(spark: SparkSession, new: DataFrame, path: str) -> None:
    old = sinks.read(spark, path).select(*new.columns) if sinks.exists(spark, path) else None
    days = changed_partitions(new, old)
    # One row per calendar day: a bounded broadcast.
    sinks.replace_partitions(new.join(F.broadcast(days), sinks.PARTITION, "left_semi"), path)


def _affected_features(spark: SparkSession, enriched: DataFrame, starts: DataFrame, old_features: DataFrame) -> DataFrame:
    """Feature rows of every day from the earliest changed day on.

    ``starts`` holds, per coin, the first day whose enriched rows changed.
    Those coins' indicators are recomputed from that day on, over the history
    their rows can reach; other coins keep their stored values.  Dominance is
    recomputed for every rewritten day, since a batch spans coins.
    """
    day = F.col(sinks.PARTITION)
    first_day = starts.agg(F.min("_d0")).first()[0]
    # One short row per coin; a join by shuffle would put all rows of a busy coin in one task.
    starts = F.broadcast(starts)
    with_start = enriched.join(starts, "coin_id")
    # The static bound lets a date-partitioned table skip older partitions.
    recent = with_start.where(
        (day >= F.lit(first_day - timedelta(days=indicators.REACH_DAYS))) & (day >= F.date_sub("_d0", indicators.REACH_DAYS))
    )
    newest_first = Window.partitionBy("coin_id").orderBy(F.col("ingested_at").desc())
    earlier = (
        with_start.where(day < F.date_sub("_d0", indicators.REACH_DAYS))
        .withColumn("_r", F.dense_rank().over(newest_first))
        .where(F.col("_r") <= indicators.REACH_ROWS)
        .drop("_r")
    )
    history = common.materialize(recent.unionByName(earlier))
    fresh = common.joined_grain_features(history.drop("_d0")).join(
        starts, "coin_id"
    ).where(day >= F.col("_d0")).drop("_d0")
    kept = (
        old_features.where(day >= F.lit(first_day))
        .join(starts, "coin_id", "left")
        .where(F.col("_d0").isNull() | (day < F.col("_d0")))
        .drop("_d0")
    )
    rows = fresh.unionByName(kept).drop("mcap_dominance_pct")
    return indicators.add_mcap_dominance(rows).select(*schemas.FEATURE_COLUMNS)


RAW_TABLE_NAMES = ("snapshots", "candles", "macro")


def raw_day_fingerprints(snapshots: DataFrame, candles: DataFrame, macro: DataFrame) -> DataFrame:
    """``(table, ingestion_date, rows, hash)`` of the raw tables: one row per table and day."""
    parts = []
    for name, df in zip(RAW_TABLE_NAMES, (snapshots, candles, macro)):
        parts.append(
            df.groupBy(F.col("ingestion_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(_row_hash(df)).alias("_h"))
            .withColumn("table", F.lit(name))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("table", "day", "_n", "_h")


def _changed_raw_days(spark: SparkSession, fingerprints: DataFrame, state: str) -> dict[str, list[str]]:
    """Raw days per table whose rows differ from the fingerprints stored by the last run."""
    old = sinks.read(spark, state).withColumnsRenamed({"_n": "_on", "_h": "_oh"})
    diff = fingerprints.join(old, ["table", "day"], "left").where(
        F.col("_on").isNull() | (F.col("_n") != F.col("_on")) | (F.col("_h") != F.col("_oh"))
    )
    out: dict[str, list[str]] = {t: [] for t in RAW_TABLE_NAMES}
    # At most one row per table and calendar day.
    for r in diff.select("table", "day").collect():
        out[r["table"]].append(r["day"])
    return out


def _affected_enriched_days(
    spark: SparkSession, changed: dict[str, list[str]], candles: DataFrame, macro: DataFrame,
    clean_candles: DataFrame, old_enriched: DataFrame,
) -> list:
    """Enriched days whose rows can change: new snapshot days, the old and new day of
    every candle fetched on a changed day, and the dates of macro observations
    delivered on a changed day."""
    days = {date.fromisoformat(t) for t in changed["snapshots"]}
    if changed["candles"]:
        touched = (
            candles.where(F.col("ingestion_date").isin(changed["candles"]))
            .select("symbol", "open_time")
            .distinct()
        )
        new_days = clean_candles.join(touched, ["symbol", "open_time"], "left_semi").select("ingestion_date")
        keys = clean_candles.join(touched, ["symbol", "open_time"], "left_semi").select("coin_id", "open_time")
        old_days = old_enriched.join(keys, ["coin_id", "open_time"], "left_semi").select("ingestion_date")
        days |= {r[0] for r in new_days.unionByName(old_days).distinct().collect()}
    if changed["macro"]:
        dates = macro.where(F.col("ingestion_date").isin(changed["macro"])).select(F.col("date").cast("date")).distinct()
        days |= {r[0] for r in dates.collect()}
    return sorted(days)


def incremental_refresh(
    spark: SparkSession, snapshots: DataFrame, candles: DataFrame, macro: DataFrame, lake: Lake
) -> DataFrame:
    """Bring existing enriched and feature tables up to date with the raw rows.

    Each run stores per-day fingerprints of the raw tables.  The next run
    compares them (a cheap aggregate, combined map-side) to find the raw days
    that changed, and rebuilds enriched rows only for the days those changes
    can reach: the changed snapshot days, the old and new day of every candle
    fetched on a changed day (a re-fetched candle moves to its newest fetch's
    day), and the dates of macro observations delivered on a changed day.
    Indicators are then recomputed per coin from its first changed day on,
    with the history its rows can reach (30 days and 14 rows).  Only day
    partitions whose content changed are rewritten, each as a partition
    overwrite, and the fingerprints are stored last, so a run stopped part-way
    is completed by the next one.
    """
    state, pending = lake.path("state/raw_days"), lake.path("state/pending_changes")
    fingerprints = common.materialize(raw_day_fingerprints(snapshots, candles, macro))
    ready = all(sinks.exists(spark, p) for p in (lake.enriched, lake.features, state))
    if not ready:
        enriched = common.materialize(common.enriched_from_raw(snapshots, candles, macro))
        _write_changed(spark, enriched, lake.enriched)
        _write_changed(spark, common.joined_grain_features(read_enriched(spark, lake)), lake.features)
        sinks.replace(fingerprints, state, partition=None)
        return read_features(spark, lake)

    changed = _changed_raw_days(spark, fingerprints, state)
    if not any(changed.values()):
        sinks.replace(fingerprints, state, partition=None)
        return read_features(spark, lake)
    clean_candles = common.materialize(conform.clean_candles(candles))
    wide = common.materialize(enrich.pivot_macro(conform.clean_macro(macro)))
    old_all = read_enriched(spark, lake)
    days = _affected_enriched_days(spark, changed, candles, macro, clean_candles, old_all)
    if days:
        day = F.col(sinks.PARTITION)
        snaps = snapshots.where(F.col("ingestion_date").isin([d.isoformat() for d in days]))
        new = common.materialize(enrich.enriched(conform.clean_snapshots(snaps), clean_candles, wide))
        old = common.materialize(old_all.where(day.isin(days)))
        # Where each coin's indicators must be recomputed from.  This is stored
        # before any table is touched: a run that finds it again, because the last
        # one stopped, does that work too, though the enriched rows agree by then.
        changes = _differing(new, old, ("coin_id", sinks.PARTITION))
        if sinks.exists(spark, pending):
            changes = changes.unionByName(sinks.read(spark, pending, changes.schema))
        changes = common.materialize(changes)
        sinks.replace(changes, pending, partition=None)
        rewrite = changed_partitions(new, old)
        sinks.replace_partitions(new.join(F.broadcast(rewrite), sinks.PARTITION, "left_semi"), lake.enriched)
        # A day that a stopped overwrite took from the feature table is missing there for every coin.
        since = day >= min(days)
        stored = read_features(spark, lake).where(since).select(*schemas.ENRICHED_COLUMNS)
        lost = _differing(read_enriched(spark, lake).where(since), stored, ("coin_id", sinks.PARTITION))
        starts = common.materialize(changes.unionByName(lost).groupBy("coin_id").agg(F.min(sinks.PARTITION).alias("_d0")))
        if not starts.isEmpty():
            rows = _affected_features(spark, read_enriched(spark, lake), starts, read_features(spark, lake))
            # Read twice, to find the changed days and to write them.
            _write_changed(spark, common.materialize(rows), lake.features)
        sinks.replace(changes.limit(0), pending, partition=None)
    sinks.replace(fingerprints, state, partition=None)
    return read_features(spark, lake)


REBUILD_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

REBUILD_FEATURES_SNAPSHOT_GRAIN_SQL = f"""
WITH {SNAPSHOT_FEATURES_CTE}, {CLEAN_CANDLES_CTE}
SELECT f.coin_id, f.symbol, f.current_price, f.market_cap, f.total_volume, f.price_change_percentage_24h,
       f.circulating_supply, f.ingested_at, f.ingestion_date,
       c.open_time, c.open, c.high, c.low, c.close, c.volume, c.num_trades,
       f.cpi, f.fed_funds_rate, f.treasury_10y,
       f.vol_spike_ratio, f.price_velocity, f.rsi_14, f.macro_delta_rate, f.mcap_dominance_pct
FROM snapshot_features f
LEFT JOIN clean_candles c ON c.coin_id = f.coin_id AND c.ingestion_date = f.ingestion_date"""


# ------------------------------------------------- SQL statements of the decoders
# Validity is restated with DuckDB's JSON functions; ranks follow the reason
# order invalid_json(1), unknown_series(2), wrong_shape(3), bad_element(4),
# bad_number(5); 99 means valid.

_NUMBER_KINDS = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"
_DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_REASON_NAMES = """CASE rk WHEN 1 THEN 'invalid_json' WHEN 2 THEN 'unknown_series' WHEN 3 THEN 'wrong_shape'
                   WHEN 4 THEN 'bad_element' WHEN 5 THEN 'bad_number' END"""


def _market_numbers_ok() -> str:
    return " AND ".join(
        f"coalesce(json_type(e, '$.{f}') IN {_NUMBER_KINDS} OR json_type(e, '$.{f}') = 'NULL', true)"
        for f in schemas.SNAPSHOT_PAYLOAD_NUMERICS
    )


MARKET_RANKS_CTE = f"""
mp AS (SELECT response_id, landed_at, payload, json_valid(payload) AS ok FROM market_pages),
me AS (SELECT mp.response_id, mp.landed_at, g.pos, json_extract(mp.payload, '$[' || g.pos || ']') AS e
       FROM mp, LATERAL (SELECT unnest(range(CAST(json_array_length(mp.payload) AS BIGINT))) AS pos) g
       WHERE mp.ok AND json_type(mp.payload) = 'ARRAY'),
mer AS (SELECT response_id, pos, e,
          CASE WHEN json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.id') <> 'VARCHAR', true)
                    OR json_extract_string(e, '$.id') = '' THEN 4
               WHEN NOT ({_market_numbers_ok()}) THEN 5 ELSE 99 END AS rk
        FROM me),
mr AS (SELECT mp.response_id, mp.landed_at,
         CASE WHEN NOT mp.ok THEN 1 WHEN json_type(mp.payload) <> 'ARRAY' THEN 3
              ELSE coalesce((SELECT min(rk) FROM mer WHERE mer.response_id = mp.response_id), 99) END AS rk
       FROM mp)"""

_SNAPSHOT_FIELDS = ", ".join(
    [f"json_extract_string(e, '$.{f}') AS {f}" for f in schemas.SNAPSHOT_PAYLOAD_TEXT]
    + [f"CAST(json_extract(e, '$.{f}') AS DOUBLE) AS {f}" for f in schemas.SNAPSHOT_PAYLOAD_NUMERICS]
    + [
        """json_transform(json_extract(e, '$.roi'), '{"times":"DOUBLE","currency":"VARCHAR","percentage":"DOUBLE"}') AS roi""",
        "json_extract_string(e, '$.last_updated') AS last_updated",
    ]
)

DECODE_SNAPSHOTS_SQL = f"""
WITH {MARKET_RANKS_CTE}
SELECT mer.response_id, CAST(mer.pos AS INTEGER) AS position, {_SNAPSHOT_FIELDS}
FROM mer JOIN mr USING (response_id) WHERE mr.rk = 99"""

INGEST_MARKET_PAGES_SQL = f"""
WITH {MARKET_RANKS_CTE}
SELECT mer.response_id, {_SNAPSHOT_FIELDS},
       timezone('UTC', mr.landed_at) AS ingested_at, CAST(timezone('UTC', mr.landed_at) AS DATE) AS ingestion_date
FROM mer JOIN mr USING (response_id) WHERE mr.rk = 99"""


def _slot_is_integral(i: int) -> str:
    return f"coalesce(json_type(e, '$[{i}]') IN ('UBIGINT', 'BIGINT', 'HUGEINT'), false)"


def _slot_is_decimal(i: int) -> str:
    return (
        f"coalesce(json_type(e, '$[{i}]') IN {_NUMBER_KINDS} OR (json_type(e, '$[{i}]') = 'VARCHAR' "
        f"AND regexp_full_match(json_extract_string(e, '$[{i}]'), '{_DECIMAL_TEXT}')), false)"
    )


CANDLE_RANKS_CTE = f"""
cp AS (SELECT response_id, landed_at, symbol, "interval", payload, json_valid(payload) AS ok FROM candle_responses),
ce AS (SELECT cp.response_id, g.pos, json_extract(cp.payload, '$[' || g.pos || ']') AS e
       FROM cp, LATERAL (SELECT unnest(range(CAST(json_array_length(cp.payload) AS BIGINT))) AS pos) g
       WHERE cp.ok AND json_type(cp.payload) = 'ARRAY'),
cer AS (SELECT response_id, pos, e,
          CASE WHEN json_type(e) <> 'ARRAY' OR json_array_length(e) < 9 THEN 4
               WHEN NOT ({' AND '.join([_slot_is_integral(i) for i in (0, 6, 8)] + [_slot_is_decimal(i) for i in (1, 2, 3, 4, 5, 7)])}) THEN 5
               ELSE 99 END AS rk
        FROM ce),
cr AS (SELECT cp.response_id, cp.landed_at, cp.symbol, cp."interval",
         CASE WHEN NOT cp.ok THEN 1 WHEN json_type(cp.payload) <> 'ARRAY' THEN 3
              ELSE coalesce((SELECT min(rk) FROM cer WHERE cer.response_id = cp.response_id), 99) END AS rk
       FROM cp)"""

_CANDLE_FIELDS = """CAST(json_extract(e, '$[0]') AS BIGINT) AS open_time,
       CAST(json_extract_string(e, '$[1]') AS DOUBLE) AS open, CAST(json_extract_string(e, '$[2]') AS DOUBLE) AS high,
       CAST(json_extract_string(e, '$[3]') AS DOUBLE) AS low, CAST(json_extract_string(e, '$[4]') AS DOUBLE) AS close,
       CAST(json_extract_string(e, '$[5]') AS DOUBLE) AS volume, CAST(json_extract(e, '$[6]') AS BIGINT) AS close_time,
       CAST(json_extract_string(e, '$[7]') AS DOUBLE) AS quote_asset_volume, CAST(json_extract(e, '$[8]') AS BIGINT) AS num_trades"""

DECODE_CANDLES_SQL = f"""
WITH {CANDLE_RANKS_CTE}
SELECT cer.response_id, CAST(cer.pos AS INTEGER) AS position, cr.symbol, cr."interval", {_CANDLE_FIELDS}
FROM cer JOIN cr USING (response_id) WHERE cr.rk = 99"""

INGEST_CANDLE_RESPONSES_SQL = f"""
WITH {CANDLE_RANKS_CTE}
SELECT cer.response_id, cr.symbol, cr."interval", {_CANDLE_FIELDS},
       timezone('UTC', cr.landed_at) AS ingested_at, CAST(timezone('UTC', cr.landed_at) AS DATE) AS ingestion_date
FROM cer JOIN cr USING (response_id) WHERE cr.rk = 99"""

MACRO_RANKS_CTE = f"""
xp AS (SELECT response_id, landed_at, series_id, payload, json_valid(payload) AS ok FROM macro_responses),
xe AS (SELECT xp.response_id, g.pos, json_extract(xp.payload, '$.observations[' || g.pos || ']') AS e
       FROM xp, LATERAL (SELECT unnest(range(CAST(json_array_length(xp.payload, '$.observations') AS BIGINT))) AS pos) g
       WHERE xp.ok AND json_type(xp.payload, '$.observations') = 'ARRAY'),
xer AS (SELECT response_id, pos, e,
          CASE WHEN json_type(e) <> 'OBJECT' OR coalesce(json_type(e, '$.date') <> 'VARCHAR', true)
                    OR NOT regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    OR TRY_CAST(json_extract_string(e, '$.date') AS DATE) IS NULL
                    OR coalesce(json_type(e, '$.value') = 'NULL', true) THEN 4
               WHEN NOT coalesce(json_type(e, '$.value') = 'VARCHAR' AND (json_extract_string(e, '$.value') = '.'
                    OR regexp_full_match(json_extract_string(e, '$.value'), '{_DECIMAL_TEXT}')), false) THEN 5
               ELSE 99 END AS rk
        FROM xe),
xr AS (SELECT xp.response_id, xp.landed_at, xp.series_id,
         CASE WHEN NOT xp.ok THEN 1 WHEN xp.series_id NOT IN ('FEDFUNDS', 'CPIAUCSL', 'DGS10') THEN 2
              WHEN json_type(xp.payload) <> 'OBJECT' OR coalesce(json_type(xp.payload, '$.observations') <> 'ARRAY', true) THEN 3
              ELSE coalesce((SELECT min(rk) FROM xer WHERE xer.response_id = xp.response_id), 99) END AS rk
       FROM xp)"""

_MACRO_FIELDS = """xr.series_id,
       CASE xr.series_id WHEN 'FEDFUNDS' THEN 'fed_funds_rate' WHEN 'CPIAUCSL' THEN 'cpi' WHEN 'DGS10' THEN 'treasury_10y' END AS indicator,
       CAST(json_extract_string(e, '$.date') AS DATE) AS date,
       CASE WHEN json_extract_string(e, '$.value') = '.' THEN NULL ELSE CAST(json_extract_string(e, '$.value') AS DOUBLE) END AS value"""

DECODE_MACRO_SQL = f"""
WITH {MACRO_RANKS_CTE}
SELECT xer.response_id, CAST(xer.pos AS INTEGER) AS position, {_MACRO_FIELDS}
FROM xer JOIN xr USING (response_id) WHERE xr.rk = 99"""

INGEST_MACRO_RESPONSES_SQL = f"""
WITH {MACRO_RANKS_CTE}
SELECT xer.response_id, {_MACRO_FIELDS},
       timezone('UTC', xr.landed_at) AS ingested_at, CAST(timezone('UTC', xr.landed_at) AS DATE) AS ingestion_date
FROM xer JOIN xr USING (response_id) WHERE xr.rk = 99"""

QUARANTINE_BAD_PAYLOADS_SQL = f"""
WITH {MARKET_RANKS_CTE}, {CANDLE_RANKS_CTE}, {MACRO_RANKS_CTE}
SELECT 'market_pages' AS source, response_id, timezone('UTC', landed_at) AS landed_at, {_REASON_NAMES} AS reason FROM mr WHERE rk < 99
UNION ALL
SELECT 'candle_responses', response_id, timezone('UTC', landed_at), {_REASON_NAMES} FROM cr WHERE rk < 99
UNION ALL
SELECT 'macro_responses', response_id, timezone('UTC', landed_at), {_REASON_NAMES} FROM xr WHERE rk < 99"""
