"""The daily run: ingest, rebuild, check, and publish only what passed.

A run works on the stored raw tables and on a lake that keeps what earlier runs
appended, the derived tables and a record of every step:

1. take in landed responses that no run has taken in yet, invalid ones aside;
2. replace the enriched table, then the feature table;
3. check the tables as stored, and keep each check's result;
4. if all checks pass, publish the dashboard datasets in a folder of their own.

Readers find the datasets through the record, which names them only once all
four are written.  A run that fails its checks, or stops half-way, thus leaves
the earlier ones in place.  The next run goes on after the last step recorded,
and with nothing new to take in and nothing left to do it changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch import schemas
from spikewatch.functions.stamps import utc_date
from spikewatch.operators import conform, quality
from spikewatch.plans import dashboard, jobs
from spikewatch.sources import sinks, tables

STEP_SCHEMA = "run bigint, step string, done_at timestamp"
CHECK_SCHEMA = "run bigint, check string, observed double, passed boolean"
TAKEN_SCHEMA = "source string, response_id bigint, ingestion_date date"

#: A run ends with one of these: its datasets are published, or held back by a failed check.
PUBLISHED, HELD_BACK = "published", "held_back"


@dataclass(frozen=True)
class Landed:
    """Landed responses of the three feeds; those of earlier runs may be among them."""

    pages: DataFrame
    candles: DataFrame
    macro: DataFrame


def landed_responses(spark: SparkSession, data_dir: str) -> Landed:
    return Landed(tables.market_pages(spark, data_dir), tables.candle_responses(spark, data_dir), tables.macro_responses(spark, data_dir))


# ------------------------------------------------------------ record of the runs


def _stored(spark: SparkSession, lake: jobs.Lake, name: str, schema: str) -> DataFrame:
    path = lake.path(f"state/{name}")
    return spark.read.schema(schema).parquet(path) if sinks.exists(spark, path) else spark.createDataFrame([], schema)


def _record(spark: SparkSession, lake: jobs.Lake, run: int, step: str) -> None:
    row = spark.createDataFrame([(run, step, datetime.now(timezone.utc))], STEP_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(lake.path("state/steps"))


def steps_done(spark: SparkSession, lake: jobs.Lake) -> dict[int, set[str]]:
    """The recorded steps of every run; at most five a run."""
    done: dict[int, set[str]] = {}
    for row in _stored(spark, lake, "steps", STEP_SCHEMA).collect():
        done.setdefault(row["run"], set()).add(row["step"])
    return done


def check_results(spark: SparkSession, lake: jobs.Lake) -> DataFrame:
    """``run, check, observed, passed`` of every check of every run."""
    return _stored(spark, lake, "checks", CHECK_SCHEMA)


def published_folder(spark: SparkSession, lake: jobs.Lake) -> str | None:
    """Where the datasets of the newest published run are; None before the first."""
    runs = [run for run, steps in steps_done(spark, lake).items() if PUBLISHED in steps]
    return _serving(lake, max(runs)) if runs else None


def _serving(lake: jobs.Lake, run: int) -> str:
    return os.path.join(lake.serving, f"run-{run}")


# ------------------------------------------------------------------------ steps


def _not_taken(spark: SparkSession, landed: Landed, lake: jobs.Lake) -> dict[str, DataFrame]:
    """Responses that no run has taken in, by source.

    Both sides are compared by landing day too, so the days present in the
    batch bound what is read of the list of taken ones.
    """
    taken = _stored(spark, lake, "taken", TAKEN_SCHEMA)
    out = {}
    for source, rows in (("market_pages", landed.pages), ("candle_responses", landed.candles), ("macro_responses", landed.macro)):
        own = taken.where(F.col("source") == source).select("ingestion_date", "response_id")
        dated = rows.withColumn("ingestion_date", utc_date("landed_at"))
        out[source] = dated.join(own, ["ingestion_date", "response_id"], "left_anti").select(*rows.columns)
    return out


def _take_in(spark: SparkSession, new: dict[str, DataFrame], lake: jobs.Lake) -> None:
    jobs.ingest_pages_into(spark, new["market_pages"], lake)
    jobs.ingest_candles_into(spark, new["candle_responses"], lake)
    jobs.ingest_macro_into(spark, new["macro_responses"], lake)
    # Listed last: after a stop before this the same responses come again, and are appended once.
    listed = [df.select(F.lit(source).alias("source"), "response_id", utc_date("landed_at").alias("ingestion_date")) for source, df in new.items()]
    sinks.write(quality.union_all(listed), lake.path("state/taken"), "append")


def raw_tables(spark: SparkSession, data_dir: str, lake: jobs.Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored raw tables together with the rows that runs appended in the lake.

    Columns that the responses lack are null in the appended rows.
    """
    out = []
    for name, typed, path in (
        ("market_snapshots", conform.typed_snapshots, lake.raw_snapshots),
        ("price_candles", conform.typed_candles, lake.raw_candles),
        ("macro_observations", conform.typed_macro, lake.raw_macro),
    ):
        rows = typed(tables.read_table(spark, data_dir, name))
        if sinks.exists(spark, path):
            columns = {f.name for f in schemas.RAW_TABLES[name].fields}
            added = jobs.appended_rows(spark, name, path)
            rows = rows.unionByName(added.select(*[c for c in added.columns if c in columns]), allowMissingColumns=True)
        out.append(rows)
    return tuple(out)


def _check(spark: SparkSession, raw: tuple[DataFrame, DataFrame, DataFrame], lake: jobs.Lake, run: int) -> None:
    """Check the tables as they are stored and keep the results."""
    enriched, features = jobs.read_enriched(spark, lake), jobs.read_features(spark, lake)
    results = [
        quality.row_counts(dict(zip(("snapshots", "candles", "macro", "enriched", "features"), (*raw, enriched, features)))),
        quality.null_checks(enriched, features),
        quality.bounds_check(features),
        quality.share_totals_check(features),
    ]
    found = quality.union_all(results).select(F.lit(run).cast("bigint").alias("run"), "check", "observed", "passed")
    found.coalesce(1).write.mode("append").parquet(lake.path("state/checks"))


def refresh(spark: SparkSession, data_dir: str, landed: Landed, lake: jobs.Lake, as_of: datetime | None = None) -> DataFrame:
    """Do the daily run in ``lake`` and return the stored feature rows, whether or not the checks passed.

    ``data_dir`` holds the raw tables as they were before the first run; they
    are only read.  The datasets show the time up to ``as_of``, by default now.
    """
    done = steps_done(spark, lake)
    run = max(done, default=0)
    new = _not_taken(spark, landed, lake)
    if run == 0 or any(not df.isEmpty() for df in new.values()):
        run += 1
        _record(spark, lake, run, "started")
        _take_in(spark, new, lake)
    steps = done.get(run, set())
    if steps & {PUBLISHED, HELD_BACK}:
        return jobs.read_features(spark, lake)

    raw = raw_tables(spark, data_dir, lake)
    if "enriched" not in steps:
        jobs.rebuild_enriched_into(spark, *raw, lake)
        _record(spark, lake, run, "enriched")
    if "features" not in steps:
        jobs.rebuild_features_into(spark, jobs.read_enriched(spark, lake), lake)
        _record(spark, lake, run, "features")
    if "checked" not in steps:
        _check(spark, raw, lake, run)
        _record(spark, lake, run, "checked")
    failed = check_results(spark, lake).where((F.col("run") == run) & ~F.col("passed"))
    if failed.isEmpty():
        dashboard.publish_datasets(spark, jobs.read_features(spark, lake), _serving(lake, run), as_of or datetime.now(timezone.utc))
        _record(spark, lake, run, PUBLISHED)
    else:
        _record(spark, lake, run, HELD_BACK)
    return jobs.read_features(spark, lake)


def run_daily_refresh(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 3, 5, tzinfo=timezone.utc)) -> DataFrame:
    """A first daily run over all landed responses, in a fresh lake: the feature rows it stored."""
    return refresh(spark, data_dir, landed_responses(spark, data_dir), jobs.fresh_lake(spark, "daily"), as_of)

