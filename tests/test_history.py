"""Bounded history: indicators from the reachable raw rows equal those from all rows.

The snapshot rows are made up for the test: a sparse coin seen every ten days
for two hundred days (so its previous 14 snapshots lie far before the 31-day
cut) and a dense coin seen hourly, with a repeated and an unpriced row.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from conftest import run_folder

from spikewatch import schemas
from spikewatch.operators import conform, indicators
from spikewatch.plans import common
from spikewatch.sources import tables

END = datetime(2026, 3, 1, tzinfo=timezone.utc)


def row(coin, at, price, vol):
    vals = {f.name: None for f in schemas.RAW_SNAPSHOTS.fields}
    stamp = at.isoformat()
    vals.update(id=coin, symbol=coin[:3], name=coin, current_price=price, total_volume=vol, market_cap=1.0,
                ingested_at=stamp, ingestion_date=stamp[:10])
    return tuple(vals[f.name] for f in schemas.RAW_SNAPSHOTS.fields)


def test_since_equals_full_history(spark):
    rows = [row("sparse", END - timedelta(days=10 * i), 100.0 + (i % 5) * 3, 1000.0 + i) for i in range(20)]
    rows += [row("dense", END - timedelta(hours=h), 50.0 + (h % 7), 10.0 * (1 + h % 4)) for h in range(24 * 40)]
    rows += [rows[-1], row("dense", END - timedelta(hours=3, minutes=30), None, 5.0)]
    folder = run_folder(spark, "history")
    spark.createDataFrame(rows, schemas.RAW_SNAPSHOTS).write.parquet(os.path.join(folder, "market_snapshots.parquet"))

    since = END - timedelta(days=2)
    bounded = common.snapshot_indicators_since(spark, folder, since).where(f"ingested_at >= '{since.isoformat()}'")
    full = indicators.add_indicators(conform.clean_snapshots(tables.raw_snapshots(spark, folder)), rate_col=None).where(
        f"ingested_at >= '{since.isoformat()}'"
    )
    cols = ["coin_id", "ingested_at", "vol_spike_ratio", "price_velocity", "rsi_14", "mcap_dominance_pct"]
    got = sorted(tuple(r) for r in bounded.select(*cols).collect())
    want = sorted(tuple(r) for r in full.select(*cols).collect())
    assert got == want and any(r[0] == "sparse" for r in got)
    # The sparse coin keeps its 4 rows inside the 33-day reach (days 0, 10, 20
    # and 30 before the end) plus its 14 newest rows before that.
    assert common.raw_snapshots_since(spark, folder, since).where("id = 'sparse'").count() == 4 + 14
