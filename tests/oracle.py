"""Run a statement in DuckDB over a data folder and compare results as row multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("market_snapshots", "page_landings", "price_candles", "macro_observations", "market_pages", "candle_responses", "macro_responses")


def duck(data_dir: str, sql: str, files: dict[str, str] | None = None) -> pd.DataFrame:
    """The result over the tables of ``data_dir``; ``files`` names others to take some of them from."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{(files or {}).get(t, os.path.join(data_dir, t + '.parquet'))}')")
    return con.execute(sql).df()


def _norm(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        if x == 0:
            return 0.0
        return round(x, 8 - math.floor(math.log10(abs(x))))
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        try:
            return _norm(x.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(x, pd.Timestamp):
        return (x.tz_localize(None) if x.tzinfo else x).value
    if hasattr(x, "isoformat"):
        ts = pd.Timestamp(x)
        return (ts.tz_localize(None) if ts.tzinfo else ts).value
    if isinstance(x, dict):
        return tuple(sorted((k, _norm(v)) for k, v in x.items()))
    if hasattr(x, "asDict"):
        return _norm(x.asDict())
    return x


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v)), v) if not isinstance(v, (int, float)) else (1, "n", float(v)) for v in row)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> tuple[bool, str]:
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return False, f"columns {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False, name=None)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_pdf.itertuples(index=False, name=None)), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    return (not bad), (f"{len(bad)} rows differ, first {bad[:1]}" if bad else "")
