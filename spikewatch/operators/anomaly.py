"""Learned anomaly scores for unusual trading activity.

Each snapshot is described by four features:

* ``log_spike``   ln of the volume spike ratio (volume against its 30-day mean);
* ``velocity``    percent price change per minute since the previous snapshot;
* ``rsi_shift``   relative strength minus its neutral 50;
* ``log_candle``  ln(1 + volume) of the exchange's hourly candle covering the
                  snapshot's hour (coins priced by candles only).

The model is learned per coin from the snapshots stamped before
``train_until``: the mean and standard deviation of each feature, computed
with plain aggregates (combined map-side, so a coin holding a large share of
all rows costs one partial row per map task).  The pooled moments of all coins
count as ``prior_rows`` more rows of every coin: a new coin starts from them
and moves to its own as its history grows.  A snapshot's score is the root mean square of its features' z-scores (features
that are missing or have no spread in training are skipped); ``is_anomaly``
flags scores above ``threshold``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_spike", "velocity", "rsi_shift", "log_candle")
PRIOR_ROWS = 20
THRESHOLD = 3.0


def feature_rows(snapshot_rows: DataFrame, candles: DataFrame) -> DataFrame:
    """Snapshot rows with the four model features.

    ``candles`` are clean hourly candles; their size is bounded by the pair
    map (pairs x hours of history), so they are broadcast.  A snapshot is given
    the last hour that had closed by then, as its own hour's volume isn't known yet.
    """
    hour_ms = (F.floor(F.unix_seconds("ingested_at") / 3600) - 1) * 3_600_000
    c = candles.select("coin_id", F.col("open_time").alias("_hour"), F.log1p(F.greatest(F.col("volume"), F.lit(0.0))).alias("log_candle"))
    ratio = F.col("vol_spike_ratio")
    return (
        snapshot_rows.withColumn("_hour", hour_ms)
        .join(F.broadcast(c), ["coin_id", "_hour"], "left")
        .withColumns(
            {
                "log_spike": F.when(ratio > 0, F.log(ratio)),
                "velocity": F.col("price_velocity"),
                "rsi_shift": F.col("rsi_14") - 50.0,
            }
        )
        .drop("_hour")
    )


def _moments() -> list[Column]:
    out = []
    for f in FEATURES:
        out += [F.count(f).alias(f"_{f}_n"), F.avg(f).alias(f"_{f}_mu"), F.var_pop(f).alias(f"_{f}_var")]
    return out


def fit(features: DataFrame, train_until: datetime) -> tuple[DataFrame, dict[str, float | None]]:
    """Per-coin moments (one row per coin) and the pooled moments of all coins.

    The pooled model is a single aggregate row of numbers, returned as a dict.
    """
    train = features.where(F.col("ingested_at") < F.lit(train_until))
    per_coin = train.groupBy("coin_id").agg(*_moments())
    pooled = train.agg(*_moments()).first().asDict()
    return per_coin, pooled


def score(
    features: DataFrame,
    per_coin: DataFrame,
    pooled: dict[str, float | None],
    prior_rows: float = PRIOR_ROWS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Anomaly score of every row under its coin's model; ``own_share`` is how much of that is the coin's own history."""
    j = features.join(per_coin, "coin_id", "left")
    sq_sum = F.lit(0.0)
    n = F.lit(0)
    for f in FEATURES:
        known = F.coalesce(F.col(f"_{f}_n"), F.lit(0))
        own = known / (known + F.lit(float(prior_rows)))
        g_mu = F.lit(pooled[f"_{f}_mu"]).cast("double")
        g_var = F.lit(pooled[f"_{f}_var"]).cast("double")
        own_mu, own_var = F.coalesce(F.col(f"_{f}_mu"), g_mu), F.coalesce(F.col(f"_{f}_var"), g_var)
        # Moments of both sets of rows taken together.
        mu = own * own_mu + (1 - own) * g_mu
        sd = F.sqrt(own * own_var + (1 - own) * g_var + own * (1 - own) * (own_mu - g_mu) ** 2)
        z = F.when(F.col(f).isNotNull() & (sd > 0), (F.col(f) - mu) / sd)
        sq_sum = sq_sum + F.coalesce(z * z, F.lit(0.0))
        n = n + F.when(z.isNotNull(), 1).otherwise(0)
    rows = F.coalesce(F.col(f"_{FEATURES[1]}_n"), F.lit(0))
    s = F.when(n > 0, F.sqrt(sq_sum / n))
    return j.select(
        "coin_id",
        "ingested_at",
        *FEATURES,
        (rows / (rows + F.lit(float(prior_rows)))).alias("own_share"),
        s.alias("anomaly_score"),
        F.coalesce(s > threshold, F.lit(False)).alias("is_anomaly"),
    )
