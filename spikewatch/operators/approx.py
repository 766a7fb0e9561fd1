"""Sketch-based statistics: mergeable, fixed-size aggregates that scale to any group size.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna style summary) both aggregate partially in every map task and
merge small sketches after the shuffle, so a coin or day holding a large share
of all rows never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.stamps import utc_date

# Relative standard deviation of the distinct-count sketch (1%: five standard
# deviations stay inside a 5% error budget).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_coins_per_day(snapshots: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``coin_id`` per UTC day of ``ingested_at``."""
    return snapshots.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("coins_estimate")
    )


def spike_ratio_quantiles(features: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per coin: count of known spike ratios and their approximate p50, p90 and p99.

    Each returned value is one of the coin's own ratios.
    """
    r = F.col("vol_spike_ratio")
    q = F.percentile_approx(r, list(QUANTILES), accuracy)
    return (
        features.where(r.isNotNull())
        .groupBy("coin_id")
        .agg(F.count(r).alias("n"), q.alias("_q"))
        .select("coin_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )
