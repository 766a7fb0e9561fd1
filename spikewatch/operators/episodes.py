"""Volume alerts of a coin joined into episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.codes import AMBER_RATIO, severity
from spikewatch.operators import timelines

#: Alerts at most this far apart belong together.
LONGEST_GAP = timedelta(hours=4)
#: How long after an episode its lasting effect on the price is looked at.
AFTERWARDS = timedelta(hours=24)


def spike_episodes(rated: DataFrame) -> DataFrame:
    """One row per episode, with its length, its peak, and what the price did during it and a day later.

    ``rated`` holds snapshots with their ``vol_spike_ratio``; they are read
    several times.  Alerts within one hour always belong together, so each
    hour of a coin is summed up first, and only these few rows are put in order.
    """
    alerts = rated.where(F.col("vol_spike_ratio") > AMBER_RATIO)
    moment = F.struct("ingested_at", "current_price")
    hours = alerts.groupBy("coin_id", timelines.hour_of("ingested_at").alias("_hour")).agg(
        F.min(moment).alias("first"), F.max(moment).alias("last"), F.count("*").alias("alerts"), F.max("vol_spike_ratio").alias("peak_ratio")
    )
    in_turn = Window.partitionBy("coin_id").orderBy("_hour")
    apart = F.col("first.ingested_at") > F.lag("last").over(in_turn)["ingested_at"] + F.lit(LONGEST_GAP)
    joined = hours.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_episode", F.sum("_new").over(in_turn))
    episodes = joined.groupBy("coin_id", "_episode").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("alerts").alias("alerts"), F.max("peak_ratio").alias("peak_ratio")
    ).withColumn("moment", F.col("last.ingested_at") + F.lit(AFTERWARDS))
    after = timelines.nearest_snapshot(rated, episodes.select("coin_id", "moment"), later=True)
    return episodes.join(after, ["coin_id", "moment"], "left").select(
        "coin_id",
        F.col("first.ingested_at").alias("started_at"),
        F.col("last.ingested_at").alias("ended_at"),
        "alerts",
        "peak_ratio",
        severity("peak_ratio").alias("severity"),
        timelines.percent_change(F.col("first.current_price"), F.col("last.current_price")).alias("price_change_pct"),
        F.col("found.ingested_at").alias("later_at"),
        timelines.percent_change(F.col("last.current_price"), F.col("found.current_price")).alias("later_change_pct"),
    )
