"""Which volume alerts change because snapshot pages land late.

There are two time axes: when a snapshot was taken, and when its page landed.
At the end of a day, a spike ratio is known from the pages landed by then.
Ratios are computed once, over everything; what late pages added to them is
then taken off again, from the newest landing day back.  Only snapshots that a
late page of their coin can reach are looked at, one row for each such day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.codes import severity
from spikewatch.functions.stamps import SECONDS_PER_DAY, SECONDS_PER_HOUR, parse_instant, utc_date
from spikewatch.operators import conform, indicators, timelines
from spikewatch.operators.indicators import RATIO_WINDOW_SECONDS, SUMS


def page_arrivals(landings: DataFrame) -> DataFrame:
    """``ingested_at, landed_at``: every page with its first landing."""
    return landings.groupBy(parse_instant("ingested_at", "ingested_at").alias("ingested_at")).agg(F.min("landed_at").alias("landed_at"))


def landed_snapshots(raw: DataFrame, landings: DataFrame) -> DataFrame:
    """Clean snapshots with ``landed_on``, the UTC day on which their page landed.

    A page without a landing counts as landed when it was taken.  All rows of
    one coin and instant are of one page, so they are known together.
    """
    joined = conform.clean_snapshots(raw).join(page_arrivals(landings), "ingested_at", "left")
    return joined.withColumn("landed_on", utc_date(F.coalesce("landed_at", "ingested_at"))).drop("landed_at")


def alert_changes(snapshots: DataFrame) -> DataFrame:
    """Per day and earlier snapshot whose grade differs from that of the day before: ratios and grades.

    ``snapshots`` are those of :func:`landed_snapshots`; they are read several
    times.  A snapshot that hadn't landed yet has no ratio and grade ``none``.
    """
    taken_on = utc_date("ingested_at")
    rated = indicators.add_indicators(snapshots, rate_col=None, keep=[f"frame{c}" for c in SUMS])
    late = snapshots.where(F.col("landed_on") > taken_on).withColumn("_t", F.unix_seconds("ingested_at"))

    # The hours of each coin that its late pages of one day can reach: from the first of them to that day.
    start, frame = F.unix_date("day").cast("bigint") * SECONDS_PER_DAY, RATIO_WINDOW_SECONDS
    reach = late.groupBy("coin_id", F.col("landed_on").alias("day")).agg(F.min("_t").alias("first"), F.max("_t").alias("last"))
    hours = F.sequence(F.floor(F.col("first") / SECONDS_PER_HOUR), F.floor(F.least(start - 1, F.col("last") + frame) / SECONDS_PER_HOUR))
    reach = reach.select("coin_id", "day", "first", F.explode(hours).alias("hour"))
    reached = rated.withColumn("hour", timelines.hour_of("ingested_at")).join(reach, ["coin_id", "hour"])
    reached = reached.where(F.unix_seconds("ingested_at") >= F.col("first")).drop("first", "hour")

    # What the day's late pages add to the frame of each reached snapshot.
    parts = indicators.volume_parts(F.col("total_volume"))
    key = late.withColumns(parts).withColumn("day", F.col("landed_on"))
    comes = key.select("coin_id", "day", (2 * F.col("_t")).alias("_key"), *SUMS)
    leaves = key.select("coin_id", "day", (2 * (F.col("_t") + frame) + 1).alias("_key"), *[(-F.col(c)).alias(c) for c in SUMS])
    asked = reached.withColumn("_key", 2 * F.unix_seconds("ingested_at"))
    events = asked.unionByName(comes.unionByName(leaves), allowMissingColumns=True)
    added = timelines.running_sums(events, ["coin_id", "day"], "_key", SUMS, 2 * SECONDS_PER_HOUR).where("ingested_at is not null")

    newest_first = Window.partitionBy("coin_id", "ingested_at").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = {c: F.coalesce(F.sum(c).over(newest_first), F.lit(0)) for c in SUMS}
    known = added.withColumns({f"after{c}": F.col(f"frame{c}") - later[c] for c in SUMS})
    mean_after = indicators.mean_volume({c: F.col(f"after{c}") for c in SUMS})
    mean_before = indicators.mean_volume({c: F.col(f"after{c}") - F.col(c) for c in SUMS})
    changes = known.select(
        "day",
        "coin_id",
        "ingested_at",
        F.when(F.col("landed_on") < F.col("day"), indicators.spike_ratio(F.col("total_volume"), mean_before)).alias("ratio_before"),
        F.when(F.col("landed_on") <= F.col("day"), indicators.spike_ratio(F.col("total_volume"), mean_after)).alias("ratio_after"),
    ).withColumns({"grade_before": severity("ratio_before"), "grade_after": severity("ratio_after")})
    return changes.where(F.col("grade_before") != F.col("grade_after"))


def landing_report(landings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per UTC day with a landing: pages, late ones, the longest delay, repeated landings and changed alerts."""
    pages = page_arrivals(landings)
    delay = (F.unix_micros("landed_at") - F.unix_micros("ingested_at")) / 1e6
    first = pages.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count("*").alias("pages"), F.count_if(utc_date("ingested_at") < utc_date("landed_at")).alias("late_pages"), F.max(delay).alias("max_delay_seconds")
    )
    every = landings.groupBy(utc_date("landed_at").alias("day")).agg(F.count("*").alias("landings"))
    changed = changes.groupBy("day").agg(F.count("*").alias("alerts_changed"))
    none = F.lit(0).cast("bigint")
    return every.join(first, "day", "left").join(changed, "day", "left").select(
        "day",
        F.coalesce("pages", none).alias("pages"),
        F.coalesce("late_pages", none).alias("late_pages"),
        "max_delay_seconds",
        (F.col("landings") - F.coalesce("pages", none)).alias("repeat_landings"),
        F.coalesce("alerts_changed", none).alias("alerts_changed"),
    )
