"""Volume spike alerts in hindsight: how late pages changed them, and how they form episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.functions.codes import AMBER_RATIO, RED_RATIO
from spikewatch.operators import episodes, late
from spikewatch.plans import common
from spikewatch.plans.oracle_sql import CLEAN_SNAPSHOTS_CTE, SNAPSHOT_INDICATORS_CTE
from spikewatch.sources import tables


def late_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which past alerts were added, withdrawn or regraded on each day because pages landed late."""
    landings = tables.read_table(spark, data_dir, "page_landings")
    return late.alert_changes(common.materialize(late.landed_snapshots(tables.raw_snapshots(spark, data_dir), landings)))


def _grade(ratio: str) -> str:
    return f"CASE WHEN {ratio} > {RED_RATIO} THEN 'red' WHEN {ratio} > {AMBER_RATIO} THEN 'amber' ELSE 'none' END"


#: The whole table is rated anew for the end of every day.
LATE_ALERT_CHANGES_CTE = f"""{CLEAN_SNAPSHOTS_CTE},
landed AS (SELECT timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_at, min(timezone('UTC', landed_at)) AS landed_at
           FROM page_landings GROUP BY 1),
known AS (SELECT c.*, coalesce(l.landed_at, c.ingested_at) AS landed_at FROM clean_snapshots c LEFT JOIN landed l USING (ingested_at)),
days AS (SELECT CAST(unnest(generate_series(CAST(min(ingested_at) AS DATE), CAST(max(landed_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM known),
closing AS (SELECT day, coin_id, ingested_at, total_volume, avg(total_volume) OVER (PARTITION BY day, coin_id
              ORDER BY CAST(floor(epoch(ingested_at)) AS BIGINT) RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW) AS mean
            FROM days JOIN known ON known.landed_at < days.day + INTERVAL 1 DAY),
rated AS (SELECT day, coin_id, ingested_at, CASE WHEN mean > 0 THEN total_volume / mean END AS ratio FROM closing),
changes AS (SELECT a.day, a.coin_id, a.ingested_at, b.ratio AS ratio_before, a.ratio AS ratio_after,
                   {_grade("b.ratio")} AS grade_before, {_grade("a.ratio")} AS grade_after
            FROM rated a LEFT JOIN rated b ON b.day = a.day - 1 AND b.coin_id = a.coin_id AND b.ingested_at = a.ingested_at
            WHERE a.ingested_at < a.day)"""

LATE_ALERT_CHANGES_SQL = f"WITH {LATE_ALERT_CHANGES_CTE} SELECT * FROM changes WHERE grade_before <> grade_after"


def late_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, how many pages arrived, how late they were, and how many alerts they changed."""
    return late.landing_report(tables.read_table(spark, data_dir, "page_landings"), late_alert_changes(spark, data_dir))


LATE_PAGE_REPORT_SQL = f"""
WITH {LATE_ALERT_CHANGES_CTE},
p AS (SELECT CAST(landed_at AS DATE) AS day, count(*) AS pages, count(*) FILTER (WHERE CAST(ingested_at AS DATE) < CAST(landed_at AS DATE)) AS late_pages,
             max((epoch_us(landed_at) - epoch_us(ingested_at)) / 1e6) AS max_delay_seconds FROM landed GROUP BY 1),
e AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*) AS n FROM page_landings GROUP BY 1),
c AS (SELECT day, count(*) AS n FROM changes WHERE grade_before <> grade_after GROUP BY 1)
SELECT e.day, coalesce(p.pages, 0) AS pages, coalesce(p.late_pages, 0) AS late_pages, p.max_delay_seconds,
       e.n - coalesce(p.pages, 0) AS repeat_landings, coalesce(c.n, 0) AS alerts_changed
FROM e LEFT JOIN p USING (day) LEFT JOIN c USING (day)"""


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's repeated alerts as episodes, with their length, peak and effect on the price."""
    return episodes.spike_episodes(common.materialize(common.snapshot_indicators(spark, data_dir)))


SPIKE_EPISODES_SQL = f"""
WITH {SNAPSHOT_INDICATORS_CTE},
a AS (SELECT coin_id, ingested_at, current_price, vol_spike_ratio FROM snapshot_ind WHERE vol_spike_ratio > {AMBER_RATIO}),
g AS (SELECT *, coalesce(ingested_at > lag(ingested_at) OVER w + INTERVAL 4 HOUR, true) AS fresh FROM a WINDOW w AS (PARTITION BY coin_id ORDER BY ingested_at)),
n AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY coin_id ORDER BY ingested_at) AS episode FROM g),
e AS (SELECT coin_id, min(ingested_at) AS started_at, max(ingested_at) AS ended_at, count(*) AS alerts, max(vol_spike_ratio) AS peak_ratio,
             arg_min(current_price, ingested_at) AS p0, arg_max(current_price, ingested_at) AS p1 FROM n GROUP BY coin_id, episode),
l AS (SELECT e.*, s.ingested_at AS later_at, s.current_price AS p2 FROM e ASOF LEFT JOIN clean_snapshots s
      ON s.coin_id = e.coin_id AND e.ended_at + INTERVAL 24 HOUR <= s.ingested_at)
SELECT coin_id, started_at, ended_at, alerts, peak_ratio, CASE WHEN peak_ratio > {RED_RATIO} THEN 'red' ELSE 'amber' END AS severity,
       CASE WHEN p0 > 0 THEN (p1 / p0 - 1) * 100 END AS price_change_pct, later_at,
       CASE WHEN p1 > 0 THEN (p2 / p1 - 1) * 100 END AS later_change_pct
FROM l"""
