"""Session settings the jobs rely on, and the shared folder they write to.

The jobs never read the clock or the session time zone for their results, but
a UTC session keeps displayed timestamps equal to the stored instants.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spikewatch.lake.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "spikewatch", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Read from the session (``spark.checkpoint.dir`` or ``setCheckpointDir``).
    When none is set and Spark runs in local mode, where every task shares one
    machine, a fresh local folder is set; on a cluster a missing setting is an
    error, since a machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spikewatch-checkpoints-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return d


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spikewatch.lake.dir`` if set, else a ``spikewatch-lake`` folder inside the
    shared checkpoint folder.
    """
    d = spark.conf.get(LAKE_CONF, None)
    return d if d else os.path.join(checkpoint_dir(spark), "spikewatch-lake")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the lake for one run of a job."""
    return os.path.join(lake_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
