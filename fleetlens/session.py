"""Spark session settings the library is designed for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every fleetlens session should carry.  All calendar logic is done in
#: UTC; adaptive execution re-plans joins and coalesces shuffle partitions at
#: run time, which is what keeps lookups broadcast only while they are small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    ``conf`` keys use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="400"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day and month boundaries are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` of the session, which on a cluster names a
    folder every executor can reach.  When it is unset, a local-mode session
    (everything on one machine) gets a new temporary folder as its checkpoint
    folder; any other session raises, since a machine-local folder would not
    be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
