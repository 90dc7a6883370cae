"""Spark session defaults and the shared storage root of a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every crowdlens session wants: adaptive execution (coalescing,
# skew-join splitting), UTC clock hours and dates, Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "crowdlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with crowdlens defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder this session keeps tables, checkpoints and models in.

    It is the cluster's ``spark.checkpoint.dir``: a folder every executor can
    reach, so reliable checkpoints and stream state survive lost executors.
    A local session without that setting uses a folder under its warehouse
    directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_crowdlens_shared"
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root.rstrip("/")
