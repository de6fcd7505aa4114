"""Spark session set-up and the shared scratch location.

Jobs that persist state between runs (incremental marts, snapshot histories,
streaming checkpoints, exports) write below one root. On a cluster that root is
the shared folder named by ``spark.checkpoint.dir``; it is only filled in here
when the session leaves it unset (local runs and tests), and then it is placed
under the session's warehouse directory, never a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "lakeshore", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time, adaptive execution and dynamic
    partition overwrite, which the incremental jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` when the cluster
    names one, otherwise a folder under the warehouse directory that is then
    registered as the checkpoint directory."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_lakeshore_state"
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the scratch root."""
    return f"{scratch_root(spark)}/{job}/{uuid.uuid4().hex}"
