"""Session construction and the shared working folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.agroweather.workDir"


def build_session(app_name: str = "agroweather", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution is on so that shuffle partitions are coalesced and skewed
    joins are split at run time; the session time zone is UTC because every
    timestamp in the data is a UTC instant.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder that job outputs, checkpoints and stream state live under.

    Taken from ``spark.agroweather.workDir`` when set, else from the cluster's
    ``spark.checkpoint.dir`` (a shared folder on a real cluster), else from the
    SQL warehouse folder of a session that runs on one machine. On a cluster that
    folder may be local to each machine, so one of the settings is needed there.
    """
    conf = spark.conf
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    warehouse = conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/agroweather_work"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing earlier is overwritten."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
