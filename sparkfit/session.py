"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "sparkfit",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that skewed joins and aggregates are
    re-planned at run time. The web UI is off. ``checkpoint_dir`` is only
    applied when the cluster has not named one already.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a folder under the warehouse directory, which a cluster
    keeps on shared storage, when the setting is absent.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root and required:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_sparkfit_work"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder path under the checkpoint root for one job run."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/{run_id}"
