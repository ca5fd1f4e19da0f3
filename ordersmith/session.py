"""Session settings and the shared work folder for outputs and streaming checkpoints."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects: adaptive execution re-plans joins and shuffle
# partition counts from run-time sizes and splits skewed join partitions; the session time
# zone pins date arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ordersmith",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints: the cluster's ``spark.checkpoint.dir``.

    A local session that names none uses its warehouse folder. On a cluster that is an error:
    the default folders there lie on each machine's own disk."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, under the work root."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{work_root(spark)}/ordersmith/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
