"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (runtime re-planning,
#: partition coalescing and skew-join splitting) and UTC dates.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ledgerline") -> SparkSession:
    """A local session for development and tests, with the job defaults set."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf.setdefault("spark.driver.memory", "8g")
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used to cut lineage and hold intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read from
    the session and used as is.  Only a local session without the setting gets a
    fresh folder of its own, because a machine-local folder is not shared by the
    executors of a real cluster.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session: the server owns the checkpoint folder.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder") from None
        return configured
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def session_id(spark: SparkSession) -> str:
    """An identifier of the running application or remote session."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return str(getattr(spark, "session_id", id(spark)))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
