"""Session helpers: a UTC session and a shared working folder.

Every time in the warehouse is UTC, so jobs pin the session time zone.
Jobs that must cut lineage or keep stream checkpoints write below the
folder named by ``spark.checkpoint.dir``; on a cluster that folder is the
shared one the cluster provides.  Only a local-mode session without the
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "martflow") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all warehouse times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_last_win_maps(spark: SparkSession) -> None:
    """Let a map built with a repeated key keep the later value.

    Row images may name a column twice; the later pair is the one the
    database wrote last.  Spark's ``LAST_WIN`` key policy gives exactly that
    in ``map_from_entries``, a single pass, instead of an error.
    """
    if spark.conf.get("spark.sql.mapKeyDedupPolicy") != "LAST_WIN":
        spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder the session already has (``setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  A local-mode session without one
    gets a fresh private folder; any other master must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and stream state")
        configured = tempfile.mkdtemp(prefix="martflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
