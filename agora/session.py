"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# The time stamped on rows a job creates when the caller gives none, so that
# reruns of a job produce identical tables.
DEFAULT_NOW = datetime(2025, 2, 1, 0, 0, 0, tzinfo=timezone.utc)


def build_session(master: str = "local[*]", app: str = "agora", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, which is then registered as
    the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="agora-checkpoints-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "agora", f"{purpose}-{uuid.uuid4().hex[:12]}")
