"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables (loads, quarantines, checkpoints) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the running session; only a local session without one gets a fresh folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vitalstar") -> SparkSession:
    """A local session configured like the cluster profile (ANSI, UTC, AQE)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the context's checkpoint folder or the ``spark.checkpoint.dir``
    setting.  When neither is set and the master is local, a new folder is
    made and registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vitalstar-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared work area."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/vitalstar/{job}-{uuid.uuid4().hex[:12]}"
