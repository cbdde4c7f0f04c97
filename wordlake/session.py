"""Session helpers: a local session for tools and tests, and the work folder.

Jobs that write tables (sinks, snapshots, stream checkpoints) put them
under the folder named by ``spark.checkpoint.dir``, which a cluster points
at shared storage. Only a local session without that setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("wordlake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset, a local session
    gets one new temporary folder per application; any other master must
    set it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR, None) or sc.getConf().get(CHECKPOINT_DIR, None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder on shared storage before running jobs that write"
        )
    app = sc.applicationId
    if app not in _LOCAL_WORK:
        _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="wordlake-")
    return _LOCAL_WORK[app]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd")
