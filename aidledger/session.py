"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.aidledger.outputDir"


def build_session(
    app: str = "aidledger",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(BASE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads `spark.checkpoint.dir` (or the directory set on the context).  Only a
    local-mode session without one gets a fresh private folder; on a cluster
    the setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="aidledger-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and reports.

    `spark.aidledger.outputDir` when set, otherwise a folder inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/aidledger-output"


def new_run_id() -> str:
    """Sortable id of one job run: millisecond clock plus a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job."""
    return f"{output_root(spark)}/{job}/run={new_run_id()}"
