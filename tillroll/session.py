"""Spark session settings and the shared work folder.

Jobs that write tables, checkpoints or quarantine lists put them under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared storage that
every executor and a restarted driver can see.  When that setting is missing
and Spark runs in local mode (tests, a laptop), a fresh local folder is set
instead; on a cluster a missing setting is an error, since a machine-local
folder would lose data when an executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a tillroll job wants from its session.  AQE re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions,
# which matters because guest orders and one wholesale account carry a large
# share of all lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps one state entry per distinct line: keep it in RocksDB, on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings (existing settings of a running session win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint folder.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store) "
            "for checkpoints and job outputs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared work folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
