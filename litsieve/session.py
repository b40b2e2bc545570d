"""Spark session helpers and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder named by
the cluster in ``spark.checkpoint.dir``.  Only a local session that has no such
setting gets a private folder of its own, created here and used for this
process only.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "litsieve",
                  driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI.

    ``driver_memory`` only takes effect when this call starts the JVM; in a
    local session the driver also runs every task.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir``; when it is unset on a local session a
    private temporary folder is created once and registered as the checkpoint
    folder.  A cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            conf = jdir.get()
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_WORK:
        path = tempfile.mkdtemp(prefix="litsieve-work-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_WORK[key] = path
    return _LOCAL_WORK[key]


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the work root for one job run."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared work folder (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
