"""Session settings and the shared work area.

Every job that writes (tables, model folders, stream checkpoints) writes under
the shared folder the cluster names in ``spark.checkpoint.dir``, so that output
survives the loss of any executor and is visible to every node.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job assumes: UTC clock, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "lakeshore",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` and ``shuffle_partitions`` are set only when given, so a session
    started by spark-submit keeps the cluster's own master and sizing.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder named in ``spark.checkpoint.dir`` wins. Only a local-mode
    session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lakeshore-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder of this application inside the shared checkpoint area."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/lakeshore-{spark.sparkContext.applicationId}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; never reused, never deleted."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def source_state(spark: SparkSession, source: str, grows: bool = False) -> str:
    """Text that changes when a file at ``source`` is added, changed or removed; with ``grows``, when the oldest changes."""
    files = spark.read.format("binaryFile").load(source)
    file = F.struct("modificationTime", "path", "length")
    every = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(file).cast("decimal(38,0)")))
    return str(files.agg((F.min(file) if grows else every).cast("string")).first()[0])


def job_dir(spark: SparkSession, name: str, source: str, grows: bool = True, uses: str = "") -> str:
    """The folder in which every run of a job over the files at ``source`` continues the work of the last.

    A stream takes in files added to its source. If the oldest file has changed,
    the source was replaced, so its jobs start anew in another folder. The result of
    a whole table (``grows`` is False) holds only while no file is added, changed or removed.
    ``uses`` names whatever else the results depend on, such as a model: another one means another folder.
    """
    state = source_state(spark, source, grows)
    key = hashlib.sha256(f"{source}\n{state}{uses}".encode()).hexdigest()[:12]
    return f"{ensure_checkpoint_dir(spark)}/lakeshore-jobs/{name}-{key}"


def zone_location(spark: SparkSession, zone: str) -> str:
    """Stable location of a zone database (raw, processed, presentation)."""
    return f"{work_root(spark)}/zones/{zone}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
