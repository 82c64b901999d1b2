"""Where jobs write: output folders and the checkpoint folder.

Jobs that write take their output folder as an argument.  The report entry
points, which only receive the input folder, write under a run folder below
the shared folder the cluster names in ``spark.checkpoint.dir`` (or the folder
in ``ledgerlake.output.dir`` when set), one new folder per run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Uses ``ledgerlake.output.dir`` or ``spark.checkpoint.dir``.  Only a local
    session without either setting falls back to a fresh temporary folder; a
    cluster session must name a shared folder.
    """
    for key in ("ledgerlake.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value
    if _is_local(spark):
        return tempfile.mkdtemp(prefix="ledgerlake-")
    raise RuntimeError("set spark.checkpoint.dir (or ledgerlake.output.dir) to a folder shared by the cluster")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return os.path.join(shared_root(spark), "ledgerlake-runs", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder, set one only where none is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(os.path.join(shared_root(spark), "ledgerlake-checkpoints"))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
