"""Where jobs keep their own output: a folder under the session's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is also registered as
    the SparkContext checkpoint folder. On a cluster the setting is required, because a folder on
    one machine's disk is not visible to the executors.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="pedalflow-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so that runs never see each other's files."""
    return f"{shared_dir(spark)}/pedalflow/{job}/{uuid.uuid4().hex}"
