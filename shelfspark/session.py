"""Where jobs keep the tables they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and
    jobs write their intermediate tables there.  Only when the session has
    none is a private folder made and registered, and only on a local master:
    on a cluster, executors could not see it, so that is an error.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = tempfile.mkdtemp(prefix="shelfspark-")
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run's output of ``name``."""
    return os.path.join(checkpoint_root(spark), "shelfspark-tables", name, uuid.uuid4().hex)
