"""Where jobs write their tables and checkpoints.

Jobs write under a shared folder named by the session: ``flowlens.output.dir`` when set, otherwise a
``flowlens`` folder inside the checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). On a cluster that folder must be on a shared file system, and a
session without one is refused. Only a local session without any setting gets a scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "flowlens.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session was given for checkpoints.

    Spark keeps the checkpoints of each session in a subfolder of its own; the folder above it is the
    same in every session, so a restarted stream finds its state again.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        return path
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-"))
    return os.path.dirname(context.getCheckpointDir().rstrip("/"))


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    return spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "flowlens")


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return os.path.join(output_root(spark), name, uuid.uuid4().hex[:12])


def stored(df: DataFrame, name: str) -> DataFrame:
    """df as a table written under the output folder: computed once, and safe when executors are lost."""
    path = new_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
