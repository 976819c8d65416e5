"""Session helpers: shared work folders for checkpoints, models and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs cut lineage and write intermediate tables there, so it must be a path
    every executor can reach (HDFS, object store or a shared mount). Where
    neither is set, a folder in the SQL warehouse serves, which is shared too.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/gridline/{purpose}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder under the shared folder that the same ``key`` always maps to (saved models, stream state)."""
    return f"{shared_dir(spark)}/gridline/{purpose}/{key}"
