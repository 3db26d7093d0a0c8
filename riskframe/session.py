"""Session helpers: shared scratch space and lineage cuts.

Jobs that write intermediate tables or cut lineage need a folder every executor
can reach. That folder is the cluster's ``spark.checkpoint.dir``; it is read from
the session and only filled in from the warehouse location when it is unset
(single-machine runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it from the warehouse dir only when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder so later stages restart from it."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
