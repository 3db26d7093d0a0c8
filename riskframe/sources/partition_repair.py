"""Repair of date-partitioned Parquet folders that also hold stray files beside their partitions.

The repair goes in steps that can stop anywhere and be repeated. First it appends what no partition
holds yet, which touches no existing file. Only when that is written does it take the stray files out of
sight, into a folder that readers skip; it deletes nothing. A repeated run finds what is left to do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where repaired stray files go; Spark ignores names that begin with an underscore.
SET_ASIDE = "_repaired_strays"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def stray_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files that lie directly in a partitioned folder."""
    path, fs = _file_system(spark, folder)
    return sorted(str(f.getPath()) for f in fs.listStatus(path) if f.isFile() and f.getPath().getName()[0] not in "._")


def _missing(spark: SparkSession, folder: str, strays: DataFrame, partition_col: str, keys: Sequence[str]) -> DataFrame:
    """Stray records, each once, that their partition doesn't hold. Reads no partition without stray records."""
    once = strays.dropDuplicates(list(keys))
    dates = [r[0] for r in once.select(partition_col).distinct().collect()]
    _, fs = _file_system(spark, folder)
    if not fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{partition_col}=*")):
        return once
    held = (spark.read.option("basePath", folder).parquet(f"{folder}/{partition_col}=*")
            .filter(F.col(partition_col).isin([d for d in dates if d is not None]) | F.col(partition_col).isNull())
            .select(*[F.col(k).cast(strays.schema[k].dataType).alias(f"_{k}") for k in keys]))
    same = [once[k].eqNullSafe(held[f"_{k}"]) for k in keys]
    return once.join(held, same, "left_anti")


def repair_stray_files(spark: SparkSession, folder: str, partition_col: str, keys: Sequence[str]) -> int:
    """Bring the records of stray files into their partitions and set the files aside; returns how many files.

    A record, known by ``keys``, ends up in the partition of its ``partition_col`` once. Stray files must
    hold that column.
    """
    folder = folder.rstrip("/")
    files = stray_files(spark, folder)
    if not files:
        return 0
    strays = spark.read.parquet(*files)
    _missing(spark, folder, strays, partition_col, keys).write.mode("append").partitionBy(partition_col).parquet(folder)
    aside, fs = _file_system(spark, f"{folder}/{SET_ASIDE}")
    fs.mkdirs(aside)
    for name in files:
        source = spark._jvm.org.apache.hadoop.fs.Path(name)
        if not fs.rename(source, spark._jvm.org.apache.hadoop.fs.Path(aside, source.getName())):
            raise OSError(f"{name} could not be set aside; its records are safe in their partitions")
    return len(files)
