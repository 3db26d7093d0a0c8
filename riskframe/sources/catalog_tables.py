"""Catalog table sinks and upkeep: writes, partition replacement, drops, compaction, statistics.

Tables are managed catalog tables, so replacing or dropping a partition lets
Spark's catalog remove the data files it owns; this module never deletes paths
itself. Partition replacement uses dynamic partition overwrite, which keeps
every partition the new rows do not touch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import cut_lineage, scratch_root


def scratch_database(spark: SparkSession, name: str) -> str:
    """Create a database stored in a fresh folder of the shared checkpoint space."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = f"{scratch_root(spark)}/{db}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Session-wide dynamic partition overwrite for the duration of a write, then restored."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def write_table(df: DataFrame, table: str, mode: str = "overwrite",
                partition_by: Sequence[str] = (), compression: str = "snappy") -> None:
    """Write ``df`` as a Parquet catalog table, optionally partitioned."""
    w = df.write.mode(mode).format("parquet").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)


def _literal(v) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence) -> None:
    """Drop the listed partitions of a managed table, data files included; absent values are ignored."""
    if not values:
        return
    specs = ", ".join(f"PARTITION ({column} = {_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def overwrite_partitions(df: DataFrame, table: str, partition_col: str,
                         values: Sequence | None = None) -> None:
    """Replace the partitions present in ``df``; when ``values`` is given, only those
    partitions are written and listed values without new rows are cleared.

    Creates the table on first use. Writing the same input twice gives the same table.
    """
    spark = df.sparkSession
    if values is not None:
        df = cut_lineage(df.filter(F.col(partition_col).isin(*values)))  # written and listed, but computed once
    if not table_exists(spark, table):
        write_table(df.limit(0), table, "overwrite", [partition_col])
    ordered = df.select(*spark.table(table).columns)
    with dynamic_partition_overwrite(spark):
        ordered.write.insertInto(table, overwrite=True)
    if values is not None:
        written = {str(r[0]) for r in df.select(partition_col).distinct().collect()}
        drop_partitions(spark, table, partition_col, sorted({str(v) for v in values} - written))


def compact(df: DataFrame, table: str, partition_by: Sequence[str],
            max_records_per_file: int = 1_000_000) -> None:
    """Rewrite ``df`` into a new partitioned table with bounded, Snappy-compressed files.

    The rebalance hint lets adaptive execution split a large partition value
    over several writers instead of one task.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").format("parquet")
     .option("compression", "snappy").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partition_by).saveAsTable(table))


def partition_stats(spark: SparkSession, table: str, partition_col: str) -> DataFrame:
    """Refresh catalog statistics of every partition and report rows, files and bytes.

    Rows are counted from the data; files and bytes come from each row's file
    metadata, so they match the files actually present.
    """
    spark.sql(f"ANALYZE TABLE {table} PARTITION ({partition_col}) COMPUTE STATISTICS")
    files = (spark.table(table)
             .select(partition_col, F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_size").alias("_size"))
             .groupBy(partition_col, "_path").agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size")))
    return files.groupBy(partition_col).agg(
        F.sum("_rows").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("file_count"),
        F.sum("_size").cast("long").alias("total_bytes"))


def catalog_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Data dictionary of a database: every table's columns, types, nullability and partition keys."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:  # a view of the session, listed with every database
            continue
        for c in spark.catalog.listColumns(f"{database}.{t.name}"):
            rows.append((database, t.name, c.name, c.dataType, bool(c.nullable), bool(c.isPartition)))
    schema = ("database string, table_name string, column_name string, data_type string, "
              "is_nullable boolean, is_partition boolean")
    return spark.createDataFrame(rows, schema)
