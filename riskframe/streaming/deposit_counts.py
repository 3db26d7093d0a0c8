"""Streaming daily deposit counts and amounts per channel that absorb late and re-sent deliveries.

Each micro-batch of deliveries is merged into the clean deposits table (latest
loaded version per txn_id wins), then the (post_date, channel) totals of every
day the batch touched - including the days of the versions it replaced - are
recomputed from that table and replace those day partitions of the result
table. Both writes are idempotent, so a batch replayed after a restart changes
nothing, and the stream's checkpoint keeps which files were already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskframe.plans.deposit_store import clean_deposits, upsert_latest
from riskframe.sources.catalog_tables import overwrite_partitions, table_exists, write_table


def daily_channel_totals(deps: DataFrame) -> DataFrame:
    return deps.groupBy("post_date", "channel").agg(
        F.count_distinct("txn_id").cast("long").alias("deposits"),
        F.sum("deposit_amount").alias("total_amount"))


def merge_batch(batch: DataFrame, store_table: str, result_table: str, buckets: int = 64) -> None:
    """Merge one batch of deliveries and refresh the totals of the days it touched.

    The days are written down before the merge: once it is done, the store no longer tells which
    days the replaced versions had, and a batch replayed after a stop must refresh those too.
    """
    spark = batch.sparkSession
    pending = f"{result_table}_pending_days"
    keys = batch.select("txn_id").distinct()
    days = batch.select("post_date")
    if table_exists(spark, store_table):
        replaced = clean_deposits(spark, store_table).join(keys, "txn_id", "left_semi").select("post_date")
        days = days.unionByName(replaced)
    if table_exists(spark, pending):
        days = days.unionByName(spark.table(pending))
    days = [r[0] for r in days.distinct().collect()]
    write_table(spark.createDataFrame([(d,) for d in days], "post_date date"), pending, "overwrite")
    upsert_latest(batch, store_table, buckets=buckets)
    touched = clean_deposits(spark, store_table).filter(F.col("post_date").isin(*days))
    overwrite_partitions(daily_channel_totals(touched), result_table, "post_date", values=days)
    write_table(spark.table(store_table).select("post_date").limit(0), pending, "overwrite")


def start_daily_channel_counts(spark: SparkSession, source_dir: str, schema: StructType, store_table: str,
                               result_table: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream over a folder of delivery files; files are read oldest first."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(source_dir))
    return (stream.writeStream.foreachBatch(lambda df, _: merge_batch(df, store_table, result_table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
