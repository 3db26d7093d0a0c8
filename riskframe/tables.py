"""Reading the raw deposit-hold tables and the reductions every job shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEPOSIT_COLUMNS = [
    "txn_id", "account_id", "post_date", "posted_at", "loaded_at", "deposit_amount",
    "hit_type", "merchant_category", "channel", "geo_bucket", "device_type", "attrs", "label",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, pruning to ``columns`` at the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def latest_version(df: DataFrame, key: str | Sequence[str], version: str,
                   tie_break: Sequence[Column] = ()) -> DataFrame:
    """Keep one row per key: the one with the greatest ``version`` value.

    Rows equal in key and version are copies in the feeds this serves, so any
    survivor is correct; ``tie_break`` makes the pick deterministic otherwise.
    The filter on ``row_number() == 1`` lets Spark insert a partial group limit
    before the shuffle, so repeats are dropped map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), *tie_break)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def deposits(spark: SparkSession, data_dir: str,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Deposits reduced to one row per txn_id, its latest-loaded delivery.

    Only ``columns`` (plus the key and version) are read from the files.
    """
    cols = list(columns) if columns else list(DEPOSIT_COLUMNS)
    needed = list(dict.fromkeys(["txn_id", "loaded_at", *cols]))
    raw = read_table(spark, data_dir, "deposit_txns", needed)
    return latest_version(raw, "txn_id", "loaded_at").select(*cols)


def not_nan(c: str | Column) -> Column:
    """True when a double column is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def plain_number(c: str | Column) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return F.when(col.rlike(pattern), col.try_cast("double"))
