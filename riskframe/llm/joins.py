"""Joins that keep a hot key from landing in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, facts: DataFrame, on: Sequence[str], row_id: str, parts: int = 32) -> DataFrame:
    """Left-join a table of one row per key to rows of which one key may hold a large share.

    The rows of a key are dealt over ``parts`` by a hash of ``row_id``, and each key's one fact row
    is repeated for every part. Null keys match null keys.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(parts)).cast("int"))
    copies = facts.select(*[F.col(k).alias(f"_key_{k}") for k in on],
                          *[c for c in facts.columns if c not in on],
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_copy"))
    match = dealt["_part"] == copies["_copy"]
    for k in on:
        match &= dealt[k].eqNullSafe(copies[f"_key_{k}"])
    return dealt.join(copies, match, "left").drop("_part", "_copy", *[f"_key_{k}" for k in on])
