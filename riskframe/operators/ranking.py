"""Global order, running totals and seeded selection without a single-task window.

``Window.orderBy`` with no partition (or a partition holding a whole model
version) sends every row to one task. :func:`global_order` instead range-
partitions the rows on the ordering, totals each range in a small summary,
turns those totals into offsets and finishes with a window inside each range,
so position and running sums are exact while every task sees one range only.
The ranged rows are checkpointed so both passes see identical ranges and a
lost executor recomputes from the checkpoint, not from a fresh sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage

_UNBOUNDED = Window.unboundedPreceding


def _window(partition: Sequence[str]):
    return Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))


def global_order(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (),
                 sums: Mapping[str, Column] | None = None, position: str = "position",
                 group_rows: str | None = None, num_ranges: int | None = None) -> DataFrame:
    """Number rows 1.. within each ``by`` group in ``order`` and add inclusive running sums.

    ``order`` should end with a unique column so that the numbering is deterministic.
    ``sums`` maps an output column name to a numeric expression whose running
    total (rows up to and including this one) is wanted. ``group_rows`` names an
    optional column holding the group's row count. ``by`` is meant for a handful
    of large groups (model versions, folds); per-entity ranks should use a plain
    partitioned window instead.
    """
    sums = dict(sums or {})
    by = list(by)
    spark = df.sparkSession
    n = num_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    ranged = (staged.repartitionByRange(n, *[F.col(b).asc_nulls_first() for b in by], *order)
              .withColumn("_rng", F.spark_partition_id()))
    # The range bounds come from sampling; the summary and the numbering must see the
    # same ranges, so the ranged rows are written once to the reliable checkpoint folder.
    ranged = cut_lineage(ranged)
    keys = [*by, "_rng"]
    summary = ranged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.coalesce(F.sum(f"_v_{k}"), F.lit(0)).alias(f"_t_{k}") for k in sums])
    before = _window(by).orderBy("_rng").rowsBetween(_UNBOUNDED, -1)
    offsets = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums],
        F.sum("_cnt").over(_window(by)).alias("_grp_n"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = ranged.join(offsets, cond, "inner").drop(*[f"_k_{k}" for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order)
    running = within.rowsBetween(_UNBOUNDED, Window.currentRow)
    out = joined.withColumn(position, F.row_number().over(within) + F.col("_off"))
    for k in sums:
        out = out.withColumn(k, F.coalesce(F.sum(f"_v_{k}").over(running), F.lit(0)) + F.col(f"_o_{k}"))
    if group_rows:
        out = out.withColumn(group_rows, F.col("_grp_n"))
    drop = ["_rng", "_off", "_grp_n", *[f"_v_{k}" for k in sums], *[f"_o_{k}" for k in sums]]
    return out.drop(*drop)


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the given columns, stable across partitionings."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) decided by the seed and the columns alone."""
    h = seeded_hash(seed, *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def top_rows(df: DataFrame, order: Sequence[Column], by: Sequence[str], fraction: float,
             rounding: str = "ceil", position: str = "position") -> DataFrame:
    """Keep the first ``max(1, ceil|floor(fraction * n))`` rows of each group in ``order``.

    ``fraction * n`` is evaluated in double precision.
    """
    ranked = global_order(df, order, by, position=position, group_rows="_n")
    k = F.col("_n").cast("double") * F.lit(float(fraction))
    k = F.ceil(k) if rounding == "ceil" else F.floor(k)
    return ranked.filter(F.col(position) <= F.greatest(F.lit(1), k)).drop("_n")


def downsample(df: DataFrame, label: str, id_col: str, frac: float = 0.5, seed: int = 0,
               positive=1) -> DataFrame:
    """Keep every event row and a seeded ``frac`` of the other rows, decided per id."""
    keep = (F.col(label) == F.lit(positive)) | (seeded_uniform(seed, id_col) < F.lit(frac))
    return df.filter(keep)


def balance(df: DataFrame, label: str, id_col: str, seed: int = 0) -> DataFrame:
    """Undersample every class to the smallest class count, choosing rows by a seeded hash."""
    ranked = global_order(df, [seeded_hash(seed, id_col).asc(), F.col(id_col).asc()], [label],
                          position="_pos", group_rows="_class_n")
    counts = df.groupBy(label).count()
    smallest = counts.select(F.min("count")).scalar()
    return ranked.filter(F.col("_pos") <= smallest).drop("_pos", "_class_n")


def stratified_split(df: DataFrame, strata: str, id_col: str, test_size: float = 0.2,
                     seed: int = 0, split_col: str = "split") -> DataFrame:
    """Assign ``round(test_size * count)`` rows (half up) of each stratum to test, the rest to train."""
    ranked = global_order(df, [seeded_hash(seed, id_col).asc(), F.col(id_col).asc()], [strata],
                          position="_pos", group_rows="_n")
    n_test = F.floor(F.col("_n") * F.lit(test_size) + F.lit(0.5))
    return ranked.withColumn(split_col, F.when(F.col("_pos") <= n_test, "test").otherwise("train")) \
        .drop("_pos", "_n")


def time_folds(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), k: int = 5,
               position: str = "position") -> DataFrame:
    """Expanding-window folds: with t = n div (k+1), fold i validates [n-(k-i)t, n-(k-1-i)t).

    Adds the 0-based ``position``, ``val_fold`` (null when no fold validates
    the row) and ``first_train_fold`` (the first fold that trains on it).
    """
    ranked = global_order(df, order, by, position="_pos1", group_rows="_n")
    pos = F.col("_pos1") - 1
    t = F.floor(F.col("_n") / F.lit(k + 1))
    start0 = F.col("_n") - F.lit(k) * t
    fold = F.floor(F.try_divide(pos - start0, t))
    val_fold = F.when((t > 0) & (pos >= start0), fold.cast("int"))
    # the first fold whose validation block starts after this row
    first_train = F.when(pos < start0, F.lit(0)).otherwise(F.when(fold + 1 < k, (fold + 1).cast("int")))
    return (ranked.withColumn(position, pos.cast("long"))
            .withColumn("val_fold", val_fold)
            .withColumn("first_train_fold", first_train.cast("int"))
            .drop("_pos1", "_n"))
