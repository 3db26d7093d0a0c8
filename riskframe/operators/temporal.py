"""Point-in-time joins over effective-dated histories and daily feature windows.

Histories are turned into half-open validity intervals ``[valid_from, valid_to)``
with a window over each key's few history rows; deposits then join them with an
equi-join on the key plus a range condition. Because the intervals of a key do
not overlap, every left row matches at most one interval, and a hot key on the
left side (a clearing account) is handled by AQE's skew-join split instead of
landing in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.tables import latest_version

OPEN_END = "9999-12-31"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def validity_intervals(history: DataFrame, keys: str | Sequence[str], date_col: str,
                       valid_to: str = "valid_to", open_end: str | None = OPEN_END) -> DataFrame:
    """Close each history row at the key's next later effective date.

    Rows with a null key or date are dropped. Rows sharing a key and date get the
    same ``valid_to``; the current row gets ``open_end`` (null when None).
    """
    ks = _keys(keys)
    clean = history.filter(F.col(date_col).isNotNull())
    for k in ks:
        clean = clean.filter(F.col(k).isNotNull())
    day = F.unix_date(F.col(date_col))
    later = Window.partitionBy(*ks).orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.col(date_col)).over(later)
    if open_end is not None:
        nxt = F.coalesce(nxt, F.lit(open_end).cast("date"))
    return clean.withColumn(valid_to, nxt)


def asof_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str], left_date: str,
              right_date: str, value_cols: Sequence[str], allow_same_day: bool = True,
              tie_break: Sequence[Column] = (), tie_cols: Sequence[str] = (),
              date_alias: str | None = None, parts: int = 4) -> DataFrame:
    """Left join each left row to the right row in force at its date.

    The match is the right row of the same key with the greatest date ``<=`` the
    left date (``<`` when ``allow_same_day`` is False). Several right rows on one
    date are reduced first by ``tie_break`` (the first in that order wins), which
    may use the right-side columns named in ``tie_cols``. The
    chosen right row is taken whole, so a null value is never filled from an
    older row. Unmatched left rows keep null values; null keys never match.
    A key's left rows are dealt over ``parts`` by date and each interval is repeated for all of them,
    which gives both sides a shuffle right below the join, so that Spark can split a hot key further.
    Output: the left columns, then ``value_cols`` (suffixed ``_right`` when a left
    column has the same name), then the right date under ``date_alias`` (omitted when None).
    """
    ks = _keys(keys)
    extra = [c for c in tie_cols if c not in {*ks, right_date, *value_cols}]
    # one shuffle by key serves both the same-date reduction and the next-date window
    picked = right.select(*ks, right_date, *value_cols, *extra).repartition(*ks)
    picked = latest_version(picked.withColumn("_one", F.lit(1)), [*ks, right_date], "_one",
                            tie_break=tie_break).drop("_one")
    # after the reduction each (key, date) is unique, so the next row's date closes the interval;
    # lead() also serves timestamps
    nxt = F.lead(right_date).over(Window.partitionBy(*ks).orderBy(right_date))
    intervals = picked.filter(F.col(right_date).isNotNull()).withColumn("_valid_to", nxt)
    for k in ks:
        intervals = intervals.filter(F.col(k).isNotNull())
    r = intervals.select(*[F.col(k).alias(f"_r_{k}") for k in ks],
                         F.col(right_date).alias("_r_from"), F.col("_valid_to").alias("_r_to"),
                         *[F.col(c).alias(f"_r_v_{c}") for c in value_cols],
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_r_part"))
    d = F.col(left_date)
    if allow_same_day:
        in_force = (F.col("_r_from") <= d) & (F.col("_r_to").isNull() | (d < F.col("_r_to")))
    else:
        in_force = (F.col("_r_from") < d) & (F.col("_r_to").isNull() | (d <= F.col("_r_to")))
    part = F.pmod(F.hash(d), F.lit(parts))
    cond = [F.col(k) == F.col(f"_r_{k}") for k in ks] + [part == F.col("_r_part"), in_force]
    out = left.join(r, cond, "left")
    # a right-side value named like a left column keeps the left one and gets a suffix
    select = [*[F.col(c) for c in left.columns],
              *[F.col(f"_r_v_{c}").alias(c if c not in left.columns else f"{c}_right") for c in value_cols]]
    if date_alias:
        select.append(F.col("_r_from").alias(date_alias))
    return out.select(*select)



def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: str,
                   tie_break: Sequence[Column] = ()) -> DataFrame:
    """Keep the newest row of each key by ``order``, ties broken by ``tie_break``."""
    return latest_version(df, _keys(keys), order, tie_break=tie_break)


def trailing_count(df: DataFrame, key: str, ts: str, seconds: int, out: str) -> DataFrame:
    """Count the key's other rows with ``ts`` in ``[ts - seconds, ts)``.

    Rows are cut into chunks of ``seconds`` per key and each row is also sent to
    the next chunk as context, so the window runs per (key, chunk): a hot key is
    spread over many tasks and every row is copied only twice. Context rows are placed
    ``seconds`` later, where they leave the count, so that running sums give it. A frame
    that slides would be counted anew for every row.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              F.col(ts).cast("timestamp_ntz"))
    width = seconds * 1_000_000
    staged = df.withColumn("_us", micros).withColumn("_chunk", F.floor(F.col("_us") / F.lit(width)))
    own = staged.withColumn("_own", F.lit(True))
    ctx = staged.select(key, (F.col("_us") + width).alias("_us"), (F.col("_chunk") + 1).alias("_chunk")).withColumn("_own", F.lit(False))
    both = own.unionByName(ctx, allowMissingColumns=True)
    chunk = Window.partitionBy(key, "_chunk")
    before = chunk.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("_own"), 1).otherwise(-1)
    counted = both.withColumn(out, F.count_if(~F.col("_own")).over(chunk) + F.coalesce(F.sum(change).over(before), F.lit(0)))
    return counted.filter(F.col("_own")).drop("_us", "_chunk", "_own")


def daily_totals(txns: DataFrame, key: str, date_col: str, amount: str) -> DataFrame:
    """Per key and day: deposit count and the sum of non-null amounts."""
    return txns.groupBy(key, date_col).agg(F.count(F.lit(1)).alias("_day_n"),
                                           F.sum(amount).alias("_day_amt"))


def lookback_features(population: DataFrame, daily: DataFrame, key: str, pop_date: str,
                      daily_date: str, lookback_days: int, count_col: str, sum_col: str) -> DataFrame:
    """For each population (key, date), totals of daily rows dated in ``(date - N, date]``.

    Daily rows are per key and day, so a key contributes at most one row a day
    and the per-key window stays small even for a hot account. Keys with no
    deposits in the window get count 0 and a null sum.
    """
    p = population.select(F.col(key), F.col(pop_date).alias("_d"), F.lit(True).alias("_pop"),
                          F.lit(None).cast("bigint").alias("_day_n"),
                          F.lit(None).cast(daily.schema["_day_amt"].dataType).alias("_day_amt"))
    d = daily.select(F.col(key), F.col(daily_date).alias("_d"), F.lit(False).alias("_pop"),
                     "_day_n", "_day_amt")
    w = (Window.partitionBy(key).orderBy(F.unix_date("_d"))
         .rangeBetween(-(lookback_days - 1), 0))
    both = p.unionByName(d)
    out = both.select(key, "_d", "_pop",
                      F.coalesce(F.sum("_day_n").over(w), F.lit(0)).cast("bigint").alias(count_col),
                      F.sum("_day_amt").over(w).cast(daily.schema["_day_amt"].dataType).alias(sum_col))
    return out.filter(F.col("_pop")).withColumnRenamed("_d", pop_date).drop("_pop")


def dates_to_run(population: DataFrame, pop_date: str, existing: DataFrame | None,
                 feat_date: str, earliest: str, today: str, max_daily_lag_days: int = 1,
                 rerun_last_n_days: int = 0) -> DataFrame:
    """Population dates in ``[earliest, today - lag]`` missing from the feature table,
    plus, when ``rerun_last_n_days > 0``, those on or after ``end - (n - 1)``."""
    end = F.date_sub(F.lit(today).cast("date"), max_daily_lag_days)
    cand = (population.select(F.col(pop_date).alias("feature_date")).distinct()
            .filter((F.col("feature_date") >= F.lit(earliest).cast("date"))
                    & (F.col("feature_date") <= end)))
    if existing is None:
        return cand
    done = existing.select(F.col(feat_date).alias("feature_date")).distinct()
    missing = cand.join(done, "feature_date", "left_anti")
    if rerun_last_n_days > 0:
        tail = cand.filter(F.col("feature_date") >= F.date_sub(end, rerun_last_n_days - 1))
        return missing.unionByName(tail).distinct()
    return missing
