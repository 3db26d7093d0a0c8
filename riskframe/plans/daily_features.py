"""The daily deposit feature table and the calendar jobs around it.

The feature table holds, per active account and population date, the number
and total amount of the account's deposits in the trailing window. It is built
incrementally: each run picks the population dates the table still lacks (plus
an optional re-run tail), computes all of them in one plan and replaces exactly
those date partitions, so re-running is safe and an interrupted run is finished
by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions import dates as D
from riskframe.operators.temporal import daily_totals, dates_to_run, lookback_features
from riskframe.session import cut_lineage
from riskframe.sources.catalog_tables import overwrite_partitions, scratch_database, table_exists
from riskframe.tables import deposits, latest_version, read_table

FEATURE_COLUMNS = ["feature_date", "account_id", "num_deposits_30d", "total_deposit_amount_30d"]


def deposit_window_features(population: DataFrame, deps: DataFrame, dates: DataFrame,
                            lookback_days: int = 30) -> DataFrame:
    """Features for the given dates: active accounts (null is not active, repeats once)
    with count and sum of their deposits posted in ``(d - lookback, d]``."""
    active = (population.filter(F.col("is_active") == F.lit(True))
              .select(F.col("population_date").alias("feature_date"), "account_id")
              .join(dates.select("feature_date"), "feature_date", "left_semi").distinct())
    daily = daily_totals(deps, "account_id", "post_date", "deposit_amount")
    out = lookback_features(active, daily, "account_id", "feature_date", "post_date", lookback_days,
                            "num_deposits_30d", "total_deposit_amount_30d")
    return out.select(*FEATURE_COLUMNS)


def backfill_deposit_features(population: DataFrame, deps: DataFrame, table: str,
                              earliest: str, today: str, max_daily_lag_days: int = 1,
                              rerun_last_n_days: int = 0, lookback_days: int = 30) -> None:
    """Bring the date-partitioned feature table up to date in one write.

    Only pending dates are computed and only their partitions are replaced;
    a date whose population has no active account writes nothing.
    """
    spark = population.sparkSession
    existing = spark.table(table) if table_exists(spark, table) else None
    pending = dates_to_run(population, "population_date", existing, "feature_date", earliest, today,
                           max_daily_lag_days, rerun_last_n_days)
    pending = cut_lineage(pending)
    span = pending.agg(F.min("feature_date").alias("first"), F.max("feature_date").alias("last")).first()
    if span["first"] is None:
        pending, span = pending.limit(0), {"first": today, "last": today}
    recent = deps.filter(F.col("post_date").between(F.date_sub(F.lit(span["first"]).cast("date"), lookback_days - 1), F.lit(span["last"])))
    features = deposit_window_features(population, recent, pending, lookback_days)
    overwrite_partitions(features.hint("rebalance", "feature_date"), table, "feature_date")


def deposit_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily deposit feature table from empty and return it as written."""
    db = scratch_database(spark, "features")
    table = f"{db}.deposit_features"
    population = read_table(spark, data_dir, "population_daily", ["population_date", "account_id", "is_active"])
    deps = deposits(spark, data_dir, ["txn_id", "account_id", "post_date", "deposit_amount"])
    backfill_deposit_features(population, deps, table, earliest="2020-01-01", today="2025-01-02",
                              max_daily_lag_days=1, rerun_last_n_days=0, lookback_days=30)
    return spark.table(table).select(*FEATURE_COLUMNS)


def late_feature_keys(deliveries: DataFrame, run_lag_days: int, lookback_days: int) -> DataFrame:
    """Accounts and dates whose features a delivery may have changed after they were computed.

    The features of date d know what was loaded before d + ``run_lag_days``. A later delivery of a deposit can
    touch every date whose window holds any version of it. Deposits loaded in time give no rows.
    """
    last = F.max("loaded_at").over(Window.partitionBy("txn_id")).cast("date")
    until = F.least(F.date_add("post_date", lookback_days - 1), F.date_sub("_last", run_lag_days))
    late = (deliveries.select("txn_id", "account_id", "post_date", last.alias("_last"))
            .withColumn("_until", until).filter(F.col("_until") >= F.col("post_date")))
    return late.select("account_id", F.explode(F.sequence("post_date", "_until")).alias("feature_date")).distinct()


def restate_late_features(deliveries: DataFrame, table: str, run_lag_days: int = 2, lookback_days: int = 30) -> DataFrame:
    """Correct the stored features that late deliveries changed; return the old and new values of each.

    Only stored rows that a late delivery can touch are computed again, and only dates with a changed row are
    written. A second run finds nothing to correct.
    """
    spark = deliveries.sparkSession
    stored = spark.table(table).select(*FEATURE_COLUMNS)
    keys = ["feature_date", "account_id"]
    suspects = cut_lineage(stored.join(late_feature_keys(deliveries, run_lag_days, lookback_days), keys, "left_semi"))
    # the latest delivery decides the account, so it is chosen before accounts are
    deps = latest_version(deliveries, "txn_id", "loaded_at").join(suspects.select("account_id").distinct(), "account_id", "left_semi")
    fresh = lookback_features(suspects.select(*keys), daily_totals(deps, "account_id", "post_date", "deposit_amount"),
                              "account_id", "feature_date", "post_date", lookback_days, "_n", "_total")
    n, total = "num_deposits_30d", "total_deposit_amount_30d"
    changed = cut_lineage(
        suspects.join(fresh, keys).filter(~(F.col(n).eqNullSafe(F.col("_n")) & F.col(total).eqNullSafe(F.col("_total"))))
        .select(*keys, F.col(n).alias(f"old_{n}"), F.col("_n").alias(f"new_{n}"), F.col(total).alias(f"old_{total}"),
                F.col("_total").cast(stored.schema[total].dataType).alias(f"new_{total}")))
    rows = stored.join(changed.select("feature_date").distinct(), "feature_date", "left_semi").join(changed, keys, "left")
    hit = F.col(f"new_{n}").isNotNull()  # a count is never null
    corrected = rows.select(*keys, *[F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in (n, total)])
    overwrite_partitions(corrected, table, "feature_date")  # which are replaced once all is read and written
    return changed


def _features_sql(lookback: int, date_filter: str) -> str:
    return f"""
SELECT p.population_date AS feature_date, p.account_id,
  CAST(count(d.txn_id) AS BIGINT) AS num_deposits_30d,
  CAST(sum(d.deposit_amount) AS DECIMAL(28, 2)) AS total_deposit_amount_30d
FROM (SELECT DISTINCT population_date, account_id FROM population_daily
      WHERE is_active AND {date_filter}) p
LEFT JOIN (SELECT * FROM deposit_txns
           QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1) d
  ON d.account_id = p.account_id AND d.post_date > p.population_date - INTERVAL {lookback} DAY
     AND d.post_date <= p.population_date
GROUP BY 1, 2"""


DEPOSIT_FEATURE_BACKFILL_SQL = _features_sql(
    30, "population_date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01'")


# ---------------------------------------------------------------- calendar

def deposit_business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-day calendar over the span of deposit post dates."""
    posts = read_table(spark, data_dir, "deposit_txns", ["post_date"])
    lo = posts.select(F.min("post_date")).scalar()
    hi = posts.select(F.max("post_date")).scalar()
    span = posts.select(F.year(F.min("post_date")).alias("a"), F.year(F.max("post_date")).alias("b")).first()
    holidays = D.us_federal_holidays(spark, span["a"] - 1, span["b"] + 1)
    # whole months plus ten leading days, so month bounds and the first previous business day exist
    days = D.date_spine(spark, F.date_sub(F.trunc(lo, "month"), 10), F.last_day(hi), "cal_date")
    cal = D.business_calendar(days, holidays, "cal_date")
    return cal.filter((F.col("cal_date") >= lo) & (F.col("cal_date") <= hi))


def daily_deposit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deposits per post date on a complete 2023-2024 date spine (zero when none)."""
    posts = read_table(spark, data_dir, "deposit_txns", ["txn_id", "post_date"])
    counts = posts.groupBy("post_date").agg(F.count_distinct("txn_id").alias("deposits"))
    spine = D.date_spine(spark, "2023-01-01", "2024-12-31", "day")
    return spine.join(counts, spine["day"] == counts["post_date"], "left") \
        .select("day", F.coalesce("deposits", F.lit(0)).cast("long").alias("deposits"))


DAILY_DEPOSIT_COUNTS_SQL = """
SELECT CAST(s.day AS DATE) AS day, CAST(count(DISTINCT t.txn_id) AS BIGINT) AS deposits
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day) s
LEFT JOIN deposit_txns t ON t.post_date = CAST(s.day AS DATE)
GROUP BY 1
"""


def account_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and current month bounds of each account's open date."""
    a = read_table(spark, data_dir, "accounts", ["account_id", "open_date"])
    return a.select("account_id", "open_date", *[c.alias(n) for n, c in D.month_bounds("open_date").items()])


ACCOUNT_MONTH_BOUNDS_SQL = """
SELECT account_id, open_date,
  CAST(date_trunc('month', open_date) - INTERVAL 1 MONTH AS DATE) AS prev_month_start,
  CAST(date_trunc('month', open_date) - INTERVAL 1 DAY AS DATE) AS prev_month_end,
  CAST(date_trunc('month', open_date) AS DATE) AS month_start,
  last_day(open_date) AS month_end
FROM accounts
"""


def post_date_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter start and end of each distinct post date."""
    d = read_table(spark, data_dir, "deposit_txns", ["post_date"]).distinct()
    return d.select("post_date", *[c.alias(n) for n, c in D.quarter_bounds("post_date").items()])


POST_DATE_QUARTERS_SQL = """
SELECT DISTINCT post_date, CAST(date_trunc('quarter', post_date) AS DATE) AS quarter_start,
  CAST(date_trunc('quarter', post_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM deposit_txns
"""


def account_months_on_book(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Calendar and elapsed months on book up to the earlier of close date and ``as_of``."""
    a = read_table(spark, data_dir, "accounts", ["account_id", "open_date", "close_date"])
    end = F.least(F.col("close_date"), F.lit(as_of).cast("date"))
    return a.select("account_id", "open_date", end.alias("end_date")).select(
        "account_id", "open_date", "end_date",
        D.calendar_months("open_date", "end_date").alias("calendar_months"),
        D.elapsed_months("open_date", "end_date").alias("elapsed_months"))


ACCOUNT_MONTHS_ON_BOOK_SQL = """
WITH a AS (SELECT account_id, open_date,
             CASE WHEN close_date IS NULL THEN DATE '2024-12-31'
                  ELSE least(close_date, DATE '2024-12-31') END AS end_date FROM accounts),
m AS (SELECT *, CAST(12 * (year(end_date) - year(open_date)) + month(end_date) - month(open_date) AS INTEGER) AS cm
      FROM a)
SELECT account_id, open_date, end_date, cm AS calendar_months,
  CAST(CASE WHEN open_date + to_months(cm) > end_date THEN cm - 1 ELSE cm END AS INTEGER) AS elapsed_months
FROM m
"""


# ---------------------------------------------------------------- previous business day features

HOLIDAYS_2024 = ["2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19", "2024-07-04",
                 "2024-09-02", "2024-10-14", "2024-11-11", "2024-11-28", "2024-12-25"]


def join_prev_business_day(population: DataFrame, features: DataFrame, keys: list[str], pop_date: str,
                           feat_date: str, calendar: DataFrame, feature_cols: list[str],
                           suffix: str = "_prev") -> DataFrame:
    """Left join each population row to the features dated exactly its previous business day.

    ``calendar`` maps a date (``cal_date``) to ``prev_business_day``; it has one row
    per day of the span, so it is broadcast. A missing feature row gives nulls,
    with no fallback to an earlier day.
    """
    cal = F.broadcast(calendar.select(F.col("cal_date").alias("_d"), F.col("prev_business_day").alias("_prev")))
    with_prev = population.join(cal, F.to_date(F.col(pop_date)) == F.col("_d"), "left").drop("_d")
    f = features.select(*[F.col(k).alias(f"_f_{k}") for k in keys], F.to_date(F.col(feat_date)).alias("_fd"),
                        *[F.col(c).alias(f"{c}{suffix}") for c in feature_cols])
    cond = [F.col(k) == F.col(f"_f_{k}") for k in keys] + [F.col("_prev") == F.col("_fd")]
    out = with_prev.join(f, cond, "left")
    return out.select(*population.columns, *[f"{c}{suffix}" for c in feature_cols],
                      F.col("_fd").alias(f"{feat_date}{suffix}"))


def population_prev_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each population row with its account's deposit totals of the previous business day."""
    population = read_table(spark, data_dir, "population_daily", ["population_date", "account_id", "is_active"])
    deps = deposits(spark, data_dir, ["txn_id", "account_id", "post_date", "deposit_amount"])
    daily = deps.groupBy("account_id", F.col("post_date").alias("feature_date")).agg(
        F.count(F.lit(1)).alias("daily_deposits"), F.sum("deposit_amount").alias("daily_amount"))
    lo = population.select(F.min("population_date")).scalar()
    hi = population.select(F.max("population_date")).scalar()
    holidays = spark.createDataFrame([(h,) for h in HOLIDAYS_2024], "h string") \
        .select(F.col("h").cast("date").alias("holiday"))
    days = D.date_spine(spark, F.date_sub(lo, 15), hi, "cal_date")
    cal = D.business_calendar(days, holidays, "cal_date")
    return join_prev_business_day(population, daily, ["account_id"], "population_date", "feature_date", cal,
                                  ["daily_deposits", "daily_amount"])


POPULATION_PREV_DAY_FEATURES_SQL = f"""
WITH d AS (SELECT * FROM deposit_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
f AS (SELECT account_id, post_date, count(*) AS n, sum(deposit_amount) AS amt FROM d GROUP BY 1, 2),
h AS (SELECT CAST(unnest([{", ".join(f"'{h}'" for h in HOLIDAYS_2024)}]) AS DATE) AS h),
p AS (SELECT *, (SELECT max(CAST(x AS DATE)) FROM generate_series(population_date - INTERVAL 15 DAY,
                   population_date - INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
                 WHERE dayofweek(CAST(x AS DATE)) NOT IN (0, 6)
                   AND CAST(x AS DATE) NOT IN (SELECT h FROM h)) AS prev
      FROM population_daily)
SELECT p.population_date, p.account_id, p.is_active, CAST(f.n AS BIGINT) AS daily_deposits_prev,
  CAST(f.amt AS DECIMAL(28, 2)) AS daily_amount_prev, f.post_date AS feature_date_prev
FROM p LEFT JOIN f ON f.account_id = p.account_id AND f.post_date = p.prev
"""

US_HOLIDAYS_2023_2024 = ["2023-01-02", "2023-01-16", "2023-02-20", "2023-05-29", "2023-06-19", "2023-07-04",
                         "2023-09-04", "2023-10-09", "2023-11-10", "2023-11-23", "2023-12-25", *HOLIDAYS_2024]

DEPOSIT_BUSINESS_CALENDAR_SQL = f"""
WITH r AS (SELECT min(post_date) AS lo, max(post_date) AS hi FROM deposit_txns),
h AS (SELECT CAST(unnest([{", ".join(f"'{h}'" for h in US_HOLIDAYS_2023_2024)}]) AS DATE) AS h),
days AS (SELECT CAST(x AS DATE) AS d FROM r,
         generate_series(r.lo - INTERVAL 40 DAY, r.hi + INTERVAL 40 DAY, INTERVAL 1 DAY) t(x)),
f AS (SELECT d, d IN (SELECT h FROM h) AS is_holiday,
             dayofweek(d) NOT IN (0, 6) AND d NOT IN (SELECT h FROM h) AS bd FROM days),
c AS (SELECT d AS cal_date, is_holiday, bd AS is_business_day,
        max(CASE WHEN bd THEN d END) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          AS prev_business_day,
        min(CASE WHEN bd THEN d END) OVER (PARTITION BY date_trunc('month', d)) AS month_first_business_day,
        max(CASE WHEN bd THEN d END) OVER (PARTITION BY date_trunc('month', d)) AS month_last_business_day
      FROM f)
SELECT * FROM c WHERE cal_date BETWEEN (SELECT lo FROM r) AND (SELECT hi FROM r)
"""


def feature_row_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active accounts that have a feature row on each population date; a failed run shows as 0."""
    population = read_table(spark, data_dir, "population_daily", ["population_date", "account_id", "is_active"])
    features = read_table(spark, data_dir, "account_features_daily", ["feature_date", "account_id"])
    featured = features.select(F.col("feature_date").alias("population_date"), "account_id").distinct() \
        .withColumn("featured", F.lit(True))
    active = F.max(F.coalesce("is_active", F.lit(False))).alias("active")
    accounts = population.groupBy("population_date", "account_id").agg(active) \
        .join(featured, ["population_date", "account_id"], "left")
    counts = accounts.groupBy("population_date").agg(
        F.count_if("active").alias("active_accounts"),
        F.count_if(F.col("active") & F.col("featured")).alias("covered_accounts"))
    return counts.withColumn("coverage", F.try_divide("covered_accounts", "active_accounts"))


FEATURE_ROW_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT population_date, account_id FROM population_daily WHERE is_active),
c AS (SELECT population_date, count(*) AS active,
             count(*) FILTER (WHERE (population_date, account_id) IN (SELECT (feature_date, account_id) FROM account_features_daily)) AS covered
      FROM a GROUP BY 1)
SELECT d.population_date, coalesce(active, 0) AS active_accounts, coalesce(covered, 0) AS covered_accounts,
  covered / active AS coverage
FROM (SELECT DISTINCT population_date FROM population_daily) d LEFT JOIN c USING (population_date)
"""
