"""Point-in-time jobs over the deposit feed and its effective-dated histories.

Each function takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the raw tables and serve as executable specifications in tests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.temporal import asof_join, latest_per_key, trailing_count, validity_intervals
from riskframe.session import cut_lineage
from riskframe.tables import deposits, read_table



def _newest_first(value: str):
    """Among history rows on one date: latest recorded_at, then the larger value, null last."""
    return [F.col("recorded_at").desc(), F.col(value).desc_nulls_last()]


def deposit_rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deposit with the account's interest-rate row in force on its post date."""
    left = deposits(spark, data_dir, ["txn_id", "account_id", "post_date"])
    rates = read_table(spark, data_dir, "rate_history", ["account_id", "effective_dt", "rate", "recorded_at"])
    return asof_join(left, rates, "account_id", "post_date", "effective_dt", ["rate"],
                     tie_break=_newest_first("rate"), tie_cols=["recorded_at"], date_alias="rate_effective_dt")


DEPOSIT_RATE_ASOF_SQL = """
WITH d AS (
  SELECT txn_id, account_id, post_date FROM deposit_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
m AS (
  SELECT d.txn_id, r.rate, r.effective_dt,
         row_number() OVER (PARTITION BY d.txn_id
                            ORDER BY r.effective_dt DESC, r.recorded_at DESC, r.rate DESC NULLS LAST) AS rn
  FROM d JOIN rate_history r
    ON d.account_id = r.account_id AND r.effective_dt IS NOT NULL AND r.effective_dt <= d.post_date)
SELECT d.txn_id, d.account_id, d.post_date, m.rate, m.effective_dt AS rate_effective_dt
FROM d LEFT JOIN m ON d.txn_id = m.txn_id AND m.rn = 1
"""


def deposit_histories_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deposit with the rate row and the status row valid at its post date."""
    left = deposits(spark, data_dir, ["txn_id", "account_id", "post_date"])
    rates = read_table(spark, data_dir, "rate_history", ["account_id", "effective_dt", "rate", "recorded_at"])
    status = read_table(spark, data_dir, "status_history",
                        ["account_id", "status_eff_dt", "status", "recorded_at"])
    out = asof_join(left, rates, "account_id", "post_date", "effective_dt", ["rate"],
                    tie_break=_newest_first("rate"), tie_cols=["recorded_at"], date_alias="rate_effective_dt")
    out = asof_join(out, status, "account_id", "post_date", "status_eff_dt", ["status"],
                    tie_break=_newest_first("status"), tie_cols=["recorded_at"], date_alias="status_eff_dt")
    return out.select("txn_id", "post_date", "rate", "rate_effective_dt", "status", "status_eff_dt")


DEPOSIT_HISTORIES_ASOF_SQL = """
WITH d AS (
  SELECT txn_id, account_id, post_date FROM deposit_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
r AS (
  SELECT d.txn_id, h.rate, h.effective_dt,
         row_number() OVER (PARTITION BY d.txn_id
                            ORDER BY h.effective_dt DESC, h.recorded_at DESC, h.rate DESC NULLS LAST) AS rn
  FROM d JOIN rate_history h
    ON d.account_id = h.account_id AND h.effective_dt IS NOT NULL AND h.effective_dt <= d.post_date),
s AS (
  SELECT d.txn_id, h.status, h.status_eff_dt,
         row_number() OVER (PARTITION BY d.txn_id
                            ORDER BY h.status_eff_dt DESC, h.recorded_at DESC, h.status DESC NULLS LAST) AS rn
  FROM d JOIN status_history h
    ON d.account_id = h.account_id AND h.status_eff_dt IS NOT NULL AND h.status_eff_dt <= d.post_date)
SELECT d.txn_id, d.post_date, r.rate, r.effective_dt AS rate_effective_dt, s.status, s.status_eff_dt
FROM d LEFT JOIN r ON d.txn_id = r.txn_id AND r.rn = 1
       LEFT JOIN s ON d.txn_id = s.txn_id AND s.rn = 1
"""


def rate_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate history rows closed at the account's next effective date (or 9999-12-31)."""
    rates = read_table(spark, data_dir, "rate_history", ["account_id", "effective_dt", "recorded_at", "rate"])
    return validity_intervals(rates, "account_id", "effective_dt")


RATE_VALIDITY_SQL = """
SELECT h.account_id, h.effective_dt, h.recorded_at, h.rate,
       coalesce((SELECT min(n.effective_dt) FROM rate_history n
                 WHERE n.account_id = h.account_id AND n.effective_dt > h.effective_dt),
                DATE '9999-12-31') AS valid_to
FROM rate_history h WHERE h.effective_dt IS NOT NULL AND h.account_id IS NOT NULL
"""


def latest_profile_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest profile update of each account (ties on time go to the larger update_id)."""
    updates = read_table(spark, data_dir, "profile_updates", ["account_id", "update_id", "updated_at", "payload"])
    return latest_per_key(updates, "account_id", "updated_at", tie_break=[F.col("update_id").desc()])


LATEST_PROFILE_UPDATE_SQL = """
SELECT account_id, update_id, updated_at, payload FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, update_id DESC) = 1
"""


def point_in_time_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled deposits with only the facts known at their time.

    Rate and status in force at the post date, the income band of the profile
    merged from updates made up to the posting time, and the number of the
    account's other deposits posted in the previous 30 days.
    """
    # the reduced feed feeds four branches: reduce it once and keep it
    all_deps = cut_lineage(deposits(spark, data_dir, ["txn_id", "account_id", "post_date", "posted_at",
                                                      "deposit_amount", "label"]))
    prior = trailing_count(all_deps.select("txn_id", "account_id", "posted_at"),
                           "account_id", "posted_at", 30 * 86400, "prior_deposits_30d")
    labelled = all_deps.filter(F.col("label").isNotNull())
    rates = read_table(spark, data_dir, "rate_history", ["account_id", "effective_dt", "rate", "recorded_at"])
    status = read_table(spark, data_dir, "status_history",
                        ["account_id", "status_eff_dt", "status", "recorded_at"])
    out = asof_join(labelled, rates, "account_id", "post_date", "effective_dt", ["rate"],
                    tie_break=_newest_first("rate"), tie_cols=["recorded_at"])
    out = asof_join(out, status, "account_id", "post_date", "status_eff_dt", ["status"],
                    tie_break=_newest_first("status"), tie_cols=["recorded_at"])
    income = _income_band_known_at(spark, data_dir, labelled)
    out = out.join(income, "txn_id", "left").join(prior.select("txn_id", "prior_deposits_30d"), "txn_id", "left")
    return out.select("txn_id", "post_date", "label", "deposit_amount", "rate", "status",
                      "income_band", "prior_deposits_30d")


def _income_band_known_at(spark: SparkSession, data_dir: str, deps: DataFrame) -> DataFrame:
    """Per deposit, ``income_band`` of the profile merged from updates up to ``posted_at``.

    The merge keeps, for the key, the value of the last update carrying it, so
    only that one key has to be tracked: each update contributes at most one
    (time, value) row, and the as-of step picks the last such row at or before
    the deposit's posting time.
    """
    updates = read_table(spark, data_dir, "profile_updates", ["account_id", "update_id", "updated_at", "payload"])
    parsed = updates.withColumn("_m", F.from_json("payload", "map<string,string>"))
    carrying = parsed.filter(F.map_contains_key("_m", F.lit("income_band")) == F.lit(True)) \
        .select("account_id", "update_id", "updated_at", F.element_at("_m", "income_band").alias("income_band"))
    known = asof_join(deps.select("txn_id", "account_id", "posted_at"), carrying, "account_id",
                      "posted_at", "updated_at", ["income_band"],
                      tie_break=[F.col("update_id").desc()], tie_cols=["update_id"])
    return known.select("txn_id", "income_band")


POINT_IN_TIME_TRAINING_ROWS_SQL = """
WITH a AS (
  SELECT * FROM deposit_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT * FROM a WHERE label IS NOT NULL),
r AS (
  SELECT d.txn_id, h.rate,
         row_number() OVER (PARTITION BY d.txn_id
                            ORDER BY h.effective_dt DESC, h.recorded_at DESC, h.rate DESC NULLS LAST) AS rn
  FROM d JOIN rate_history h
    ON d.account_id = h.account_id AND h.effective_dt IS NOT NULL AND h.effective_dt <= d.post_date),
s AS (
  SELECT d.txn_id, h.status,
         row_number() OVER (PARTITION BY d.txn_id
                            ORDER BY h.status_eff_dt DESC, h.recorded_at DESC, h.status DESC NULLS LAST) AS rn
  FROM d JOIN status_history h
    ON d.account_id = h.account_id AND h.status_eff_dt IS NOT NULL AND h.status_eff_dt <= d.post_date),
u AS (
  SELECT account_id, update_id, updated_at, json(payload) AS j FROM profile_updates
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(json(payload)) = 'OBJECT'),
i AS (
  SELECT d.txn_id,
         CASE WHEN json_type(u.j, '$.income_band') = 'VARCHAR' THEN u.j ->> '$.income_band'
              ELSE CAST(u.j -> '$.income_band' AS VARCHAR) END AS income_band,
         json_type(u.j, '$.income_band') AS t,
         row_number() OVER (PARTITION BY d.txn_id ORDER BY u.updated_at DESC, u.update_id DESC) AS rn
  FROM d JOIN u ON u.account_id = d.account_id AND u.updated_at <= d.posted_at
  WHERE list_contains(json_keys(u.j), 'income_band')),
p AS (
  SELECT d.txn_id, count(o.txn_id) AS prior_deposits_30d
  FROM d LEFT JOIN a o ON o.account_id = d.account_id
     AND o.posted_at >= d.posted_at - INTERVAL 30 DAY AND o.posted_at < d.posted_at
  GROUP BY d.txn_id)
SELECT d.txn_id, d.post_date, d.label, d.deposit_amount, r.rate, s.status,
       CASE WHEN i.t = 'NULL' THEN NULL ELSE i.income_band END AS income_band,
       p.prior_deposits_30d
FROM d LEFT JOIN r ON d.txn_id = r.txn_id AND r.rn = 1
       LEFT JOIN s ON d.txn_id = s.txn_id AND s.rn = 1
       LEFT JOIN i ON d.txn_id = i.txn_id AND i.rn = 1
       LEFT JOIN p ON d.txn_id = p.txn_id
"""


# ---------------------------------------------------------------- one timeline of several histories

def merged_timeline(histories: Mapping[str, tuple[DataFrame, str]], key: str) -> DataFrame:
    """Merge effective-dated histories into gap-free periods in which no value changes.

    ``histories`` maps each value column to its history and that history's date column. Of rows on one
    date the latest ``recorded_at`` counts, then the larger value; rows without a date don't. A period
    runs from ``valid_from`` to the day before ``valid_to``; values are null before their history begins.
    """
    changes = None
    for value, (history, date) in histories.items():
        newest = F.max_by(F.struct(value), F.struct("recorded_at", F.col(value).isNotNull(), value)).alias(f"_{value}")
        own = history.filter(F.col(date).isNotNull()).groupBy(key, F.col(date).alias("valid_from")).agg(newest)
        changes = own if changes is None else changes.join(own, [key, "valid_from"], "full")
    past = Window.partitionBy(key).orderBy("valid_from")
    filled = changes.select(key, "valid_from", *[F.last(f"_{v}", ignorenulls=True).over(past)[v].alias(v) for v in histories])
    same = F.lag("valid_from").over(past).isNotNull()
    for v in histories:
        same &= F.col(v).eqNullSafe(F.lag(v).over(past))
    periods = filled.withColumn("_same", same).filter(~F.col("_same"))
    end = F.coalesce(F.lead("valid_from").over(past), F.lit("9999-12-31").cast("date"))
    return periods.select(key, "valid_from", end.alias("valid_to"), *histories)


def account_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and status of every account over time, so that other jobs need one point-in-time join for both."""
    return merged_timeline({"rate": (read_table(spark, data_dir, "rate_history"), "effective_dt"),
                            "status": (read_table(spark, data_dir, "status_history"), "status_eff_dt")}, "account_id")


ACCOUNT_STATE_TIMELINE_SQL = """
WITH r AS (SELECT account_id, effective_dt AS d, rate FROM rate_history WHERE effective_dt IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY account_id, effective_dt ORDER BY recorded_at DESC, rate DESC NULLS LAST) = 1),
s AS (SELECT account_id, status_eff_dt AS d, status FROM status_history WHERE status_eff_dt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY account_id, status_eff_dt ORDER BY recorded_at DESC, status DESC NULLS LAST) = 1),
p AS (SELECT account_id, d FROM r UNION SELECT account_id, d FROM s),
v AS (SELECT p.account_id, p.d,
        (SELECT rate FROM r WHERE r.account_id = p.account_id AND r.d <= p.d ORDER BY r.d DESC LIMIT 1) AS rate,
        (SELECT status FROM s WHERE s.account_id = p.account_id AND s.d <= p.d ORDER BY s.d DESC LIMIT 1) AS status FROM p),
c AS (SELECT * FROM v WINDOW w AS (PARTITION BY account_id ORDER BY d)
      QUALIFY row_number() OVER w = 1 OR rate IS DISTINCT FROM lag(rate) OVER w OR status IS DISTINCT FROM lag(status) OVER w)
SELECT account_id, d AS valid_from, coalesce(lead(d) OVER (PARTITION BY account_id ORDER BY d), DATE '9999-12-31') AS valid_to, rate, status
FROM c
"""
