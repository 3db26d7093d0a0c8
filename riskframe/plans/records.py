"""Record-level jobs: JSON attribute bags, filters, set operations and layout alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import jsonops as J
from riskframe.operators import transform as X
from riskframe.tables import deposits, read_table

_DEPOSITS_SQL = """d AS (SELECT * FROM deposit_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1)"""


def _json_text_sql(obj: str, key: str) -> str:
    """DuckDB text of one top-level JSON value, the way a text map reads it."""
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type({obj}, {path}) IS NULL OR json_type({obj}, {path}) = 'NULL' THEN NULL "
            f"WHEN json_type({obj}, {path}) = 'VARCHAR' THEN {obj} ->> {path} "
            f"ELSE CAST({obj} -> {path} AS VARCHAR) END")


# ---------------------------------------------------------------- JSON

def deposit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deposit's JSON attributes expanded to one text column per key found in the feed.

    Keys may differ in case only. The result belongs to a case-sensitive session of its own, so that it can be
    written with all of them; whoever reads such files needs ``spark.sql.caseSensitive`` too.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    d = deposits(own, data_dir, ["txn_id", "attrs"])
    keys = J.json_keys(d, "attrs")
    return J.json_to_columns(d.select("txn_id", "attrs"), "attrs", keys).drop("attrs")


ATTR_KEYS = ["IP_RISK", "dev_age_d", "geo", "ip_risk", "memo", "ref"]

DEPOSIT_ATTRIBUTES_SQL = f"""
WITH {_DEPOSITS_SQL},
j AS (SELECT txn_id, CASE WHEN attrs IS NOT NULL AND json_valid(attrs) AND json_type(attrs) = 'OBJECT'
                          THEN json(attrs) END AS o FROM d)
SELECT txn_id, {", ".join(f'{_json_text_sql("o", k)} AS "{k}"' for k in ATTR_KEYS)} FROM j
"""


def merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's profile updates merged in time order (later values win), one column per key."""
    u = read_table(spark, data_dir, "profile_updates", ["account_id", "update_id", "updated_at", "payload"])
    return J.merge_json_objects(u, "account_id", "payload", ["updated_at", "update_id"])


PROFILE_KEYS = ["addr_state", "address_state", "device", "email_domain", "employer", "income_band", "note",
                "phone_type"]

MERGED_PROFILES_SQL = f"""
WITH u AS (SELECT account_id, update_id, updated_at, json(payload) AS o FROM profile_updates
           WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
e AS (SELECT u.account_id, u.update_id, u.updated_at, je.key AS k,
             CASE WHEN je.type = 'NULL' THEN NULL WHEN je.type = 'VARCHAR' THEN je.value ->> '$'
                  ELSE CAST(je.value AS VARCHAR) END AS v
      FROM u, json_each(u.o) je),
l AS (SELECT account_id, k, v FROM e
      QUALIFY row_number() OVER (PARTITION BY account_id, k ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT a.account_id, {", ".join(f"(SELECT v FROM l WHERE l.account_id = a.account_id AND l.k = '{k}') AS {k}"
                                for k in PROFILE_KEYS)}
FROM (SELECT DISTINCT account_id FROM u) a
"""


def renamed_state_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payloads with ``addr_state`` renamed to ``address_state``."""
    u = read_table(spark, data_dir, "profile_updates", ["update_id", "payload"])
    return u.select("update_id", J.rename_json_key("payload", "addr_state", "address_state").alias("payload"))


PROFILE_SHAPE = T.StructType([
    T.StructField("email_domain", T.StringType()), T.StructField("phone_type", T.StringType()),
    T.StructField("device", T.StructType([T.StructField("os", T.StringType()),
                                          T.StructField("age_d", T.LongType())]))])


def prefixed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payloads read with a fixed shape and every field name prefixed ``p_``."""
    u = read_table(spark, data_dir, "profile_updates", ["update_id", "payload"])
    parsed = F.when(J.as_text_map("payload").isNotNull(), F.from_json("payload", PROFILE_SHAPE))
    return u.select("update_id", J.prefix_keys(parsed, PROFILE_SHAPE, "p_").alias("profile"))


def history_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and status histories stacked on account and time, other columns packed as JSON."""
    frames = {name: read_table(spark, data_dir, name) for name in ["rate_history", "status_history"]}
    return J.stack_with_extras(frames, ["account_id", "recorded_at"])


# ---------------------------------------------------------------- filters

LARGE_MOBILE = "deposit_amount > 10000 AND channel = 'MOBILE_RDC'"


def large_mobile_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries matching a user condition (large mobile deposits), repeats included."""
    d = read_table(spark, data_dir, "deposit_txns", ["txn_id", "loaded_at", "deposit_amount", "channel"])
    return X.filter_rows(d, LARGE_MOBILE)


LARGE_MOBILE_DEPOSITS_SQL = f"""
SELECT txn_id, loaded_at, deposit_amount, channel FROM deposit_txns WHERE {LARGE_MOBILE}
"""

RISKY_CATEGORIES = ["CRYPTO_EXCHANGE", "PAWN", "CASINO"]


def risky_category_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose merchant category is one of the chosen risky ones."""
    d = read_table(spark, data_dir, "deposit_txns", ["txn_id", "loaded_at", "merchant_category"])
    return X.filter_in(d, "merchant_category", RISKY_CATEGORIES)


def merchant_category_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct merchant categories, null included, offered for picking."""
    d = read_table(spark, data_dir, "deposit_txns", ["merchant_category"])
    return X.distinct_values(d, "merchant_category")


RISKY_CATEGORY_DELIVERIES_SQL = """
SELECT txn_id, loaded_at, merchant_category FROM deposit_txns
WHERE merchant_category IN ('CRYPTO_EXCHANGE', 'PAWN', 'CASINO')
"""


def accounts_matching_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts where any column mentions Texas or California, ignoring case."""
    a = read_table(spark, data_dir, "accounts")
    return X.search_rows(a, "texas|calif").select("account_id", "state")


ACCOUNTS_MATCHING_STATES_SQL = """
SELECT account_id, state FROM accounts
WHERE regexp_matches(concat_ws(chr(1), first_name, last_name, state, segment, product_code, branch_code,
                                country, status, raw_income), '(?i)texas|calif')
"""


# ---------------------------------------------------------------- set operations and layout

def june_deliveries_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of June-posted and June-loaded deliveries."""
    cols = ["txn_id", "loaded_at", "post_date", "deposit_amount"]
    d = read_table(spark, data_dir, "deposit_txns", cols)
    posted = d.filter(F.col("post_date").between(F.lit("2024-06-01").cast("date"), F.lit("2024-06-30").cast("date")))
    loaded = d.filter((F.col("loaded_at") >= F.lit("2024-06-01").cast("timestamp_ntz"))
                      & (F.col("loaded_at") < F.lit("2024-07-01").cast("timestamp_ntz")))
    return X.stack_distinct(posted, loaded)


JUNE_DELIVERIES_UNION_SQL = """
SELECT txn_id, loaded_at, post_date, deposit_amount FROM deposit_txns
WHERE post_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
UNION
SELECT txn_id, loaded_at, post_date, deposit_amount FROM deposit_txns
WHERE loaded_at >= TIMESTAMP '2024-06-01' AND loaded_at < TIMESTAMP '2024-07-01'
"""


def annotations_in_baseline_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotations flattened and ordered like the older layout; note merges content and author."""
    corners = ["x0", "y0", "x1", "y1"]
    return X.align_to_layout(read_table(spark, data_dir, "page_annotations"), ["doc_id", "page", "seq", "type", "note", *corners],
                             merges={"note": ["content", "author"]} | {c: [f"rect.{c}"] for c in corners}, fills={"note": ""})


ANNOTATIONS_IN_BASELINE_LAYOUT_SQL = """
SELECT doc_id, page, seq, type, coalesce(content, author, '') AS note, rect.x0, rect.y0, rect.x1, rect.y1
FROM page_annotations
"""


PROFILE_LAYOUT = ["account_id", "update_id", "updated_at", "email_domain", "phone_type", "address_state", "employer", "income_band"]


def profiles_in_legacy_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON profile updates as rows of the flat table that they replaced, so that both can be compared.

    ``address_state`` falls back to its older name ``addr_state``; an income band that is no whole number is 0.
    """
    updates = read_table(spark, data_dir, "profile_updates", ["account_id", "update_id", "updated_at", "payload"])
    flat = J.json_to_columns(updates, "payload", [*PROFILE_LAYOUT[3:], "addr_state"])
    whole = F.when(F.col("income_band").rlike("^[+-]?[0-9]+$"), F.col("income_band").try_cast("int"))
    return X.align_to_layout(flat.withColumn("income_band", whole), PROFILE_LAYOUT,
                             merges={"address_state": ["address_state", "addr_state"]}, fills={"income_band": 0})


PROFILES_IN_LEGACY_LAYOUT_SQL = f"""
WITH j AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                          THEN json(payload) END AS o FROM profile_updates)
SELECT account_id, update_id, updated_at, {_json_text_sql("o", "email_domain")} AS email_domain,
  {_json_text_sql("o", "phone_type")} AS phone_type,
  coalesce({_json_text_sql("o", "address_state")}, {_json_text_sql("o", "addr_state")}) AS address_state,
  {_json_text_sql("o", "employer")} AS employer,
  coalesce(CASE WHEN regexp_full_match({_json_text_sql("o", "income_band")}, '[+-]?[0-9]+')
                THEN TRY_CAST({_json_text_sql("o", "income_band")} AS INTEGER) END, 0) AS income_band
FROM j
"""


def income_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-numeric text found in the typed income column of accounts."""
    a = read_table(spark, data_dir, "accounts", ["raw_income"])
    return X.non_numeric_cells(a, ["raw_income"])


INCOME_TEXT_AUDIT_SQL = """
WITH b AS (SELECT raw_income AS v FROM accounts WHERE raw_income IS NOT NULL
           AND NOT regexp_full_match(trim(raw_income), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT 'raw_income' AS column_name, CAST(count(*) AS BIGINT) AS bad_rows,
  CAST(count(DISTINCT v) AS BIGINT) AS distinct_bad,
  coalesce((SELECT list_sort(list(v)) FROM (SELECT DISTINCT v FROM b ORDER BY v LIMIT 5)), []::VARCHAR[]) AS samples
FROM b
"""


# ---------------------------------------------------------------- scans, stacking and column helpers

def read_source(spark: SparkSession, table_or_path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table or a Parquet path, pruned to ``columns`` at the scan."""
    if "/" in table_or_path or table_or_path.endswith(".parquet"):
        df = spark.read.parquet(table_or_path)
    else:
        df = spark.table(table_or_path)
    return df.select(*columns) if columns else df


def account_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts read with a column list, so only those columns leave the files."""
    return read_source(spark, f"{data_dir.rstrip('/')}/accounts.parquet", ["account_id", "state", "segment", "status"])


ACCOUNT_SCAN_SQL = "SELECT account_id, state, segment, status FROM accounts"


def stacked_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and status histories appended by column name; columns one table lacks are null."""
    rates = read_table(spark, data_dir, "rate_history")
    status = read_table(spark, data_dir, "status_history")
    return X.stack(rates, status)


STACKED_HISTORIES_SQL = """
SELECT account_id, effective_dt, rate, recorded_at, NULL::DATE AS status_eff_dt, NULL::VARCHAR AS status,
  NULL::VARCHAR AS source_system FROM rate_history
UNION ALL
SELECT account_id, NULL, NULL, recorded_at, status_eff_dt, status, source_system FROM status_history
"""


def base_amounts_as_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged base amounts normalised to money: 18 digits with 2 decimals."""
    s = read_table(spark, data_dir, "score_log", ["score_id", "amount_base"])
    return s.select("score_id", F.col("amount_base").cast("decimal(18,2)").alias("amount_base"))


BASE_AMOUNTS_AS_MONEY_SQL = "SELECT score_id, CAST(amount_base AS DECIMAL(18, 2)) AS amount_base FROM score_log"


def delivery_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, the earliest and latest of its posting and loading times, nulls skipped."""
    d = read_table(spark, data_dir, "deposit_txns", ["txn_id", "posted_at", "loaded_at"])
    return d.select("txn_id", F.least("posted_at", "loaded_at").alias("first_seen_at"),
                    F.greatest("posted_at", "loaded_at").alias("last_seen_at"))


DELIVERY_TIME_BOUNDS_SQL = """
SELECT txn_id, least(posted_at, loaded_at) AS first_seen_at, greatest(posted_at, loaded_at) AS last_seen_at
FROM deposit_txns
"""
