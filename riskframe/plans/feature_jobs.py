"""Feature engineering jobs over deposits and accounts.

Deposits are always reduced to one row per ``txn_id`` (the latest-loaded
delivery) first. Fitted state is learned on the rows the job names (usually
deposits posted before 2024-07-01) and applied to the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import features as G
from riskframe.operators.feature_recipe import apply_recipe, fit_recipe
from riskframe.operators.metrics import bucket_by_edges, edges_for_join, exact_lower_quantile_edges, psi_table
from riskframe.operators.ranking import balance, downsample, stratified_split
from riskframe.plans.config_pipelines import load_config
from riskframe.session import cut_lineage
from riskframe.sources.catalog_tables import scratch_database, write_table
from riskframe.tables import deposits, plain_number, read_table

CHANNELS = ["BRANCH", "ATM", "MOBILE_RDC", "ACH", "WIRE", "ONLINE_XFER"]
HIT_TYPES = ["AUTH", "PRESENTMENT", "INTERNAL_TRANSFER", "REVERSAL", "ADJUSTMENT"]
ALLOWED_HIT_TYPES = ["AUTH", "PRESENTMENT", "INTERNAL_TRANSFER"]
TRAIN_END = "2024-07-01"

_DEPOSITS_SQL = """d AS (SELECT * FROM deposit_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1)"""


def _train(df: DataFrame) -> DataFrame:
    return df.filter(F.col("post_date") < F.lit(TRAIN_END).cast("date"))


# ---------------------------------------------------------------- category risk and groups

def merchant_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rate and absolute risk type per merchant category of labelled deposits."""
    d = deposits(spark, data_dir, ["txn_id", "merchant_category", "label"]).filter(F.col("label").isNotNull())
    return G.category_risk(d, "merchant_category", "label", min_n=1000, threshold=0.5) \
        .select("merchant_category", "n", "event_rate", "risk_type", "rare_pool_n")


MERCHANT_CATEGORY_RISK_SQL = f"""
WITH {_DEPOSITS_SQL},
c AS (SELECT merchant_category, count(*) AS n, avg(label) AS event_rate FROM d
      WHERE label IS NOT NULL GROUP BY 1),
t AS (SELECT *, CASE WHEN event_rate >= 0.5 AND n < 1000 THEN 'RARE_HIGH_RISK'
                     WHEN event_rate >= 0.5 THEN 'COMMON_HIGH_RISK' ELSE 'OTHER' END AS risk_type FROM c)
SELECT merchant_category, n, event_rate, risk_type,
  CAST((SELECT coalesce(sum(n), 0) FROM t WHERE risk_type = 'RARE_HIGH_RISK') AS BIGINT) AS rare_pool_n
FROM t
"""

_GROUPS_SQL = """
  SELECT cat, n, bad_rate, size_band, risk_bucket,
    CASE WHEN size_band = 'VERY_RARE' THEN 'GROUP_RARE_ULTRA'
         WHEN size_band = 'RARE' AND (base = 0 OR bad_rate / base >= 5) THEN 'GROUP_RARE_HIGH_RISK'
         WHEN size_band = 'RARE' THEN 'GROUP_RARE_OTHER'
         ELSE 'KEEP_' || risk_bucket END AS recommended_group
  FROM (
    SELECT *,
      CASE WHEN n < 20 THEN 'VERY_RARE' WHEN n < 100 THEN 'RARE' WHEN n < 1000 THEN 'MID_FREQ'
           ELSE 'COMMON' END AS size_band,
      CASE WHEN base = 0 THEN 'EXTREME' WHEN bad_rate IS NULL THEN 'BASE_OR_LOWER'
           WHEN bad_rate / base >= 20 THEN 'EXTREME' WHEN bad_rate / base >= 10 THEN 'VERY_HIGH'
           WHEN bad_rate / base >= 5 THEN 'HIGH' WHEN bad_rate / base >= 2 THEN 'MODERATE'
           WHEN bad_rate / base >= 1 THEN 'SLIGHT' ELSE 'BASE_OR_LOWER' END AS risk_bucket
    FROM (SELECT merchant_category AS cat, count(*) AS n, avg(label) AS bad_rate,
                 (SELECT avg(label) FROM {src}) AS base
          FROM {src} GROUP BY 1))"""


def merchant_category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size band, risk bucket and recommended group per merchant category of all deposits."""
    d = deposits(spark, data_dir, ["txn_id", "merchant_category", "label"])
    return G.category_groups(d, "merchant_category", "label")


MERCHANT_CATEGORY_GROUPS_SQL = f"""
WITH {_DEPOSITS_SQL}
{_GROUPS_SQL.format(src="d")}
"""


def merchant_groups_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deposit's merchant category mapped to the group learned on training deposits."""
    d = deposits(spark, data_dir, ["txn_id", "post_date", "merchant_category", "label"])
    groups = G.category_groups(_train(d), "merchant_category", "label")
    return G.apply_category_groups(d, groups, "merchant_category") \
        .select("txn_id", "merchant_category", "feature_risk_group")


MERCHANT_GROUPS_APPLIED_SQL = f"""
WITH {_DEPOSITS_SQL},
tr AS (SELECT * FROM d WHERE post_date < DATE '2024-07-01'),
g AS ({_GROUPS_SQL.format(src="tr")})
SELECT d.txn_id, d.merchant_category, coalesce(g.recommended_group, 'OTHER') AS feature_risk_group
FROM d LEFT JOIN g ON d.merchant_category = g.cat
"""


def top_merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deposit's merchant category if among the 5 most frequent, else OTHER."""
    d = deposits(spark, data_dir, ["txn_id", "merchant_category"])
    return G.top_k_categories(d, "merchant_category", 5, "category_top") \
        .select("txn_id", "merchant_category", "category_top")


TOP_MERCHANT_CATEGORIES_SQL = f"""
WITH {_DEPOSITS_SQL},
t AS (SELECT merchant_category FROM d WHERE merchant_category IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, merchant_category LIMIT 5)
SELECT d.txn_id, d.merchant_category,
  CASE WHEN d.merchant_category IN (SELECT merchant_category FROM t) THEN d.merchant_category
       ELSE 'OTHER' END AS category_top
FROM d
"""


def channel_geo_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of channel indicators and the geo bucket against the deposit label."""
    d = deposits(spark, data_dir, ["txn_id", "channel", "geo_bucket", "label"]).filter(F.col("label").isNotNull())
    channels = G.distinct_values(d, "channel")
    feats = {f"channel_{v}": (F.col("channel") == F.lit(v)).cast("int") for v in channels}
    feats["geo_bucket"] = F.col("geo_bucket")
    return G.chi_square(d, feats, "label").select("feature", "statistic", "dof", "p_value", "rank")


# ---------------------------------------------------------------- moments and flags

def deposit_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of deposit amount and label."""
    d = deposits(spark, data_dir, ["txn_id", "deposit_amount", "label"])
    cols = ["deposit_amount", "label"]
    agg = d.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in cols])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"),
                                        F.col(f"s_{c}").alias("stddev")) for c in cols]))
    return agg.select(rows.alias("r")).select("r.*")


DEPOSIT_MOMENTS_SQL = f"""
WITH {_DEPOSITS_SQL}
SELECT 'deposit_amount' AS column_name, avg(CAST(deposit_amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(deposit_amount AS DOUBLE)) AS stddev FROM d
UNION ALL
SELECT 'label', avg(CAST(label AS DOUBLE)), stddev_samp(CAST(label AS DOUBLE)) FROM d
"""


def amount_sigma_flags(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Flag 2024 deposits whose amount lies at least n standard deviations from the 2023 mean."""
    d = deposits(spark, data_dir, ["txn_id", "post_date", "deposit_amount"])
    base = d.filter(F.year("post_date") == 2023)
    x = F.col("deposit_amount").cast("double")
    mean = base.select(F.avg(x)).scalar()
    sd = base.select(F.stddev_samp(x)).scalar()
    flag = F.when(x.isNull() | sd.isNull() | (sd == 0), F.lit(None).cast("boolean")) \
        .otherwise(F.abs(x - mean) >= F.lit(n) * sd)
    return d.filter(F.year("post_date") == 2024).select("txn_id", "deposit_amount",
                                                         flag.alias(f"deposit_amount_{n}sd"))


AMOUNT_SIGMA_FLAGS_SQL = f"""
WITH {_DEPOSITS_SQL},
s AS (SELECT avg(CAST(deposit_amount AS DOUBLE)) AS m, stddev_samp(CAST(deposit_amount AS DOUBLE)) AS sd
      FROM d WHERE year(post_date) = 2023)
SELECT txn_id, deposit_amount,
  CASE WHEN deposit_amount IS NULL OR s.sd IS NULL OR s.sd = 0 THEN NULL
       ELSE abs(CAST(deposit_amount AS DOUBLE) - s.m) >= 3 * s.sd END AS deposit_amount_3sd
FROM d, s WHERE year(post_date) = 2024
"""


# ---------------------------------------------------------------- encoders

def deposit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel one-hot on the fixed channel list and device type on its learned values."""
    d = deposits(spark, data_dir, ["txn_id", "channel", "device_type"])
    devices = G.distinct_values(d, "device_type")
    return d.select("txn_id", *G.one_hot("channel", CHANNELS), *G.one_hot("device_type", devices))


def _one_hot_sql(col, values, mask=None):
    cond = f" AND NOT coalesce({mask}, false)" if mask else ""
    return ", ".join(f"CASE WHEN {col} = '{v}'{cond} THEN 1.0 ELSE 0.0 END AS {col}_{v}" for v in values)


DEPOSIT_ONE_HOT_SQL = f"""
WITH {_DEPOSITS_SQL}
SELECT txn_id, {_one_hot_sql("channel", CHANNELS)},
  {_one_hot_sql("device_type", ["android", "ios", "kiosk", "web"])}
FROM d
"""


def masked_channel_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel one-hot that is all zeros on reversal and adjustment hits."""
    d = deposits(spark, data_dir, ["txn_id", "channel", "hit_type"])
    mask = F.col("hit_type").isin("REVERSAL", "ADJUSTMENT")
    return d.select("txn_id", *G.one_hot("channel", CHANNELS, mask=mask))


MASKED_CHANNEL_ONE_HOT_SQL = f"""
WITH {_DEPOSITS_SQL}
SELECT txn_id, {_one_hot_sql("channel", CHANNELS, "hit_type IN ('REVERSAL', 'ADJUSTMENT')")} FROM d
"""


def merchant_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant category indexed by descending training frequency; unseen and null get the next index."""
    from pyspark.ml.feature import StringIndexer
    d = deposits(spark, data_dir, ["txn_id", "post_date", "merchant_category"])
    indexer = StringIndexer(inputCol="merchant_category", outputCol="_idx", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    model = indexer.fit(_train(d))
    return model.transform(d).select("txn_id", "merchant_category", F.col("_idx").cast("int").alias("category_index"))


MERCHANT_CATEGORY_INDEX_SQL = f"""
WITH {_DEPOSITS_SQL},
f AS (SELECT merchant_category, row_number() OVER (ORDER BY count(*) DESC, merchant_category) - 1 AS idx
      FROM d WHERE post_date < DATE '2024-07-01' AND merchant_category IS NOT NULL GROUP BY 1)
SELECT d.txn_id, d.merchant_category,
  CAST(coalesce(f.idx, (SELECT count(*) FROM f)) AS INTEGER) AS category_index
FROM d LEFT JOIN f ON d.merchant_category = f.merchant_category
"""


def channel_amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit amounts z-scored within channel, fitted before 2024-07-01, applied after."""
    d = deposits(spark, data_dir, ["txn_id", "post_date", "channel", "deposit_amount"])
    stats = G.group_scale_fit(_train(d), "channel", "deposit_amount")
    later = d.filter(F.col("post_date") >= F.lit(TRAIN_END).cast("date"))
    return G.group_scale_apply(later, stats, "channel", "deposit_amount", "amount_z") \
        .select("txn_id", "channel", "amount_z")


CHANNEL_AMOUNT_ZSCORES_SQL = f"""
WITH {_DEPOSITS_SQL},
s AS (SELECT channel, avg(CAST(deposit_amount AS DOUBLE)) AS m,
             CASE WHEN stddev_pop(CAST(deposit_amount AS DOUBLE)) = 0 THEN 1.0
                  ELSE stddev_pop(CAST(deposit_amount AS DOUBLE)) END AS sd
      FROM d WHERE post_date < DATE '2024-07-01' GROUP BY 1)
SELECT d.txn_id, d.channel,
  CASE WHEN s.channel IS NULL THEN CAST(d.deposit_amount AS DOUBLE)
       ELSE (CAST(d.deposit_amount AS DOUBLE) - s.m) / s.sd END AS amount_z
FROM d LEFT JOIN s ON d.channel = s.channel WHERE d.post_date >= DATE '2024-07-01'
"""


def hit_type_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical deposit columns nulled unless the hit type is an allowed one."""
    d = deposits(spark, data_dir, ["txn_id", "hit_type", "merchant_category", "channel", "geo_bucket",
                                   "device_type"])
    return G.mask_unless(d, ["merchant_category", "channel", "geo_bucket", "device_type"], "hit_type",
                         ALLOWED_HIT_TYPES)


HIT_TYPE_MASKED_SQL = f"""
WITH {_DEPOSITS_SQL}, m AS (SELECT *, coalesce(hit_type IN ('AUTH', 'PRESENTMENT', 'INTERNAL_TRANSFER'), false) AS k FROM d)
SELECT txn_id, hit_type,
  CASE WHEN k THEN merchant_category END AS merchant_category, CASE WHEN k THEN channel END AS channel,
  CASE WHEN k THEN geo_bucket END AS geo_bucket, CASE WHEN k THEN device_type END AS device_type
FROM m
"""


def inactive_account_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and product nulled for closed or dormant accounts."""
    a = read_table(spark, data_dir, "accounts", ["account_id", "status", "segment", "product_code"])
    return G.mask_when(a, ["segment", "product_code"], F.col("status").isin("closed", "dormant"))


INACTIVE_ACCOUNT_MASKED_SQL = """
SELECT account_id, status,
  CASE WHEN status IN ('closed', 'dormant') THEN NULL ELSE segment END AS segment,
  CASE WHEN status IN ('closed', 'dormant') THEN NULL ELSE product_code END AS product_code
FROM accounts
"""


def account_model_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account features cast to model-ready types (double, bigint, text)."""
    a = read_table(spark, data_dir, "accounts",
                   ["account_id", "avg_balance_30d", "customer_tenure_months", "segment", "product_code"])
    return G.cast_for_model(a, ["avg_balance_30d", "customer_tenure_months", "segment", "product_code"])


ACCOUNT_MODEL_TYPES_SQL = """
SELECT account_id, CAST(avg_balance_30d AS DOUBLE) AS avg_balance_30d,
  CAST(customer_tenure_months AS BIGINT) AS customer_tenure_months, segment, product_code FROM accounts
"""


def account_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with balance, tenure, segment and state filled by mean, median, mode and UNK."""
    a = read_table(spark, data_dir, "accounts",
                   ["account_id", "avg_balance_30d", "customer_tenure_months", "segment", "state"])
    return G.impute(a, mean=["avg_balance_30d"], median=["customer_tenure_months"],
                    most_frequent=["segment"], constant={"state": "UNK"})


ACCOUNT_IMPUTED_SQL = """
SELECT account_id,
  coalesce(avg_balance_30d, (SELECT avg(avg_balance_30d) FROM accounts)) AS avg_balance_30d,
  coalesce(CAST(customer_tenure_months AS DOUBLE),
           (SELECT quantile_cont(customer_tenure_months, 0.5) FROM accounts)) AS customer_tenure_months,
  coalesce(segment, (SELECT segment FROM accounts WHERE segment IS NOT NULL GROUP BY 1
                     ORDER BY count(*) DESC, segment LIMIT 1)) AS segment,
  coalesce(state, 'UNK') AS state
FROM accounts
"""


def balance_scalings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard, min-max and robust scalings of the 30-day average balance."""
    a = read_table(spark, data_dir, "accounts", ["account_id", "avg_balance_30d"])
    return G.scale_columns(a, "avg_balance_30d").select("account_id", "standard", "minmax", "robust")


BALANCE_SCALINGS_SQL = """
WITH s AS (SELECT avg(avg_balance_30d) AS m, stddev_pop(avg_balance_30d) AS sd, min(avg_balance_30d) AS lo,
                  max(avg_balance_30d) AS hi, quantile_cont(avg_balance_30d, 0.5) AS q50,
                  quantile_cont(avg_balance_30d, 0.25) AS q25, quantile_cont(avg_balance_30d, 0.75) AS q75
           FROM accounts)
SELECT account_id,
  (avg_balance_30d - m) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS standard,
  (avg_balance_30d - lo) / CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END AS minmax,
  (avg_balance_30d - q50) / CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS robust
FROM accounts, s
"""

_INCOME_SQL = ("CASE WHEN regexp_full_match(trim(raw_income), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "THEN TRY_CAST(trim(raw_income) AS DOUBLE) END")


def _accounts_with_income(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    a = read_table(spark, data_dir, "accounts", list(dict.fromkeys([*cols, "raw_income"])))
    return a.withColumn("income", plain_number("raw_income"))


def account_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise products of balance, tenure and income."""
    a = _accounts_with_income(spark, data_dir, ["account_id", "avg_balance_30d", "customer_tenure_months"])
    return a.select("account_id", *G.interactions(["avg_balance_30d", "customer_tenure_months", "income"]))


ACCOUNT_INTERACTIONS_SQL = f"""
WITH a AS (SELECT account_id, avg_balance_30d, CAST(customer_tenure_months AS DOUBLE) AS t, {_INCOME_SQL} AS inc
           FROM accounts)
SELECT account_id, avg_balance_30d * t AS avg_balance_30d_x_customer_tenure_months,
  avg_balance_30d * inc AS avg_balance_30d_x_income, t * inc AS customer_tenure_months_x_income FROM a
"""


def account_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and tenure discretised into 5 quantile bins each."""
    a = read_table(spark, data_dir, "accounts", ["account_id", "avg_balance_30d", "customer_tenure_months"])
    return G.quantile_bins(a, ["avg_balance_30d", "customer_tenure_months"], 5) \
        .select("account_id", "avg_balance_30d_bin", "customer_tenure_months_bin")


def _bin_sql(col):
    return (f"CASE WHEN {col} IS NOT NULL THEN CAST(len(list_filter((SELECT list_distinct(["
            f"quantile_cont({col}, 0.2), quantile_cont({col}, 0.4), quantile_cont({col}, 0.6), "
            f"quantile_cont({col}, 0.8)]) FROM accounts), lambda e: e < {col})) AS INTEGER) END")


ACCOUNT_QUANTILE_BINS_SQL = f"""
SELECT account_id, {_bin_sql("avg_balance_30d")} AS avg_balance_30d_bin,
  {_bin_sql("customer_tenure_months")} AS customer_tenure_months_bin FROM accounts
"""


def configured_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts filled, scaled, multiplied, binned and encoded as ``account_features.yaml`` says.

    The fitted statistics are kept in a table, from which they are applied here and can be to later accounts.
    """
    accounts = _accounts_with_income(spark, data_dir, ["account_id", "avg_balance_30d", "customer_tenure_months", "segment"])
    recipe = load_config("account_features.yaml")
    fitted = f"{scratch_database(spark, 'recipe')}.account_features"
    write_table(fit_recipe(accounts, recipe), fitted)
    return apply_recipe(accounts, recipe, spark.table(fitted), ["account_id"])


def _recipe_bin_sql(col):
    at = "(q * (len(v) - 1))"
    edge = f"v[CAST(floor{at} AS BIGINT) + 1] + ({at} - floor{at}) * (v[CAST(ceil{at} AS BIGINT) + 1] - v[CAST(floor{at} AS BIGINT) + 1])"
    return (f"CASE WHEN {col} IS NOT NULL THEN CAST((SELECT count(DISTINCT e) FROM (SELECT {edge} AS e FROM "
            f"(SELECT list({col} ORDER BY {col}) AS v FROM f), (SELECT unnest([0.2, 0.4, 0.6, 0.8]::DOUBLE[]) AS q)) WHERE e < f.{col}) AS INTEGER) END")


def _recipe_fill_sql(col):
    known = f"CASE WHEN NOT isnan({col}) THEN {col} END"
    return f"coalesce({known}, (SELECT CASE WHEN min({known}) = max({known}) THEN min({known}) ELSE avg({known}) END FROM a))"


def _recipe_scale_sql(col):
    return f"({col} - (SELECT avg({col}) FROM f)) / (SELECT CASE WHEN min({col}) = max({col}) THEN 1 ELSE stddev_pop({col}) END FROM f)"


CONFIGURED_ACCOUNT_FEATURES_SQL = f"""
WITH a AS (SELECT account_id, segment, avg_balance_30d AS b, CAST(customer_tenure_months AS DOUBLE) AS t, {_INCOME_SQL} AS i FROM accounts),
f AS (SELECT account_id, segment, {_recipe_fill_sql("b")} AS b, {_recipe_fill_sql("t")} AS t, {_recipe_fill_sql("i")} AS i FROM a),
s AS (SELECT account_id, segment, {_recipe_scale_sql("b")} AS b, {_recipe_scale_sql("t")} AS t, {_recipe_scale_sql("i")} AS i,
        {_recipe_bin_sql("b")} AS b_bin, {_recipe_bin_sql("i")} AS i_bin FROM f)
SELECT account_id, b, t, i, b * t, b * i, t * i, b_bin, i_bin,
  {", ".join(f"CASE WHEN segment = '{v}' THEN 1.0 ELSE 0.0 END" for v in ("RETAIL", "SMALL_BIZ", "PREMIER", "YOUTH", "COMMERCIAL"))}
FROM s
"""


FEATURE_ORDER = (["deposit_amount", "avg_balance_30d", "customer_tenure_months"]
                 + [f"channel_{c}" for c in CHANNELS] + [f"hit_type_{h}" for h in HIT_TYPES])


def feature_names() -> list[str]:
    """Names of the model feature vector, in vector order."""
    return list(FEATURE_ORDER)


def deposit_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-value float feature vector of each deposit joined to its account."""
    d = deposits(spark, data_dir, ["txn_id", "account_id", "deposit_amount", "channel", "hit_type"])
    a = read_table(spark, data_dir, "accounts", ["account_id", "avg_balance_30d", "customer_tenure_months"])
    j = d.join(a, "account_id", "left")
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))
            for c in ["deposit_amount", "avg_balance_30d", "customer_tenure_months"]]
    vec = F.array(*nums, *G.one_hot("channel", CHANNELS), *G.one_hot("hit_type", HIT_TYPES))
    return j.select("txn_id", vec.cast("array<float>").alias("features"))


DEPOSIT_FEATURE_VECTORS_SQL = f"""
WITH {_DEPOSITS_SQL}
SELECT d.txn_id, CAST([coalesce(CAST(d.deposit_amount AS DOUBLE), 'NaN'::DOUBLE),
  coalesce(a.avg_balance_30d, 'NaN'::DOUBLE), coalesce(CAST(a.customer_tenure_months AS DOUBLE), 'NaN'::DOUBLE),
  {", ".join(f"CASE WHEN d.channel = '{c}' THEN 1.0 ELSE 0.0 END" for c in CHANNELS)},
  {", ".join(f"CASE WHEN d.hit_type = '{h}' THEN 1.0 ELSE 0.0 END" for h in HIT_TYPES)}] AS FLOAT[]) AS features
FROM d LEFT JOIN accounts a ON d.account_id = a.account_id
"""


# ---------------------------------------------------------------- profiles of groups

PROFILE_FEATURES = ["avg_balance_30d", "customer_tenure_months"]


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each account feature within each segment, as a long table with the group size."""
    a = read_table(spark, data_dir, "accounts", ["segment", *PROFILE_FEATURES])
    agg = a.groupBy("segment").agg(F.count(F.lit(1)).alias("n"),
                                   *[F.avg(F.col(c).cast("double")).alias(c) for c in PROFILE_FEATURES])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean"))
                               for c in PROFILE_FEATURES])).alias("r")
    return agg.select("segment", rows, "n").select("segment", "r.feature", "r.mean", "n")


SEGMENT_PROFILE_SQL = """
SELECT segment, 'avg_balance_30d' AS feature, avg(avg_balance_30d) AS mean, count(*) AS n FROM accounts GROUP BY 1
UNION ALL
SELECT segment, 'customer_tenure_months', avg(customer_tenure_months), count(*) FROM accounts GROUP BY 1
"""


def segment_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the features where it has the highest and the second-highest mean."""
    a = _accounts_with_income(spark, data_dir, ["segment", *PROFILE_FEATURES])
    feats = [*PROFILE_FEATURES, "income"]
    agg = a.groupBy("segment").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in feats])
    long = agg.select("segment", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean"))
                                                     for c in feats])).alias("r")) \
        .select("segment", "r.feature", "r.mean").filter(F.col("mean").isNotNull())
    # one row per (group, feature): a small table
    rank = F.row_number().over(Window.partitionBy("feature").orderBy(F.col("mean").desc(),
                                                                     F.col("segment").asc_nulls_last()))
    ranked = long.withColumn("_r", rank)
    sig = ranked.groupBy("segment").agg(
        F.array_sort(F.collect_list(F.when(F.col("_r") == 1, F.col("feature")))).alias("top_features"),
        F.array_sort(F.collect_list(F.when(F.col("_r") == 2, F.col("feature")))).alias("second_features"))
    groups = agg.select("segment")
    out = groups.join(sig, groups["segment"].eqNullSafe(sig["segment"]), "left").select(
        groups["segment"],
        F.coalesce(sig["top_features"], F.array().cast("array<string>")).alias("top_features"),
        F.coalesce(sig["second_features"], F.array().cast("array<string>")).alias("second_features"))
    return out


SEGMENT_SIGNATURE_SQL = f"""
WITH a AS (SELECT segment, avg_balance_30d, customer_tenure_months, {_INCOME_SQL} AS income FROM accounts),
g AS (SELECT segment, avg(avg_balance_30d) AS b, avg(customer_tenure_months) AS t, avg(income) AS i
      FROM a GROUP BY 1),
l AS (SELECT segment, 'avg_balance_30d' AS feature, b AS mean FROM g
      UNION ALL SELECT segment, 'customer_tenure_months', t FROM g
      UNION ALL SELECT segment, 'income', i FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY mean DESC, segment ASC NULLS LAST) AS rk
      FROM l WHERE mean IS NOT NULL)
SELECT g.segment,
  coalesce((SELECT list_sort(list(feature)) FROM r WHERE r.segment IS NOT DISTINCT FROM g.segment AND rk = 1),
           []::VARCHAR[]) AS top_features,
  coalesce((SELECT list_sort(list(feature)) FROM r WHERE r.segment IS NOT DISTINCT FROM g.segment AND rk = 2),
           []::VARCHAR[]) AS second_features
FROM g
"""


def business_checking_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Density histogram of balances for business checking against all other accounts."""
    a = read_table(spark, data_dir, "accounts", ["product_code", "avg_balance_30d"]) \
        .filter(F.col("avg_balance_30d").isNotNull())
    lo = a.select(F.min("avg_balance_30d")).scalar()
    hi = a.select(F.max("avg_balance_30d")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    side = F.when(F.col("product_code") == "BUS_CHK", "BUS_CHK").otherwise("REST")
    b = F.least(F.floor((F.col("avg_balance_30d") - lo) / width), F.lit(bins - 1)).cast("int")
    counts = a.groupBy(side.alias("side"), b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = (a.select(F.explode(F.array(F.lit("BUS_CHK"), F.lit("REST"))).alias("side")).distinct()
            .select("side", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    totals = counts.groupBy("side").agg(F.sum("count").alias("_tot"))
    out = grid.join(counts, ["side", "bin"], "left").join(totals, "side", "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select("side", "bin", (lo + F.col("bin") * width).alias("lower"),
                      (lo + (F.col("bin") + 1) * width).alias("upper"), cnt.alias("count"),
                      F.coalesce(cnt / (F.col("_tot") * width), F.lit(0.0)).alias("density"))


BUSINESS_CHECKING_HISTOGRAM_SQL = """
WITH a AS (SELECT * FROM accounts WHERE avg_balance_30d IS NOT NULL),
s AS (SELECT min(avg_balance_30d) AS lo, (max(avg_balance_30d) - min(avg_balance_30d)) / 20.0 AS w FROM a),
c AS (SELECT CASE WHEN product_code = 'BUS_CHK' THEN 'BUS_CHK' ELSE 'REST' END AS side,
             CAST(least(floor((avg_balance_30d - s.lo) / s.w), 19) AS INTEGER) AS bin, count(*) AS cnt
      FROM a, s GROUP BY 1, 2),
t AS (SELECT side, sum(cnt) AS tot FROM c GROUP BY 1),
g AS (SELECT side, CAST(b AS INTEGER) AS bin FROM (SELECT unnest(['BUS_CHK', 'REST']) AS side),
      (SELECT unnest(range(20)) AS b))
SELECT g.side, g.bin, s.lo + g.bin * s.w AS lower, s.lo + (g.bin + 1) * s.w AS upper,
  CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
  coalesce(coalesce(c.cnt, 0) / (t.tot * s.w), 0.0) AS density
FROM g CROSS JOIN s LEFT JOIN c ON c.side = g.side AND c.bin = g.bin LEFT JOIN t ON t.side = g.side
"""


# ---------------------------------------------------------------- drift

def deposit_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of deposit amount (exact decile edges) and channel, 2023 against the last quarter."""
    d = deposits(spark, data_dir, ["txn_id", "post_date", "deposit_amount", "channel"])
    in_old = F.year("post_date") == 2023
    in_new = F.col("post_date").between(F.lit("2024-10-01").cast("date"), F.lit("2024-12-31").cast("date"))
    # both samples are read several times below: reduce the feed once and keep the result
    both = cut_lineage(d.filter(in_old | in_new).select("post_date", "deposit_amount", "channel"))
    old = both.filter(in_old)
    new = both.filter(in_new)

    def amt(df: DataFrame) -> DataFrame:
        return df.select(F.lit("deposit_amount").alias("feature"), F.col("deposit_amount").cast("double").alias("x"))

    edges = exact_lower_quantile_edges(amt(old), "x", ["feature"], 10)
    numeric = psi_table(amt(old), amt(new), "x", ["feature"], edges)
    categorical = _categorical_psi(old, new, "channel")
    cols = ["feature", "bucket", "old_share", "new_share", "psi_term", "psi"]
    return numeric.select(*cols).unionByName(categorical.select(*cols))


def _categorical_psi(old: DataFrame, new: DataFrame, col: str, floor: float = 1e-6) -> DataFrame:
    """PSI over one bucket per value seen on either side (null its own, numbered last)."""
    tagged = (old.select(F.col(col).alias("v"), F.lit(1).alias("_o"))
              .unionByName(new.select(F.col(col).alias("v"), F.lit(0).alias("_o"))))
    counts = tagged.groupBy("v").agg(F.sum("_o").alias("n_old"), F.sum(1 - F.col("_o")).alias("n_new"))
    # one row per category value: a small table
    bucket = F.row_number().over(Window.orderBy(F.col("v").asc_nulls_last())) - 1
    tot_o = old.select(F.count(F.lit(1))).scalar()
    tot_n = new.select(F.count(F.lit(1))).scalar()
    o = F.col("n_old") / tot_o
    n = F.col("n_new") / tot_n
    o = F.when(o == 0, F.lit(floor)).otherwise(o)
    n = F.when(n == 0, F.lit(floor)).otherwise(n)
    out = counts.select(F.lit(col).alias("feature"), bucket.cast("int").alias("bucket"),
                        o.alias("old_share"), n.alias("new_share"))
    out = out.withColumn("psi_term", (F.col("old_share") - F.col("new_share"))
                         * F.log(F.col("old_share") / F.col("new_share")))
    return out.withColumn("psi", F.sum("psi_term").over(Window.partitionBy("feature")))


DEPOSIT_FEATURE_DRIFT_SQL = f"""
WITH {_DEPOSITS_SQL},
o AS (SELECT CAST(deposit_amount AS DOUBLE) AS x, channel FROM d WHERE year(post_date) = 2023),
nw AS (SELECT CAST(deposit_amount AS DOUBLE) AS x, channel FROM d
       WHERE post_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS pos, count(*) OVER () AS n FROM o WHERE x IS NOT NULL),
e AS (SELECT list_sort(list(DISTINCT x)) AS edges FROM r, range(11) t(i)
      WHERE pos = greatest(1, CAST(ceil(i * n / 10.0) AS BIGINT))),
b AS (SELECT 1 AS side, CASE WHEN x IS NULL THEN len(edges) - 2
               ELSE len(list_filter(edges[2:len(edges) - 1], lambda v: v < x)) END AS bucket FROM o, e
      UNION ALL
      SELECT 0, CASE WHEN x IS NULL THEN len(edges) - 2
               ELSE len(list_filter(edges[2:len(edges) - 1], lambda v: v < x)) END FROM nw, e),
grid AS (SELECT unnest(range(CAST(len(edges) - 1 AS BIGINT))) AS bucket FROM e),
nb AS (SELECT grid.bucket,
         (SELECT count(*) FROM b WHERE side = 1 AND b.bucket = grid.bucket) / (SELECT count(*) FROM o) AS os,
         (SELECT count(*) FROM b WHERE side = 0 AND b.bucket = grid.bucket) / (SELECT count(*) FROM nw) AS ns
       FROM grid),
vals AS (SELECT DISTINCT channel FROM (SELECT channel FROM o UNION ALL SELECT channel FROM nw)),
cb AS (SELECT channel, row_number() OVER (ORDER BY channel ASC NULLS LAST) - 1 AS bucket,
         (SELECT count(*) FROM o WHERE o.channel IS NOT DISTINCT FROM vals.channel) / (SELECT count(*) FROM o) AS os,
         (SELECT count(*) FROM nw WHERE nw.channel IS NOT DISTINCT FROM vals.channel) / (SELECT count(*) FROM nw)
           AS ns
       FROM vals),
u AS (SELECT 'deposit_amount' AS feature, bucket, os, ns FROM nb
      UNION ALL SELECT 'channel', bucket, os, ns FROM cb),
f AS (SELECT feature, CAST(bucket AS INTEGER) AS bucket,
        CASE WHEN os = 0 THEN 1e-6 ELSE os END AS old_share, CASE WHEN ns = 0 THEN 1e-6 ELSE ns END AS new_share
      FROM u)
SELECT *, (old_share - new_share) * ln(old_share / new_share) AS psi_term,
  sum((old_share - new_share) * ln(old_share / new_share)) OVER (PARTITION BY feature) AS psi FROM f
"""


# ---------------------------------------------------------------- sampling

def labelled_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits with a matured label, one row per txn_id."""
    return deposits(spark, data_dir, ["txn_id", "post_date", "label"]).filter(F.col("label").isNotNull())


def downsampled_negatives(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Every returned deposit and a seeded half of the cleared ones."""
    return downsample(labelled_deposits(spark, data_dir), "label", "txn_id", 0.5, seed).select("txn_id", "label")


def balanced_classes(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Labelled deposits undersampled to equal class counts."""
    return balance(labelled_deposits(spark, data_dir).select("txn_id", "label"), "label", "txn_id", seed)


def train_test_oot_split(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Stratified 80/20 train/test split up to mid-2024 and an out-of-time holdout after it."""
    d = labelled_deposits(spark, data_dir).filter(F.col("post_date") <= F.lit("2024-09-30").cast("date"))
    oot = d.filter(F.col("post_date") >= F.lit(TRAIN_END).cast("date")).withColumn("split", F.lit("oot"))
    inside = stratified_split(_train(d), "label", "txn_id", 0.2, seed)
    return inside.unionByName(oot).select("txn_id", "label", "split")


def monthly_amount_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of deposit amounts in every month of 2024 against the 2023 baseline (exact decile edges)."""
    d = deposits(spark, data_dir, ["txn_id", "post_date", "deposit_amount"])
    both = cut_lineage(d.filter(F.year("post_date").isin(2023, 2024))
                       .select("post_date", F.col("deposit_amount").cast("double").alias("x"),
                               F.lit("deposit_amount").alias("feature")))
    old = both.filter(F.year("post_date") == 2023)
    new = both.filter(F.year("post_date") == 2024).withColumn("month", F.date_format("post_date", "yyyy-MM"))
    edges = edges_for_join(exact_lower_quantile_edges(old, "x", ["feature"], 10))
    bucket = bucket_by_edges(F.col("x"), F.col("edges")).alias("bucket")
    old_counts = old.join(edges, "feature").groupBy("feature", bucket).agg(F.count(F.lit(1)).alias("n_old"))
    new_counts = new.join(edges, "feature").groupBy("feature", "month", bucket).agg(F.count(F.lit(1)).alias("n_new"))
    months = new.groupBy("feature", "month").agg(F.count(F.lit(1)).alias("tot_new"))
    tot_old = old.select(F.count(F.lit(1))).scalar()
    grid = months.join(edges, "feature").select("feature", "month", "tot_new",
                                                F.explode(F.sequence(F.lit(0), F.size("edges") - 2)).alias("bucket"))
    full = (grid.join(old_counts, ["feature", "bucket"], "left").join(new_counts, ["feature", "month", "bucket"], "left")
            .fillna(0, subset=["n_old", "n_new"]))
    o = F.col("n_old") / tot_old
    n = F.col("n_new") / F.col("tot_new")
    o = F.when(o == 0, F.lit(1e-6)).otherwise(o)
    n = F.when(n == 0, F.lit(1e-6)).otherwise(n)
    out = full.select("month", F.col("bucket").cast("int"), o.alias("old_share"), n.alias("new_share"))
    out = out.withColumn("psi_term", (F.col("old_share") - F.col("new_share"))
                         * F.log(F.col("old_share") / F.col("new_share")))
    return out.withColumn("psi", F.sum("psi_term").over(Window.partitionBy("month")))


MONTHLY_AMOUNT_PSI_SQL = f"""
WITH {_DEPOSITS_SQL},
o AS (SELECT CAST(deposit_amount AS DOUBLE) AS x FROM d WHERE year(post_date) = 2023),
nw AS (SELECT strftime(post_date, '%Y-%m') AS month, CAST(deposit_amount AS DOUBLE) AS x FROM d
       WHERE year(post_date) = 2024),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS pos, count(*) OVER () AS n FROM o WHERE x IS NOT NULL),
e AS (SELECT list_sort(list(DISTINCT x)) AS edges FROM r, range(11) t(i)
      WHERE pos = greatest(1, CAST(ceil(i * n / 10.0) AS BIGINT))),
ob AS (SELECT CASE WHEN x IS NULL THEN len(edges) - 2
                   ELSE len(list_filter(edges[2:len(edges) - 1], lambda v: v < x)) END AS bucket FROM o, e),
nb AS (SELECT month, CASE WHEN x IS NULL THEN len(edges) - 2
                   ELSE len(list_filter(edges[2:len(edges) - 1], lambda v: v < x)) END AS bucket FROM nw, e),
m AS (SELECT month, count(*) AS tot FROM nw GROUP BY 1),
grid AS (SELECT m.month, m.tot, unnest(range(CAST(len(e.edges) - 1 AS BIGINT))) AS bucket FROM m, e),
s AS (SELECT grid.month, CAST(grid.bucket AS INTEGER) AS bucket,
        (SELECT count(*) FROM ob WHERE ob.bucket = grid.bucket) / (SELECT count(*) FROM o) AS os,
        (SELECT count(*) FROM nb WHERE nb.bucket = grid.bucket AND nb.month = grid.month) / grid.tot AS ns
      FROM grid),
f AS (SELECT month, bucket, CASE WHEN os = 0 THEN 1e-6 ELSE os END AS old_share,
        CASE WHEN ns = 0 THEN 1e-6 ELSE ns END AS new_share FROM s)
SELECT *, (old_share - new_share) * ln(old_share / new_share) AS psi_term,
  sum((old_share - new_share) * ln(old_share / new_share)) OVER (PARTITION BY month) AS psi FROM f
"""
