"""Evaluation and monitoring reports over the logged deposit-hold scores.

The score log holds one row per scoring event: model version, sample
(``dev``, ``oot`` or ``prod``), probability, outcome label and base amount.
Reports use rows with a label and a real (non-null, non-NaN) score unless
stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.operators.ranking import global_order, time_folds, top_rows
from riskframe.sources.catalog_tables import scratch_database, write_table
from riskframe.tables import nan_to_null, not_nan, read_table

SCORE_COLUMNS = ["score_id", "txn_id", "model_version", "sample", "scored_at", "prob_score",
                 "label", "amount_base"]
CAPTURE_FRACTIONS = (0.01, 0.02, 0.03, 0.05)


def scored_rows(spark: SparkSession, data_dir: str, samples: tuple[str, ...] | None = ("oot",),
                columns: list[str] | None = None) -> DataFrame:
    """Score-log rows of the given samples with a label and a real score."""
    df = read_table(spark, data_dir, "score_log", columns or SCORE_COLUMNS)
    if samples:
        df = df.filter(F.col("sample").isin(*samples))
    return df.filter(F.col("label").isNotNull() & not_nan("prob_score"))


_ROWS_SQL = """r AS (SELECT * FROM score_log WHERE sample = 'oot' AND label IS NOT NULL
                 AND prob_score IS NOT NULL AND NOT isnan(prob_score))"""


# ---------------------------------------------------------------- gains

def gains_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains table per model version on the out-of-time sample, band size 1."""
    return M.gains_table(scored_rows(spark, data_dir), ["model_version"], "label", "prob_score",
                         "amount_base")


GAINS_BY_VERSION_SQL = f"""
WITH {_ROWS_SQL},
g AS (
  SELECT model_version, CAST(round_even(prob_score * 1000.0, 0) AS INTEGER) AS score_band,
         min(prob_score) AS min_score, max(prob_score) AS max_score,
         count(*) FILTER (WHERE label = 0) AS goods, count(*) FILTER (WHERE label = 1) AS bads,
         count(*) AS totals,
         coalesce(sum(amount_base) FILTER (WHERE label = 0), 0.0) AS good_amt,
         coalesce(sum(amount_base) FILTER (WHERE label = 1), 0.0) AS bad_amt,
         coalesce(sum(amount_base), 0.0) AS total_amt
  FROM r GROUP BY 1, 2),
c AS (
  SELECT *,
    sum(goods) OVER w AS cum_goods, sum(bads) OVER w AS cum_bads, sum(totals) OVER w AS cum_totals,
    sum(good_amt) OVER w AS cum_goods_amt, sum(bad_amt) OVER w AS cum_bads_amt,
    sum(total_amt) OVER w AS cum_totals_amt,
    sum(totals) OVER v AS all_totals, sum(goods) OVER v AS all_goods, sum(bads) OVER v AS all_bads,
    sum(good_amt) OVER v AS all_good_amt, sum(bad_amt) OVER v AS all_bad_amt
  FROM g
  WINDOW w AS (PARTITION BY model_version ORDER BY score_band DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         v AS (PARTITION BY model_version))
SELECT model_version, score_band, min_score, max_score, goods, bads, totals, good_amt, bad_amt, total_amt,
  CASE WHEN bads <> 0 THEN goods / bads END AS odds,
  CAST(cum_goods AS BIGINT) AS cum_goods, CAST(cum_bads AS BIGINT) AS cum_bads,
  CAST(cum_totals AS BIGINT) AS cum_totals,
  CASE WHEN all_totals <> 0 THEN cum_totals / all_totals END AS cum_total_pct,
  cum_goods_amt, cum_bads_amt, cum_totals_amt,
  CASE WHEN cum_bads_amt <> 0 THEN cum_goods_amt / cum_bads_amt END AS cum_goods_to_bads_amt_ratio,
  CASE WHEN all_goods <> 0 THEN cum_goods / all_goods END AS cum_good_pct,
  CASE WHEN all_bads <> 0 THEN cum_bads / all_bads END AS cum_bad_pct,
  CASE WHEN all_good_amt <> 0 THEN cum_goods_amt / all_good_amt END AS cum_good_amt_pct,
  CASE WHEN all_bad_amt <> 0 THEN cum_bads_amt / all_bad_amt END AS cum_bad_amt_pct
FROM c
"""


def gains_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The out-of-time gains table read at cutoffs 0.5 %, 1 % and 5 % per model version."""
    gains = gains_by_version(spark, data_dir)
    return M.gains_at(gains, ["model_version"], [0.005, 0.01, 0.05])


GAINS_AT_CUTOFFS_SQL = f"""
WITH g AS ({GAINS_BY_VERSION_SQL}),
cuts AS (SELECT unnest([CAST(0.005 AS DOUBLE), CAST(0.01 AS DOUBLE), CAST(0.05 AS DOUBLE)]) AS cut_off),
grid AS (SELECT DISTINCT g.model_version, cuts.cut_off FROM g, cuts),
hit AS (
  SELECT grid.model_version, grid.cut_off, g.score_band, g.cum_total_pct, g.cum_bad_pct,
         g.cum_bad_amt_pct, g.cum_goods_amt, g.cum_bads_amt,
         row_number() OVER (PARTITION BY grid.model_version, grid.cut_off ORDER BY g.score_band) AS rn
  FROM grid JOIN g ON g.model_version = grid.model_version AND g.cum_total_pct <= grid.cut_off)
SELECT grid.model_version, grid.cut_off, hit.score_band, hit.cum_total_pct, hit.cum_bad_pct,
       hit.cum_bad_amt_pct, hit.cum_goods_amt, hit.cum_bads_amt
FROM grid LEFT JOIN hit ON hit.model_version = grid.model_version AND hit.cut_off = grid.cut_off
  AND hit.rn = 1
"""


# ---------------------------------------------------------------- top slices

def top_percent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 1 % of out-of-time rows per model version by score, then score_id."""
    rows = scored_rows(spark, data_dir).select("model_version", "score_id", "prob_score")
    top = top_rows(rows, M.score_order("prob_score", "score_id"), ["model_version"], 0.01, "ceil")
    return top.select("model_version", "score_id", "prob_score", F.col("position").cast("int"))


TOP_PERCENT_ROWS_SQL = f"""
WITH {_ROWS_SQL},
o AS (SELECT model_version, score_id, prob_score,
             row_number() OVER (PARTITION BY model_version ORDER BY prob_score DESC, score_id DESC) AS pos,
             count(*) OVER (PARTITION BY model_version) AS n FROM r)
SELECT model_version, score_id, prob_score, CAST(pos AS INTEGER) AS position FROM o
WHERE pos <= greatest(1, ceil(CAST(0.01 AS DOUBLE) * n))
"""


def running_goods_bads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level running counts of goods and bads, highest score first, per model version."""
    rows = scored_rows(spark, data_dir).select("model_version", "score_id", "prob_score", "label")
    ranked = global_order(rows, M.score_order("prob_score", "score_id"), ["model_version"],
                          sums={"cum_goods": (F.col("label") == 0).cast("long"),
                                "cum_bads": (F.col("label") == 1).cast("long")})
    return ranked.select("model_version", "score_id", F.col("position").cast("long"),
                         F.col("cum_goods").cast("long"), F.col("cum_bads").cast("long"))


RUNNING_GOODS_BADS_SQL = f"""
WITH {_ROWS_SQL}
SELECT model_version, score_id,
  row_number() OVER w AS position,
  CAST(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS cum_goods,
  CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS cum_bads
FROM r
WINDOW w AS (PARTITION BY model_version ORDER BY prob_score DESC, score_id DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def capture_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives captured in the top 1, 2, 3 and 5 % of out-of-time rows per version."""
    rows = scored_rows(spark, data_dir).select("model_version", "score_id", "prob_score",
                                               "amount_base", "label")
    order = M.score_order("prob_score", "amount_base", "score_id")
    return M.capture_at_fractions(rows, ["model_version"], "label", order, CAPTURE_FRACTIONS)


CAPTURE_BY_FRACTION_SQL = f"""
WITH {_ROWS_SQL},
o AS (SELECT model_version, label,
             row_number() OVER (PARTITION BY model_version
                                ORDER BY prob_score DESC, amount_base DESC NULLS LAST, score_id DESC) AS pos,
             count(*) OVER (PARTITION BY model_version) AS n,
             count(*) FILTER (WHERE label = 1) OVER (PARTITION BY model_version) AS p FROM r),
f AS (SELECT unnest([CAST(0.01 AS DOUBLE), CAST(0.02 AS DOUBLE), CAST(0.03 AS DOUBLE),
                     CAST(0.05 AS DOUBLE)]) AS frac),
k AS (SELECT DISTINCT model_version, n, p, frac,
             CAST(greatest(1, floor(frac * n)) AS BIGINT) AS k FROM o, f)
SELECT k.model_version, k.frac, k.k,
       CAST(count(o.pos) FILTER (WHERE o.label = 1) AS BIGINT) AS captured,
       CASE WHEN k.p > 0 THEN count(o.pos) FILTER (WHERE o.label = 1) / k.p ELSE 0.0 END AS capture_rate
FROM k LEFT JOIN o ON o.model_version = k.model_version AND o.pos <= k.k
GROUP BY k.model_version, k.frac, k.k, k.p
"""


def top_slice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold, captured bads and amounts in the top 2 % of out-of-time rows per version."""
    rows = scored_rows(spark, data_dir).select("model_version", "score_id", "prob_score",
                                               "amount_base", "label")
    return M.top_slice_metrics(rows, ["model_version"], "label", "prob_score", "amount_base",
                               M.score_order("prob_score", "score_id"), 0.02)


TOP_SLICE_REPORT_SQL = f"""
WITH {_ROWS_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY prob_score DESC, score_id DESC) AS pos,
             count(*) OVER (PARTITION BY model_version) AS n FROM r),
s AS (SELECT *, greatest(1, ceil(CAST(0.02 AS DOUBLE) * n)) AS k FROM o)
SELECT model_version,
  min(prob_score) FILTER (WHERE pos <= k) AS score_threshold,
  max(k) / max(n) AS cum_total_pct,
  coalesce(CASE WHEN count(*) FILTER (WHERE label = 1) > 0 THEN
    count(*) FILTER (WHERE label = 1 AND pos <= k) / count(*) FILTER (WHERE label = 1) END, 0.0) AS cum_bad_pct,
  coalesce(CASE WHEN sum(amount_base) FILTER (WHERE label = 1) <> 0 THEN
    coalesce(sum(amount_base) FILTER (WHERE label = 1 AND pos <= k), 0.0)
      / sum(amount_base) FILTER (WHERE label = 1) END, 0.0) AS cum_bad_amt_pct,
  coalesce(sum(amount_base) FILTER (WHERE label = 0 AND pos <= k), 0.0) AS cum_goods_amt,
  coalesce(sum(amount_base) FILTER (WHERE label = 1 AND pos <= k), 0.0) AS cum_bads_amt
FROM s GROUP BY model_version
"""


def earned_cutoffs(scored: DataFrame, share: float = 0.02) -> DataFrame:
    """Each model version's ``cutoff_score``: the lowest score in its top share of labelled rows."""
    return M.top_slice_metrics(scored, ["model_version"], "label", "prob_score", "amount_base",
                               M.score_order("prob_score", "score_id"), share).select("model_version", F.col("score_threshold").alias("cutoff_score"))


def deposit_hold_decisions(spark: SparkSession, data_dir: str, cutoff_table: str | None = None) -> DataFrame:
    """Which production deposits to hold, by the cutoff that each version earned out of time.

    The cutoffs are kept in ``cutoff_table``, so that later deposits are decided alike. Deposits without a
    real score, or of a version without a cutoff, have no decision.
    """
    table = cutoff_table or f"{scratch_database(spark, 'decisions')}.cutoffs"
    write_table(earned_cutoffs(scored_rows(spark, data_dir)), table)
    new = read_table(spark, data_dir, "score_log", ["score_id", "txn_id", "model_version", "sample", "prob_score"]).filter("sample = 'prod'")
    decided = new.join(spark.table(table), "model_version", "left")
    return decided.select("score_id", "txn_id", "model_version", "cutoff_score", (nan_to_null("prob_score") >= F.col("cutoff_score")).alias("hold"))


DEPOSIT_HOLD_DECISIONS_SQL = f"""
WITH t AS ({TOP_SLICE_REPORT_SQL})
SELECT score_id, txn_id, l.model_version, t.score_threshold AS cutoff_score,
  CASE WHEN NOT isnan(prob_score) THEN prob_score >= t.score_threshold END AS hold
FROM score_log l LEFT JOIN t ON l.model_version = t.model_version WHERE sample = 'prod'
"""


# ---------------------------------------------------------------- threshold and curve metrics

def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at probability 0.5 per version and sample."""
    rows = scored_rows(spark, data_dir, samples=None)
    return M.classification_metrics(rows, ["model_version", "sample"], "label", "prob_score", 0.5)


THRESHOLD_METRICS_SQL = """
WITH r AS (SELECT * FROM score_log WHERE label IS NOT NULL AND prob_score IS NOT NULL AND NOT isnan(prob_score)),
c AS (SELECT model_version, sample, count(*) AS n,
        count(*) FILTER (WHERE (prob_score >= 0.5) = (label = 1)) AS correct,
        count(*) FILTER (WHERE prob_score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE prob_score >= 0.5) AS pp,
        count(*) FILTER (WHERE label = 1) AS ap FROM r GROUP BY 1, 2),
m AS (SELECT model_version, sample, CASE WHEN n > 0 THEN correct / n END AS accuracy,
        CASE WHEN pp > 0 THEN tp / pp END AS precision, CASE WHEN ap > 0 THEN tp / ap END AS recall FROM c)
SELECT model_version, sample, accuracy, precision, recall,
  CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def roc_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (ties half) per version and sample, with class counts."""
    rows = scored_rows(spark, data_dir, samples=None)
    return M.curve_metrics(rows, ["model_version", "sample"], "label", "prob_score") \
        .select("model_version", "sample", "n_pos", "n_neg", "auc")


_CURVE_SQL = """
r AS (SELECT * FROM score_log WHERE label IS NOT NULL AND prob_score IS NOT NULL AND NOT isnan(prob_score)),
s AS (SELECT model_version, sample, prob_score,
        count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM r GROUP BY 1, 2, 3),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(pos + neg) OVER w AS cum_all FROM s
      WINDOW w AS (PARTITION BY model_version, sample ORDER BY prob_score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT model_version, sample,
        CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
        sum(neg * (cum_pos - pos + 0.5 * pos)) AS auc_num,
        sum(pos * (cum_pos / cum_all)) AS ap_num,
        sum(pos * ((cum_pos / cum_all)
             + CASE WHEN cum_all - pos - neg = 0 THEN 1.0
                    ELSE (cum_pos - pos) / (cum_all - pos - neg) END) / 2.0) AS pr_num
      FROM c GROUP BY 1, 2)"""

ROC_BY_GROUP_SQL = f"""
WITH {_CURVE_SQL}
SELECT model_version, sample, n_pos, n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN auc_num / (n_pos * n_neg) END AS auc FROM k
"""


def precision_recall_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision and trapezoidal PR area per version and sample."""
    rows = scored_rows(spark, data_dir, samples=None)
    return M.curve_metrics(rows, ["model_version", "sample"], "label", "prob_score") \
        .select("model_version", "sample", "average_precision", "pr_auc")


PRECISION_RECALL_BY_GROUP_SQL = f"""
WITH {_CURVE_SQL}
SELECT model_version, sample,
  CASE WHEN n_pos > 0 THEN ap_num / n_pos END AS average_precision,
  CASE WHEN n_pos > 0 THEN pr_num / n_pos END AS pr_auc FROM k
"""


def _pr_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_rows(spark, data_dir, samples=("dev", "oot"))
    pr = M.curve_metrics(rows, ["model_version", "sample"], "label", "prob_score")
    return pr.groupBy("model_version").agg(
        F.max(F.when(F.col("sample") == "dev", F.col("pr_auc"))).alias("pr_auc_train"),
        F.max(F.when(F.col("sample") == "oot", F.col("pr_auc"))).alias("pr_auc_test"))


def pr_overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative drop of PR area from the development to the out-of-time sample."""
    g = _pr_gap(spark, data_dir)
    return g.select("model_version", "pr_auc_train", "pr_auc_test",
                    M.relative_gap(F.col("pr_auc_train"), F.col("pr_auc_test")).alias("gap"))


PR_OVERFIT_GAP_SQL = f"""
WITH {_CURVE_SQL},
p AS (SELECT model_version, sample, CASE WHEN n_pos > 0 THEN pr_num / n_pos END AS pr FROM k),
v AS (SELECT DISTINCT model_version FROM r WHERE sample IN ('dev', 'oot')),
t AS (SELECT v.model_version,
        (SELECT pr FROM p WHERE p.model_version = v.model_version AND sample = 'dev') AS pr_auc_train,
        (SELECT pr FROM p WHERE p.model_version = v.model_version AND sample = 'oot') AS pr_auc_test FROM v)
SELECT model_version, pr_auc_train, pr_auc_test,
  CASE WHEN pr_auc_train <> 0 THEN abs(pr_auc_train - pr_auc_test) / pr_auc_train END AS gap FROM t
"""


# ---------------------------------------------------------------- time folds

def dev_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window folds (k = 5) over dh_v2's labelled development rows in time order."""
    rows = (read_table(spark, data_dir, "score_log", ["score_id", "model_version", "sample",
                                                       "scored_at", "label"])
            .filter((F.col("model_version") == "dh_v2") & (F.col("sample") == "dev")
                    & F.col("label").isNotNull()))
    folds = time_folds(rows, [F.col("scored_at").asc(), F.col("score_id").asc()], [], k=5)
    return folds.select("score_id", "position", "val_fold", "first_train_fold")


DEV_TIME_FOLDS_SQL = """
WITH r AS (SELECT score_id, row_number() OVER (ORDER BY scored_at, score_id) - 1 AS position,
                  count(*) OVER () AS n
           FROM score_log WHERE model_version = 'dh_v2' AND sample = 'dev' AND label IS NOT NULL),
t AS (SELECT *, n // 6 AS t, n - 5 * (n // 6) AS s0 FROM r)
SELECT score_id, CAST(position AS BIGINT) AS position,
  CASE WHEN t > 0 AND position >= s0 THEN CAST((position - s0) // t AS INTEGER) END AS val_fold,
  CASE WHEN position < s0 THEN 0
       WHEN t > 0 AND (position - s0) // t + 1 < 5 THEN CAST((position - s0) // t + 1 AS INTEGER) END
    AS first_train_fold
FROM t
"""


def fold_capture_stability(spark: SparkSession, data_dir: str, penalty: float = 0.5) -> DataFrame:
    """Capture, AUC and average precision of the logged scores across expanding time folds.

    Per model version, the development rows in time order are cut into five
    validation folds; each fold's capture counts at 1, 2, 3 and 5 %, ROC AUC and
    average precision are computed, then averaged. ``objective`` rewards high
    mean capture and penalises its spread across folds.
    """
    rows = scored_rows(spark, data_dir, samples=("dev",))
    folds = time_folds(rows, [F.col("scored_at").asc(), F.col("score_id").asc()], ["model_version"], k=5)
    val = folds.filter(F.col("val_fold").isNotNull()).select(
        "model_version", F.col("val_fold").alias("fold"), "score_id", "prob_score", "amount_base", "label")
    by = ["model_version", "fold"]
    cap = M.capture_at_fractions(val, by, "label", M.score_order("prob_score", "amount_base", "score_id"),
                                 CAPTURE_FRACTIONS)
    curve = M.curve_metrics(val, by, "label", "prob_score")
    per_frac = cap.groupBy("model_version", "frac").agg(
        F.avg("captured").alias("cap_mean"), F.stddev_pop("captured").alias("cap_std"))
    per_version = curve.groupBy("model_version").agg(
        F.avg("auc").alias("auc_mean"), F.avg("average_precision").alias("aucpr_mean"))
    obj = per_frac.groupBy("model_version").agg(
        (F.avg("cap_mean") - F.lit(penalty) * F.avg("cap_std")).alias("objective"))
    return (per_frac.join(per_version, "model_version", "left").join(obj, "model_version", "left")
            .select("model_version", "frac", "cap_mean", "cap_std", "auc_mean", "aucpr_mean", "objective"))


FOLD_CAPTURE_STABILITY_SQL = """
WITH r AS (SELECT * FROM score_log WHERE sample = 'dev' AND label IS NOT NULL
             AND prob_score IS NOT NULL AND NOT isnan(prob_score)),
p AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY scored_at, score_id) - 1 AS position,
             count(*) OVER (PARTITION BY model_version) AS n FROM r),
t AS (SELECT *, n // 6 AS t, n - 5 * (n // 6) AS s0 FROM p),
v AS (SELECT model_version, CAST((position - s0) // t AS INTEGER) AS fold, score_id, prob_score,
             amount_base, label FROM t WHERE t > 0 AND position >= s0),
o AS (SELECT *, row_number() OVER (PARTITION BY model_version, fold
                  ORDER BY prob_score DESC, amount_base DESC NULLS LAST, score_id DESC) AS pos,
             count(*) OVER (PARTITION BY model_version, fold) AS m FROM v),
f AS (SELECT unnest([CAST(0.01 AS DOUBLE), CAST(0.02 AS DOUBLE), CAST(0.03 AS DOUBLE),
                     CAST(0.05 AS DOUBLE)]) AS frac),
cap AS (SELECT o.model_version, o.fold, f.frac,
          count(*) FILTER (WHERE o.label = 1 AND o.pos <= greatest(1, floor(f.frac * o.m))) AS captured
        FROM o, f GROUP BY 1, 2, 3),
s AS (SELECT model_version, fold, prob_score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM v GROUP BY 1, 2, 3),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(pos + neg) OVER w AS cum_all FROM s
      WINDOW w AS (PARTITION BY model_version, fold ORDER BY prob_score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT model_version, fold, sum(pos) AS np, sum(neg) AS nn,
             sum(neg * (cum_pos - pos + 0.5 * pos)) AS auc_num, sum(pos * (cum_pos / cum_all)) AS ap_num
      FROM c GROUP BY 1, 2),
m AS (SELECT model_version,
        avg(CASE WHEN np > 0 AND nn > 0 THEN auc_num / (np * nn) END) AS auc_mean,
        avg(CASE WHEN np > 0 THEN ap_num / np END) AS aucpr_mean FROM k GROUP BY 1),
pf AS (SELECT model_version, frac, avg(captured) AS cap_mean, stddev_pop(captured) AS cap_std
       FROM cap GROUP BY 1, 2),
ob AS (SELECT model_version, avg(cap_mean) - 0.5 * avg(cap_std) AS objective FROM pf GROUP BY 1)
SELECT pf.model_version, pf.frac, pf.cap_mean, pf.cap_std, m.auc_mean, m.aucpr_mean, ob.objective
FROM pf LEFT JOIN m USING (model_version) LEFT JOIN ob USING (model_version)
"""


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions on the out-of-time deposits that every version scored.

    Per version: rows, AUC, average precision, the share of positives and of
    their amount captured in the top 2 %, and a rank by capture.
    """
    rows = scored_rows(spark, data_dir)
    n_versions = rows.select(F.count_distinct("model_version")).scalar()
    common = (rows.groupBy("txn_id").agg(F.count_distinct("model_version").alias("_v"))
              .filter(F.col("_v") == n_versions).select("txn_id"))
    shared = rows.join(common, "txn_id", "left_semi")
    by = ["model_version"]
    curve = M.curve_metrics(shared, by, "label", "prob_score")
    ranked = global_order(shared, M.score_order("prob_score", "score_id"), by,
                          position="_pos", group_rows="_n")
    k = F.greatest(F.lit(1), F.floor(F.col("_n").cast("double") * F.lit(0.02)))
    pos = F.col("label") == 1
    top = ranked.groupBy(*by).agg(
        F.max("_n").cast("long").alias("n"),
        F.count_if(pos & (F.col("_pos") <= k)).alias("_cap"), F.count_if(pos).alias("_p"),
        F.sum(F.when(pos & (F.col("_pos") <= k), F.col("amount_base"))).alias("_amt_in"),
        F.sum(F.when(pos, F.col("amount_base"))).alias("_amt"))
    report = top.join(curve, by, "left").select(
        "model_version", "n", "auc", "average_precision",
        F.coalesce(M._div(F.col("_cap"), F.col("_p")), F.lit(0.0)).alias("capture_rate_2pct"),
        F.coalesce(M._div(F.coalesce(F.col("_amt_in"), F.lit(0.0)), F.col("_amt")), F.lit(0.0))
        .alias("bad_amt_share_2pct"))
    # one row per model version, so this window is tiny
    rank = F.row_number().over(Window.orderBy(F.col("capture_rate_2pct").desc(), F.col("model_version").asc()))
    return report.withColumn("rank", rank.cast("int"))


CHAMPION_CHALLENGER_SQL = """
WITH r AS (SELECT * FROM score_log WHERE sample = 'oot' AND label IS NOT NULL
             AND prob_score IS NOT NULL AND NOT isnan(prob_score)),
nv AS (SELECT count(DISTINCT model_version) AS nv FROM r),
t AS (SELECT txn_id FROM r GROUP BY txn_id HAVING count(DISTINCT model_version) = (SELECT nv FROM nv)),
x AS (SELECT * FROM r WHERE txn_id IN (SELECT txn_id FROM t)),
s AS (SELECT model_version, prob_score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM x GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(pos + neg) OVER w AS cum_all FROM s
      WINDOW w AS (PARTITION BY model_version ORDER BY prob_score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT model_version, sum(pos) AS np, sum(neg) AS nn,
             sum(neg * (cum_pos - pos + 0.5 * pos)) AS auc_num, sum(pos * (cum_pos / cum_all)) AS ap_num
      FROM c GROUP BY 1),
o AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY prob_score DESC, score_id DESC) AS pos,
             count(*) OVER (PARTITION BY model_version) AS n FROM x),
tp AS (SELECT model_version, max(n) AS n,
         count(*) FILTER (WHERE label = 1 AND pos <= greatest(1, floor(CAST(0.02 AS DOUBLE) * n))) AS cap,
         count(*) FILTER (WHERE label = 1) AS p,
         sum(amount_base) FILTER (WHERE label = 1 AND pos <= greatest(1, floor(CAST(0.02 AS DOUBLE) * n)))
           AS amt_in,
         sum(amount_base) FILTER (WHERE label = 1) AS amt
       FROM o GROUP BY 1),
rep AS (SELECT tp.model_version, CAST(tp.n AS BIGINT) AS n,
          CASE WHEN np > 0 AND nn > 0 THEN auc_num / (np * nn) END AS auc,
          CASE WHEN np > 0 THEN ap_num / np END AS average_precision,
          CASE WHEN p > 0 THEN cap / p ELSE 0.0 END AS capture_rate_2pct,
          coalesce(CASE WHEN amt <> 0 THEN coalesce(amt_in, 0.0) / amt END, 0.0) AS bad_amt_share_2pct
        FROM tp LEFT JOIN k USING (model_version))
SELECT *, CAST(row_number() OVER (ORDER BY capture_rate_2pct DESC, model_version) AS INTEGER) AS rank FROM rep
"""


def candidate_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-dominated (model version, cutoff) candidates on overfit gap and top-slice amounts.

    The objectives are the least overfit, the least good amount flagged and the
    most bad amount caught in the top slice of the out-of-time sample.
    """
    cutoffs = [0.005, 0.01, 0.02, 0.05]
    gap = pr_overfit_gap(spark, data_dir).select("model_version", "gap")
    oot = scored_rows(spark, data_dir).select("model_version", "score_id", "prob_score", "label",
                                              "amount_base")
    ranked = global_order(oot, M.score_order("prob_score", "score_id"), ["model_version"],
                          position="_pos", group_rows="_n")
    aggs = []
    for i, c in enumerate(cutoffs):
        inside = F.col("_pos") <= F.greatest(F.lit(1), F.ceil(F.col("_n").cast("double") * F.lit(c)))
        aggs.append(F.struct(F.lit(c).alias("cut_off"),
                             F.coalesce(F.sum(F.when(inside & (F.col("label") == 0), F.col("amount_base"))),
                                        F.lit(0.0)).alias("goods_amt"),
                             F.coalesce(F.sum(F.when(inside & (F.col("label") == 1), F.col("amount_base"))),
                                        F.lit(0.0)).alias("bads_amt")).alias(f"_c{i}"))
    per = ranked.groupBy("model_version").agg(*aggs)
    cands = (per.select("model_version", F.explode(F.array(*[F.col(f"_c{i}") for i in range(len(cutoffs))]))
                        .alias("_c"))
             .select("model_version", "_c.*").join(gap, "model_version", "left"))
    return pareto_front(cands, minimise=["gap", "goods_amt"], maximise=["bads_amt"]) \
        .select("model_version", "cut_off", "gap", "goods_amt", "bads_amt")


def pareto_front(cands: DataFrame, minimise: list[str], maximise: list[str]) -> DataFrame:
    """Rows not dominated by another row (no worse everywhere, better somewhere).

    The candidate table is a handful of configured settings, not data rows, so
    the dominance check compares candidates pairwise.
    """
    other = cands.select(*[F.col(c).alias(f"_o_{c}") for c in cands.columns])
    no_worse = [F.col(f"_o_{c}") <= F.col(c) for c in minimise] + [F.col(f"_o_{c}") >= F.col(c) for c in maximise]
    better = [F.col(f"_o_{c}") < F.col(c) for c in minimise] + [F.col(f"_o_{c}") > F.col(c) for c in maximise]
    cond = no_worse[0]
    for x in no_worse[1:]:
        cond = cond & x
    any_better = better[0]
    for x in better[1:]:
        any_better = any_better | x
    return cands.join(F.broadcast(other), cond & any_better, "left_anti")


CANDIDATE_FRONT_SQL = f"""
WITH {_CURVE_SQL},
p AS (SELECT model_version, sample, CASE WHEN n_pos > 0 THEN pr_num / n_pos END AS pr FROM k),
g AS (SELECT v.model_version,
        CASE WHEN d.pr <> 0 THEN abs(d.pr - o.pr) / d.pr END AS gap
      FROM (SELECT DISTINCT model_version FROM r WHERE sample IN ('dev', 'oot')) v
      LEFT JOIN p d ON d.model_version = v.model_version AND d.sample = 'dev'
      LEFT JOIN p o ON o.model_version = v.model_version AND o.sample = 'oot'),
x AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY prob_score DESC, score_id DESC) AS pos,
             count(*) OVER (PARTITION BY model_version) AS n FROM r WHERE sample = 'oot'),
cu AS (SELECT unnest([CAST(0.005 AS DOUBLE), CAST(0.01 AS DOUBLE), CAST(0.02 AS DOUBLE),
                      CAST(0.05 AS DOUBLE)]) AS cut_off),
slice AS (SELECT x.model_version, cu.cut_off,
        coalesce(sum(amount_base) FILTER (WHERE label = 0 AND pos <= greatest(1, ceil(cu.cut_off * n))), 0.0)
          AS goods_amt,
        coalesce(sum(amount_base) FILTER (WHERE label = 1 AND pos <= greatest(1, ceil(cu.cut_off * n))), 0.0)
          AS bads_amt
      FROM x, cu GROUP BY 1, 2),
cand AS (SELECT slice.*, g.gap FROM slice LEFT JOIN g USING (model_version))
SELECT a.model_version, a.cut_off, a.gap, a.goods_amt, a.bads_amt FROM cand a
WHERE NOT EXISTS (SELECT 1 FROM cand b WHERE b.gap <= a.gap AND b.goods_amt <= a.goods_amt
                  AND b.bads_amt >= a.bads_amt
                  AND (b.gap < a.gap OR b.goods_amt < a.goods_amt OR b.bads_amt > a.bads_amt))
"""


# ---------------------------------------------------------------- quantiles, buckets, drift

def dev_score_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile edges (relative error 1e-4) of each version's development scores."""
    rows = read_table(spark, data_dir, "score_log", ["model_version", "sample", "prob_score"]) \
        .filter(F.col("sample") == "dev").withColumn("prob_score", nan_to_null("prob_score"))
    return M.approx_quantile_edges(rows, "prob_score", ["model_version"], 10, 1e-4)


FIXED_SCORE_EDGES = [0.01, 0.02, 0.05, 0.1, 0.2, 0.5]


def fixed_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed bucket of every logged score on fixed edges; null and NaN in the last bucket."""
    rows = read_table(spark, data_dir, "score_log", ["score_id", "prob_score"])
    edges = F.array(*[F.lit(e) for e in FIXED_SCORE_EDGES])
    return rows.select("score_id", M.bucket_by_edges(F.col("prob_score"), edges).alias("bucket"))


FIXED_SCORE_BUCKETS_SQL = """
SELECT score_id, CAST(CASE
  WHEN prob_score IS NULL OR isnan(prob_score) THEN 4
  WHEN prob_score <= 0.02 THEN 0 WHEN prob_score <= 0.05 THEN 1 WHEN prob_score <= 0.1 THEN 2
  WHEN prob_score <= 0.2 THEN 3 ELSE 4 END AS INTEGER) AS bucket
FROM score_log
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each version's scores, development against production."""
    rows = read_table(spark, data_dir, "score_log", ["model_version", "sample", "prob_score"]) \
        .withColumn("prob_score", nan_to_null("prob_score"))
    old = rows.filter(F.col("sample") == "dev")
    new = rows.filter(F.col("sample") == "prod")
    edges = M.approx_quantile_edges(old, "prob_score", ["model_version"], 10, 1e-4)
    return M.psi_table(old, new, "prob_score", ["model_version"], edges)


def score_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed bad rate against the mean score per score band, out-of-time sample, per version."""
    rows = scored_rows(spark, data_dir)
    band = F.bround(F.col("prob_score") * 1000.0, 0).cast("int")
    return rows.groupBy("model_version", band.alias("score_band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("prob_score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("bad_rate"))


SCORE_BAND_CALIBRATION_SQL = f"""
WITH {_ROWS_SQL}
SELECT model_version, CAST(round_even(prob_score * 1000.0, 0) AS INTEGER) AS score_band, count(*) AS n,
  avg(prob_score) AS mean_score, avg(CAST(label AS DOUBLE)) AS bad_rate
FROM r GROUP BY 1, 2
"""


def monthly_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and month: score drift against development, and ranking quality where outcomes are known."""
    by = ["model_version", "month"]
    rows = read_table(spark, data_dir, "score_log", ["score_id", "model_version", "sample", "scored_at", "prob_score", "label"]) \
        .withColumn("prob_score", nan_to_null("prob_score"))
    old = rows.filter(F.col("sample") == "dev")
    new = rows.filter(F.col("sample").isin("oot", "prod")).withColumn("month", F.trunc("scored_at", "month"))
    edges = M.exact_lower_quantile_edges(old, "prob_score", ["model_version"], 10)
    drift = M.psi_by_period(old, new, "prob_score", ["model_version"], "month", edges)
    known = new.filter(F.col("label").isNotNull() & F.col("prob_score").isNotNull())
    curve = M.curve_metrics(known, by, "label", "prob_score").select(*by, "auc")
    ranked = global_order(known, M.score_order("prob_score", "score_id"), by, position="_pos", group_rows="_n")
    top = F.col("_pos") <= F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(0.02)))
    bad = F.col("label") == 1
    quality = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("labelled"), F.avg("label").alias("bad_rate"),
        F.coalesce(F.try_divide(F.count_if(top & bad), F.count_if(bad)), F.lit(0.0)).alias("capture_rate_2pct"))
    return (new.groupBy(*by).agg(F.count(F.lit(1)).alias("scored")).join(drift, by, "left").join(quality, by, "left")
            .join(curve, by, "left").fillna(0, subset=["labelled"])
            .select(*by, "scored", "psi", "labelled", "bad_rate", "auc", "capture_rate_2pct"))


MONTHLY_MONITORING_SQL = """
WITH s AS (SELECT score_id, model_version, sample, label, CAST(date_trunc('month', scored_at) AS DATE) AS month,
                  CASE WHEN NOT isnan(prob_score) THEN prob_score END AS x FROM score_log),
old AS (SELECT * FROM s WHERE sample = 'dev'), new AS (SELECT * FROM s WHERE sample IN ('oot', 'prod')),
r AS (SELECT model_version, x, row_number() OVER (PARTITION BY model_version ORDER BY x) AS pos,
             count(*) OVER (PARTITION BY model_version) AS n FROM old WHERE x IS NOT NULL),
q AS (SELECT model_version, list_sort(list(DISTINCT x)) AS e FROM r, range(11) t(i)
      WHERE pos = greatest(1, CAST(ceil(i * n / 10.0) AS BIGINT)) GROUP BY 1),
e AS (SELECT model_version, CASE WHEN len(e) = 1 THEN [e[1], e[1], e[1]] ELSE e END AS e FROM q),
ob AS (SELECT model_version, CASE WHEN x IS NULL THEN len(e) - 2
                                  ELSE len(list_filter(e[2:len(e) - 1], lambda v: v < x)) END AS b, count(*) AS k
       FROM old JOIN e USING (model_version) GROUP BY 1, 2),
nb AS (SELECT model_version, month, CASE WHEN x IS NULL THEN len(e) - 2
                                         ELSE len(list_filter(e[2:len(e) - 1], lambda v: v < x)) END AS b, count(*) AS k
       FROM new JOIN e USING (model_version) GROUP BY 1, 2, 3),
ot AS (SELECT model_version, count(*) AS t FROM old GROUP BY 1),
nt AS (SELECT model_version, month, count(*) AS t FROM new GROUP BY 1, 2),
g AS (SELECT nt.model_version, nt.month, nt.t, unnest(range(CAST(len(e.e) - 1 AS BIGINT))) AS b FROM nt JOIN e USING (model_version)),
sh AS (SELECT g.model_version, g.month, coalesce(nullif(coalesce(ob.k, 0) / ot.t, 0), 1e-6) AS o,
              coalesce(nullif(coalesce(nb.k, 0) / g.t, 0), 1e-6) AS n
       FROM g JOIN ot USING (model_version) LEFT JOIN ob ON ob.model_version = g.model_version AND ob.b = g.b
         LEFT JOIN nb ON nb.model_version = g.model_version AND nb.month = g.month AND nb.b = g.b),
psi AS (SELECT model_version, month, sum((o - n) * ln(o / n)) AS psi FROM sh GROUP BY 1, 2),
k AS (SELECT model_version, month, label,
        row_number() OVER (PARTITION BY model_version, month ORDER BY x DESC, score_id DESC) AS pos,
        count(*) OVER (PARTITION BY model_version, month) AS n,
        rank() OVER (PARTITION BY model_version, month ORDER BY x)
          + (count(*) OVER (PARTITION BY model_version, month, x) - 1) / 2.0 AS mid
      FROM new WHERE label IS NOT NULL AND x IS NOT NULL),
m AS (SELECT model_version, month, count(*) AS labelled, avg(label) AS bad_rate, count(*) FILTER (WHERE label = 1) AS p,
        sum(mid) FILTER (WHERE label = 1) AS ranks,
        count(*) FILTER (WHERE label = 1 AND pos <= greatest(1, floor(CAST(0.02 AS DOUBLE) * n))) AS cap
      FROM k GROUP BY 1, 2)
SELECT nt.model_version, nt.month, nt.t AS scored, psi.psi, coalesce(labelled, 0) AS labelled, bad_rate,
  CASE WHEN p > 0 AND p < labelled THEN (ranks - p * (p + 1) / 2.0) / (p * (labelled - p)) END AS auc,
  CASE WHEN p > 0 THEN cap / p WHEN p = 0 THEN 0.0 END AS capture_rate_2pct
FROM nt LEFT JOIN psi USING (model_version, month) LEFT JOIN m USING (model_version, month)
"""
