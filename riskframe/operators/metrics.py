"""Model evaluation and drift as aggregations over scored tables.

Every metric accepts ``by`` columns (model version, sample, fold) and returns
one row per group. Curves (ROC, precision-recall) are built from per-score
counts whose running totals come from :func:`global_order`, so no step needs
all rows of a model version in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranking import global_order
from riskframe.session import cut_lineage


def _div(num: Column, den: Column) -> Column:
    """num / den as double, null when the denominator is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- quantiles and buckets

def approx_quantile_edges(df: DataFrame, value: str, by: Sequence[str], num_bins: int = 10,
                          relative_error: float = 1e-4, edges: str = "edges") -> DataFrame:
    """Per group, the sorted de-duplicated approximate quantiles at 0, 1/num_bins, ..., 1.

    The end points are the exact minimum and maximum. Null values are ignored.
    """
    probs = [i / num_bins for i in range(1, num_bins)]
    accuracy = max(1, int(round(1.0 / relative_error)))
    x = F.col(value)
    inner = F.percentile_approx(x, probs, accuracy)
    arr = F.concat(F.array(F.min(x)), inner, F.array(F.max(x)))
    out = df.filter(x.isNotNull()).groupBy(*by).agg(arr.alias("_e"))
    return out.select(*by, F.array_distinct(F.array_sort("_e")).alias(edges))


def exact_lower_quantile_edges(df: DataFrame, value: str, by: Sequence[str], num_bins: int = 10,
                               edges: str = "edges") -> DataFrame:
    """Per group, the exact lower quantiles at q = i/num_bins: the smallest value whose
    cumulative share reaches q (the minimum for q = 0), sorted and de-duplicated.

    The target ranks ``ceil(i * n / num_bins)`` are integers, and the values at
    those ranks are found with a distributed global order rather than by
    collecting a group's values.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).alias("_x"))
    ranked = global_order(vals.withColumn("_tie", F.monotonically_increasing_id()),
                          [F.col("_x").asc(), F.col("_tie").asc()], by, position="_pos", group_rows="_n")
    targets = [F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(i) / F.lit(num_bins)))
               for i in range(num_bins + 1)]
    hit = ranked.filter(F.exists(F.array(*targets), lambda t: t == F.col("_pos")))
    out = hit.groupBy(*by).agg(F.array_sort(F.collect_set("_x")).alias(edges))
    return out


def interpolated_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                           by: Sequence[str] = (), prefix: str = "q") -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For probability p over n sorted values the position is h = p * (n - 1);
    the result is x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]).
    Returns one row per group with columns ``{prefix}0, {prefix}1, ...``.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).alias("_x"))
    ranked = global_order(vals.withColumn("_tie", F.monotonically_increasing_id()),
                          [F.col("_x").asc(), F.col("_tie").asc()], by, position="_pos", group_rows="_n")
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo = F.floor(h) + 1
        hi = F.ceil(h) + 1
        frac = h - F.floor(h)
        x_lo = F.max(F.when(F.col("_pos") == lo, F.col("_x")))
        x_hi = F.max(F.when(F.col("_pos") == hi, F.col("_x")))
        f = F.max(F.when(F.col("_pos") == lo, frac))
        aggs.append((x_lo + f * (x_hi - x_lo)).alias(f"{prefix}{i}"))
    return ranked.groupBy(*by).agg(*aggs)


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of many numeric columns from one ranked pass over all of them.

    Nulls are ignored; a column without values has null quantiles. The result has one entry per column.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in cols])).alias("v"))
    rows = interpolated_quantiles(long.select("v.name", "v.x"), "x", probs, ["name"]).collect()
    found = {r["name"]: [r[f"q{i}"] for i in range(len(probs))] for r in rows}
    return {c: found.get(c, [None] * len(probs)) for c in cols}


def bucket_by_edges(x: Column, edges: Column) -> Column:
    """Right-closed bucket index for sorted edges e0..em (buckets 0..m-1).

    Bucket 0 holds x <= e1 (values below e0 included), bucket i holds
    e_i < x <= e_(i+1); values above em, nulls and NaN fall in the last bucket.
    A single edge v gives two buckets split at v.
    """
    eff = F.when(F.size(edges) == 1, F.array(edges[0], edges[0], edges[0])).otherwise(edges)
    last = F.size(eff) - 2
    inner = F.slice(eff, 2, F.greatest(F.size(eff) - 2, F.lit(0)))
    count_below = F.size(F.filter(inner, lambda e: e < x))
    return F.when(x.isNull() | F.isnan(x), last).otherwise(count_below).cast("int")


def edges_for_join(edges: DataFrame, most_values: int = 1_000_000) -> DataFrame:
    """The edges of all groups, computed once, for joins with every row of a table.

    Up to ``most_values`` groups and edges in all (8 MB) are broadcast, so that rows of a few large groups
    stay in their tasks. Beyond that, Spark picks the join.
    """
    edges = cut_lineage(edges)
    size = edges.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.greatest(F.size("edges"), F.lit(0))), F.lit(0))).first()[0]
    return F.broadcast(edges) if size <= most_values else edges


def psi_table(old: DataFrame, new: DataFrame, value: str, by: Sequence[str], edges: DataFrame,
              floor: float = 1e-6) -> DataFrame:
    """Population stability per group and bucket from given edges.

    ``edges`` holds ``by`` columns and an ``edges`` array. Shares are bucket
    counts over all rows of each side (nulls included, in the last bucket);
    a zero share becomes ``floor`` without renormalising.
    term = (old - new) * ln(old / new); ``psi`` repeats the group's total.
    Groups whose old side has no edges get a single row with null psi.
    """
    edges = edges_for_join(edges)
    tagged = (old.select(*by, F.col(value).alias("_x"), F.lit(1).alias("_old"))
              .unionByName(new.select(*by, F.col(value).alias("_x"), F.lit(0).alias("_old"))))
    with_edges = tagged.join(edges, list(by), "left")
    bucket = F.when(F.col("edges").isNull() | (F.size("edges") == 0), F.lit(None).cast("int")) \
        .otherwise(bucket_by_edges(F.col("_x").cast("double"), F.col("edges")))
    counts = (with_edges.withColumn("_b", bucket)
              .groupBy(*by, "_b").agg(F.sum("_old").alias("_n_old"),
                                      F.sum(1 - F.col("_old")).alias("_n_new")))
    totals = Window.partitionBy(*by)
    eff = F.when(F.size("edges") == 1, F.array(F.col("edges")[0], F.col("edges")[0], F.col("edges")[0])) \
        .otherwise(F.col("edges"))
    # every bucket of the edges, present or not
    grid = edges.select(*by, F.explode(F.sequence(F.lit(0), F.size(eff) - 2)).alias("_b"),
                        eff.alias("_eff"))
    sides = counts.withColumn("_tot_old", F.sum("_n_old").over(totals)) \
        .withColumn("_tot_new", F.sum("_n_new").over(totals))
    side_tot = sides.groupBy(*by).agg(F.max("_tot_old").alias("_tot_old"), F.max("_tot_new").alias("_tot_new"))
    full = (grid.join(side_tot, list(by), "inner")
            .join(counts, [*by, "_b"], "left")
            .fillna(0, subset=["_n_old", "_n_new"]))
    old_share = _div(F.col("_n_old"), F.col("_tot_old"))
    new_share = _div(F.col("_n_new"), F.col("_tot_new"))
    o = F.when(old_share == 0, F.lit(floor)).otherwise(old_share)
    n = F.when(new_share == 0, F.lit(floor)).otherwise(new_share)
    term = (o - n) * F.log(o / n)
    out = full.select(*by, F.col("_b").alias("bucket"),
                      F.element_at("_eff", F.col("_b") + 1).alias("lower_edge"),
                      F.element_at("_eff", F.col("_b") + 2).alias("upper_edge"),
                      o.alias("old_share"), n.alias("new_share"), term.alias("psi_term"))
    out = out.withColumn("psi", F.sum("psi_term").over(Window.partitionBy(*by)))
    # a group whose old side has no values has no edges: one row with null shares and psi
    no_edges = (tagged.select(*by).distinct()
                .join(edges.filter(F.size("edges") > 0).select(*by), list(by), "left_anti"))
    empty = no_edges.select(*by, F.lit(0).alias("bucket"), *[F.lit(None).cast("double").alias(c) for c in
                            ["lower_edge", "upper_edge", "old_share", "new_share", "psi_term", "psi"]])
    return out.unionByName(empty)


def psi_by_period(old: DataFrame, new: DataFrame, value: str, by: Sequence[str], period: str, edges: DataFrame,
                  floor: float = 1e-6) -> DataFrame:
    """Population stability of every period of ``new`` against all of ``old``, per group.

    Buckets and shares are those of :func:`psi_table`. Returns ``by``, ``period`` and ``psi``; groups
    without edges are left out.
    """
    bucket = bucket_by_edges(F.col(value), F.col("edges")).alias("_b")
    edges = edges_for_join(edges.filter(F.size("edges") > 0))
    one = F.count(F.lit(1))
    before = old.join(edges, list(by)).groupBy(*by, bucket).agg(one.alias("_n_old"))
    before = before.withColumn("_all_old", F.sum("_n_old").over(Window.partitionBy(*by)))
    after = new.join(edges, list(by)).groupBy(*by, period, bucket).agg(one.alias("_n_new"))
    last = F.when(F.size("edges") == 1, 1).otherwise(F.size("edges") - 2)
    grid = (after.groupBy(*by, period).agg(F.sum("_n_new").alias("_all_new")).join(edges, list(by))
            .join(before.groupBy(*by).agg(F.max("_all_old").alias("_all_old")), list(by))
            .select(*by, period, "_all_new", "_all_old", F.explode(F.sequence(F.lit(0), last)).alias("_b")))
    full = (grid.join(before.drop("_all_old"), [*by, "_b"], "left").join(after, [*by, period, "_b"], "left")
            .fillna(0, subset=["_n_old", "_n_new"]))
    o, n = (F.when(F.col(c) == 0, F.lit(floor)).otherwise(F.col(c) / F.col(total))
            for c, total in (("_n_old", "_all_old"), ("_n_new", "_all_new")))
    return full.groupBy(*by, period).agg(F.sum((o - n) * F.log(o / n)).alias("psi"))


# ---------------------------------------------------------------- gains and slices

def gains_table(df: DataFrame, by: Sequence[str], label: str, prob: str, amount: str,
                bin_size: int = 1) -> DataFrame:
    """Counts, amounts, odds and cumulative shares per score band, highest band first.

    score = round(1000 * prob) half to even; the band is floor(score / bin_size) *
    bin_size. Label 0 is good, 1 bad. Amount sums skip nulls (0.0 when none).
    Cumulative columns add bands from the highest down within each group.
    """
    score = F.bround(F.col(prob) * 1000.0, 0)
    band = (F.floor(score / bin_size) * bin_size).cast("int")
    good = F.col(label) == 0
    bad = F.col(label) == 1
    amt = F.col(amount)
    per_band = (df.withColumn("score_band", band).groupBy(*by, "score_band").agg(
        F.min(prob).alias("min_score"), F.max(prob).alias("max_score"),
        F.count_if(good).alias("goods"), F.count_if(bad).alias("bads"),
        F.count(F.lit(1)).alias("totals"),
        F.coalesce(F.sum(F.when(good, amt)), F.lit(0.0)).alias("good_amt"),
        F.coalesce(F.sum(F.when(bad, amt)), F.lit(0.0)).alias("bad_amt"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("total_amt")))
    # at most 1001 bands per group, so these windows are small
    run = Window.partitionBy(*by).orderBy(F.col("score_band").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grp = Window.partitionBy(*by)
    c = {name: F.sum(src).over(run) for name, src in [
        ("cum_goods", "goods"), ("cum_bads", "bads"), ("cum_totals", "totals"),
        ("cum_goods_amt", "good_amt"), ("cum_bads_amt", "bad_amt"), ("cum_totals_amt", "total_amt")]}
    out = per_band.select(
        *by, "score_band", "min_score", "max_score", "goods", "bads", "totals",
        "good_amt", "bad_amt", "total_amt", _div(F.col("goods"), F.col("bads")).alias("odds"),
        c["cum_goods"].alias("cum_goods"), c["cum_bads"].alias("cum_bads"),
        c["cum_totals"].alias("cum_totals"),
        _div(c["cum_totals"], F.sum("totals").over(grp)).alias("cum_total_pct"),
        c["cum_goods_amt"].alias("cum_goods_amt"), c["cum_bads_amt"].alias("cum_bads_amt"),
        c["cum_totals_amt"].alias("cum_totals_amt"),
        _div(c["cum_goods_amt"], c["cum_bads_amt"]).alias("cum_goods_to_bads_amt_ratio"),
        _div(c["cum_goods"], F.sum("goods").over(grp)).alias("cum_good_pct"),
        _div(c["cum_bads"], F.sum("bads").over(grp)).alias("cum_bad_pct"),
        _div(c["cum_goods_amt"], F.sum("good_amt").over(grp)).alias("cum_good_amt_pct"),
        _div(c["cum_bads_amt"], F.sum("bad_amt").over(grp)).alias("cum_bad_amt_pct"))
    return out


def gains_at(gains: DataFrame, by: Sequence[str], cutoffs: Sequence[float],
             metrics: Sequence[str] = ("cum_total_pct", "cum_bad_pct", "cum_bad_amt_pct",
                                       "cum_goods_amt", "cum_bads_amt")) -> DataFrame:
    """Read a gains table at cutoffs: the lowest band whose cum_total_pct is still <= cutoff.

    When the highest band alone exceeds the cutoff, every metric is null.
    """
    cuts = F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])).alias("cut_off")
    grid = gains.select(*by).distinct().select(*by, cuts)
    within = gains.select(*by, "score_band", *metrics, cuts).filter(F.col("cum_total_pct") <= F.col("cut_off"))
    picked = within.groupBy(*by, "cut_off").agg(
        F.min_by(F.struct("score_band", *metrics), F.col("score_band")).alias("_p"))
    return grid.join(picked, [*by, "cut_off"], "left").select(
        *by, "cut_off", *[F.col(f"_p.{m}").alias(m) for m in ["score_band", *metrics]])


def score_order(score: str, *tie_break: str) -> list[Column]:
    """Descending score, then descending tie-break columns (nulls last)."""
    return [F.col(score).desc(), *[F.col(t).desc_nulls_last() for t in tie_break]]


def top_slice_metrics(df: DataFrame, by: Sequence[str], label: str, score: str, amount: str,
                      order: Sequence[Column], cut_off: float) -> DataFrame:
    """Score threshold, captured bads and amounts in the first max(1, ceil(f*n)) rows."""
    ranked = global_order(df, order, by, position="_pos", group_rows="_n")
    k = F.greatest(F.lit(1), F.ceil(F.col("_n").cast("double") * F.lit(float(cut_off))))
    inside = F.col("_pos") <= k
    bad = F.col(label) == 1
    good = F.col(label) == 0
    agg = ranked.groupBy(*by).agg(
        F.min(F.when(inside, F.col(score))).alias("score_threshold"),
        F.max(k).alias("_k"), F.max("_n").alias("_n"),
        F.count_if(inside & bad).alias("_bads_in"), F.count_if(bad).alias("_bads"),
        F.sum(F.when(inside & bad, F.col(amount))).alias("_bad_amt_in"),
        F.sum(F.when(bad, F.col(amount))).alias("_bad_amt"),
        F.coalesce(F.sum(F.when(inside & good, F.col(amount))), F.lit(0.0)).alias("cum_goods_amt"),
        F.coalesce(F.sum(F.when(inside & bad, F.col(amount))), F.lit(0.0)).alias("cum_bads_amt"))
    return agg.select(
        *by, "score_threshold", (F.col("_k") / F.col("_n")).alias("cum_total_pct"),
        F.coalesce(_div(F.col("_bads_in"), F.col("_bads")), F.lit(0.0)).alias("cum_bad_pct"),
        F.coalesce(_div(F.coalesce(F.col("_bad_amt_in"), F.lit(0.0)), F.col("_bad_amt")),
                   F.lit(0.0)).alias("cum_bad_amt_pct"),
        "cum_goods_amt", "cum_bads_amt")


def capture_at_fractions(df: DataFrame, by: Sequence[str], label: str, order: Sequence[Column],
                         fracs: Sequence[float], ranked: DataFrame | None = None) -> DataFrame:
    """Positives among the first max(1, floor(f*n)) rows of each group, for each fraction f."""
    if ranked is None:
        ranked = global_order(df, order, by, position="_pos", group_rows="_n")
    pos = F.col(label) == 1
    aggs = [F.count_if(pos).alias("_pos_total"), F.max("_n").alias("_n")]
    for i, f in enumerate(fracs):
        k = F.greatest(F.lit(1), F.floor(F.col("_n").cast("double") * F.lit(float(f))))
        aggs.append(F.count_if(pos & (F.col("_pos") <= k)).alias(f"_c{i}"))
    agg = ranked.groupBy(*by).agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(float(f)).alias("frac"), F.col(f"_c{i}").alias("captured"))
                               for i, f in enumerate(fracs)])).alias("_r")
    out = agg.select(*by, "_n", "_pos_total", rows)
    k = F.greatest(F.lit(1), F.floor(F.col("_n").cast("double") * F.col("_r.frac"))).cast("long")
    return out.select(*by, F.col("_r.frac").alias("frac"), k.alias("k"),
                      F.col("_r.captured").cast("long").alias("captured"),
                      F.coalesce(_div(F.col("_r.captured"), F.col("_pos_total")), F.lit(0.0))
                      .alias("capture_rate"))


def classification_metrics(df: DataFrame, by: Sequence[str], label: str, score: str,
                           threshold: float = 0.5) -> DataFrame:
    """Accuracy, and precision, recall and F1 for class 1, null on zero denominators."""
    pred = F.col(score) >= F.lit(threshold)
    actual = F.col(label) == 1
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(pred == actual).alias("_correct"),
        F.count_if(pred & actual).alias("_tp"),
        F.count_if(pred).alias("_pp"),
        F.count_if(actual).alias("_ap"))
    precision = _div(F.col("_tp"), F.col("_pp"))
    recall = _div(F.col("_tp"), F.col("_ap"))
    return agg.select(*by, _div(F.col("_correct"), F.col("_n")).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"),
                      _div(2 * precision * recall, precision + recall).alias("f1"))


# ---------------------------------------------------------------- curves

def score_curve(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Per group and distinct score (descending): positives, negatives, and the running
    totals of both over all scores at or above it (``cum_pos``, ``cum_neg``)."""
    per_score = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))
    return global_order(per_score, [F.col(score).desc()], by, position="_rank",
                        sums={"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}).drop("_rank")


def curve_metrics(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """ROC AUC (ties count one half), step-wise average precision and trapezoidal
    precision-recall area per group, with class counts.

    AUC is null when a class is absent; both precision-recall measures are null
    without positives.
    """
    curve = score_curve(df, by, label, score)
    tp = F.col("cum_pos")
    pp = F.col("cum_pos") + F.col("cum_neg")
    tp_prev = tp - F.col("pos")
    pp_prev = pp - F.col("pos") - F.col("neg")
    precision = tp / pp
    precision_prev = F.when(pp_prev == 0, F.lit(1.0)).otherwise(tp_prev / pp_prev)
    agg = curve.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg") * (tp_prev + 0.5 * F.col("pos"))).alias("_auc_num"),
        F.sum(F.col("pos") * precision).alias("_ap_num"),
        F.sum(F.col("pos") * (precision + precision_prev) / 2.0).alias("_pr_num"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    has_pos = F.col("n_pos") > 0
    return agg.select(
        *by, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
        F.when(both, F.col("_auc_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        F.when(has_pos, F.col("_ap_num") / F.col("n_pos")).alias("average_precision"),
        F.when(has_pos, F.col("_pr_num") / F.col("n_pos")).alias("pr_auc"))


def relative_gap(train: Column, test: Column) -> Column:
    """|train - test| / train, null when train is null or zero."""
    return F.when(train != 0, F.abs(train - test) / train)
