"""Category grouping, encoding, scaling and imputation as Spark aggregations and projections.

Fitting steps aggregate once over the table and keep the fitted state as a
small DataFrame (categories, per-group statistics) or as scalar subqueries;
applying steps are single projections or a join to that state, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.metrics import column_quantiles, interpolated_quantiles
from riskframe.tables import plain_number



# ---------------------------------------------------------------- category risk and groups

def category_risk(df: DataFrame, cat: str, label: str, min_n: int = 1000,
                  threshold: float = 0.5) -> DataFrame:
    """Count, event rate and absolute risk type per category, plus the rare high-risk pool size."""
    per = df.groupBy(cat).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("event_rate"))
    risk = (F.when((F.col("event_rate") >= threshold) & (F.col("n") < min_n), "RARE_HIGH_RISK")
            .when(F.col("event_rate") >= threshold, "COMMON_HIGH_RISK").otherwise("OTHER"))
    typed = per.withColumn("risk_type", risk)
    pool = typed.filter(F.col("risk_type") == "RARE_HIGH_RISK").select(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()
    return typed.withColumn("rare_pool_n", pool)


def category_groups(df: DataFrame, cat: str, label: str, base_rate: float | Column | None = None,
                    very_rare_n: int = 20, low_freq_n: int = 100, min_bucket_n: int = 1000,
                    high_risk_factor: float = 5, very_high_factor: float = 10,
                    extreme_risk_factor: float = 20, tiers: int = 6) -> DataFrame:
    """Size band, risk bucket relative to the base rate and a recommended group per category.

    ``n`` counts all rows of a category; rates skip null labels. The base rate
    defaults to the mean of all non-null labels. The five-tier form has no
    VERY_HIGH bucket and starts EXTREME at ``very_high_factor``.
    """
    lab = F.col(label).cast("double")
    per = df.groupBy(F.col(cat).alias("cat")).agg(F.count(F.lit(1)).alias("n"), F.avg(lab).alias("bad_rate"))
    if base_rate is None:
        base = df.select(F.avg(lab)).scalar()
    elif isinstance(base_rate, Column):
        base = base_rate
    else:
        base = F.lit(float(base_rate))
    ratio = F.col("bad_rate") / base
    size_band = (F.when(F.col("n") < very_rare_n, "VERY_RARE").when(F.col("n") < low_freq_n, "RARE")
                 .when(F.col("n") < min_bucket_n, "MID_FREQ").otherwise("COMMON"))
    bucket = F.when(base == 0, "EXTREME").when(F.col("bad_rate").isNull(), "BASE_OR_LOWER")
    if tiers == 6:
        bucket = (bucket.when(ratio >= extreme_risk_factor, "EXTREME")
                  .when(ratio >= very_high_factor, "VERY_HIGH"))
    else:
        bucket = bucket.when(ratio >= very_high_factor, "EXTREME")
    bucket = (bucket.when(ratio >= high_risk_factor, "HIGH").when(ratio >= 2, "MODERATE")
              .when(ratio >= 1, "SLIGHT").otherwise("BASE_OR_LOWER"))
    high = (base == 0) | (ratio >= high_risk_factor)
    group = (F.when(F.col("size_band") == "VERY_RARE", "GROUP_RARE_ULTRA")
             .when((F.col("size_band") == "RARE") & F.coalesce(high, F.lit(False)), "GROUP_RARE_HIGH_RISK")
             .when(F.col("size_band") == "RARE", "GROUP_RARE_OTHER")
             .otherwise(F.concat(F.lit("KEEP_"), F.col("risk_bucket"))))
    return (per.withColumn("size_band", size_band).withColumn("risk_bucket", bucket)
            .withColumn("recommended_group", group)
            .select("cat", "n", "bad_rate", "size_band", "risk_bucket", "recommended_group"))


def apply_category_groups(df: DataFrame, groups: DataFrame, cat: str,
                          feature_name: str = "feature_risk_group", other: str = "OTHER") -> DataFrame:
    """Map each row's category to its learned group; null or unseen categories become ``other``."""
    mapping = groups.select(F.col("cat").alias("_g_cat"), F.col("recommended_group").alias("_g"))
    out = df.join(mapping, F.col(cat) == F.col("_g_cat"), "left")
    return out.withColumn(feature_name, F.coalesce(F.col("_g"), F.lit(other))).drop("_g_cat", "_g")


def top_k_categories(df: DataFrame, col: str, k: int, out: str, other: str = "OTHER") -> DataFrame:
    """Keep the k most frequent non-null values (ties by value) and map the rest, and null, to ``other``."""
    top = (df.filter(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.col("count").desc(), F.col(col).asc()).limit(k)
           .select(F.col(col).alias("_top")))
    # at most k rows, so broadcasting it is safe
    joined = df.join(F.broadcast(top), F.col(col) == F.col("_top"), "left")
    return joined.withColumn(out, F.when(F.col("_top").isNotNull(), F.col(col)).otherwise(F.lit(other))) \
        .drop("_top")


# ---------------------------------------------------------------- chi-square

def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma)."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    gln = math.lgamma(a)
    if z < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    b = z + 1.0 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-z + a * math.log(z) - gln) * h


def chi_square(df: DataFrame, features: Mapping[str, Column], label: str) -> DataFrame:
    """Pearson chi-square of each feature against the label.

    Each feature is a Column of levels (null is its own level). Over observed
    (level, label) cells: statistic = N * (sum O^2 / (R * C) - 1), dof =
    (levels - 1) * (labels - 1); p_value is the chi-square upper tail. Rows are
    ranked by p-value, then feature name.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), expr.cast("string").alias("level"))
                                for name, expr in features.items()])).alias("_p")
    cells = (df.select(pairs, F.col(label).alias("_y"))
             .groupBy("_p.feature", "_p.level", "_y").agg(F.count(F.lit(1)).alias("o")))
    w_level = Window.partitionBy("feature", "level")
    w_label = Window.partitionBy("feature", "_y")
    w_feat = Window.partitionBy("feature")
    with_tot = cells.select("feature", "level", "_y", "o",
                            F.sum("o").over(w_level).alias("r"), F.sum("o").over(w_label).alias("c"),
                            F.sum("o").over(w_feat).alias("n"))
    stats = with_tot.groupBy("feature").agg(
        (F.max("n") * (F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))) - 1.0)).alias("statistic"),
        ((F.count_distinct(F.col("level").isNull().cast("string"), F.coalesce("level", F.lit(""))) - 1)
         * (F.count_distinct("_y") - 1)).cast("int").alias("dof"))
    p = F.udf(lambda x, k: chi2_sf(x, k), "double")
    ranked = stats.withColumn("p_value", p(F.col("statistic"), F.col("dof")))
    # one row per feature: the rank window is over a handful of rows
    rank = F.row_number().over(Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("feature").asc()))
    return ranked.withColumn("rank", rank.cast("int"))


# ---------------------------------------------------------------- encoders

def distinct_values(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of a column; each becomes a column or an index entry."""
    vals = df.select(col).filter(F.col(col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in vals)


def one_hot(col: str, categories: Sequence, prefix: str | None = None,
            mask: Column | None = None) -> list[Column]:
    """Named 0.0/1.0 columns, one per category in the given order; null or unknown give zeros.

    Where ``mask`` is true every column of the block is 0.0.
    """
    prefix = col if prefix is None else prefix
    out = []
    for v in categories:
        hit = F.col(col).eqNullSafe(F.lit(v))
        if mask is not None:
            hit = hit & ~F.coalesce(mask, F.lit(False))
        out.append(hit.cast("double").alias(f"{prefix}_{v}"))
    return out


def mask_unless(df: DataFrame, cols: Sequence[str], control: str, keep_values: Sequence, as_numbers: bool = False) -> DataFrame:
    """Null ``cols`` unless the control column holds one of ``keep_values`` (null control masks).

    As numbers, 1, ``1`` and `` 1.0 `` are alike, and text that is no number masks.
    """
    value = plain_number(F.col(control).cast("string")) if as_numbers else F.col(control)
    keep = F.coalesce(value.isin(*[float(v) if as_numbers else v for v in keep_values]), F.lit(False))
    return df.withColumns({c: F.when(keep, F.col(c)) for c in cols})


def mask_when(df: DataFrame, cols: Sequence[str], condition: Column, replacement=None) -> DataFrame:
    """Replace ``cols`` with ``replacement`` where ``condition`` holds (null condition keeps)."""
    hold = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hold, F.lit(replacement).cast(df.schema[c].dataType))
                          .otherwise(F.col(c)) for c in cols})


def group_scale_fit(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: mean and population standard deviation of non-null values (zero deviation -> 1)."""
    sd = F.stddev_pop(F.col(value).cast("double"))
    return df.groupBy(group).agg(F.avg(F.col(value).cast("double")).alias("_mean"),
                                 F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("_sd"))


def group_scale_apply(df: DataFrame, stats: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Z-score within group; groups absent from ``stats`` pass the value through unscaled."""
    s = stats.withColumnRenamed(group, "_grp")
    joined = df.join(s, F.col(group) == F.col("_grp"), "left")
    x = F.col(value).cast("double")
    return joined.withColumn(out, F.when(F.col("_grp").isNull(), x)
                             .otherwise((x - F.col("_mean")) / F.col("_sd"))).drop("_grp", "_mean", "_sd")


def _nonzero(c: Column) -> Column:
    return F.when(c == 0, F.lit(1.0)).otherwise(c)


def scale_columns(df: DataFrame, col: str) -> DataFrame:
    """Standard (population sd), min-max and robust (median, IQR) scalings of one column."""
    x = F.col(col).cast("double")
    moments = df.agg(F.avg(x), F.stddev_pop(x), F.min(x), F.max(x)).first()
    mean, sd, lo, hi, q25, q50, q75 = (F.lit(v).cast("double") for v in [*moments, *column_quantiles(df, [col], [0.25, 0.5, 0.75])[col]])
    return df.withColumns({
        "standard": (x - mean) / _nonzero(sd),
        "minmax": (x - lo) / _nonzero(hi - lo),
        "robust": (x - q50) / _nonzero(q75 - q25)})


def impute(df: DataFrame, mean: Sequence[str] = (), median: Sequence[str] = (),
           most_frequent: Sequence[str] = (), constant: Mapping[str, object] | None = None) -> DataFrame:
    """Fill nulls by the column mean, exact median (as double), most frequent value
    (ties to the smallest) or a constant, each fitted on ``df`` itself."""
    fills: dict[str, Column] = {}
    for c in mean:
        fills[c] = F.coalesce(F.col(c), df.select(F.avg(c)).scalar())
    for c in median:
        q = interpolated_quantiles(df.select(F.col(c).cast("double").alias("_x")), "_x", [0.5])
        fills[c] = F.coalesce(F.col(c).cast("double"), q.select("q0").scalar())
    for c in most_frequent:
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).count()
        mode = counts.select(F.min(F.struct((-F.col("count")).alias("k"), F.col(c).alias("v")))["v"]).scalar()
        fills[c] = F.coalesce(F.col(c), mode)
    for c, v in (constant or {}).items():
        fills[c] = F.coalesce(F.col(c), F.lit(v))
    return df.withColumns(fills)


def interactions(cols: Sequence[str]) -> list[Column]:
    """Pairwise products ``a_x_b`` of the columns in order, without squares or bias."""
    out = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            out.append((F.col(a).cast("double") * F.col(b).cast("double")).alias(f"{a}_x_{b}"))
    return out


def quantile_bins(df: DataFrame, cols: Sequence[str], bins: int = 5) -> DataFrame:
    """Add ``<col>_bin``: the number of inner quantile edges (linear interpolation,
    de-duplicated) strictly below the value; null stays null."""
    quantiles = column_quantiles(df, cols, [i / bins for i in range(1, bins)])
    out = {}
    for c in cols:
        x = F.col(c).cast("double")
        edges = sorted({q for q in quantiles[c] if q is not None})
        below = sum(((F.lit(e) < x).cast("int") for e in edges), F.lit(0))
        out[f"{c}_bin"] = F.when(x.isNotNull(), below).cast("int")
    return df.withColumns(out)


def cast_for_model(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Floats to double, integers to bigint, text unchanged; any other feature type raises."""
    casts = {}
    for name in features:
        t = df.schema[name].dataType.typeName()
        if t in ("float", "double"):
            casts[name] = F.col(name).cast("double")
        elif t in ("byte", "short", "integer", "long"):
            casts[name] = F.col(name).cast("bigint")
        elif t == "string":
            casts[name] = F.col(name)
        else:
            raise TypeError(f"feature column {name} has unsupported type {t}")
    return df.withColumns(casts)
