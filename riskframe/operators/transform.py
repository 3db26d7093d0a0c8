"""Row filters, set operations and table comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_rows(df: DataFrame, condition: str | None) -> DataFrame:
    """Keep rows where a Spark SQL condition is true (null counts as false); blank keeps all."""
    if condition is None or not condition.strip():
        return df
    return df.filter(F.coalesce(F.expr(condition), F.lit(False)))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column, null included, for a picker."""
    return df.select(col).distinct()


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Keep rows whose value is one of ``values`` (exact; null never matches)."""
    return df.filter(F.col(col).isin(*values))


def as_plain_text(df: DataFrame, col: str) -> Column:
    """A column rendered as text: numbers in plain decimal form, dates as yyyy-MM-dd."""
    t = df.schema[col].dataType
    c = F.col(col)
    if isinstance(t, (T.DoubleType, T.FloatType)):
        plain = c.cast("decimal(38,12)").cast("string")
        return F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    if isinstance(t, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def search_rows(df: DataFrame, pattern: str) -> DataFrame:
    """Keep rows where any column, as text, matches a case-insensitive regular expression."""
    texts = [as_plain_text(df, c) for c in df.columns]
    hit = F.exists(F.array(*texts), lambda s: s.rlike(f"(?i){pattern}"))
    return df.filter(F.coalesce(hit, F.lit(False)))


def stack(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name; columns missing from a table are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def stack_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union: each distinct row of either table once (nulls equal nulls)."""
    return a.unionByName(b).distinct()


def parity(old: DataFrame, new: DataFrame) -> DataFrame:
    """Row counts of old and new, of their distinct union and of both bag differences, with a verdict.

    One tagged union and one aggregation over all columns (nulls grouped
    together) give every count in a single shuffle.
    """
    cols = old.columns
    tagged = (old.select(*cols, F.lit(1).alias("_o"), F.lit(0).alias("_n"))
              .unionByName(new.select(*cols, F.lit(0).alias("_o"), F.lit(1).alias("_n"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_o").alias("o"), F.sum("_n").alias("n"))
    out = per_row.agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("old_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("new_rows"),
        F.count(F.lit(1)).cast("long").alias("union_rows"),
        F.coalesce(F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))), F.lit(0)).cast("long").alias("old_only_rows"),
        F.coalesce(F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))), F.lit(0)).cast("long").alias("new_only_rows"))
    return out.withColumn("parity", (F.col("old_only_rows") == 0) & (F.col("new_only_rows") == 0))


def cell_diff(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: Sequence[str],
              rtol: float = 0.0, atol: float = 0.0) -> DataFrame:
    """Differing cells of two keyed tables, and keys present on one side only.

    A numeric pair differs when |a - b| > atol + rtol * |b| or exactly one side
    is null; two nulls or two NaNs are equal. A key on one side only gives one
    row with column ``*row*`` and null values.
    """
    left = a.select(*keys, F.lit(True).alias("_in_a"), *[F.col(c).cast("double").alias(f"_a_{c}") for c in cols])
    right = b.select(*keys, F.lit(True).alias("_in_b"), *[F.col(c).cast("double").alias(f"_b_{c}") for c in cols])
    joined = left.join(right, list(keys), "full_outer")
    cells = []
    for c in cols:
        x, y = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        both_nan = F.isnan(x) & F.isnan(y)
        differ = F.when(x.isNull() & y.isNull(), False).when(x.isNull() | y.isNull(), True) \
            .when(both_nan, False).otherwise(F.abs(x - y) > F.lit(atol) + F.lit(rtol) * F.abs(y))
        cells.append(F.when(differ, F.struct(F.lit(c).alias("column_name"), x.alias("a_value"),
                                             y.alias("b_value"))))
    one_side = F.col("_in_a").isNull() | F.col("_in_b").isNull()
    row_only = F.struct(F.lit("*row*").alias("column_name"), F.lit(None).cast("double").alias("a_value"),
                        F.lit(None).cast("double").alias("b_value"))
    found = F.when(one_side, F.array(row_only)).otherwise(F.filter(F.array(*cells), lambda s: s.isNotNull()))
    return joined.select(*keys, F.inline(found))


def null_column_report(df: DataFrame) -> DataFrame:
    """Per column: null count, and whether it survives the all-null and the any-null rules."""
    total = F.count(F.lit(1))
    agg = df.agg(total.alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_rows"))
                               for c in df.columns])).alias("r")
    out = agg.select("_n", rows).select("_n", "r.*")
    return out.select("column_name", F.col("null_rows").cast("long"),
                      ((F.col("null_rows") < F.col("_n")) | (F.col("_n") == 0)).alias("kept_all"),
                      (F.col("null_rows") == 0).alias("kept_any"))


def drop_null_columns(df: DataFrame, how: str = "all") -> DataFrame:
    """Drop columns that are entirely null (``how="all"``) or hold any null (``how="any"``)."""
    report = null_column_report(df).collect()
    keep_col = "kept_all" if how == "all" else "kept_any"
    keep = {r["column_name"] for r in report if r[keep_col]}
    return df.select(*[c for c in df.columns if c in keep])


def infer_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Infer bigint, double, boolean, timestamp or string per text column over the whole column.

    Values are trimmed and empty values count as null. A column takes the first
    type every non-null value converts to; an all-null column is string. One
    aggregation counts, per column, the values each candidate type accepts.
    """
    cols = list(cols or df.columns)
    candidates = [("bigint", lambda v: v.try_cast("bigint")), ("double", lambda v: v.try_cast("double")),
                  ("boolean", lambda v: F.when(F.lower(v).isin("true", "false"), F.lower(v) == "true")),
                  ("timestamp", lambda v: v.try_cast("timestamp"))]
    aggs = []
    for c in cols:
        v = F.nullif(F.trim(F.col(c).cast("string")), F.lit(""))
        aggs.append(F.count(v).alias(f"{c}__n"))
        for name, conv in candidates:
            aggs.append(F.count(conv(v)).alias(f"{c}__{name}"))
    counts = df.agg(*aggs)
    rows = []
    for c in cols:
        n = F.col(f"`{c}__n`")
        chosen = F.lit("string")
        for name, _ in reversed(candidates):
            chosen = F.when((n > 0) & (F.col(f"`{c}__{name}`") == n), F.lit(name)).otherwise(chosen)
        rows.append(F.struct(F.lit(c).alias("column_name"), chosen.alias("inferred_type"),
                             n.cast("long").alias("non_null_rows")))
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("convertible_rows", F.col("non_null_rows"))


def coerce(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns to the given types; values that do not convert become null."""
    out = {}
    for c, t in types.items():
        v = F.nullif(F.trim(F.col(c).cast("string")), F.lit(""))
        if t == "boolean":
            out[c] = F.when(F.lower(v).isin("true", "false"), F.lower(v) == "true")
        else:
            out[c] = v.try_cast(t)
    return df.withColumns(out)


PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def non_numeric_cells(df: DataFrame, cols: Sequence[str], samples: int = 5) -> DataFrame:
    """Per column: rows holding non-numeric text, distinct such values, and up to ``samples`` of them.

    A value is numeric when, trimmed, it is a plain decimal number. The samples
    are the smallest offending values, found with a per-column top-k rather than
    by gathering every value.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                for c in cols])).alias("p")
    bad = df.select(pairs).select("p.*").filter(F.col("v").isNotNull() & ~F.trim("v").rlike(PLAIN_NUMBER))
    per_value = bad.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("v"))
    top = per_value.withColumn("_r", rank).filter(F.col("_r") <= samples) \
        .groupBy("column_name").agg(F.array_sort(F.collect_list("v")).alias("samples"))
    summary = per_value.groupBy("column_name").agg(F.sum("n").cast("long").alias("bad_rows"),
                                                  F.count(F.lit(1)).cast("long").alias("distinct_bad"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(summary, "column_name", "left").join(top, "column_name", "left")
            .select("column_name", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
                    F.coalesce("distinct_bad", F.lit(0)).cast("long").alias("distinct_bad"),
                    F.coalesce("samples", F.array().cast("array<string>")).alias("samples")))


def align_to_layout(df: DataFrame, columns: Sequence[str], merges: Mapping[str, Sequence[str]] | None = None,
                    fills: Mapping[str, object] | None = None) -> DataFrame:
    """Bring a table into another one's columns, in that order; columns not asked for are dropped.

    ``merges`` maps a column to the ones that it takes its value from, the first that isn't null; nested
    fields (``rect.x0``) flatten this way. ``fills`` replaces what is null after that.
    """
    merges, fills = merges or {}, fills or {}
    found = {c: F.coalesce(*[F.col(s) for s in merges.get(c, [c])]) for c in columns}
    return df.select(*[(F.coalesce(v, F.lit(fills[c])) if c in fills else v).alias(c) for c, v in found.items()])
