"""JSON attribute bags as Spark maps and structs.

A JSON object column is read as ``map<string,string>``: string values come out
as they are, numbers, booleans and nested objects as their JSON text, and JSON
null as null. Unparsable or non-object text reads as a null map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_MAP = "map<string,string>"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text_map(col: str | Column) -> Column:
    return F.from_json(_c(col), TEXT_MAP)


def is_json_object(col: str | Column) -> Column:
    """Whether a text is exactly one complete object by the JSON standard; null for null.

    The reader stops behind the first value, so the text is read once as the only item of an array and once as
    the only value of an object: whatever follows the object breaks one of the two.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    item = F.from_json(F.concat(F.lit("["), _c(col), F.lit("]")), f"array<{TEXT_MAP}>", strict)
    value = F.from_json(F.concat(F.lit('{"v":'), _c(col), F.lit("}")), f"map<string,{TEXT_MAP}>", strict)
    whole = (F.size(item) == 1) & F.get(item, F.lit(0)).isNotNull() & F.element_at(value, F.lit("v")).isNotNull()
    return F.when(_c(col).isNotNull(), F.coalesce(whole, F.lit(False)))


def json_keys(df: DataFrame, col: str) -> list[str]:
    """Sorted top-level keys found anywhere in a JSON column; each becomes a column, so callers know them to be few."""
    keys = (df.select(F.explode(F.map_keys(as_text_map(col))).alias("k")).distinct().collect())
    return sorted(r["k"] for r in keys)


def json_to_columns(df: DataFrame, col: str, keys: Sequence[str] | None = None) -> DataFrame:
    """One text column per top-level key (case-sensitive); keys are discovered when not given.

    The key columns are added in one projection, so keys that differ only in
    case (``IP_RISK`` and ``ip_risk``) each get their own column.
    """
    keys = list(keys) if keys is not None else json_keys(df, col)
    m = as_text_map(col)
    return df.select(*df.columns, *[F.element_at(m, F.lit(k)).alias(k) for k in keys])


def merge_json_objects(df: DataFrame, id_col: str, json_col: str, order: Sequence[str],
                       keys: Sequence[str] | None = None) -> DataFrame:
    """Shallow-merge each id's JSON objects in ``order``: every key takes the value of the
    last object carrying it (a JSON null included), then expand one column per key.

    The merge is an aggregation per (id, key), so it is partially combined before
    the shuffle and never gathers an id's objects in one place. Ids with at least
    one parseable object get a row; unparsable or null objects are skipped.
    """
    parsed = df.select(id_col, *order, as_text_map(json_col).alias("_m")).filter(F.col("_m").isNotNull())
    rank = F.struct(*[F.col(c) for c in order])
    entries = parsed.select(id_col, rank.alias("_o"), F.explode("_m").alias("_k", "_v"))
    latest = entries.groupBy(id_col, "_k").agg(F.max_by(F.struct("_v"), "_o").alias("_w"))
    keys = list(keys) if keys is not None else sorted(
        r["_k"] for r in latest.select("_k").distinct().collect())
    wide = latest.groupBy(id_col).pivot("_k", keys).agg(F.first(F.col("_w._v")))
    ids = parsed.select(id_col).distinct()
    return ids.join(wide, id_col, "left").select(id_col, *keys)


def rename_json_key(col: str | Column, old: str, new: str) -> Column:
    """Rename one key of a JSON object column and re-serialise it as a flat text map.

    A missing ``old`` key leaves the text unchanged; when both keys exist the
    renamed value wins. Null or unparsable text is returned unchanged.
    """
    m = as_text_map(col)
    rest = F.map_filter(m, lambda k, v: (k != F.lit(old)) & (k != F.lit(new)))
    renamed = F.map_concat(rest, F.create_map(F.lit(new), F.element_at(m, F.lit(old))))
    return F.when(F.coalesce(F.map_contains_key(m, F.lit(old)), F.lit(False)), F.to_json(renamed)) \
        .otherwise(_c(col))


def prefixed_type(dt: T.DataType, prefix: str) -> T.DataType:
    """The same type with every struct field name, at every depth, prefixed."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(prefix + f.name, prefixed_type(f.dataType, prefix), f.nullable)
                             for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(prefixed_type(dt.elementType, prefix), dt.containsNull)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, prefixed_type(dt.valueType, prefix), dt.valueContainsNull)
    return dt


def prefix_keys(col: str | Column, schema: T.DataType, prefix: str) -> Column:
    """Prefix every field name of a nested column of the given type; values are untouched.

    Struct casts match fields by position, so a cast to the prefixed type renames
    all levels in one expression.
    """
    return _c(col).cast(prefixed_type(schema, prefix))


def stack_with_extras(frames: dict[str, DataFrame], shared: Sequence[str], source_col: str = "source",
                      extras_col: str = "extras") -> DataFrame:
    """Stack tables on their shared columns and pack each table's other columns into JSON.

    Null fields are left out of the JSON; dates render as yyyy-MM-dd.
    """
    parts = []
    for name, df in frames.items():
        own = [c for c in df.columns if c not in shared]
        extras = F.to_json(F.struct(*own)) if own else F.lit("{}")
        parts.append(df.select(F.lit(name).alias(source_col), *shared, extras.alias(extras_col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

