"""Quality rules over delivered rows: judge every row once, keep the clean ones apart from the rejected."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.jsonops import is_json_object
from riskframe.session import cut_lineage
from riskframe.sources.catalog_tables import write_table

BROKEN = "broken_rules"


def _broken(rule: Mapping) -> Column:
    if "broken_if" in rule:
        return F.expr(rule["broken_if"])
    value = F.col(rule["column"])
    if "allowed" in rule:
        return value.isNull() | ~value.isin(*rule["allowed"])
    if rule.get("json_object"):
        return value.isNotNull() & ~is_json_object(value)
    raise ValueError(f"unknown quality rule {dict(rule)}")


def judge(df: DataFrame, rules: Mapping[str, Mapping], resolve: Callable[[str], DataFrame]) -> DataFrame:
    """Add ``broken_rules``: the sorted names of all rules that a row breaks, empty for a clean row.

    A rule is a SQL condition that holds for bad rows (``broken_if``; null is no breach), a list of ``allowed``
    values, ``json_object`` (null or one complete object) or ``missing_in``, a table whose column of the same
    name must hold the value.
    """
    checks = {}
    out = df
    for name, rule in rules.items():
        if "missing_in" in rule:
            key, known = rule["column"], f"_known_{name}"
            ids = resolve(rule["missing_in"]).select(F.col(key).alias(f"_id_{name}")).distinct().withColumn(known, F.lit(True))
            out = out.join(ids, F.col(key) == F.col(f"_id_{name}"), "left")
            checks[name] = F.col(known).isNull()
        else:
            checks[name] = F.coalesce(_broken(rule), F.lit(False))
    names = F.array(*[F.when(checks[n], F.lit(n)) for n in sorted(checks)])
    return out.select(*[F.col(c) for c in df.columns], F.array_compact(names).alias(BROKEN))


def quality_gate(df: DataFrame, rules: Mapping[str, Mapping], resolve: Callable[[str], DataFrame],
                 clean_table: str, quarantine_table: str, report_table: str) -> None:
    """Write clean rows to one table, rejected rows with their broken rules to another, and a count per rule.

    Exact repeats count as one row. Rows are judged once and checkpointed, so all three tables agree. The report
    has ``rule``, ``checked`` and ``rejected``.
    """
    judged = cut_lineage(judge(df.distinct(), rules, resolve))
    clean = F.size(BROKEN) == 0
    write_table(judged.filter(clean).drop(BROKEN), clean_table)
    write_table(judged.filter(~clean), quarantine_table)
    counts = judged.agg(F.count(F.lit(1)).alias("checked"),
                        *[F.count_if(F.array_contains(BROKEN, n)).alias(f"_{n}") for n in rules])
    write_table(counts.select("checked", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"_{n}").alias("rejected")) for n in rules])).alias("r"))
        .select("r.rule", "checked", "r.rejected"), report_table)
