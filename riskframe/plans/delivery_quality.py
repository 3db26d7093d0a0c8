"""The gate that every delivery of deposits passes before other jobs read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.quality import BROKEN, quality_gate
from riskframe.plans.config_pipelines import folder_resolver, load_config
from riskframe.sources.catalog_tables import scratch_database


def quarantined_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that break a rule of ``deposit_quality.yaml``, with every rule they break.

    The clean deliveries, the quarantined ones in full and the count per rule are written to tables of a new database.
    """
    resolve = folder_resolver(spark, data_dir)
    db = scratch_database(spark, "quality")
    quality_gate(resolve("deposit_txns"), load_config("deposit_quality.yaml"), resolve,
                 f"{db}.clean_deposits", f"{db}.quarantined_deposits", f"{db}.rule_counts")
    return spark.table(f"{db}.quarantined_deposits").select("txn_id", "loaded_at", BROKEN)


QUARANTINED_DEPOSITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM deposit_txns),
r AS (SELECT txn_id, loaded_at, list_filter([
    CASE WHEN account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
         THEN 'account_unknown' END,
    CASE WHEN deposit_amount IS NULL THEN 'amount_missing' END,
    CASE WHEN attrs IS NOT NULL AND NOT (json_valid(attrs) AND CASE WHEN json_valid(attrs) THEN json_type(attrs) = 'OBJECT' END)
         THEN 'attrs_broken' END,
    CASE WHEN hit_type IS NULL OR hit_type NOT IN ('AUTH', 'PRESENTMENT', 'INTERNAL_TRANSFER', 'REVERSAL', 'ADJUSTMENT')
         THEN 'hit_type_unknown' END,
    CASE WHEN loaded_at < posted_at THEN 'loaded_too_early' END], lambda x: x IS NOT NULL) AS broken_rules FROM d)
SELECT * FROM r WHERE len(broken_rules) > 0
"""
