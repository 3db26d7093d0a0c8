"""Quality gate, feature recipes and the restatement of stored features, on small rows made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from riskframe.functions.jsonops import is_json_object
from riskframe.operators.metrics import column_quantiles
from riskframe.operators.quality import quality_gate
from riskframe.plans.daily_features import restate_late_features
from riskframe.sources.catalog_tables import overwrite_partitions, scratch_database
from tests.compare import checkpoints


def test_only_one_complete_json_object_passes(spark):
    # deliberately broken texts, made up for the test
    texts = ['{}', ' {"a": 1} ', '{"a": {"b": [1, null, "x]}"]}}', '{"a": 1, "a": 2}', '', ' ', '[]', '[{}]', '1', 'null', '"{}"',
             '{"a": 1', '{"a": 1} x', '{"a": 1}]', '{"a": 1}}', '{"a": 1},', '{"a": 1},{"b": 2}', '{"a": 1}] x', '{a: 1}',
             "{'a': 1}", '{"a": 01}', '{"a": .5}', '{"a": tru}', '{"a": {"b": }}', '{"a": "x}', '{"a": 1,}', '{"a": "\\q"}', '{"a": "\t"}']

    def standard(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rows = spark.createDataFrame([(t,) for t in texts + ['{"a": NaN}', None]], "t string").select("t", is_json_object("t")).collect()
    assert {r[0]: r[1] for r in rows} == {t: standard(t) for t in texts} | {'{"a": NaN}': False, None: None}


def test_gate_splits_rows_and_counts_rules(spark):
    rows = spark.createDataFrame([(1, 10, "A"), (1, 10, "A"), (2, None, "B"), (3, 11, "a"), (4, 10, None)], "id int, owner int, kind string")
    owners = spark.createDataFrame([(10,), (10,), (None,)], "owner int")
    rules = {"unknown_owner": {"column": "owner", "missing_in": "owners"}, "bad_kind": {"column": "kind", "allowed": ["A", "B"]},
             "large_id": {"broken_if": "id > 3"}}
    db = scratch_database(spark, "gate")
    quality_gate(rows, rules, {"owners": owners}.__getitem__, f"{db}.good", f"{db}.bad", f"{db}.report")
    assert [tuple(r) for r in spark.table(f"{db}.good").collect()] == [(1, 10, "A")]
    assert {r["id"]: r["broken_rules"] for r in spark.table(f"{db}.bad").collect()} == {
        2: ["unknown_owner"], 3: ["bad_kind", "unknown_owner"], 4: ["bad_kind", "large_id"]}
    assert {tuple(r) for r in spark.table(f"{db}.report").select("rule", "checked", "rejected").collect()} == {
        ("unknown_owner", 4, 2), ("bad_kind", 4, 2), ("large_id", 4, 1)}
    with pytest.raises(ValueError):
        quality_gate(rows, {"x": {"column": "id"}}, {}.__getitem__, f"{db}.a", f"{db}.b", f"{db}.c")


def test_quantiles_of_many_columns(spark):
    df = spark.range(1, 102).select(F.col("id").alias("a"), (F.col("id") % 2).alias("b"), F.lit(None).cast("double").alias("c"))
    assert column_quantiles(df, ["a", "b", "c"], [0.25, 0.995]) == {"a": [26.0, 100.5], "b": [0.0, 1.0], "c": [None, None]}


def test_late_deliveries_restate_only_their_rows(spark):
    def at(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(n)

    def day(n):
        return at(n).date()

    deliveries = spark.createDataFrame([
        (1, 10, day(0), at(0), 5), (1, 11, day(0), at(4), 5),  # moved to another account late
        (2, 12, day(1), at(1), 7), (3, 12, day(2), at(3.5), None), (3, 12, day(2), at(9), None)],  # late, yet the same
        "txn_id long, account_id long, post_date date, loaded_at timestamp_ntz, deposit_amount long") \
        .withColumn("deposit_amount", F.col("deposit_amount").cast("decimal(18,2)"))
    stored = [(day(d), a, n, t) for d in range(6) for a, n, t in
              ((10, int(d < 3), 5 if d < 3 else None), (11, int(d >= 3), 5 if d >= 3 else None), (12, min(d, 2), 7 if d else None))]
    table = f"{scratch_database(spark, 'late')}.features"
    overwrite_partitions(spark.createDataFrame(stored, "feature_date date, account_id long, num_deposits_30d long, "
                                               "total_deposit_amount_30d long")
                         .withColumn("total_deposit_amount_30d", F.col("total_deposit_amount_30d").cast("decimal(28,2)")), table, "feature_date")
    untouched = {r[0] for r in spark.table(table).filter(F.col("feature_date") > day(2)).select("_metadata.file_path").collect()}
    before = checkpoints(spark)
    got = {tuple(r) for r in restate_late_features(deliveries, table).collect()}
    assert len(checkpoints(spark) - before) == 2  # the suspects and the changes, not the corrected dates too
    assert got == {(day(d), 10, 1, 0, 5, None) for d in range(3)} | {(day(d), 11, 0, 1, None, 5) for d in range(3)}
    rows = {tuple(r) for r in spark.table(table).select("feature_date", "account_id", "num_deposits_30d").collect()}
    assert rows == {(day(d), a, n) for d in range(6) for a, n in ((10, 0), (11, 1), (12, min(d, 2)))}
    assert untouched == {r[0] for r in spark.table(table).filter(F.col("feature_date") > day(2)).select("_metadata.file_path").collect()}
    assert restate_late_features(deliveries, table).count() == 0
