"""Jobs without a SQL statement of their result, checked by brute force, round trips and laws."""

import json
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators.onnx_scoring import score_onnx
from riskframe.plans import evaluation, feature_jobs, records
from riskframe.sources.catalog_tables import catalog_inventory, overwrite_partitions, scratch_database


def _deps(data_dir):
    return duckdb.sql(f"""SELECT * FROM '{data_dir}/deposit_txns.parquet'
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1""")


def test_sampling_counts(spark, sf_small):
    labelled = _deps(sf_small).filter("label IS NOT NULL").fetchall()
    n1 = sum(1 for r in labelled if r[-1] == 1)
    n0 = len(labelled) - n1
    kept = feature_jobs.downsampled_negatives(spark, sf_small).groupBy("label").count().collect()
    counts = {r["label"]: r["count"] for r in kept}
    assert counts[1] == n1
    assert abs(counts[0] - n0 / 2) <= 4 * math.sqrt(n0 / 4)
    again = feature_jobs.downsampled_negatives(spark, sf_small).select("txn_id").collect()
    assert len(again) == counts[0] + counts[1]
    balanced = {r["label"]: r["count"] for r in
                feature_jobs.balanced_classes(spark, sf_small).groupBy("label").count().collect()}
    assert balanced == {0: min(n0, n1), 1: min(n0, n1)}


def test_stratified_split_counts(spark, sf_small):
    split = feature_jobs.train_test_oot_split(spark, sf_small)
    got = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    rows = _deps(sf_small).filter("label IS NOT NULL AND post_date < DATE '2024-07-01'").fetchall()
    for lab in (0, 1):
        n = sum(1 for r in rows if r[-1] == lab)
        assert got[(lab, "test")] == math.floor(0.2 * n + 0.5)
        assert got[(lab, "train")] == n - got[(lab, "test")]


def test_quantile_edges_within_rank_error(spark, sf_small):
    edges = {r["model_version"]: r["edges"] for r in evaluation.dev_score_edges(spark, sf_small).collect()}
    for version, e in edges.items():
        vals = sorted(v[0] for v in duckdb.sql(f"""SELECT prob_score FROM '{sf_small}/score_log.parquet'
            WHERE model_version = '{version}' AND sample = 'dev' AND prob_score IS NOT NULL
              AND NOT isnan(prob_score)""").fetchall())
        assert e[0] == vals[0] and e[-1] == vals[-1] and e == sorted(set(e))
        n = len(vals)
        for x in e:
            assert x in vals
        for i in range(1, 10):
            exact = vals[max(0, math.ceil(i / 10 * n) - 1)]
            assert any(abs(vals.index(x) - vals.index(exact)) <= max(1, 1e-4 * n) or x == exact for x in e)


def test_score_drift_shares_match_their_edges(spark, sf_small):
    psi = evaluation.score_drift(spark, sf_small).collect()
    by_version = {}
    for r in psi:
        by_version.setdefault(r["model_version"], []).append(r)
    for rows in by_version.values():
        total = sum(r["psi_term"] for r in rows)
        assert all(r["psi"] == pytest.approx(total) for r in rows)
        assert sum(r["old_share"] for r in rows if r["old_share"] > 1e-6) == pytest.approx(1.0)


def test_chi_square_statistic_against_duckdb(spark, sf_small):
    got = {r["feature"]: r for r in feature_jobs.channel_geo_chi_square(spark, sf_small).collect()}
    d = _deps(sf_small).filter("label IS NOT NULL")
    cells = duckdb.sql("SELECT geo_bucket AS level, label, count(*) AS o FROM d GROUP BY ALL").fetchall()
    n = sum(c[2] for c in cells)
    rt, ct = {}, {}
    for lev, lab, o in cells:
        rt[lev] = rt.get(lev, 0) + o
        ct[lab] = ct.get(lab, 0) + o
    stat = n * (sum(o * o / (rt[lev] * ct[lab]) for lev, lab, o in cells) - 1)
    assert got["geo_bucket"]["statistic"] == pytest.approx(stat)
    assert got["geo_bucket"]["dof"] == (len(rt) - 1) * (len(ct) - 1)
    assert sorted(r["rank"] for r in got.values()) == list(range(1, len(got) + 1))


def test_json_rename_and_prefix_on_feed(spark, sf_small):
    renamed = {r["update_id"]: r["payload"] for r in records.renamed_state_key(spark, sf_small).collect()}
    raw = {r[0]: r[1] for r in duckdb.sql(f"SELECT update_id, payload FROM '{sf_small}/profile_updates.parquet'").fetchall()}
    for uid, text in raw.items():
        try:
            obj = json.loads(text) if text else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or "addr_state" not in obj:
            assert renamed[uid] == text
        else:
            out = json.loads(renamed[uid])
            assert "addr_state" not in out and "address_state" in out
            v = obj["addr_state"]
            assert out["address_state"] == (v if isinstance(v, str) or v is None else json.dumps(v))
    prof = records.prefixed_profiles(spark, sf_small)
    assert prof.schema["profile"].dataType.simpleString() == \
        "struct<p_email_domain:string,p_phone_type:string,p_device:struct<p_os:string,p_age_d:bigint>>"


def test_history_extras_round_trip(spark, sf_small):
    rows = records.history_extras(spark, sf_small).filter(F.col("source") == "rate_history").collect()
    raw = duckdb.sql(f"SELECT account_id, recorded_at, effective_dt, rate FROM '{sf_small}/rate_history.parquet'").fetchall()
    assert len(rows) == len(raw)
    from collections import Counter

    def key(a, e, r):
        return (a, e, None if r is None else round(r, 9))

    want = Counter(key(a, str(e) if e else None, r) for a, _, e, r in raw)
    got = Counter(key(r["account_id"], json.loads(r["extras"]).get("effective_dt"), json.loads(r["extras"]).get("rate"))
                  for r in rows)
    assert got == want


def test_onnx_scores_do_not_depend_on_batches(spark):
    import onnxruntime
    model = os.path.join(os.path.dirname(onnxruntime.__file__), "datasets", "logreg_iris.onnx")
    df = spark.createDataFrame([(i, float(i % 7), float(i % 5)) for i in range(50)] + [(99, None, 1.0)],
                               "id int, a double, b double")
    base = {r["id"]: r["prob"] for r in score_onnx(df, model, ["a", "b"], ["id"]).collect()}
    assert base[99] is None and all(0.0 <= base[i] <= 1.0 for i in range(50))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        other = {r["id"]: r["prob"] for r in score_onnx(df.repartition(5), model, ["a", "b"], ["id"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(other[i] == pytest.approx(base[i], abs=1e-6) for i in range(50))


def _own_accounts(spark, name, rows):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/{name}"
    spark.createDataFrame(rows, "account_id long, avg_balance_30d double, customer_tenure_months int, raw_income string, birth_date string") \
        .withColumn("birth_date", F.col("birth_date").cast("date")).write.mode("overwrite").parquet(f"{folder}/accounts.parquet")
    return folder


def test_attributes_that_differ_in_case_can_be_written(spark):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/attributes"
    spark.createDataFrame([(1, 1, '{"ip_risk": 1, "IP_RISK": "high"}'), (2, 1, None)], "txn_id long, loaded_at long, attrs string") \
        .write.mode("overwrite").parquet(f"{folder}/deposit_txns.parquet")
    got = records.deposit_attributes(spark, folder)
    got.write.mode("overwrite").parquet(f"{folder}/out")
    back = got.sparkSession.read.parquet(f"{folder}/out")
    assert back.columns == ["txn_id", "IP_RISK", "ip_risk"]
    assert sorted(map(tuple, back.collect())) == [(1, "high", "1"), (2, None, None)]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_catalog_leaves_out_temporary_views(spark):
    db = scratch_database(spark, "listed")
    spark.range(1).write.saveAsTable(f"{db}.kept")
    spark.range(1).createOrReplaceTempView("passing_view")
    try:
        assert [r["table_name"] for r in catalog_inventory(spark, db).collect()] == ["kept"]
    finally:
        spark.catalog.dropTempView("passing_view")


def test_listed_partitions_are_replaced_and_cleared(spark):
    db = scratch_database(spark, "parts")
    table = f"{db}.f"
    first = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b"), (1, "c")], "v int, d string")
    overwrite_partitions(first, table, "d")
    again = spark.createDataFrame([(9, "b")], "v int, d string")
    for _ in range(2):
        overwrite_partitions(again, table, "d", values=["b", "c"])
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (2, "a"), (9, "b")]


def test_backfill_is_idempotent_and_resumable(spark, odd_dir):
    from riskframe.plans import daily_features as DF
    from riskframe.tables import deposits, read_table
    pop = read_table(spark, odd_dir, "population_daily", ["population_date", "account_id", "is_active"])
    deps = deposits(spark, odd_dir, ["txn_id", "account_id", "post_date", "deposit_amount"])
    full = f"{scratch_database(spark, 'full')}.f"
    DF.backfill_deposit_features(pop, deps, full, "2020-01-01", "2025-01-02")
    first = sorted(tuple(r) for r in spark.table(full).collect())
    DF.backfill_deposit_features(pop, deps, full, "2020-01-01", "2025-01-02")
    assert sorted(tuple(r) for r in spark.table(full).collect()) == first
    # a run that stopped at the end of November is completed by the next run
    part = f"{scratch_database(spark, 'part')}.f"
    DF.backfill_deposit_features(pop, deps, part, "2020-01-01", "2024-12-01")
    DF.backfill_deposit_features(pop, deps, part, "2020-01-01", "2025-01-02")
    assert sorted(tuple(r) for r in spark.table(part).select(*spark.table(full).columns).collect()) == first


@pytest.mark.parametrize("job", [evaluation.running_goods_bads, evaluation.roc_by_group, evaluation.gains_by_version,
                                 feature_jobs.deposit_feature_drift])
def test_results_ignore_partition_count(spark, odd_dir, job):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r)
                          for r in job(spark, odd_dir).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run(3) == run(13)


def test_gains_shares_end_at_one(spark, odd_dir):
    rows = evaluation.gains_by_version(spark, odd_dir).collect()
    last = {}
    for r in rows:
        if r["model_version"] not in last or r["score_band"] < last[r["model_version"]]["score_band"]:
            last[r["model_version"]] = r
    for r in last.values():
        assert r["cum_total_pct"] == pytest.approx(1.0)
        assert r["cum_bad_pct"] in (None, pytest.approx(1.0))


def test_replayed_batch_refreshes_days_of_replaced_versions(spark, monkeypatch):
    """A stop between the two writes must not leave a moved deposit counted on both days (made-up deliveries)."""
    import datetime as dt
    from riskframe.sources.catalog_tables import scratch_database
    from riskframe.streaming import deposit_counts

    def delivery(day, hour):
        return spark.createDataFrame([(1, dt.date(2024, 1, day), dt.datetime(2024, 1, 5, hour), "ATM", 5.0)],
                                     "txn_id long, post_date date, loaded_at timestamp, channel string, deposit_amount double")

    db = scratch_database(spark, "replay")
    tables = f"{db}.store", f"{db}.totals"
    deposit_counts.merge_batch(delivery(1, 1), *tables, buckets=2)
    with monkeypatch.context() as m:
        m.setattr(deposit_counts, "overwrite_partitions", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deposit_counts.merge_batch(delivery(2, 2), *tables, buckets=2)
    deposit_counts.merge_batch(delivery(2, 2), *tables, buckets=2)
    assert [(r["post_date"].day, r["deposits"]) for r in spark.table(tables[1]).collect()] == [(2, 1)]
