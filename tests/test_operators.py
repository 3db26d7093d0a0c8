"""Rules of the operators on small rows built here, including odd rows (nulls, ties, repeats)."""

import datetime as dt
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.functions import dates as D
from riskframe.functions import jsonops as J
from riskframe.operators import features as G
from riskframe.operators import metrics as M
from riskframe.operators import transform as X
from riskframe.operators.ranking import global_order, time_folds
from riskframe.operators.temporal import asof_join, lookback_features, trailing_count, validity_intervals


def d(s):
    return dt.date.fromisoformat(s)


def test_asof_join_same_day_strict_ties_and_nulls(spark):
    left = spark.createDataFrame([(1, 1, d("2024-01-10")), (2, 1, d("2024-01-05")), (3, None, d("2024-01-10")),
                                  (4, 2, d("2024-01-01")), (5, 1, d("2024-01-05"))],
                                 "id int, k int, dt date")
    right = spark.createDataFrame([(1, d("2024-01-05"), 1.0, 1), (1, d("2024-01-05"), None, 2),
                                   (1, d("2024-01-08"), 3.0, 1), (None, d("2024-01-01"), 9.0, 1),
                                   (1, None, 7.0, 1)], "k int, eff date, v double, rec int")
    order = [F.col("rec").desc(), F.col("v").desc_nulls_last()]
    got = {r["id"]: (r["v"], r["eff"]) for r in
           asof_join(left, right, "k", "dt", "eff", ["v"], tie_break=order, tie_cols=["rec"], date_alias="eff").collect()}
    # the later-recorded row on 2024-01-05 has a null value: it is taken whole, not filled
    assert got[2] == (None, d("2024-01-05")) and got[5] == (None, d("2024-01-05"))
    assert got[1] == (3.0, d("2024-01-08"))
    assert got[3] == (None, None) and got[4] == (None, None)
    strict = {r["id"]: r["v"] for r in
              asof_join(left, right, "k", "dt", "eff", ["v"], allow_same_day=False, tie_break=order,
                        tie_cols=["rec"]).collect()}
    assert strict[2] is None and strict[1] == 3.0


def test_validity_intervals_share_next_date(spark):
    h = spark.createDataFrame([(1, d("2024-01-01")), (1, d("2024-01-01")), (1, d("2024-02-01")), (2, None)],
                              "k int, eff date")
    rows = sorted((r["eff"], r["valid_to"]) for r in validity_intervals(h, "k", "eff").collect())
    assert rows == [(d("2024-01-01"), d("2024-02-01"))] * 2 + [(d("2024-02-01"), d("9999-12-31"))]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5), st.integers(0, 1)), min_size=1, max_size=60),
       st.integers(1, 5))
def test_global_order_equals_single_sort(spark, rows, ranges):
    data = [(g, s, i, lab) for i, (g, s, lab) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, s int, id int, lab int")
    out = global_order(df, [F.col("s").desc(), F.col("id").desc()], ["g"], sums={"c": F.col("lab")},
                       num_ranges=ranges).collect()
    got = {r["id"]: (r["position"], r["c"]) for r in out}
    for g in {r[0] for r in data}:
        part = sorted([r for r in data if r[0] == g], key=lambda r: (-r[1], -r[2]))
        total = 0
        for pos, r in enumerate(part, 1):
            total += r[3]
            assert got[r[2]] == (pos, total)


def test_time_folds_positions(spark):
    df = spark.createDataFrame([(i,) for i in range(14)], "i int")
    rows = {r["i"]: (r["val_fold"], r["first_train_fold"]) for r in
            time_folds(df, [F.col("i").asc()], [], k=5).collect()}
    # n = 14, t = 2: fold i validates [4 + 2i, 6 + 2i)
    assert rows[0] == (None, 0) and rows[3] == (None, 0)
    assert rows[4] == (0, 1) and rows[13] == (4, None)


def test_bucket_by_edges_right_closed_and_clamped(spark):
    df = spark.createDataFrame([(0.0,), (0.02,), (0.021,), (0.5,), (0.9,), (None,), (float("nan"),)], "x double")
    edges = F.array(*[F.lit(e) for e in [0.01, 0.02, 0.05, 0.1, 0.2, 0.5]])
    got = [r[0] for r in df.select(M.bucket_by_edges(F.col("x"), edges)).collect()]
    assert got == [0, 0, 1, 4, 4, 4, 4]
    single = df.select(M.bucket_by_edges(F.col("x"), F.array(F.lit(0.5)))).collect()
    assert [r[0] for r in single][:5] == [0, 0, 0, 0, 1]


def test_psi_of_identical_samples_is_zero(spark):
    df = spark.createDataFrame([(1, float(i % 17)) for i in range(200)], "g int, x double")
    edges = M.approx_quantile_edges(df, "x", ["g"])
    psi = M.psi_table(df, df, "x", ["g"], edges).select("psi").distinct().collect()
    assert len(psi) == 1 and abs(psi[0][0]) < 1e-12


def test_gains_band_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.0125, 0, 1.0), (0.0135, 1, 2.0), (0.0125, 1, None)], "p double, y int, a double")
    g = {r["score_band"]: r for r in M.gains_table(df.withColumn("v", F.lit(1)), ["v"], "y", "p", "a").collect()}
    assert set(g) == {12, 14}
    assert g[12]["goods"] == 1 and g[12]["bads"] == 1 and g[12]["bad_amt"] == 0.0
    assert g[12]["cum_total_pct"] == 1.0 and g[14]["odds"] == 0.0


def test_month_differences_and_quarters(spark):
    df = spark.createDataFrame([(d("2024-01-31"), d("2024-02-01")), (d("2024-01-31"), d("2024-02-29")),
                                (d("2024-03-15"), d("2024-01-20"))], "s date, e date")
    got = df.select(D.calendar_months("s", "e"), D.elapsed_months("s", "e")).collect()
    assert [tuple(r) for r in got] == [(1, 0), (1, 1), (-2, -2)]
    q = spark.createDataFrame([(d("2024-07-30"),)], "x date").select(*D.quarter_bounds("x").values()).first()
    assert tuple(q) == (d("2024-07-01"), d("2024-09-30"))


def test_federal_holidays_follow_observed_rules(spark):
    days = {r[0] for r in D.us_federal_holidays(spark, 2023, 2023).collect()}
    assert d("2023-01-02") in days and d("2023-11-10") in days and d("2023-11-23") in days
    assert len(days) == 11


def test_rename_json_key_missing_clash_and_garbage(spark):
    # made-up payloads for the test
    rows = [('{"addr_state": "TX", "n": 3, "o": {"a": 1}}',), ('{"x": 1}',),
            ('{"addr_state": "CA", "address_state": "NV"}',), ("not json",), (None,)]
    out = [r[0] for r in spark.createDataFrame(rows, "p string")
           .select(J.rename_json_key("p", "addr_state", "address_state")).collect()]
    assert json.loads(out[0]) == {"address_state": "TX", "n": "3", "o": '{"a":1}'}
    assert out[1] == '{"x": 1}' and json.loads(out[2]) == {"address_state": "CA"}
    assert out[3] == "not json" and out[4] is None


def test_masked_one_hot_is_zero_on_masked_rows(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("a", 2), ("b", 0), (None, 2)], "c string, hit int")
    rows = df.select(*G.one_hot("c", ["a", "b"], mask=F.col("hit").isin(1, 2))).collect()
    assert [tuple(r) for r in rows] == [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def _merchants(spark):
    # made-up merchant rows for the test
    rows = ([("grocery", 0)] * 4 + [("gas", 0)] * 3 + [("online", 1)] * 2 + [("luxury", 1)] * 2)
    return spark.createDataFrame(rows, "merchant_category string, label int")


def test_category_groups_and_top_k_and_chi_square(spark):
    df = _merchants(spark)
    groups = {r["cat"]: r for r in G.category_groups(df, "merchant_category", "label").collect()}
    assert {r["recommended_group"] for r in groups.values()} == {"GROUP_RARE_ULTRA"}
    assert groups["online"]["risk_bucket"] == "MODERATE" and groups["luxury"]["risk_bucket"] == "MODERATE"
    top = G.top_k_categories(df, "merchant_category", 2, "top")
    assert {r[0] for r in top.select("top").distinct().collect()} == {"grocery", "gas", "OTHER"}
    feats = {v: (F.col("top") == v).cast("int") for v in ["grocery", "gas", "OTHER"]}
    stats = {r["feature"]: r["statistic"] for r in G.chi_square(top, feats, "label").collect()}
    assert stats["grocery"] == pytest.approx(3.5918, abs=1e-4)
    assert stats["gas"] == pytest.approx(2.3571, abs=1e-4)
    assert stats["OTHER"] == pytest.approx(11.0, abs=1e-9)
    risk = G.category_risk(df, "merchant_category", "label").select("rare_pool_n").distinct().collect()
    assert risk[0][0] == 4


def test_chi_square_tail():
    assert G.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert G.chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert G.chi2_sf(0.0, 3) == 1.0


def test_cell_diff_tolerance_nan_and_missing_rows(spark):
    a = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None), (4, 5.0), (5, 1.0)], "k int, v double")
    b = spark.createDataFrame([(1, 1.0 + 1e-12), (2, float("nan")), (3, 2.0), (4, None), (6, 1.0)], "k int, v double")
    got = sorted((r["k"], r["column_name"]) for r in X.cell_diff(a, b, ["k"], ["v"], 1e-6, 1e-9).collect())
    assert got == [(3, "v"), (4, "v"), (5, "*row*"), (6, "*row*")]


def test_parity_uses_bag_difference(spark):
    aa = spark.createDataFrame([("a",), ("a",)], "x string")
    bb = spark.createDataFrame([("b",), ("b",)], "x string")
    assert X.parity(aa, aa).first()["parity"] is True
    r = X.parity(aa, bb).first()
    assert (r["old_rows"], r["new_rows"], r["union_rows"], r["old_only_rows"], r["parity"]) == (2, 2, 2, 2, False)


def test_infer_types_whole_column(spark):
    df = spark.createDataFrame([("1", "1.5", "TRUE", " ", "x"), ("2", "2", "false", None, "3")],
                               "a string, b string, c string, d string, e string")
    got = {r["column_name"]: r["inferred_type"] for r in X.infer_types(df).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d": "string", "e": "string"}


def test_lookback_and_trailing_windows(spark):
    pop = spark.createDataFrame([(1, d("2024-01-31")), (2, d("2024-01-31"))], "acct int, pd date")
    daily = spark.createDataFrame([(1, d("2024-01-01"), 1, 5.0), (1, d("2024-01-02"), 2, 1.0)],
                                  "acct int, day date, _day_n long, _day_amt double")
    got = {r["acct"]: (r["n"], r["s"]) for r in lookback_features(pop, daily, "acct", "pd", "day", 30, "n", "s").collect()}
    assert got == {1: (2, 1.0), 2: (0, None)}
    ts = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1)), (2, 1, dt.datetime(2024, 1, 31)),
                                (3, 1, dt.datetime(2024, 1, 31)), (4, 1, dt.datetime(2024, 3, 1))],
                               "id int, acct int, t timestamp_ntz")
    got = {r["id"]: r["n"] for r in trailing_count(ts, "acct", "t", 30 * 86400, "n").collect()}
    # 2024-03-01 minus 30 days is 2024-01-31, so both January-31 rows count
    assert got == {1: 0, 2: 1, 3: 1, 4: 2}


def test_trailing_count_sums_up_once_for_a_busy_account(spark):
    rows = spark.range(5000).select("id", F.lit(1).alias("acct"), F.timestamp_seconds(F.floor(F.col("id") / 2) * 60).alias("t"))
    counted = trailing_count(rows, "acct", "t", 3600, "n")
    assert {r["id"]: r["n"] for r in counted.collect()} == {i: min(i // 2, 60) * 2 for i in range(5000)}
    assert "RangeFrame, -" not in counted._jdf.queryExecution().toString()  # such a frame is read anew for every row


def test_curve_metrics_against_brute_force(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.5, 0), (0.2, 1), (0.1, 0)]
    df = spark.createDataFrame([(1, s, y) for s, y in rows], "g int, s double, y int")
    r = M.curve_metrics(df, ["g"], "y", "s").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert r["auc"] == pytest.approx(auc)
    assert not math.isnan(r["average_precision"])


def test_psi_constant_and_empty_baselines(spark):
    old = spark.createDataFrame([(1, 5.0)] * 4 + [(2, None)] * 3, "g int, x double")
    new = spark.createDataFrame([(1, 5.0), (1, 7.0), (2, 1.0)], "g int, x double")
    edges = M.approx_quantile_edges(old, "x", ["g"])
    rows = {(r["g"], r["bucket"]): r for r in M.psi_table(old, new, "x", ["g"], edges).collect()}
    # a constant baseline gives two buckets split at its value
    assert rows[(1, 0)]["old_share"] == 1.0 and rows[(1, 1)]["new_share"] == 0.5
    assert rows[(1, 1)]["old_share"] == 1e-6
    # an all-null baseline has no edges and a null psi
    assert rows[(2, 0)]["psi"] is None and len([k for k in rows if k[0] == 2]) == 1


def test_edges_are_broadcast_only_up_to_a_checked_size(spark):
    rows = spark.range(3000).selectExpr("cast(if(id % 10 = 0, id, 1) as int) AS g", "cast(id AS double) AS x")
    edges = M.approx_quantile_edges(rows, "x", ["g"])
    plans, results = [], []
    for most in (1_000_000, 10):
        joined = rows.hint("merge").join(M.edges_for_join(edges, most), "g") if most == 10 else rows.join(M.edges_for_join(edges, most), "g")
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        results.append(sorted((r["g"], r["x"], tuple(r["edges"])) for r in joined.collect()))
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" in plans[1]
    assert results[0] == results[1] and len(results[0]) == 3000
    assert M.edges_for_join(edges.limit(0)).count() == 0


def test_asof_join_suffixes_clashing_names(spark):
    left = spark.createDataFrame([(1, 1, d("2024-01-10"), 0.5)], "id int, k int, dt date, v double")
    right = spark.createDataFrame([(1, d("2024-01-01"), 2.0)], "k int, eff date, v double")
    out = asof_join(left, right, "k", "dt", "eff", ["v"])
    assert out.columns == ["id", "k", "dt", "v", "v_right"] and tuple(out.first()) == (1, 1, d("2024-01-10"), 0.5, 2.0)


def test_cast_for_model_rejects_other_types(spark):
    df = spark.createDataFrame([(1, 2.5, d("2024-01-01"))], "n int, x float, opened date")
    out = G.cast_for_model(df, ["n", "x"])
    assert [f.dataType.simpleString() for f in out.schema.fields[:2]] == ["bigint", "double"]
    with pytest.raises(TypeError, match="opened"):
        G.cast_for_model(df, ["n", "opened"])


def test_stream_restart_neither_loses_nor_double_counts(spark, tmp_path):
    from riskframe.sources.catalog_tables import scratch_database
    from riskframe.streaming.deposit_counts import start_daily_channel_counts
    schema = "txn_id long, post_date date, channel string, deposit_amount decimal(18,2), loaded_at timestamp_ntz"
    src = str(tmp_path / "deliveries")
    # made-up deliveries for the test
    first = [(1, d("2024-01-01"), "ATM", 10, dt.datetime(2024, 1, 1, 1)),
             (2, d("2024-01-01"), "ATM", 5, dt.datetime(2024, 1, 1, 2))]
    later = [(1, d("2024-01-01"), "ATM", 12, dt.datetime(2024, 1, 9)),   # a correction
             (2, d("2024-01-01"), "ATM", 5, dt.datetime(2024, 1, 1, 2)),  # a repeat
             (3, d("2024-01-02"), "WIRE", None, dt.datetime(2024, 1, 20))]
    db = scratch_database(spark, "stream_test")
    ck = str(tmp_path / "checkpoint")
    import decimal
    for rows in (first, later):
        data = [(a, b, c, None if v is None else decimal.Decimal(v), t) for a, b, c, v, t in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(src)
        q = start_daily_channel_counts(spark, src, spark.read.parquet(src).schema, f"{db}.store", f"{db}.out", ck)
        q.awaitTermination()
    got = sorted((str(r[0]), r[1], r[2], None if r[3] is None else float(r[3]))
                 for r in spark.table(f"{db}.out").select("post_date", "channel", "deposits", "total_amount").collect())
    assert got == [("2024-01-01", "ATM", 2, 17.0), ("2024-01-02", "WIRE", 1, None)]
