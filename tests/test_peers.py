"""The monthly peer report on a hand-worked example."""

import datetime as dt

import pytest

from fundspark.operators import peers as P
from fundspark.plans import reports as RP
from rows import clean_rows

D = dt.date


@pytest.fixture
def report(spark):
    # Made-up statements: 1 A is in dollars (900 then 945 pesos), 2 A pays a 10 % dividend,
    # 4 A closed before the report date, 5 A opened after the anchor.
    navs = [(9809, "A", 100, 101, 1.0), (9809, "B", 100, 102, 1.0), (1, "A", 10, 10, 1.0),
            (2, "A", 100, 100, 1.1), (3, "A", 100, 102, 1.0), (4, "A", 100, None, 1.0),
            (5, "A", None, 100, 1.0)]
    rows = []
    for fund, series, n0, n1, dist in navs:
        cur = "PROM" if fund == 1 else "PESOS"
        if n0 is not None:
            rows.append(dict(fund_id=fund, series=series, as_of="2024-06-30", nav=float(n0),
                             currency=cur))
        if n1 is not None:
            rows.append(dict(fund_id=fund, series=series, as_of="2024-07-31", nav=float(n1),
                             currency=cur, dist_factor=dist))
    history = clean_rows(spark, rows)
    fx = spark.createDataFrame([(D(2024, 6, 30), "PROM", 900.0), (D(2024, 7, 31), "PROM", 945.0)],
                               "as_of date, currency string, fx double")
    universe = spark.createDataFrame(
        [("BALANCEADO MODERADO", 13, f, s, 9809, "B") for f, s, *_ in navs],
        "category string, category_id int, fund_id bigint, series string, "
        "bench_fund_id bigint, bench_series string")
    return RP.peer_report(history, fx, universe, ["2024-08-10"], start="2024-01-01")


def test_summary_of_one_month(report):
    rows = [r for r in report.summary.collect() if r["period"] == "1M"]
    assert len(rows) == 1
    r = rows[0]
    assert r["report_date"] == D(2024, 7, 31)
    assert r["peer_count"] == 6
    assert r["peer_mean"] == pytest.approx(1.04)
    assert r["bench_growth"] == pytest.approx(1.02)
    assert r["delta"] == pytest.approx(-0.02)
    assert r["bench_rank"] == 5


def test_detail_ranks_and_growth(report):
    d = {(r["fund_id"], r["series"]): r for r in report.detail.collect() if r["period"] == "1M"}
    assert set(d) == {(9809, "A"), (9809, "B"), (1, "A"), (2, "A"), (3, "A"), (4, "A")}
    assert d[(1, "A")]["period_growth"] == pytest.approx(1.05)
    assert d[(2, "A")]["period_growth"] == pytest.approx(1.10)
    assert d[(4, "A")]["period_growth"] is None and d[(4, "A")]["rank"] is None
    ranks = {k: v["rank"] for k, v in d.items()}
    assert ranks == {(2, "A"): 1, (1, "A"): 2, (9809, "B"): 3, (3, "A"): 3, (9809, "A"): 5,
                     (4, "A"): None}


def test_grid_shows_returns_as_percent_changes(report):
    grid = {r["metric"]: r for r in P.peer_report_grid(report.summary).collect()}
    assert set(grid) == set(P.GRID_METRICS)
    assert grid["fund_return"]["p_1m"] == pytest.approx(0.02)
    assert grid["peer_mean_return"]["p_1m"] == pytest.approx(0.04)
    assert grid["rank"]["p_1m"] == 5.0 and grid["rank"]["p_5y"] is None


def test_running_index_cases(spark):
    from fundspark.operators.returns import running_index, series_window
    from pyspark.sql import functions as F
    cases = {
        "plain": [1.5, 0.8, 1.1],
        "nan": [float("nan"), 1.2],
        "null": [None, 1.25],
        "zero": [2.0, 0.0, 3.0],
    }
    rows = [(k, i, D(2024, 1, 1) + dt.timedelta(i), g) for k, gs in cases.items()
            for i, g in enumerate(gs)]
    df = spark.createDataFrame(rows, "series string, i int, as_of date, g double")
    df = df.withColumn("fund_id", F.lit(1).cast("bigint"))
    for c in ["nav", "net_assets", "units", "units_in", "units_out", "total_assets",
              "invested_in_funds", "holders", "inst_holders", "fee_fixed", "fee_variable",
              "expenses_subject", "expenses_exempt", "commission_in", "commission_out",
              "adj_factor", "dist_factor", "currency", "manager_id", "has_institutional",
              "pension"]:
        df = df.withColumn(c, F.lit(None))
    out = df.withColumn("index", running_index(F.col("g"), series_window()))
    got = {}
    for r in out.orderBy("series", "i").collect():
        got.setdefault(r["series"], []).append(r["index"])
    assert got["plain"] == pytest.approx([1.5, 1.2, 1.32])
    assert got["nan"] == [1.0, 1.0]
    assert got["null"] == [1.0, 1.25]
    assert got["zero"] == [2.0, 0.0, 0.0]


def snapshot(spark):
    # Made-up current snapshot: retail series of three balanced categories and category 17.
    rows = [("s", "BALANCEADO MODERADO", 13, 9809, "B"), ("s", "BALANCEADO CONSERVADOR", 12, 9810, "B"),
            ("s", "BALANCEADO AGRESIVO", 11, 9811, "B"), ("s", "ACCIONARIO NACIONAL", 17, 7, "A"),
            ("s", "DEUDA LARGO PLAZO", 20, 8, "A"), ("s", "BALANCEADO MODERADO", 50, 6, "A")]
    return spark.createDataFrame(
        [(i, c, cid, f, s, P.RETAIL) for i, c, cid, f, s in rows],
        "snapshot_id string, category string, category_id int, fund_id bigint, series string, "
        "investor_type string")


def request(spark, pairs):
    return spark.createDataFrame([(1, f, c) for f, c in pairs],
                                 "request_id bigint, fund_id bigint, category_id int")


@pytest.mark.parametrize("pairs,expected", [
    ([(9811, 20)], set()),
    ([(9811, 20), (6, 20)], {(20, "shared_target")}),
    ([(9811, 404)], {(404, "no_retail_rows")}),
])
def test_override_validation(spark, pairs, expected):
    v = P.override_violations(request(spark, pairs), snapshot(spark)).collect()
    assert {(r["category_id"], r["violation"]) for r in v} == expected


def test_fund_of_an_unlisted_category_moves(spark):
    u = {(r["category"], r["fund_id"]) for r in P.category_override_apply(request(spark, [(8, 17)]), snapshot(spark)).collect()}
    assert ("ACCIONARIO NACIONAL", 8) in u and ("DEUDA LARGO PLAZO", 8) not in u


def test_override_moves_fund_and_benchmark(spark):
    mapping = request(spark, [(9810, 17)])
    u = {(r["category"], r["fund_id"], r["series"]): (r["bench_fund_id"], r["bench_series"])
         for r in P.category_override_apply(mapping, snapshot(spark)).collect()}
    assert u[("ACCIONARIO NACIONAL", 9810, "B")] == (9810, "B")
    assert u[("ACCIONARIO NACIONAL", 7, "A")] == (9810, "B")
    assert ("BALANCEADO CONSERVADOR", 9810, "B") not in u
    assert u[("BALANCEADO MODERADO", 9809, "B")] == (9809, "B")
    assert P.reported_categories(mapping, snapshot(spark)) == [
        "ACCIONARIO NACIONAL", "BALANCEADO MODERADO", "BALANCEADO AGRESIVO"]
