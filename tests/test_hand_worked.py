"""Flows, returns and reports on a few rows each, with results worked out by hand."""

import datetime as dt
import os

import pytest

from fundspark.operators import flows as FL
from fundspark.operators import ledger as L
from fundspark.operators import returns as R
from fundspark.plans import reports as RP
from rows import clean_rows

D = dt.date


@pytest.fixture
def unknown_funds(spark):
    """Panel of dollar rows without a fund id: two on the first day, whose rate is the only one."""
    rows = clean_rows(spark, [dict(fund_id=None, series="A", currency="PROM", as_of=day, nav=nav) for day, nav in [
        ("2024-01-05", 55.0), ("2024-01-02", 100.0), ("2024-01-03", 110.0), ("2024-01-02", 50.0)]])
    rate = spark.createDataFrame([(D(2024, 1, 2), "PROM", 900.0)], "as_of date, currency string, fx double")
    return R.whole_panel(rows, rate)


def test_rows_without_a_fund_go_on_from_the_day_before(unknown_funds):
    got = unknown_funds.orderBy("as_of", "nav").collect()
    assert [r["index"] for r in got] == pytest.approx([1.0, 2.0, 2.2, 1.1])
    assert [(r["fx"], r["fx_source"]) for r in got] == [(900.0, "matched")] * 2 + [(900.0, "carried")] * 2
    profit = L.profit_clp(unknown_funds).orderBy("as_of", "assets_clp").collect()
    assert [r["profit_clp"] for r in profit] == pytest.approx([45000.0, 45000.0, 9000.0, -49500.0])


def test_return_to_latest_and_latest_index(unknown_funds):
    latest = D(2024, 1, 5)
    got = R.return_to_latest(unknown_funds, latest).orderBy("as_of", "nav").collect()
    assert [r["ret"] for r in got] == pytest.approx([0.1, -0.45, -0.5, 0.0])
    assert [r["index"] for r in R.latest_cross_section(unknown_funds, latest).collect()] == pytest.approx([1.1])


def test_changes_in_units_and_assets(spark):
    history = clean_rows(spark, [row for fund in (5, None) for row in (
        dict(fund_id=fund, series="A", as_of="2024-01-02", units=10.0, nav=100.0, net_assets=1000.0),
        dict(fund_id=fund, series="A", as_of="2024-01-04", units=14.0, units_in=5.0, units_out=1.0, nav=110.0,
             net_assets=1540.0, dist_factor=1.1))])
    flows = {(r["fund_id"], r["as_of"].day): r[3:] for r in L.implied_flow(history).collect()}
    parts = {(r["fund_id"], r["as_of"].day): r[3:] for r in L.dividend_decomposition(history).collect()}
    for fund in (5, None):
        assert flows[fund, 2] == (None, 0.0, None) and flows[fund, 4] == (440.0, 440.0, 0.0)
        assert parts[fund, 2] == (0.0, 0.0, None, 0.0, None)
        assert parts[fund, 4] == pytest.approx((11.0, 154.0, 540.0, 440.0, -54.0))


def test_total_and_dollar_return(spark):
    history = clean_rows(spark, [
        dict(fund_id=1, series="A", as_of="2024-01-02", nav=100.0, dist_factor=3.0),
        dict(fund_id=1, series="A", as_of="2024-01-03", nav=95.0, dist_factor=1.1),
        dict(fund_id=1, series="A", as_of="2024-01-04", nav=99.0),
        dict(fund_id=2, series="A", as_of="2024-01-04")])
    assert [tuple(r) for r in R.total_return(history, "2024-01-02", "2024-01-04").collect()] == [
        (1, "A", pytest.approx(0.089))]
    growth = spark.createDataFrame([(1, "A", "1M", D(2024, 1, 31), D(2024, 2, 29), 1.2)],
                                   "fund_id long, series string, period string, anchor date, report_date date, "
                                   "period_growth double")
    usd = spark.createDataFrame([(D(2024, 1, 31), 800.0), (D(2024, 2, 29), 1000.0)], "as_of date, usd double")
    found = R.foreign_currency_return(growth, usd).first()
    assert (found["clp_return"], found["usd_return"]) == pytest.approx((0.2, -0.04))


def test_statistics_skip_missing_returns(spark):
    returns = spark.createDataFrame([("1M", D(2024, 1, 31), r) for r in (0.1, 0.3, float("nan"), None)],
                                    "period string, as_of date, ret double")
    assert R.cross_section_stats(returns).first()[2:] == (pytest.approx(0.2), 0.3, 0.1, 2)


def test_month_end_assets_are_those_of_the_last_day(spark):
    history = clean_rows(spark, [
        dict(manager_id=7, fund_id=1, series="A", as_of="2024-01-30", net_assets=500.0),
        dict(manager_id=7, fund_id=1, series="A", as_of="2024-01-31", net_assets=600.0, nav=10.0, units_in=2.0),
        dict(manager_id=7, fund_id=2, series="A", as_of="2024-01-30", net_assets=300.0, nav=10.0, units_out=1.0),
        dict(manager_id=7, fund_id=3, series="A", as_of="2024-01-31", net_assets=9.0, currency="PROM")])
    assert [tuple(r) for r in FL.monthly_manager_flows(history).collect()] == [(7, D(2024, 1, 1), 10.0, 600.0, 2)]


def test_housing_flows_and_terms(spark):
    history = clean_rows(spark, [
        dict(manager_id=7, fund_id=8316, series="VIVIENDA", as_of="2024-01-30", nav=10.4, units_in=3.0, units_out=1.0),
        dict(manager_id=None, fund_id=1, series="VIVIENDA", as_of="2024-01-30", nav=2.0, units_in=1.0),
        dict(manager_id=7, fund_id=1, series="A", as_of="2024-01-30", units_in=8.0)])
    assert {r["manager_id"]: r["flow"] for r in FL.product_flows(history).collect()} == {7: 20.0, None: 2.0}
    assert [tuple(r) for r in FL.term_lookup(history).collect()] == [(8316, "VIVIENDA", D(2024, 1, 30), 42)]


def test_cost_report_writes_four_tables(spark, scratch):
    history = clean_rows(spark, [dict(fund_id=9809, series=s, as_of=day, units=500.0, nav=1.0, net_assets=500.0,
                                      expenses_subject=2.5) for s in "AB" for day in ("2024-04-01", "2024-04-02")])
    first, second = RP.fund_cost_report(history, scratch).orderBy("as_of").collect()
    annual = pytest.approx(366 * 500 / 1005)        # 5 of expenses on a base of 1,005
    assert first[2:] == (1000.0, 5.0, annual, 0.0, 0.0, False)
    assert second[2:] == (1000.0, 5.0, annual, annual, 0.5, False)
    assert {t: spark.read.parquet(os.path.join(scratch, t)).count() for t in (
        "series_ledger", "fund_ledger", "series_cost_ratios", "fund_cost_ratios")} == {
        "series_ledger": 4, "fund_ledger": 2, "series_cost_ratios": 4, "fund_cost_ratios": 2}


def test_retirement_extract_keeps_the_year_before_the_latest_day(spark, scratch):
    history = clean_rows(spark, [dict(fund_id=9809, series=s, as_of=day, nav=12.5) for s, day in [
        ("APV", "2023-05-10"), ("APV", "2023-05-11"), ("B", "2024-05-10")]])
    uf = spark.createDataFrame([(D(2023, 5, 10), 1.0), (D(2023, 5, 11), 2.0)], "as_of date, uf double")
    RP.retirement_extract(history, uf, scratch)
    files = {name: [tuple(r) for r in spark.read.option("header", True).csv(os.path.join(scratch, name)).collect()]
             for name in ("nav_extract", "uf_extract")}
    assert files == {"nav_extract": [("9809", "APV", "2023-05-11", "12.5")], "uf_extract": [("2023-05-11", "2.0")]}
