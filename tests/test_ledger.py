"""Series ledger and cost ratios on a hand-worked example."""

import datetime as dt

import pytest

from fundspark.operators import ledger as L
from rows import clean_rows


@pytest.fixture
def ledger(spark):
    history = clean_rows(spark, [
        dict(fund_id=9809, series="A", as_of="2024-04-01", units_in=1000.0, units_out=0.0,
             units=1000.0, nav=100.0, net_assets=100000.0),
        dict(fund_id=9809, series="A", as_of="2024-04-02", units_in=100.0, units_out=50.0,
             units=1050.0, nav=100.4, net_assets=105420.0, fee_fixed=3.0, fee_variable=1.0,
             expenses_subject=1.5, expenses_exempt=0.5),
    ])
    return L.series_ledger_full(history, [9809])


def by_day(df):
    return {r["as_of"]: r for r in df.collect()}


def test_series_ledger(ledger):
    d1, d2 = (by_day(ledger)[dt.date(2024, 4, i)] for i in (1, 2))
    assert (d1["adj_assets"], d1["expense_base"], d1["cost_base"]) == (0.0, 0.0, 0.0)
    assert (d2["adj_assets"], d2["expense_base"], d2["cost_base"]) == pytest.approx(
        (100400.0, 100402.0, 100406.0))
    assert d1["net_flow"] == 100000.0 and d2["net_flow"] == 5000.0
    assert d1["growth"] is None and d2["growth"] == pytest.approx(1.004)
    assert (d1["prev_net_assets"], d1["delta_assets"], d1["price_effect"]) == (0.0, None, None)
    assert (d2["prev_net_assets"], d2["delta_assets"], d2["price_effect"]) == pytest.approx(
        (100000.0, 5420.0, 420.0))


def test_cost_ratios(ledger):
    r = by_day(L.cost_ratios(ledger, ["fund_id", "series", "as_of"], "2024-04-01"))
    d1, d2 = r[dt.date(2024, 4, 1)], r[dt.date(2024, 4, 2)]
    assert (d1["expense_annual"], d1["cost_annual"], d1["cap"], d1["compliant"]) == (
        0.0, 0.0, 0.0, True)
    assert d2["expense_annual"] == pytest.approx(0.729069, abs=1e-6)
    assert d2["cost_annual"] == pytest.approx(2.187120, abs=1e-6)
    assert d2["cap"] == 0.5 and d2["compliant"] is False
    assert d2["allowance_annual"] == pytest.approx(504.532663, abs=1e-6)


def test_fund_ledger_sums_and_zero_for_all_null(spark):
    history = clean_rows(spark, [
        dict(fund_id=9809, series="A", as_of="2024-04-01", units=10.0, net_assets=1000.0,
             fee_fixed=None),
        dict(fund_id=9809, series="B", as_of="2024-04-01", units=30.0, net_assets=2000.0,
             fee_fixed=None),
    ])
    f = L.fund_ledger(L.series_ledger_full(history, [9809])).collect()
    assert len(f) == 1
    assert f[0]["units"] == 40.0 and f[0]["net_assets"] == 3000.0
    assert f[0]["fee_fixed"] == 0.0
    assert f[0]["proxy_nav"] == 75.0


def test_expense_cap_breach_includes_infinite(spark):
    history = clean_rows(spark, [
        dict(fund_id=1, series="A", as_of="2024-05-01", units=0.0, nav=1.0, expenses_subject=5.0,
             units_in=5.0),
        dict(fund_id=2, series="A", as_of="2024-05-01", units=1000.0, nav=1.0),
    ])
    ratios = L.cost_ratios(L.fund_ledger(L.series_ledger_full(history, None)),
                           ["fund_id", "as_of"])
    rows = L.expense_cap_breaches(ratios).collect()
    assert [r["fund_id"] for r in rows] == [1]
