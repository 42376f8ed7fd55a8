"""Peso costs and the download plan on hand-worked rows."""

import datetime as dt

import pytest
from rows import clean_rows

from fundspark.operators import calendars as C
from fundspark.operators import returns as R

D = dt.date


def test_costs_use_the_rate_of_the_day_or_carry_it(spark):
    dollar = dict(fund_id=5, series="C", currency="PROM", fee_fixed=1.0, fee_variable=0.5, expenses_subject=0.25,
                  expenses_exempt=0.25, commission_in=3.0, commission_out=1.0)
    rows = clean_rows(spark, [{**dollar, "as_of": "2024-03-04"}, {**dollar, "as_of": "2024-03-05"},
                              {**dollar, "as_of": "2024-03-06", "expenses_exempt": None}])
    fx = spark.createDataFrame([(D(2024, 3, 4), "PROM", 900.0)], "as_of date, currency string, fx double")
    got = R.peso_costs(R.peso_panel(rows, fx)).orderBy("as_of").collect()
    assert [(r["fx"], r["costs_clp"], r["commissions_clp"]) for r in got] == [
        (900.0, 1800.0, 3600.0), (900.0, 1800.0, 3600.0), (900.0, None, 3600.0)]


def test_plan_ends_at_the_published_day(spark):
    rows = clean_rows(spark, [dict(fund_id=5, series="C", as_of="2023-12-31")])
    early = C.download_plan(rows, dt.datetime(2024, 1, 4, 10, 59), "2023-12-29").orderBy("range_no").collect()
    assert [(r["range_no"], r["range_start"], r["range_end"], r["days"]) for r in early] == [
        (1, D(2023, 12, 29), D(2023, 12, 30), 2), (2, D(2024, 1, 1), D(2024, 1, 2), 2)]
    late = C.download_plan(rows, dt.datetime(2024, 1, 4, 11, 0), "2023-12-29").collect()
    assert {r["latest_published"] for r in late} == {D(2024, 1, 3)}
    with pytest.raises(ValueError):
        C.download_plan(rows, dt.datetime(2024, 1, 4, 11, 0), "2024-01-05").count()
