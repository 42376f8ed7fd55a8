"""The monthly run and its history: loads that stop, repeated runs, and a hand-worked sheet of made-up reports."""

import datetime as dt
import os

import pytest

from fundspark.plans import jobs as J
from fundspark.plans import monthly as MO
from fundspark.session import complete_versions
from fundspark.sources import yearly as Y

D = dt.date


def rows(spark, *found):
    return spark.createDataFrame([(f, "A", D.fromisoformat(d), nav) for f, d, nav in found],
                                 "fund_id long, series string, as_of date, nav double")


def held(df):
    return sorted((r["as_of"].isoformat(), r["nav"]) for r in df.collect())


def test_a_stopped_load_leaves_all_years_as_they_were(spark, scratch, monkeypatch):
    first = rows(spark, (1, "2023-12-31", 1.0), (1, "2024-01-01", 2.0), (1, "2024-01-01", 2.0), (1, "2025-01-01", float("nan")))
    before = held(Y.load_years(first, scratch).where("nav < 9"))
    assert before == [("2023-12-31", 1.0), ("2024-01-01", 2.0)]
    more = rows(spark, (1, "2023-12-30", 3.0), (1, "2024-01-01", 4.0), (1, "2025-01-01", float("nan")))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(Y, "_switch", stop)
        with pytest.raises(InterruptedError):
            Y.load_years(more, scratch)
    assert held(Y.read_years(spark, scratch, first.schema).where("nav < 9")) == before
    assert held(Y.load_years(more, scratch).where("nav < 9")) == [
        ("2023-12-30", 3.0), ("2023-12-31", 1.0), ("2024-01-01", 2.0), ("2024-01-01", 4.0)]
    folders = Y.year_folders(spark, scratch)
    assert folders[2023] == folders[2024] == "version-000003" and folders[2025] == "version-000001"
    Y.load_years(more, scratch)
    assert Y.year_folders(spark, scratch) == folders


def test_a_first_load_lists_only_the_years_of_new_rows(spark, scratch, monkeypatch):
    listed, years = [], Y._years
    monkeypatch.setattr(Y, "_years", lambda df: listed.append(years(df)) or listed[-1])
    Y.load_years(rows(spark, (1, "2023-12-31", 1.0)), scratch)
    assert listed == [[2023]]
    Y.load_years(rows(spark, (1, "2023-12-31", 1.0)), scratch)
    assert listed[1:] == [[2023], []]


def test_nothing_loaded_gives_an_empty_history(spark, scratch):
    assert Y.load_years(rows(spark), scratch).count() == 0


def test_house_sheet(spark):
    day = D(2024, 1, 31)
    risks = spark.createDataFrame([("X", "1M", f, "B", day, 9, g, v, 0.0, k) for f, g, v, k in [
        (1, 1.1, 0.2, 2), (2, 1.1, 0.1, 1), (3, 1.3, None, None), (4, 0.9, 0.3, 3)]],
        "category string, period string, fund_id long, series string, report_date date, days long, growth double, volatility double, "
        "max_drawdown double, risk_rank int")
    universe = spark.createDataFrame([("X", f, "B", 2, "B") for f in (1, 2, 3, 4)],
                                     "category string, fund_id long, series string, bench_fund_id long, bench_series string")
    costs = spark.createDataFrame([("Y", 2, "B", 1.5, 1)], "category string, fund_id long, series string, annual_cost double, cost_rank int")
    days = rows(spark, (1, "2024-01-01", 0.0), (1, "2024-01-02", 0.0), (2, "2024-01-02", 0.0), (1, "2024-01-31", 0.0), (1, "2024-02-01", 0.0))
    missing = MO.missing_days(days, [("1M", D(2024, 1, 1), day)])
    assert [tuple(r) for r in MO.house_sheet(risks, costs, universe, missing).collect()] == [
        (2, "X", "1M", day, 1.1, 2, 4, 0.1, 1, None, None, 28)]


def test_reports_from_the_store_equal_those_from_raw_lines(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")

    def table(df, *values):
        return {(r["category"], r["period"] if "period" in r else "", r["fund_id"], r["series"]): [r[v] for v in values] for r in df.collect()}

    sheet = J.monthly_run(spark, folder, store=scratch).collect()
    assert sheet and len({(r["category"], r["period"]) for r in sheet}) == len(sheet)
    for name, job, values in [("peer_risk_report", J.peer_risk_report, ["growth", "risk_rank"]),
                              ("peer_cost_report", J.peer_cost_report, ["annual_cost", "cost_rank"])]:
        stored = spark.read.parquet(f"{scratch}/{name}/{complete_versions(spark, f'{scratch}/{name}')[-1]}")
        got, want = table(stored, *values), table(job(spark, folder), *values)
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    folders = Y.year_folders(spark, f"{scratch}/history")
    again = J.monthly_run(spark, folder, store=scratch).collect()
    assert Y.year_folders(spark, f"{scratch}/history") == folders and len(again) == len(sheet)
