"""The valid statement of each day, and the reports made from it, on a few made-up rows worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundspark.operators import managers as MG
from fundspark.operators import peers as P
from fundspark.sources import categories as CAT
from fundspark.sources.statements import FILE_FIELDS

RAW = ", ".join(f"{c} {t.simpleString()}" for _, c, t in FILE_FIELDS) + ", source_file string"
D = dt.date


def raw_lines(spark, rows):
    """Raw statement lines; columns that are not given are null."""
    names = [c for _, c, _ in FILE_FIELDS] + ["source_file"]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], RAW)


def landed_files(spark, rows):
    return spark.createDataFrame([(k, path, size, dt.datetime.fromisoformat(at)) for k, (path, size, at) in enumerate(rows)],
                                 "file_id long, path string, length long, modified_at timestamp")


@pytest.fixture
def landing(spark):
    def line(file, day, nav, **more):
        return dict(fund_id=1, series="A", as_of_text=day, nav=nav, source_file=file) | more

    raw = raw_lines(spark, [
        line("x/ffmm_1.txt", "20240102", 10.0, holders=5), line("x/ffmm_1.txt", "20240102", 10.0, holders=5),
        line("x/ffmm_2.txt", "20240102", 11.0),                                      # restated, without holders
        line("x/ffmm_3.txt", "20240103", 12.0), line("x/ffmm_4.txt", "20240103", 13.0),    # landed at one time
        line("x/ffmm_3.txt", "20240104", 14.0, units=3.0), line("x/ffmm_3.txt", "20240104", 15.0, inst_flag="N"),
        line("x/other.txt", "20240105", 16.0), line("x/ffmm_9.txt", "20240105", 17.0),     # not usable, not listed
        line("x/ffmm_1.txt", "20240106", 18.0, series=None), line("x/ffmm_1.txt", "20240106", 19.0, fund_id=None),
        line("x/ffmm_1.txt", "20240106", 20.0, series="a"), line("x/ffmm_1.txt", "2024-01-06", 21.0)])
    files = landed_files(spark, [
        ("x/ffmm_1.txt", 5000, "2024-02-01"), ("x/ffmm_2.txt", 5000, "2024-01-15"), ("x/ffmm_2.txt", 5000, "2024-03-01"),
        ("x/ffmm_2.txt", 10, "2024-05-01"), ("x/ffmm_3.txt", 5000, "2024-02-01"), ("x/ffmm_4.txt", 5000, "2024-02-01"),
        ("x/other.txt", 5000, "2024-02-01")])
    return raw, files


def pesos(spark, rows):
    """Panel rows (fund, series, day, nav) with neutral values."""
    return spark.createDataFrame([(f, s, D.fromisoformat(d), v) for f, s, d, v in rows],
                                 "fund_id long, series string, as_of date, nav_clp double").selectExpr("*", "1D as factor")


def snapshot(spark, rows):
    return spark.createDataFrame([(c, k, f, s, CAT.RETAIL) for c, k, f, s in rows],
                                 "category string, category_id int, fund_id long, series string, investor_type string")


def category_docs(spark, rows):
    return spark.createDataFrame(
        [(k, dt.datetime.fromisoformat(at), c, 1, None if names is None else [{"FondoFull": n, "Run": n.split("-")[0]} for n in names])
         for k, (at, c, names) in enumerate(rows)],
        "doc_id long, fetched_at timestamp, categoria string, num_categoria int, "
        "rows array<struct<Fondo:string,FondoFull:string,Moneda:string,Run:string,Tipoinv:string,adm:string,Rent1A:string>>")


def test_series_that_change_category(spark):
    docs = category_docs(spark, [
        ("2024-01-05", "X", ["1-A", "2-A", "3-A"]), ("2024-01-05", "Y", ["4-A"]), ("2024-01-05", "Z", ["5-A"]),
        ("2024-02-05", "X", ["2-a", "2-A"]), ("2024-02-05", "Y", ["4-A", "1-A", "6-A"]), ("2024-02-05", "Z", None),
        ("2024-03-05", "X", []), ("2024-03-05", "Y", ["4-A", "1-A", "6-A"]), ("2024-03-05", "Z", ["5-A"])])
    got = {(r["snapshot_id"][4:6], r["fund_id"]): (r["change"], r["old_categories"], r["new_categories"]) for r in CAT.category_changes(docs).collect()}
    assert got == {("02", 1): ("moved", ["X"], ["Y"]), ("02", 3): ("left", ["X"], []), ("02", 6): ("entered", [], ["Y"]),
                   ("03", 2): ("left", ["X"], [])}


def test_newest_snapshot_may_list_nothing(spark):
    docs = category_docs(spark, [("2024-01-05", "X", ["1-A"]), ("2024-02-05", "X", []), ("2024-02-05", "Y", None)])
    rows = CAT.category_snapshots(docs)
    assert CAT.latest_snapshot(rows, "2024-02-10", docs).count() == 0
    assert CAT.latest_snapshot(rows, "2024-02-10").count() == 1


def test_market_shares_follow_the_calendar(spark):
    rows = [(1, "2024-01-30", 10, 60.0, 0.0), (1, "2024-01-31", 20, None, 5.0), (2, "2024-01-31", 20, 40.0, 1.0),
            (1, "2024-02-10", 20, 30.0, 0.0), (2, "2024-02-10", 20, 10.0, None), (1, "2024-04-01", 20, 0.0, 2.0)]
    panel = spark.createDataFrame([(f, "A", D.fromisoformat(d), m, units, flow, 0.0, 1.0, 1.0) for f, d, m, units, flow in rows],
                                  "fund_id long, series string, as_of date, manager_id long, units double, units_in double, units_out double, "
                                  "nav_clp double, factor double")
    latest = snapshot(spark, [("X", 2, 1, "A"), ("W", 3, 1, "A"), ("X", 2, 2, "A")])
    got = {(r["month"].month, r["manager_id"]): r[3:] for r in MG.manager_market_share(panel, latest).collect()}
    assert got == {(1, 10): (60.0, 0.0, 0.6, None, 1), (1, 20): (40.0, 6.0, 0.4, None, 2), (2, 20): (40.0, 0.0, 1.0, 0.4, 1),
                   (4, 20): (0.0, 2.0, None, None, 1)}


def test_most_frequent_manager_name(spark):
    raw = spark.createDataFrame([(1, "Beta "), (1, "Beta"), (1, "Alfa"), (1, " Alfa"), (1, "ALFA"), (2, "  "), (2, None), (None, "Gama")],
                                "manager_id long, manager_name string")
    assert sorted(tuple(r) for r in MG.manager_names(raw).collect()) == [(1, "Alfa", 3), (2, None, 0)]


def test_costs_next_to_peers(spark):
    costs = spark.createDataFrame([(f, s, D(2024, 1, d), c) for f, s, d, c in [
        (9810, "B", 1, 9.0), (9810, "B", 2, 2.0), (9810, "B", 3, 4.0), (5, "A", 2, 1.0), (5, "A", 3, math.inf), (6, "A", 2, math.inf), (9809, "A", 2, 5.0)]],
        "fund_id long, series string, as_of date, cost_annual double")
    members = P.cost_members(snapshot(spark, [("BALANCEADO CONSERVADOR", 1, 5, "A"), ("BALANCEADO CONSERVADOR", 1, 6, "A"),
                                              ("BALANCEADO CONSERVADOR", 1, 9810, "B"), ("DEUDA CORTO PLAZO NACIONAL", 2, 5, "A"),
                                              ("BALANCEADO MODERADO", 3, 9809, "A"), ("OTHER", 4, 5, "A")]))
    report = P.peer_cost_report(costs, members, D(2024, 1, 1), D(2024, 1, 3))
    got = {(r["category"][:10] + r["category"][-3:], r["fund_id"]): r[4:] for r in report.collect()}
    assert got == {("BALANCEADODOR", 5): (1, 1.0, 1, 2.0, 9810, 3.0), ("BALANCEADODOR", 9810): (2, 3.0, 2, 2.0, 9810, 3.0),
                   ("DEUDA CORTNAL", 5): (1, 1.0, 1, 1.0, 9810, 3.0), ("BALANCEADORADO"[:10] + "ADO", 9809): (1, 5.0, 1, 5.0, 9809, None)}
    assert report.where(F.col("report_date") != F.lit(D(2024, 1, 3))).count() == 0
