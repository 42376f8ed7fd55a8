"""Revisions of a past report on a few made-up statements, worked out by hand."""

import datetime as dt

import pytest

from fundspark.operators import calendars as C
from fundspark.operators import revisions as RV

D = dt.date
EARLY, LATE = "x/ffmm_1.txt", "x/ffmm_2.txt"


def test_report_as_known_then_and_now(spark):
    year_end, middle, month_end = D(2023, 12, 31), D(2024, 1, 15), D(2024, 1, 31)
    lines = [
        (1, "A", year_end, EARLY, "PESOS", 100.0, 1.0), (1, "A", middle, EARLY, "PESOS", 50.0, 2.2), (1, "A", month_end, EARLY, "PESOS", 55.0, 1.0),
        (1, "A", month_end, LATE, "PESOS", 60.0, 1.0),                                           # restated
        (1, "B", year_end, EARLY, "PESOS", 100.0, 1.0), (1, "B", month_end, EARLY, "PESOS", 125.0, 1.0),
        (1, "B", middle, EARLY, "PESOS", 0.0, 9.0),                                              # no value, so its factor doesn't count
        (2, "A", year_end, EARLY, "PESOS", 100.0, 1.0), (2, "A", month_end, LATE, "PESOS", 90.0, 1.0),      # landed late
        (3, "A", year_end, EARLY, "PROM", 1.0, 1.0), (3, "A", middle, LATE, "PROM", 1.0, 1.0), (3, "A", month_end, EARLY, "PESOS", 2.0, 1.0),
        (4, "A", year_end, EARLY, "PESOS", 1.0, 1.0), (4, "A", month_end, EARLY, "MONEDA NO DEF.", 2.0, 1.0),
    ]
    rows = spark.createDataFrame([(*line, 1.0) for line in lines], "fund_id long, series string, as_of date, source_file string, "
                                 "currency string, nav double, dist_factor double, adj_factor double")
    landed = spark.createDataFrame(
        [(1, EARLY, 5000, dt.datetime(2024, 2, 5)), (2, LATE, 5000, dt.datetime(2024, 6, 1)), (3, EARLY, 5000, dt.datetime(2024, 5, 1))],
        "file_id long, path string, length long, modified_at timestamp")
    fx = spark.createDataFrame([(year_end, "PROM", 900.0), (middle, "PROM", 945.0)], "as_of date, currency string, fx double")
    universe = spark.createDataFrame([("X", f, s) for f, s in [(1, "A"), (1, "B"), (2, "A"), (3, "A"), (4, "A")]],
                                     "category string, fund_id long, series string")
    growths = RV.state_growths(RV.versions(rows, landed, fx), C.report_anchors(spark, ["2024-02-01"]), lag=35)
    got = {(r["period"], r["fund_id"], r["series"]): tuple(r)[5:] for r in RV.report_revisions(growths, universe).collect()}
    # The peso day of fund 3 takes the last dollar rate known: 2 * 900 / 900 then, 2 * 945 / 900 now.
    want = {(1, "A"): (1.21, 1.32, 3, 2, True), (1, "B"): (1.25, 1.25, 2, 3, False), (2, "A"): (None, 0.9, None, 4, True),
            (3, "A"): (2.0, 2.1, 1, 1, True)}
    assert got.keys() == {(p, *s) for p in ("1M", "YTD") for s in want}
    for (_, *series), found in got.items():
        assert found == tuple(pytest.approx(v) if isinstance(v, float) else v for v in want[tuple(series)])


def test_nothing_to_report(spark):
    found = spark.createDataFrame([], "fund_id long, series string, as_of date, versions array<struct<listed:array<timestamp_ntz>,"
                                  "source_file:string,known:boolean,nav:double,factor:double,fx:double>>")
    assert RV.state_growths(found, C.report_anchors(spark, []), lag=35).isEmpty()
