"""Cheaper twins of made-up series, worked out by hand."""

import datetime as dt

import pytest

from fundspark.operators import twins as TW


def test_cheaper_series_that_moves_alike(spark):
    moves = {(1, "A"): [1.0, 1.1, 1.0, 1.2], (2, "A"): [1.0, 1.1, 1.0, 1.0], (2, "B"): [1.0, 1.1, 1.0, 1.0], (3, "A"): [1.0, None, None, 1.2],
             (4, "A"): [1.0, 1.1, 1.0, 1.2]}
    growths = spark.createDataFrame([(f, s, dt.date(2024, 1, 1 + d), g) for (f, s), gs in moves.items() for d, g in enumerate(gs)],
                                    "fund_id long, series string, as_of date, growth double")
    costs = spark.createDataFrame([(1, "A", 3.0), (2, "A", 2.0), (2, "B", 1.0), (3, "A", 0.5), (4, "A", 3.0), (5, "A", 9.0)],
                                  "fund_id long, series string, annual_cost double")
    members = spark.createDataFrame([("X", 1, "A"), ("X", 2, "B"), ("X", 2, "A"), ("X", 3, "A"), ("X", 4, "A"), ("X", 5, "A"), ("X", 6, "A"),
                                     ("Y", 2, "A"), ("Y", 3, "A")], "category string, fund_id long, series string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in TW.cheaper_twins(growths, costs, members, min_days=3).collect()}
    # The differences 0, 0, 0, 0.2 have a sample deviation of 0.1. Fund 3 has too few common days, fund 5 no growths, fund 6 no cost.
    error = pytest.approx(0.1 * 365 ** 0.5)
    nothing = (None,) * 5
    assert got == {("X", 1, "A"): (3.0, 2, "A", 4, error, 1.0), ("X", 4, "A"): (3.0, 2, "A", 4, error, 1.0),
                   ("X", 2, "A"): (2.0, 2, "B", 4, 0.0, 1.0), ("X", 2, "B"): (1.0, *nothing), ("X", 3, "A"): (0.5, *nothing),
                   ("X", 5, "A"): (9.0, *nothing), ("Y", 2, "A"): (2.0, *nothing), ("Y", 3, "A"): (0.5, *nothing)}
