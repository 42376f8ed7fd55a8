"""Statement checks, holding periods and redemption stress on made-up rows worked out by hand."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from fundspark.operators import checks as CH
from fundspark.operators import holders as HO
from rows import clean_rows

D = dt.date
NAN = float("nan")


def test_contradicting_statements(spark):
    def row(day, **values):
        return dict(fund_id=1, series="A", as_of=day, nav=10.0, units=1000.0, net_assets=10000.0, total_assets=10000.0) | values

    checked = CH.checked_rows(clean_rows(spark, [
        row("2024-01-01", net_assets=10011.0, total_assets=10000.0),         # within 1 plus 0.1 % of 10000
        row("2024-01-02", net_assets=10011.5, units_in=2.0),                 # above it; units within 1 plus 0.1 %
        row("2024-01-03", units=900.0, net_assets=9000.0, units_in=NAN, inst_holders=2, has_institutional=None),
        row("2024-01-04", units=890.0, net_assets=8900.0, units_out=20.0, inst_holders=1),
        row("2024-01-06", units=5.0, net_assets=None, holders=None, has_institutional=True)]))
    got = {r["rule"]: tuple(r)[3:] for r in CH.statement_checks(checked).collect()}
    second, third, fourth, last = D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 6)
    assert got == {"assets": (4, 1, second, second), "units": (2, 1, fourth, fourth), "total": (4, 1, second, second),
                   "holders": (4, 1, third, third), "flag": (4, 2, fourth, last)}
    failing = CH.failing_rows(checked)
    assert sorted((r["rule"], r["as_of"]) for r in failing.collect()) == [
        ("assets", second), ("flag", fourth), ("flag", last), ("holders", third), ("total", second), ("units", fourth)]


def test_holding_periods_start_on_a_reported_day(spark):
    days = [("2024-01-29", None), ("2024-02-29", 1.21), ("2024-03-29", 0.5), ("2024-03-31", 2.0), ("2024-04-30", 1.2)]
    growths = spark.createDataFrame([(1, "A", D.fromisoformat(d), g) for d, g in days], "fund_id long, series string, as_of date, growth double")
    uf = spark.createDataFrame([(D.fromisoformat(d), u) for d, u in [
        ("2024-01-29", 100.0), ("2024-02-29", 110.0), ("2024-03-29", 110.0), ("2024-03-31", 110.0), ("2024-04-30", None)]], "as_of date, uf double")
    # Jan 29 to Feb 29 (1.21 / 1.1), Feb 29 to Mar 29 (0.5) and to Mar 31 (1.0); Mar 30 isn't reported.
    got = [tuple(r) for r in HO.holding_periods(growths, uf).collect()]
    assert len(got) == 1 and got[0][:4] == (1, "A", "1M", 3) and got[0][8] == D(2024, 2, 29)
    assert got[0][4:8] == pytest.approx((1 / 3, 0.5, 1.0, 1.1))


PANEL = "fund_id long, series string, as_of date, units double, units_in double, units_out double, nav double, fx double"


def test_redemptions_equal_brute_force(spark):
    rng, first = random.Random(5), D(2024, 1, 1)
    rows = [(fund, s, first + dt.timedelta(d), rng.choice([100.0, 80.0, 0.0, None, NAN]), rng.choice([0.0, 5.0, None]),
             rng.choice([0.0, 9.0, 20.0, NAN]), rng.choice([1.0, 2.0]), 10.0)
            for fund in (1, 2, 3) for s, start, end in [("A", 0, 25), ("B", 5, 14), ("C", 20, 21)] for d in range(start, end) if rng.random() < 0.7]
    want = {}
    by_fund = defaultdict(list)
    for r in rows:
        by_fund[r[0]].append(r)
    for fund, own in by_fund.items():
        low, high = min(r[2] for r in own), max(r[2] for r in own)
        for length in (1, 7):
            shares = []
            for k in range(1, (high - low).days - length + 2):
                start = low + dt.timedelta(k)
                end = start + dt.timedelta(length - 1)
                paid = [(r[5] - r[4]) * r[6] * r[7] for r in own if start <= r[2] <= end and r[4] is not None]
                values = []
                for s in {r[1] for r in own if r[2] >= start}:
                    before = [(r[2], r[3] * r[6] * r[7]) for r in own if r[1] == s and r[2] < start and r[3] is not None and r[3] > 0]
                    values += [max(before)[1]] if before else []
                if values:
                    shares.append((sum(p for p in paid if p == p) / sum(values), start))
            if shares:
                top = max(s for s, _ in shares)
                want[fund, length] = (len(shares), pytest.approx(top), min(d for s, d in shares if s == top))
    got = {(r["fund_id"], r["length"]): tuple(r)[2:] for r in HO.redemption_stress(spark.createDataFrame(rows, PANEL), (1, 7)).collect()}
    assert len(want) == 6 and got == want
