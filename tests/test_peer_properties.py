"""Period returns and peer detail against a plain-Python restatement, on random small inputs."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundspark.operators import peers as P
from fundspark.operators import returns as R

DAYS = [dt.date(2024, 12, 31) + dt.timedelta(days=i) for i in range(8)]
SERIES = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (3, "B")]


@st.composite
def inputs(draw):
    # Made-up index values: each series has rows on a random subset of days.
    panel = []
    for fund, series in SERIES:
        for day in draw(st.sets(st.sampled_from(DAYS), max_size=len(DAYS))):
            value = draw(st.sampled_from([0.5, 1.0, 1.25, 2.0, 0.0]))
            panel.append((fund, series, day, value, True))
    report = draw(st.sampled_from(DAYS))
    anchors = [(f"P{i}", draw(st.sampled_from(DAYS)), report) for i in range(3)]
    # Two categories; each lists some series and names a benchmark fund (series 'B').
    universe = []
    for category in ("C1", "C2"):
        bench = draw(st.sampled_from([1, 2, 3]))
        for fund, series in draw(st.sets(st.sampled_from(SERIES), min_size=1)):
            universe.append((category, 1, fund, series, bench, "B"))
    return panel, anchors, universe


def div(a, b):
    if a is None or b is None:
        return None
    if b == 0:
        return a * math.inf  # IEEE: 0 and NaN give NaN, others an infinity of their sign
    return a / b


def expected_returns(panel, anchors):
    index = {(f, s, d): v for f, s, d, v, _ in panel}
    out = {}
    for fund, series in SERIES:
        for period, anchor, report in anchors:
            if (fund, series, anchor) in index:
                out[(fund, series, period)] = div(index.get((fund, series, report)),
                                                  index[(fund, series, anchor)])
    return out


def expected_detail(returns, universe):
    out = {}
    for category in {u[0] for u in universe}:
        members = [u for u in universe if u[0] == category]
        bench = (members[0][4], members[0][5])
        for period in {k[2] for k in returns}:
            rows = [(m[2], m[3], returns[(m[2], m[3], period)]) for m in members
                    if (m[2], m[3], period) in returns]
            if not rows:
                continue
            bench_growth = returns.get((bench[0], bench[1], period))
            growths = [g for _, _, g in rows if g is not None]
            mean = sum(growths) / len(growths) if growths else None
            rel = {(f, s): div(bench_growth, g) for f, s, g in rows}
            for f, s, g in rows:
                r = rel[(f, s)]
                rank = None
                if r is not None:
                    # Ascending, NaN after every number, ties share the lowest rank.
                    def before(x):
                        if x is None:
                            return False
                        if math.isnan(r):
                            return not math.isnan(x)
                        return not math.isnan(x) and x < r
                    rank = 1 + sum(before(x) for x in rel.values())
                out[(category, period, f, s)] = (g, bench_growth, r, rank, len(rows), mean)
    return out


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=inputs())
def test_single_pass_matches_restatement(spark, data):
    panel_rows, anchor_rows, universe_rows = data
    panel = spark.createDataFrame(
        panel_rows, "fund_id bigint, series string, as_of date, index double, last_of_day boolean")
    anchors = spark.createDataFrame(anchor_rows, "period string, anchor date, report_date date")
    universe = spark.createDataFrame(
        universe_rows, "category string, category_id int, fund_id bigint, series string, "
                       "bench_fund_id bigint, bench_series string")
    returns = R.period_returns(panel, anchors)
    got_returns = {(r["fund_id"], r["series"], r["period"]): r["period_growth"]
                   for r in returns.collect()}
    want_returns = expected_returns(panel_rows, anchor_rows)
    assert got_returns.keys() == want_returns.keys()
    assert all(same(got_returns[k], want_returns[k]) for k in want_returns)

    detail = P.peer_detail(returns, P.peer_roles(universe)).collect()
    got = {(r["category"], r["period"], r["fund_id"], r["series"]):
           (r["period_growth"], r["bench_growth"], r["relative"], r["rank"], r["peer_count"],
            r["peer_mean"]) for r in detail}
    want = expected_detail(want_returns, universe_rows)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert all(same(a, b) for a, b in zip(got[k], w)), (k, got[k], w)
