import datetime as dt
import random

import pytest

from fundspark.operators import calendars as C

D = dt.date


def days_df(spark, days, col="as_of"):
    return spark.createDataFrame([(d,) for d in days], f"{col} date")


def test_calendar_inclusive_and_guarded(spark):
    assert C.calendar(spark, "2023-02-25", "2023-03-02").count() == 6
    assert C.calendar(spark, "2023-07-09", "2023-07-09").count() == 1
    with pytest.raises(ValueError):
        C.calendar(spark, "2023-07-10", "2023-07-09")


def islands(spark, days, **kw):
    rows = C.date_islands(days_df(spark, days), **kw).orderBy("range_start").collect()
    return [(r["range_start"], r["range_end"]) for r in rows]


def test_islands_split_on_gaps_and_ignore_order(spark):
    assert islands(spark, [D(2022, 2, 27), D(2022, 3, 4), D(2022, 2, 28), D(2022, 3, 1), D(2022, 3, 4)]) == [
        (D(2022, 2, 27), D(2022, 3, 1)), (D(2022, 3, 4), D(2022, 3, 4))]
    assert islands(spark, []) == []


def test_islands_cut_at_thirty_days(spark):
    days = [D(2021, 5, 10) + dt.timedelta(i) for i in range(37)]  # 10 May to 15 June
    got = islands(spark, days)
    assert len(got) == 2 and got[0] == (D(2021, 5, 10), D(2021, 6, 8))


def brute_islands(days, max_days):
    out, start, prev = [], None, None
    for d in sorted(set(days)):
        if start is None or d != prev + dt.timedelta(1) or (d - start).days > max_days:
            if start is not None:
                out.append((start, prev))
            start = d
        prev = d
    if start is not None:
        out.append((start, prev))
    return out


def test_islands_match_brute_force(spark):
    rnd = random.Random(7)
    days = [D(2020, 1, 1) + dt.timedelta(rnd.randrange(0, 400)) for _ in range(300)]
    assert islands(spark, days, max_days=29) == brute_islands(days, 29)
    assert islands(spark, days, max_days=6) == brute_islands(days, 6)


def test_backfill_ranges_do_not_cross_years(spark):
    missing = days_df(spark, [D(2023, 12, 30), D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 2)])
    rows = C.backfill_ranges(missing, by_year=True).orderBy("range_no").collect()
    assert [(r["range_no"], r["range_start"], r["range_end"], r["days"]) for r in rows] == [
        (1, D(2023, 12, 30), D(2023, 12, 31), 2), (2, D(2024, 1, 1), D(2024, 1, 2), 2)]
    assert C.backfill_ranges(missing, by_year=False).count() == 1


def test_series_gaps(spark):
    df = spark.createDataFrame(
        [(1, "A", D(2024, 1, 1)), (1, "A", D(2024, 1, 2)), (1, "A", D(2024, 1, 6)),
         (1, "A", D(2024, 1, 6)), (1, "B", D(2024, 1, 1)), (None, None, D(2024, 1, 1)),
         (None, None, D(2024, 1, 3))],
        "fund_id bigint, series string, as_of date")
    rows = {(r["fund_id"], r["series"], r["gap_start"], r["gap_end"], r["days"])
            for r in C.series_gap_ranges(df).collect()}
    assert rows == {(1, "A", D(2024, 1, 3), D(2024, 1, 5), 3),
                    (None, None, D(2024, 1, 2), D(2024, 1, 2), 1)}


def test_report_anchors_do_not_move_to_month_end(spark):
    rows = {r["period"]: r["anchor"] for r in C.report_anchors(spark, ["2024-10-15"]).collect()}
    assert rows == {"0M": D(2024, 9, 30), "1M": D(2024, 8, 30), "3M": D(2024, 6, 30),
                    "6M": D(2024, 3, 30), "1Y": D(2023, 9, 30), "3Y": D(2021, 9, 30),
                    "5Y": D(2019, 9, 30), "YTD": D(2023, 12, 31)}


def test_report_anchors_keep_coinciding_labels(spark):
    rows = C.report_anchors(spark, ["2025-02-10"]).collect()
    assert len(rows) == 8
    assert {r["period"] for r in rows if r["anchor"] == D(2024, 12, 31)} == {"1M", "YTD"}


def test_matrix_anchors_use_month_ends(spark):
    rows = {r["period"]: r["anchor"] for r in C.matrix_anchors(spark, D(2024, 2, 29)).collect()}
    assert rows["OM"] == D(2024, 2, 29) and rows["1M"] == D(2024, 1, 31)
    assert rows["3M"] == D(2023, 11, 30) and rows["1Y"] == D(2023, 2, 28)
    assert rows["YTD"] == D(2023, 12, 31)
