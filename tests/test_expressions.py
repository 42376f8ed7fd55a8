import datetime as dt
import math

import pytest

from fundspark.functions import exprs as X


def values(df, c="v"):
    return [r[c] for r in df.collect()]


def test_flag_mapping_is_case_sensitive(spark):
    df = spark.createDataFrame([("S",), ("N",), ("X",), ("",), ("s",), ("n",), (None,)], "c string")
    got = values(df.select(X.flag_s_n("c").alias("v")))
    assert got == [True, False, None, None, None, None, None]


def test_null_factor_means_one(spark):
    df = spark.createDataFrame([(None,), (0.875,), (1.04,), (None,)], "c double")
    assert values(df.select(X.null_to_one("c").alias("v"))) == [1.0, 0.875, 1.04, 1.0]


def test_fill_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (3.0,)], "c double")
    assert values(df.select(X.fill_nan_null("c", 0.0).alias("v"))) == [0.0, 0.0, 3.0]


def test_float_division_is_ieee(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 0.0)],
                               "a double, b double")
    got = values(df.select(X.float_div("a", "b").alias("v")))
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] == 1.5 and got[4] is None


def test_compact_date_parse_is_exact(spark):
    texts = ["20240115", "20210231", " 20200115", "2021-03-05", "", None, "20240229"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = values(df.select(X.parse_compact_date("t").alias("v")))
    assert got == [dt.date(2024, 1, 15), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_day_first_parse_accepts_unpadded(spark):
    texts = ["5/3/2016", "05/03/2016", "31/02/2020", "-", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = values(df.select(X.parse_day_first_date("t").alias("v")))
    assert got == [dt.date(2016, 3, 5), dt.date(2016, 3, 5), None, None, None]


@pytest.mark.parametrize("d,n,expected", [
    ("2020-08-31", 6, "2020-02-29"), ("2019-07-30", 5, "2019-02-28"),
    ("2021-10-31", 11, "2020-11-30"), ("2022-02-10", 14, "2020-12-10"),
])
def test_months_back_clamps(spark, d, n, expected):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),)], "d date")
    assert values(df.select(X.months_back("d", n).alias("v"))) == [dt.date.fromisoformat(expected)]


def test_year_and_month_ends(spark):
    days = [dt.date(2019, 5, 7), dt.date(2020, 3, 30), dt.date(2021, 8, 20), dt.date(2018, 1, 31),
            dt.date(2016, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    r = df.select(X.prev_year_end("d").alias("y"), X.prev_month_end("d").alias("m"),
                  X.years_back("d", 1).alias("b"), X.day_first_text("d").alias("t")).collect()
    assert [x["y"] for x in r[:2]] == [dt.date(2018, 12, 31), dt.date(2019, 12, 31)]
    assert r[2]["m"] == dt.date(2021, 7, 31) and r[3]["m"] == dt.date(2017, 12, 31)
    assert r[4]["b"] == dt.date(2015, 2, 28)
    assert r[0]["t"] == "07/05/2019"


def test_same_month_is_false_for_null(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 3),), (dt.date(2025, 5, 31),), (None,)], "d date")
    got = values(df.select(X.same_month("d", "2025-06-30").alias("v")))
    assert got == [True, False, False]


def test_keys_and_text(spark):
    df = spark.createDataFrame([(9809, "APV-FREE", "Administradora Foo S.A.  "),
                                (None, "A", None), (1, None, "x")],
                               "f bigint, s string, n string")
    r = df.select(X.series_key("f", "s").alias("k"), X.series_label("f", "s").alias("l"),
                  X.after_first_hyphen(X.series_key("f", "s")).alias("t"),
                  X.last_word_heading("n").alias("h")).collect()
    assert (r[0]["k"], r[0]["l"], r[0]["t"], r[0]["h"]) == ("9809-APV-FREE", "9809 - APV-FREE",
                                                            "APV-FREE", "S.a.")
    assert r[1]["k"] is None and r[2]["l"] is None


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,), (100.4,)], "c double")
    assert values(df.select(X.round_half_even("c", 0).alias("v"))) == [2.0, 4.0, -0.0, 100.0]


def test_recode_passes_unmatched(spark):
    df = spark.createDataFrame([("a",), ("z",)], "c string")
    assert values(df.select(X.recode("c", {"a": "b"}).alias("v"))) == ["b", "z"]


def test_latest_published_day_turns_at_eleven(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from fundspark.functions.exprs import latest_published_day
    df = spark.createDataFrame([(dt.datetime(2025, 3, 10, 10, 59),), (dt.datetime(2025, 3, 10, 11, 0),),
                                (dt.datetime(2025, 3, 1, 8, 0),)], "now timestamp_ntz")
    got = [r[0] for r in df.select(latest_published_day(F.col("now"))).collect()]
    assert got == [dt.date(2025, 3, 8), dt.date(2025, 3, 9), dt.date(2025, 2, 27)]
