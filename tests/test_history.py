import os

import pytest
from pyspark.sql import functions as F
from fundspark.sources import statements as S
from fundspark.tables import LANDED_FILES, STATEMENT_ROWS, read_table


@pytest.fixture
def inputs(spark, sf_small):
    return read_table(spark, sf_small, STATEMENT_ROWS), read_table(spark, sf_small, LANDED_FILES)


def rows(df):
    return sorted(repr(tuple(r)) for r in df.drop("year").collect())


def landing(spark, days, name="ffmm_1.txt"):
    """Raw lines of one landed file (made-up values), with its manifest."""
    raw = spark.createDataFrame([(7001, "C", d, 12.5, name) for d in days],
                                "fund_id long, series string, as_of_text string, nav double, source_file string")
    for _, column, kind in S.FILE_FIELDS:
        if column not in raw.columns:
            raw = raw.withColumn(column, F.lit(None).cast(kind))
    return raw, spark.createDataFrame([(1, name, 5000)], "file_id long, path string, length long").withColumn(
        "modified_at", F.lit("2025-01-01 00:00:00").cast("timestamp"))


def test_duplicate_keys_report_restatements(spark, sf_small):
    from fundspark.plans import jobs as J
    dup = J.duplicate_keys(spark, sf_small).collect()
    assert dup and all(r["versions"] >= 2 for r in dup)
    assert all(r["navs"] == sorted(r["navs"]) for r in dup)
