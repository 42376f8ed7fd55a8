"""The stored macro table: when it is rewritten, its subsets and its latest day."""

import datetime as dt
import os

import pytest

from fundspark.operators.calendars import latest_date
from fundspark.sources import macro as M
from rows import clean_rows

D = dt.date
SCHEMA = "obs_id long, ticker string, as_of date, value double, fetched_at timestamp_ntz"


def observed(spark, uf, last=D(2024, 1, 2)):
    fetched = dt.datetime(2024, 2, 1)
    return spark.createDataFrame([(1, "U", D(2024, 1, 1), uf, fetched), (2, "U", last, uf, fetched),
                                  (3, "U", D(2024, 1, 9), None, fetched)], SCHEMA)


@pytest.fixture
def catalog(spark):
    return M.ticker_catalog(spark.createDataFrame(
        [(1, '{"UF": {"TICKER": "U", "NOMBRE": "uf", "CODIGO": "UF"}}')], "doc_id long, body string"))


def test_table_is_rewritten_only_when_absent_or_stale(spark, scratch, catalog):
    store = os.path.join(scratch, "macro")

    def refreshed(uf, days_after):
        table = M.macro_refresh(spark, observed(spark, uf), catalog, store, last + dt.timedelta(days_after))
        return {r["uf"] for r in table.collect()}

    last = M.macro_table(observed(spark, 10.0), catalog).agg({"as_of": "max"}).first()[0]
    assert refreshed(10.0, 0) == {10.0}     # absent
    assert refreshed(20.0, 1) == {10.0}     # ends yesterday: left as it is
    assert refreshed(20.0, 2) == {20.0}     # older


def test_subsets_and_latest_days(spark, catalog):
    table = M.macro_table(observed(spark, 10.0), catalog)
    assert M.macro_subset(table, "usd_eur").columns == ["as_of", "usd", "eur"]
    with pytest.raises(ValueError):
        M.macro_subset(table, "gold")
    history = clean_rows(spark, [dict(fund_id=1, series="A", as_of=d) for d in ("2024-03-01", "2024-02-01")])
    got = {r["source"]: r["as_of"] for r in latest_date(history, observed(spark, 10.0)).collect()}
    assert got == {"statements": D(2024, 3, 1), "macro": D(2024, 1, 2)}
