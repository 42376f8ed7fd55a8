"""Builders of small typed statement rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

CLEAN_SCHEMA = T.StructType([
    T.StructField("manager_id", T.LongType()), T.StructField("fund_id", T.LongType()),
    T.StructField("as_of", T.DateType()), T.StructField("total_assets", T.DoubleType()),
    T.StructField("currency", T.StringType()), T.StructField("has_institutional", T.BooleanType()),
    T.StructField("invested_in_funds", T.DoubleType()), T.StructField("series", T.StringType()),
    T.StructField("units_in", T.DoubleType()), T.StructField("units_out", T.DoubleType()),
    T.StructField("units", T.DoubleType()), T.StructField("nav", T.DoubleType()),
    T.StructField("net_assets", T.DoubleType()), T.StructField("holders", T.LongType()),
    T.StructField("inst_holders", T.IntegerType()), T.StructField("pension", T.BooleanType()),
    T.StructField("fee_fixed", T.DoubleType()), T.StructField("fee_variable", T.DoubleType()),
    T.StructField("expenses_subject", T.DoubleType()),
    T.StructField("expenses_exempt", T.DoubleType()),
    T.StructField("commission_in", T.DoubleType()), T.StructField("commission_out", T.DoubleType()),
    T.StructField("adj_factor", T.DoubleType()), T.StructField("dist_factor", T.DoubleType()),
    T.StructField("series_key", T.StringType()),
])

DEFAULTS = dict(manager_id=1000, total_assets=0.0, currency="PESOS", has_institutional=False,
                invested_in_funds=0.0, units_in=0.0, units_out=0.0, units=1.0, nav=100.0,
                net_assets=100.0, holders=1, inst_holders=0, pension=False, fee_fixed=0.0,
                fee_variable=0.0, expenses_subject=0.0, expenses_exempt=0.0, commission_in=0.0,
                commission_out=0.0, adj_factor=1.0, dist_factor=1.0)


def clean_rows(spark, rows: list[dict]):
    """Typed statement rows; unspecified columns take neutral defaults."""
    out = []
    for r in rows:
        v = {**DEFAULTS, **r}
        if isinstance(v["as_of"], str):
            v["as_of"] = dt.date.fromisoformat(v["as_of"])
        v["series_key"] = f"{v['fund_id']}-{v['series']}"
        out.append(tuple(v[f.name] for f in CLEAN_SCHEMA.fields))
    return spark.createDataFrame(out, CLEAN_SCHEMA)
