"""Statements that contradict themselves or the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.operators.returns import SERIES

COMPARED = ["total_assets", "net_assets", "nav", "units", "units_in", "units_out", "holders", "inst_holders", "has_institutional"]


def _off(difference: Column, amount: Column) -> Column:
    """Whether a difference from an amount is more than rounding: 1 plus 0.1 % of the amount."""
    return difference > 1 + F.abs(amount) / 1000


def _rules() -> dict[str, Column]:
    """Per rule whether a row fails; null if one of its values is missing."""
    value = F.col("units") * F.col("nav")
    expected = F.col("units_before") + F.col("units_in") - F.col("units_out")
    return {
        "assets": _off(F.abs(F.col("net_assets") - value), value),
        "units": _off(F.abs(F.col("units") - expected), expected),
        "total": _off(F.col("net_assets") - F.col("total_assets"), F.col("total_assets")),
        "holders": F.col("inst_holders") > F.col("holders"),
        "flag": F.col("has_institutional") != (F.col("inst_holders") > 0),
    }


def checked_rows(rows: DataFrame) -> DataFrame:
    """Compared values of each row and, per rule, whether it fails.

    ``rows`` has one row per series and day. ``units_before`` is null without a row one calendar day
    before. NaN counts as missing, and rules with a missing value are null.
    """
    doubles = [c for c in COMPARED if dict(rows.dtypes)[c] == "double"]
    known = rows.select(*SERIES, "as_of", *(F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c) for c in COMPARED))
    w = Window.partitionBy(*SERIES).orderBy("as_of")
    before = F.when(F.datediff("as_of", F.lag("as_of").over(w)) == 1, F.lag("units").over(w))
    return known.withColumn("units_before", before).withColumns({f"fails_{name}": fails for name, fails in _rules().items()})


def failing_rows(checked: DataFrame) -> DataFrame:
    """One row per statement and failed rule, with the compared values."""
    failed = F.array_compact(F.array(*(F.when(F.col(f"fails_{name}"), F.lit(name)) for name in _rules())))
    return checked.select(F.explode(failed).alias("rule"), *SERIES, "as_of", *COMPARED, "units_before")


def statement_checks(checked: DataFrame) -> DataFrame:
    """Tested and failed rows per series and rule, with the first and last failing day."""
    found = []
    for name in _rules():
        fails = F.col(f"fails_{name}")
        day = F.when(fails, F.col("as_of"))
        found.append(F.struct(F.lit(name).alias("rule"), F.count(fails).alias("tested"), F.count(day).alias("failed"),
                              F.min(day).alias("first_failed"), F.max(day).alias("last_failed")).alias(name))
    # One row per series leaves the aggregation; its rules become rows afterwards.
    return (checked.groupBy(*SERIES).agg(*found).select(*SERIES, F.inline(F.array(*_rules()))).where("tested > 0"))
