"""Cheaper series that move like a given one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.joins import broadcast_if_small
from fundspark.operators.returns import SERIES
from fundspark.operators.risk import YEAR

MIN_DAYS = 180
TWIN_SCHEMA = ("category string, fund_id long, series string, annual_cost double, twin_fund_id long, twin_series string, "
               "days long, tracking_error double, saving double")


def yearly_growths(growths: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with its ``days`` and ``growths`` as arrays, for growths within one year."""
    # By day, so that equal growths are summed in one order and ties stay ties.
    by_day = F.array_sort(F.collect_list(F.struct(F.unix_date("as_of").alias("day"), "growth")))
    return (growths.where("growth is not null").groupBy(*keys).agg(by_day.alias("by_day"))
            .select(*keys, F.col("by_day.day").alias("days"), F.col("by_day.growth").alias("growths")))


def growth_matrix(days: pd.Series, growths: pd.Series) -> np.ndarray:
    """One row per series and one column per day, NaN where a series has no growth."""
    lengths = [0 if d is None else len(d) for d in days]
    found = [np.asarray(d) for d in days if d is not None]
    known, column = np.unique(np.concatenate([np.empty(0, int), *found]), return_inverse=True)
    matrix = np.full((len(days), len(known)), np.nan)
    matrix[np.repeat(np.arange(len(days)), lengths), column] = np.concatenate([np.empty(0), *(g for g in growths if g is not None)])
    return matrix


def _category_twins(min_days: int):
    def find(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values(["fund_id", "series"], ignore_index=True)      # the first of equal twins counts
        growths, cost = growth_matrix(members.days, members.growths), members.annual_cost.to_numpy()
        rows = []
        for k, own in enumerate(members.itertuples()):
            cheaper = np.flatnonzero(cost < cost[k])
            difference = growths[cheaper] - growths[k]
            common = (~np.isnan(difference)).sum(axis=1)
            enough = common >= max(min_days, 2)
            twin = (None,) * 5
            if enough.any():
                cheaper, common = cheaper[enough], common[enough]
                errors = np.nanstd(difference[enough], axis=1, ddof=1) * YEAR
                best = int(errors.argmin())
                other = members.loc[cheaper[best]]
                twin = (other.fund_id, other.series, common[best], errors[best], own.annual_cost - other.annual_cost)
            rows.append((own.category, own.fund_id, own.series, own.annual_cost, *twin))
        names = [column.split()[0] for column in TWIN_SCHEMA.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"twin_fund_id": "Int64", "days": "Int64"})
    return find


def cheaper_twins(growths: DataFrame, costs: DataFrame, members: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """For each member the cheaper series of its category with the lowest tracking error, and the saving a year.

    ``growths`` are daily growths within one year, ``costs`` has the annual_cost of each series and
    ``members`` lists (category, fund_id, series). Only series with ``min_days`` common days are
    candidates; without any the twin is null. The growths of a series shrink to one row before the
    members of a category meet, so a task holds at most a year of numbers per listed series.
    """
    priced = members.join(broadcast_if_small(costs.select(*SERIES, "annual_cost")), SERIES)
    return (priced.join(yearly_growths(growths, SERIES), SERIES, "left").select("category", *SERIES, "annual_cost", "days", "growths")
            .groupBy("category").applyInPandas(_category_twins(min_days), TWIN_SCHEMA))
