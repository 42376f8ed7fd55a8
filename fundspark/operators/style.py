"""Mix of share and bond categories that a series behaves like."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.joins import broadcast_if_small
from fundspark.operators.peers import retail_rows
from fundspark.operators.returns import SERIES
from fundspark.operators.risk import YEAR
from fundspark.operators.twins import growth_matrix, yearly_growths

BALANCED = "BALANCEADO"
MIN_DAYS = 30
MIX_SCHEMA = "fund_id long, series string, category string, report_date date, days long, weight double, tracking_error double"


def nearest_mix(points: np.ndarray, precision: float = 1e-7) -> np.ndarray:
    """Weights of 0 or more, adding up to 1, with which the rows of ``points`` come closest to the origin.

    Rows join the mix one at a time, the one that shortens it most first, and leave when their
    weight would fall below 0. The squared length ends at most ``precision`` of itself above the least.
    """
    products = points @ points.T
    least = 1e-15 * max(products.max(initial=0), 1e-300)
    weights = np.zeros(len(points))
    weights[np.diag(products).argmin()] = 1
    for _ in range(100 * len(points)):
        slopes = products @ weights
        length = weights @ slopes
        if length - slopes.min() <= precision * length + least or weights[slopes.argmin()] > 0:
            break
        mixed = np.append(np.flatnonzero(weights), slopes.argmin())
        while True:
            # The closest point of the plane through the mixed rows, whatever the signs of its weights.
            n = len(mixed)
            plane = np.ones((n + 1, n + 1))
            scale = max(products[np.ix_(mixed, mixed)].max(), 1e-300)
            plane[:n, :n], plane[n, n] = products[np.ix_(mixed, mixed)] / scale, 0
            wanted = np.linalg.lstsq(plane, np.append(np.zeros(n), 1), rcond=None)[0][:n]
            falling = wanted <= 0
            if not falling.any():
                weights[mixed] = wanted
                break
            now = weights[mixed]
            steps = np.where(falling, now / np.where(falling, np.maximum(now - wanted, 1e-300), 1), np.inf)
            now = now + steps.min() * (wanted - now)
            now[steps.argmin()] = 0
            weights[mixed] = np.maximum(now, 0)
            mixed = mixed[weights[mixed] > 0]
        weights /= weights.sum()
    return weights


def _mixes(categories: list[str], block_days: list[np.ndarray], block_growths: list[np.ndarray], report_date: dt.date, min_days: int):
    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in batch.itertuples():
                growths = growth_matrix(pd.Series([own.days, *block_days]), pd.Series([own.growths, *block_growths]))
                growths = growths[:, ~np.isnan(growths[0])]
                taken = np.flatnonzero(2 * (~np.isnan(growths[1:])).sum(axis=1) >= growths.shape[1])
                blocks = growths[1 + taken]
                common = ~np.isnan(blocks).any(axis=0)
                if not len(taken) or common.sum() < min_days:
                    continue
                apart = blocks[:, common] - growths[0, common]
                weights = nearest_mix(apart - apart.mean(axis=1, keepdims=True))
                error = float(np.std(weights @ apart, ddof=1) * YEAR)
                rows += [(own.fund_id, own.series, categories[k], report_date, int(common.sum()), float(w), error) for k, w in zip(taken, weights)]
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in MIX_SCHEMA.split(", ")])
    return find


def style_mix(growths: DataFrame, snapshot: DataFrame, universe: DataFrame, report_date: dt.date, min_days: int = MIN_DAYS) -> DataFrame:
    """For each series of ``universe`` the mix of unbalanced categories whose daily growths it follows most closely.

    ``growths`` are daily growths within one year; a category's is the plain mean over its retail series.
    A category is taken if it has a growth on half of the series' days or more, and the mix is judged on
    the days that have all of them. With fewer than ``min_days`` such days (at least 2) a series has no rows.

    The means of the categories go to every task: one number per category and day of a year. Each
    series is one row with a year of growths, so tasks share the series evenly.
    """
    members = (retail_rows(snapshot).where(~F.col("category").startswith(BALANCED)).select("category", *SERIES).dropna().distinct())
    means = (growths.where("growth is not null").join(broadcast_if_small(members), SERIES)
             .groupBy("category", "as_of").agg(F.avg("growth").alias("growth")))
    blocks = yearly_growths(means, ["category"]).orderBy("category").collect()
    mixes = _mixes([b["category"] for b in blocks], [np.array(b["days"]) for b in blocks], [np.array(b["growths"]) for b in blocks],
                   report_date, max(min_days, 2))
    wanted = universe.select(*SERIES).dropna().distinct()
    own = growths.join(broadcast_if_small(wanted), SERIES, "left_semi")
    return yearly_growths(own, SERIES).mapInPandas(mixes, MIX_SCHEMA)
