"""The monthly run: load what has landed, publish the peer reports, sum up the house funds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.joins import broadcast_if_small, literal_broadcast
from fundspark.operators import ledger as L
from fundspark.operators import peers as P
from fundspark.operators import returns as R
from fundspark.operators import risk as RISK
from fundspark.session import next_version
from fundspark.sources import current as CUR
from fundspark.sources import macro as M
from fundspark.sources.yearly import load_years

Period = tuple[str, dt.date, dt.date]       # label, anchor, report date


def publish(table: DataFrame, store: str) -> DataFrame:
    """Write the next version of a published table. Earlier versions stay, so readers always find a complete one."""
    path = f"{store}/{next_version(table.sparkSession, store)}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def year_of(periods: Sequence[Period]) -> tuple[dt.date, dt.date]:
    """Anchor and report date of the period of one year."""
    return next((anchor, report) for period, anchor, report in periods if period == "1Y")


def cost_series(members: DataFrame) -> DataFrame:
    """The (fund_id, series) whose statements a cost report needs: its members and the house funds."""
    house = members.select(F.col("house_fund_id").alias("fund_id"), F.lit(P.BENCH_SERIES).alias("series"))
    return members.select("fund_id", "series").unionByName(house).distinct()


def risk_report(valid: DataFrame, fx: DataFrame, universe: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Risk of the peer universe from the valid statements of its series."""
    growths = RISK.daily_growths(R.peso_panel(R.analysis_universe(valid), fx))
    return RISK.peer_risk_report(RISK.series_risk(growths, periods), universe)


def cost_report(valid: DataFrame, members: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Costs of the member series from the valid statements of ``cost_series``."""
    costs = L.cost_ratios(L.series_ledger_full(valid, None), ["fund_id", "series", "as_of"])
    return P.peer_cost_report(costs, members, *year_of(periods))


def missing_days(rows: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """``period, missing_days``: calendar days after the anchor up to the report date without any row."""
    counts = [F.struct(F.lit(period).alias("period"), (F.lit((report - anchor).days) - F.count(
        F.when((F.col("as_of") > F.lit(anchor)) & (F.col("as_of") <= F.lit(report)), 1))).alias("missing_days")).alias(f"period_{k}")
        for k, (period, anchor, report) in enumerate(periods)]
    return rows.select("as_of").distinct().agg(*counts).select(F.inline(F.array(*(f"period_{k}" for k in range(len(periods))))))


def house_sheet(risks: DataFrame, costs: DataFrame, universe: DataFrame, missing: DataFrame) -> DataFrame:
    """Return, risk and cost of each category's benchmark fund with its ranks, one row per category and period.

    ``return_rank`` 1 has the greatest growth. Costs are null for series that the cost report doesn't list.
    """
    group, series = Window.partitionBy("category", "period"), ["category", "fund_id", "series"]
    ranked = (risks.withColumn("return_rank", F.rank().over(group.orderBy(F.desc("growth"))).cast("int"))
              .withColumn("peers", F.count("*").over(group)))
    house = universe.select("category", F.col("bench_fund_id").alias("fund_id"), F.col("bench_series").alias("series")).distinct()
    return (ranked.join(broadcast_if_small(house), series)
            .join(costs.select(*series, "annual_cost", "cost_rank"), series, "left")
            .join(literal_broadcast(missing), "period")
            .select("fund_id", "category", "period", "report_date", "growth", "return_rank", "peers", "volatility", "risk_rank",
                    "annual_cost", "cost_rank", "missing_days"))


def monthly_run(raw: DataFrame, landed: DataFrame, macro: DataFrame, latest: DataFrame, periods: Sequence[Period],
                store: str) -> DataFrame:
    """Load the usable landed lines into ``store``, publish both peer reports from it and return the house sheet.

    ``store`` gets the folders history, macro, peer_risk_report and peer_cost_report. Each changes in
    one step, so a run that stops leaves what was stored before complete. A further run on the same
    files adds nothing to the history and publishes the same reports again.
    """
    history = load_years(CUR.landed_rows(raw, landed).drop("landed_at"), f"{store}/history")

    def valid(only: DataFrame) -> DataFrame:
        rows = history.join(broadcast_if_small(only), ["fund_id", "series"], "left_semi")
        return CUR.current_rows(CUR.with_landing_times(rows, landed), repeats=False)     # the store holds each row once

    fx = M.fx_rates(publish(macro.coalesce(1), f"{store}/macro"))
    universe, members = P.peer_universe(latest), P.cost_members(latest)
    risks = publish(risk_report(valid(universe.select("fund_id", "series").distinct()), fx, universe, periods),
                    f"{store}/peer_risk_report")
    costs = publish(cost_report(valid(cost_series(members)), members, periods), f"{store}/peer_cost_report")
    keyed = history.where("fund_id is not null and series is not null")
    return house_sheet(risks, costs, universe, missing_days(keyed, periods))
