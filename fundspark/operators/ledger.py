"""Fund ledgers, regulatory cost ratios and the decompositions of a change in assets.

Series-level measures use the series window (one shuffle, shared by every lag);
fund-level measures are sums by (fund, day), combined map-side before the shuffle.
Money stays in the fund's own currency except in ``profit_clp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import exprs as X
from fundspark.operators.returns import per_series, series_window

HOUSE_FUNDS = [9809, 9810, 9811]
DEFAULT_CAP_DATE = "2024-04-01"
# Annualisation uses a 366-day year and the expense cap is 0.5 % a year.
DAYS_PER_YEAR = 366
EXPENSE_CAP = 0.5

SERIES_LEDGER_COLUMNS = ["fund_id", "series", "as_of", "adj_assets", "expenses", "costs",
                         "expense_base", "cost_base", "net_units", "net_flow", "growth",
                         "prev_net_assets", "delta_assets", "price_effect"]

# Columns summed from the series rows into the fund ledger.
FUND_SUMS = ["units_in", "units_out", "units", "net_assets", "holders", "inst_holders",
             "fee_fixed", "fee_variable", "expenses_subject", "expenses_exempt",
             "commission_in", "commission_out", "adj_assets", "expenses", "costs",
             "expense_base", "cost_base", "net_units", "net_flow", "prev_net_assets",
             "delta_assets", "price_effect"]
FUND_LEDGER_COLUMNS = ["fund_id", "as_of", "units", "net_assets", "holders", "fee_fixed",
                       "fee_variable", "expenses", "costs", "expense_base", "cost_base",
                       "net_flow", "prev_net_assets", "price_effect", "proxy_nav"]

RATIO_COLUMNS = ["expense_daily", "expense_annual", "cost_daily", "cost_annual", "cap",
                 "allowance_annual", "allowance_daily", "compliant"]


def net_flow(round_nav: bool = True):
    """Net units times the NAV, the NAV rounded half-even to whole pesos by default."""
    nav = X.round_half_even("nav", 0) if round_nav else F.col("nav")
    return (F.col("units_in") - F.col("units_out")) * nav


def fund_filter(history: DataFrame, funds: list[int] | None) -> DataFrame:
    return history if funds is None else history.where(F.col("fund_id").isin(list(funds)))


def series_ledger_full(history: DataFrame, funds: list[int] | None = HOUSE_FUNDS,
                       round_nav: bool = True) -> DataFrame:
    """Series ledger with the history columns kept (input of the fund ledger)."""
    def ledger(h: DataFrame, w: Window) -> DataFrame:
        return _ledger_columns(h, w, round_nav)

    if funds is None:
        return per_series(history, ledger)
    return ledger(fund_filter(history, funds), series_window())


def _ledger_columns(h: DataFrame, w: Window, round_nav: bool) -> DataFrame:
    h = h.withColumn("adj_assets", (F.col("units") + F.col("units_out") - F.col("units_in"))
                     * F.col("nav"))
    h = h.withColumn("expenses", F.col("expenses_subject") + F.col("expenses_exempt"))
    h = h.withColumn("costs", F.col("fee_fixed") + F.col("fee_variable") + F.col("expenses"))
    h = h.withColumn("expense_base", F.col("adj_assets") + F.col("expenses"))
    h = h.withColumn("cost_base", F.col("adj_assets") + F.col("costs"))
    h = h.withColumn("net_units", F.col("units_in") - F.col("units_out"))
    h = h.withColumn("net_flow", net_flow(round_nav))
    adj_nav = F.col("nav") * F.col("dist_factor") * F.col("adj_factor")
    h = h.withColumn("growth", X.float_div(adj_nav, F.lag("nav").over(w)))
    prev_assets = F.lag("net_assets").over(w)
    h = h.withColumn("delta_assets", F.col("net_assets") - prev_assets)
    h = h.withColumn("price_effect",
                     X.round_half_even(F.col("delta_assets") - F.col("net_flow"), 0))
    return h.withColumn("prev_net_assets", X.fill_nan_null(prev_assets, 0.0))


def series_ledger(history: DataFrame, funds: list[int] | None = HOUSE_FUNDS,
                  round_nav: bool = True) -> DataFrame:
    """Daily ledger per series: adjusted assets, cost totals, net flow, growth, price effect."""
    return series_ledger_full(history, funds, round_nav).select(*SERIES_LEDGER_COLUMNS)


def fund_ledger(ledger_full: DataFrame) -> DataFrame:
    """Daily ledger per fund: sums over its series (an all-null sum is 0) and a proxy NAV."""
    sums = [F.coalesce(F.sum(c), F.lit(0).cast(ledger_full.schema[c].dataType)).alias(c)
            for c in FUND_SUMS]
    f = ledger_full.groupBy("fund_id", "as_of").agg(*sums)
    f = f.withColumn("proxy_nav", X.round_half_even(X.float_div("net_assets", "units"), 4))
    return f


def cost_ratios(ledger: DataFrame, keys: list[str],
                cap_date: str = DEFAULT_CAP_DATE) -> DataFrame:
    """Daily and annual expense and cost ratios, the cap in force and the cap test.

    0/0 ratios (NaN) and nulls become 0 while x/0 stays infinite; the cost ratio is
    0 when the previous net assets are not positive.
    """
    expense_daily = X.fill_nan_null(X.float_div(100 * F.col("expenses"), "expense_base"), 0.0)
    cost_daily = (F.when(F.col("prev_net_assets") <= 0, F.lit(0.0))
                  .otherwise(X.fill_nan_null(X.float_div(100 * F.col("costs"), "cost_base"),
                                             0.0)))
    r = ledger.select(*keys, "expenses", "costs", "expense_base", "cost_base",
                      "prev_net_assets", "net_assets",
                      expense_daily.alias("expense_daily"), cost_daily.alias("cost_daily"))
    allowance = EXPENSE_CAP * F.col("expense_base") / (100 - EXPENSE_CAP)
    return r.select(
        *keys, "net_assets", "costs",
        "expense_daily", (F.col("expense_daily") * DAYS_PER_YEAR).alias("expense_annual"),
        "cost_daily", (F.col("cost_daily") * DAYS_PER_YEAR).alias("cost_annual"),
        F.when(F.col("as_of") > F.lit(cap_date).cast("date"), F.lit(EXPENSE_CAP))
        .otherwise(F.lit(0.0)).alias("cap"),
        allowance.alias("allowance_annual"), (allowance / DAYS_PER_YEAR).alias("allowance_daily"),
        (F.col("expense_daily") * DAYS_PER_YEAR < EXPENSE_CAP).alias("compliant"))


def expense_cap_breaches(fund_ratios: DataFrame, cap_date: str = DEFAULT_CAP_DATE) -> DataFrame:
    """Fund days after the cap date whose annual expense ratio reaches the cap."""
    return (fund_ratios.where((F.col("as_of") > F.lit(cap_date).cast("date"))
                              & (F.col("expense_annual") >= EXPENSE_CAP))
            .select("fund_id", "as_of", "expense_annual",
                    (F.col("expense_annual") - EXPENSE_CAP).alias("excess")))


def profit_clp(panel: DataFrame) -> DataFrame:
    """Peso flow, peso assets and peso profit per series and day.

    The first row's change is its whole balance (a missing previous balance counts
    as 0).
    """
    adj = F.col("nav_clp") * F.col("factor")
    p = panel.withColumn("adj_nav_clp", adj)
    p = p.withColumn("net_units", F.col("units_in") - F.col("units_out"))
    p = p.withColumn("flow_clp", F.col("net_units") * F.col("adj_nav_clp"))
    p = p.withColumn("assets_clp", F.col("units") * F.col("adj_nav_clp"))
    prev = X.fill_nan_null("prev_assets_clp", 0.0)
    p = p.withColumn("delta_clp", F.col("assets_clp") - prev)
    p = p.withColumn("profit_clp", F.col("delta_clp") - F.col("flow_clp"))
    return p.select("fund_id", "series", "as_of", "adj_nav_clp", "net_units", "flow_clp",
                    "assets_clp", "delta_clp", "profit_clp")


def dividend_decomposition(history: DataFrame) -> DataFrame:
    """Change in assets split into flow, dividend paid and price profit."""
    dividend = (F.col("dist_factor") - 1) * F.col("nav")

    def parts(h: DataFrame, w: Window) -> DataFrame:
        return h.select(
            "fund_id", "series", "as_of", dividend.alias("dividend"),
            (dividend * F.col("units")).alias("paid"),
            (F.col("net_assets") - F.lag("net_assets").over(w)).alias("delta_assets"),
            ((F.col("units_in") - F.col("units_out")) * F.col("nav")).alias("flow"))

    return (per_series(history, parts)
            .withColumn("profit", F.col("delta_assets") - F.col("flow") - F.col("paid")))


def implied_flow(history: DataFrame) -> DataFrame:
    """Flow implied by the change in units outstanding, next to the reported flow."""
    reported = (F.col("units_in") - F.col("units_out")) * F.col("nav")

    def flows(h: DataFrame, w: Window) -> DataFrame:
        implied = (F.col("units") - F.lag("units").over(w)) * F.col("nav")
        return h.select("fund_id", "series", "as_of", implied.alias("implied_flow"),
                        reported.alias("reported_flow"))

    return per_series(history, flows).withColumn("gap", F.col("implied_flow") - F.col("reported_flow"))
