"""Peer universe, category overrides, benchmark returns, peer ranks and statistics.

The category tables are small (one row per listed series of one snapshot) and are
broadcast behind a size check. The peer tables are built from period-return rows,
about eight rows per series and report, so the windows over (category, period)
work on small data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import exprs as X
from fundspark.functions.joins import broadcast_if_small, literal_broadcast, size_checked
from fundspark.sources.categories import RETAIL

# Reported categories and the house fund that is each one's benchmark.
DEFAULT_BENCHMARKS = [("BALANCEADO CONSERVADOR", 9810), ("BALANCEADO MODERADO", 9809),
                      ("BALANCEADO AGRESIVO", 9811)]
BENCH_SERIES = "B"
UNIVERSE_COLUMNS = ["category", "category_id", "fund_id", "series", "bench_fund_id",
                    "bench_series"]


def _benchmarks(spark, benchmarks=DEFAULT_BENCHMARKS) -> DataFrame:
    return spark.createDataFrame([(c, int(f), BENCH_SERIES) for c, f in benchmarks],
                                 "category string, bench_fund_id bigint, bench_series string")


def retail_rows(latest: DataFrame) -> DataFrame:
    return latest.where(F.upper("investor_type") == RETAIL)


def retail_pairs(latest: DataFrame) -> DataFrame:
    """Distinct (category_id, category) of retail rows of the current snapshot."""
    return retail_rows(latest).select("category_id", "category").distinct()


def peer_universe(latest: DataFrame, benchmarks=DEFAULT_BENCHMARKS) -> DataFrame:
    """Retail series of the reported categories with each category's benchmark."""
    bench = literal_broadcast(_benchmarks(latest.sparkSession, benchmarks))
    rows = retail_rows(latest).join(bench, "category")
    return (rows.groupBy("category", "fund_id", "series")
            .agg(F.max("category_id").alias("category_id"),
                 F.first("bench_fund_id").alias("bench_fund_id"),
                 F.first("bench_series").alias("bench_series"))
            .select(*UNIVERSE_COLUMNS))


def request_mapping(overrides: DataFrame, request_id: int) -> DataFrame:
    """Rows (fund_id, category_id) of one override request."""
    return (overrides.where(F.col("request_id") == request_id)
            .select("request_id", "fund_id", "category_id").distinct())


def override_violations(mapping: DataFrame, latest: DataFrame,
                        benchmarks=DEFAULT_BENCHMARKS) -> DataFrame:
    """Violations of an override request; an empty result means it is valid.

    * ``shared_target``: two or more funds move into one category;
    * ``default_of_house_fund``: the target is the default category of a house fund
      that is neither moved itself nor the moving fund;
    * ``no_retail_rows``: the target has no retail series in the current snapshot.
    """
    spark = mapping.sparkSession
    pairs = broadcast_if_small(retail_pairs(latest))
    shared = (mapping.groupBy("request_id", "category_id")
              .agg(F.countDistinct("fund_id").alias("n")).where("n >= 2")
              .select("request_id", "category_id", F.lit("shared_target").alias("violation")))
    defaults = literal_broadcast(spark.createDataFrame(
        [(c, int(f)) for c, f in benchmarks if c.startswith("BALANCEADO")],
        "category string, house_fund bigint"))
    moved = mapping.select(F.col("fund_id").alias("house_fund")).distinct()
    named = mapping.join(pairs, "category_id").join(defaults, "category")
    conflict = (named.where(F.col("house_fund") != F.col("fund_id"))
                .join(moved, "house_fund", "left_anti")
                .select("request_id", "category_id",
                        F.lit("default_of_house_fund").alias("violation")))
    orphan = (mapping.join(pairs, "category_id", "left_anti")
              .select("request_id", "category_id", F.lit("no_retail_rows").alias("violation")))
    return shared.unionByName(conflict).unionByName(orphan).distinct()


def category_name_lookup(mapping: DataFrame, latest: DataFrame) -> DataFrame:
    """Category name of each requested target id; ids without a retail pair give no row."""
    names = (retail_pairs(latest).groupBy("category_id")
             .agg(F.max("category").alias("category")))
    return mapping.join(broadcast_if_small(names), "category_id").select(
        "fund_id", "category_id", "category")


def category_override_apply(mapping: DataFrame, latest: DataFrame,
                            benchmarks=DEFAULT_BENCHMARKS) -> DataFrame:
    """Peer universe after moving funds into their requested categories.

    The universe takes the retail rows of the reported categories, of every target
    and of every moved fund. A moved fund's rows take the target category and id; benchmarks are
    assigned after the move: a target's benchmark is its moved fund (series 'B'),
    other categories keep their default.
    """
    spark = mapping.sparkSession
    targets = category_name_lookup(mapping, latest).select(
        "fund_id", F.col("category_id").alias("target_id"), F.col("category").alias("target"))
    defaults = literal_broadcast(_benchmarks(spark, benchmarks))
    retail = retail_rows(latest)
    # One row per requested fund; both joins below are hinted only if the check passes.
    t, small = size_checked(targets)
    target_ids = t.select(F.col("target_id").alias("category_id"))
    if small:
        t, target_ids = F.broadcast(t), F.broadcast(target_ids)
    # Moved funds may come from a category that is neither reported nor a target.
    wanted = (retail.join(defaults.select("category"), "category", "left_semi")
              .unionByName(retail.join(target_ids, "category_id", "left_semi"))
              .unionByName(retail.join(t.select("fund_id"), "fund_id", "left_semi").select(retail.columns)))
    moved = wanted.join(t, "fund_id", "left").select(
        F.coalesce("target", "category").alias("category"),
        F.coalesce("target_id", "category_id").alias("category_id"), "fund_id", "series")
    target_bench = t.select(F.col("target").alias("category"),
                            F.col("fund_id").alias("t_fund"))
    out = (moved.join(target_bench, "category", "left").join(defaults, "category", "left")
           .select("category", "category_id", "fund_id", "series",
                   F.coalesce("t_fund", "bench_fund_id").alias("bench_fund_id"),
                   F.when(F.col("t_fund").isNotNull(), F.lit(BENCH_SERIES))
                   .otherwise(F.col("bench_series")).alias("bench_series")))
    return (out.groupBy("category", "fund_id", "series")
            .agg(F.max("category_id").alias("category_id"),
                 F.first("bench_fund_id").alias("bench_fund_id"),
                 F.first("bench_series").alias("bench_series"))
            .select(*UNIVERSE_COLUMNS))


def reported_categories(mapping: DataFrame, latest: DataFrame,
                        benchmarks=DEFAULT_BENCHMARKS) -> list[str]:
    """The default reported categories with a moved house fund's default swapped for its target."""
    targets = {r["fund_id"]: r["category"]
               for r in category_name_lookup(mapping, latest).collect()}
    out = []
    for category, fund in benchmarks:
        out.append(targets.get(fund, category))
    return out


def peer_roles(universe: DataFrame) -> DataFrame:
    """The series each category reads: its peers, plus its benchmark series once.

    At most twice the universe's rows; ``is_peer`` tells the two apart. Each universe
    row yields both of its roles, so the universe is read once.
    """
    peer = F.struct(F.col("fund_id"), F.col("series"), F.lit(True).alias("is_peer"))
    bench = F.struct(F.col("bench_fund_id").alias("fund_id"),
                     F.col("bench_series").alias("series"), F.lit(False).alias("is_peer"))
    return (universe.select("category", "category_id", "bench_fund_id", "bench_series",
                            F.inline(F.array(peer, bench)))
            .distinct()
            .select("category", "category_id", "fund_id", "series", "bench_fund_id",
                    "bench_series", "is_peer"))


def role_keys(roles: DataFrame) -> DataFrame:
    """(fund_id, series) pairs of the peers and of their benchmarks."""
    return roles.select("fund_id", "series").distinct()


def peer_detail(returns: DataFrame, roles: DataFrame) -> DataFrame:
    """Per report, category, period and series: growth, benchmark growth, relative, rank.

    ``roles`` is ``peer_roles`` of the universe, already size-checked. ``relative =
    bench_growth / period_growth``; the rank orders it ascending within (report,
    category, period), so 1 is the best peer return; ties share the lowest rank and a
    null relative gets no rank. The returns are read a single time; the benchmark's
    growth reaches its peers through the (report, category, period) window instead of
    a self-join.
    """
    r = returns.where(F.col("period") != "0M")
    d = r.join(roles, ["fund_id", "series"])
    group = Window.partitionBy("report_date", "category", "period")

    def bench_value(c: str) -> Column:
        return F.max(F.when(~F.col("is_peer"), F.col(c))).over(group)

    d = (d.withColumn("bench_growth", bench_value("period_growth"))
         .withColumn("bench_index", bench_value("anchor_index")))
    d = d.withColumn("relative", X.float_div("bench_growth", "period_growth"))
    # Peers sort ahead of the benchmark row, so it never shifts a peer's rank.
    ranked = F.rank().over(group.orderBy(F.col("is_peer").desc(),
                                         F.col("relative").asc_nulls_last()))
    d = d.withColumn("rank", F.when(F.col("relative").isNotNull(), ranked).cast("int"))
    d = d.withColumn("peer_count", F.count(F.when(F.col("is_peer"), 1)).over(group))
    d = d.withColumn("peer_mean",
                     F.avg(F.when(F.col("is_peer"), F.col("period_growth"))).over(group))
    return d.where("is_peer").drop("is_peer")


def peer_stats(detail: DataFrame) -> DataFrame:
    """Per report, category and period: peer count and mean, benchmark growth and rank.

    The benchmark rank is that of the benchmark fund's first series in string order,
    and null when the benchmark series has no row.
    """
    is_bench_fund = F.col("fund_id") == F.col("bench_fund_id")
    is_bench = is_bench_fund & (F.col("series") == F.col("bench_series"))
    g = detail.groupBy("report_date", "category", "period", "bench_fund_id").agg(
        F.count(F.lit(1)).alias("peer_count"),
        F.avg("period_growth").alias("peer_mean"),
        F.max("bench_growth").alias("bench_growth"),
        F.bool_or(is_bench).alias("has_bench"),
        F.min_by("rank", F.when(is_bench_fund, F.col("series"))).alias("first_rank"))
    return g.select("report_date", "category", "period", "bench_fund_id", "peer_count",
                    "peer_mean", "bench_growth",
                    F.when(F.col("has_bench"), F.col("first_rank")).cast("int")
                    .alias("bench_rank"))


def peer_summary(detail: DataFrame) -> DataFrame:
    """Peer statistics with the benchmark's margin over the peer mean."""
    s = peer_stats(detail)
    return s.withColumn("delta", F.col("bench_growth") - F.col("peer_mean"))


GRID_METRICS = ["fund_return", "rank", "peer_count", "peer_mean_return", "delta"]
GRID_PERIODS = [("1M", "p_1m"), ("3M", "p_3m"), ("6M", "p_6m"), ("YTD", "p_ytd"),
                ("1Y", "p_1y"), ("3Y", "p_3y"), ("5Y", "p_5y")]


def peer_report_grid(summary: DataFrame) -> DataFrame:
    """Five metric rows by seven period columns per category; returns shown as growth - 1."""
    m = summary.select(
        "category", "period",
        (F.col("bench_growth") - 1).alias("fund_return"),
        F.col("bench_rank").cast("double").alias("rank"),
        F.col("peer_count").cast("double").alias("peer_count"),
        (F.col("peer_mean") - 1).alias("peer_mean_return"),
        F.col("delta").cast("double").alias("delta"))
    long = m.unpivot(["category", "period"], GRID_METRICS, "metric", "value")
    cells = [F.max(F.when(F.col("period") == p, F.col("value"))).alias(c)
             for p, c in GRID_PERIODS]
    return long.groupBy("category", "metric").agg(*cells)


#: Categories of the cost report, each with the house fund that investors would compare.
COST_CATEGORIES = {"BALANCEADO CONSERVADOR": 9810, "DEUDA CORTO PLAZO NACIONAL": 9810, "BALANCEADO MODERADO": 9809,
                   "BALANCEADO AGRESIVO": 9811}


def cost_members(latest: DataFrame, categories: dict[str, int] = COST_CATEGORIES) -> DataFrame:
    """Distinct retail series of the cost categories, with each category's house fund."""
    house = X.recode("category", {c: str(fund) for c, fund in categories.items()})
    return (retail_rows(latest).where(F.col("category").isin(list(categories)) & F.col("fund_id").isNotNull() & F.col("series").isNotNull())
            .select("category", "fund_id", "series", house.cast("bigint").alias("house_fund_id")).distinct())


def annual_costs(daily_costs: DataFrame, anchor, report_date) -> DataFrame:
    """Mean yearly cost of each series after ``anchor`` up to ``report_date``, without infinite values."""
    cost = F.col("cost_annual")
    inside = (F.col("as_of") > F.lit(anchor)) & (F.col("as_of") <= F.lit(report_date)) & (F.abs(cost) < float("inf"))
    return daily_costs.where(inside).groupBy("fund_id", "series").agg(F.count("*").alias("days"), F.avg(cost).alias("annual_cost"))


def peer_cost_report(daily_costs: DataFrame, members: DataFrame, anchor, report_date) -> DataFrame:
    """Mean yearly cost of each member series after ``anchor`` up to ``report_date``, next to its peers and house fund.

    ``daily_costs`` has cost_annual (percent) per series and day; infinite values are left out.
    ``cost_rank`` 1 is the cheapest of its category. The house fund's cost is that of its series 'B', listed or not.
    """
    means = annual_costs(daily_costs, anchor, report_date)
    # Each mean is used for its own row and, for series 'B' of a house fund, as the house cost of others.
    roles = (members.select("category", "fund_id", "series", "house_fund_id", F.lit(True).alias("is_member"))
             .unionByName(members.select("category", F.col("house_fund_id").alias("fund_id"), F.lit(BENCH_SERIES).alias("series"),
                                         "house_fund_id", F.lit(False).alias("is_member")).distinct()))
    group = Window.partitionBy("category")
    rows = (means.join(broadcast_if_small(roles), ["fund_id", "series"])
            .withColumn("house_cost", F.max(F.when(~F.col("is_member"), F.col("annual_cost"))).over(group)).where("is_member"))
    return rows.select("category", "fund_id", "series", F.lit(report_date).alias("report_date"), "days", "annual_cost",
                       F.rank().over(group.orderBy("annual_cost")).cast("int").alias("cost_rank"),
                       F.avg("annual_cost").over(group).alias("peer_mean"), "house_fund_id", "house_cost")
