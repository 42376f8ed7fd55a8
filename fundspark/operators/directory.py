"""Fund directory: the registry's funds next to what the statement history holds.

An analyst uses it to see which registered funds report, since when and until
when, how many series each has, and which funds keep reporting after the end date
the registry gives them (or report without being registered at all).

Both sides are reduced to one row per fund before they meet: the registry by a
deterministic pick of one line per fund, the history by a chain of map-side
aggregates. The full outer join therefore joins one small row per fund on each
side, however many statement rows one fund or manager holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registry fields compared, in this order, to pick one line per fund: the latest
# deposit first; ties and missing dates fall to the next field; nulls rank lowest.
REGISTRY_PICK = ["deposit_date", "registry_no", "manager_id", "fund_name", "fund_type",
                 "start_date", "end_date", "currency"]

DIRECTORY_COLUMNS = ["fund_id", "manager_id", "fund_name", "fund_type", "currency",
                     "start_date", "end_date", "registry_lines", "first_statement",
                     "last_statement", "series_count", "last_net_assets", "in_registry",
                     "has_statements", "after_end"]


def registry_funds(registry: DataFrame) -> DataFrame:
    """One row per registered fund id, with the number of distinct lines it has.

    Lines repeated exactly count once; lines without a parsable fund id are left out.
    The kept line never depends on line order.
    """
    r = registry.where(F.col("fund_id").isNotNull()).distinct()
    picked = (r.groupBy("fund_id")
              .agg(F.max(F.struct(*REGISTRY_PICK)).alias("line"),
                   F.count(F.lit(1)).alias("registry_lines")))
    return picked.select("fund_id", *[F.col(f"line.{c}").alias(c) for c in REGISTRY_PICK],
                         "registry_lines")


def statement_coverage(history: DataFrame) -> DataFrame:
    """Per fund: first and last statement day, named series, net assets on the last day.

    One read of the history and four aggregations that each combine map-side:
    series-day sums, then each series' first and last day with its assets that day,
    then the series sharing a last day, then the fund. A series holds assets on the
    fund's last day exactly when that day is its own last day.
    """
    h = history.where(F.col("fund_id").isNotNull())
    series_day = (h.groupBy("fund_id", "series", "as_of")
                  .agg(F.sum("net_assets").alias("net_assets")))
    series = (series_day.groupBy("fund_id", "series")
              .agg(F.min("as_of").alias("first_day"), F.max("as_of").alias("last_day"),
                   F.max_by("net_assets", "as_of").alias("last_assets")))
    by_last_day = (series.groupBy("fund_id", "last_day")
                   .agg(F.min("first_day").alias("first_day"),
                        F.count("series").alias("series"),
                        F.sum("last_assets").alias("net_assets")))
    return (by_last_day.groupBy("fund_id")
            .agg(F.min("first_day").alias("first_statement"),
                 F.max("last_day").alias("last_statement"),
                 F.sum("series").alias("series_count"),
                 F.max_by("net_assets", "last_day").alias("last_net_assets")))


def fund_directory(registry: DataFrame, history: DataFrame) -> DataFrame:
    """Registry funds and statement funds side by side, one row per fund id.

    ``after_end`` is true when the fund has a statement after its registry end date.
    """
    reg = registry_funds(registry).withColumn("in_registry", F.lit(True))
    cov = statement_coverage(history).withColumn("has_statements", F.lit(True))
    d = reg.join(cov, "fund_id", "full_outer")
    return d.select(
        "fund_id", "manager_id", "fund_name", "fund_type", "currency", "start_date",
        "end_date", "registry_lines", "first_statement", "last_statement", "series_count",
        "last_net_assets",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce("has_statements", F.lit(False)).alias("has_statements"),
        F.coalesce(F.col("last_statement") > F.col("end_date"), F.lit(False)).alias("after_end"))
