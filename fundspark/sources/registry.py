"""Fund registry download: raw ``;`` text lines to one typed row per fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions import exprs as X

# Registry fields in file order, under our names.
REGISTRY_FIELDS = ["manager_id", "manager_name", "fund_id", "fund_name", "short_name",
                   "deposit_date", "registry_no", "fund_type", "start_date", "end_date",
                   "currency"]
HEADER_PREFIX = "RUN_ADM;"
DATE_FIELDS = {"deposit_date", "start_date", "end_date"}
ID_FIELDS = {"manager_id", "fund_id"}


def read_registry_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Raw registry lines of a downloaded text file, numbered in file order."""
    lines = spark.read.option("encoding", encoding).text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_no"),
                        F.col("value").alias("line"))


def fund_registry_scan(lines: DataFrame) -> DataFrame:
    """Parse registry lines: drop blanks and the header, strip ``$$``, split 11 fields.

    Ids become numbers, the three dates are parsed day-first (empty or invalid is
    null); text keeps its case and accents and repeated lines stay repeated.
    """
    kept = lines.where((F.trim("line") != "") & ~F.col("line").startswith(HEADER_PREFIX))
    parts = F.split(X.strip_markup("line"), ";")
    out = []
    for i, name in enumerate(REGISTRY_FIELDS):
        field = F.get(parts, i)
        if name in ID_FIELDS:
            field = F.trim(field).try_cast("bigint")
        elif name in DATE_FIELDS:
            field = X.parse_day_first_date(field)
        out.append(field.alias(name))
    return kept.select(*out)
