"""Readers for the raw input tables of a statement store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_ROWS = "statement_rows"
LANDED_FILES = "landed_files"
FUND_REGISTRY_LINES = "fund_registry_lines"
CATEGORY_DOCS = "category_docs"
MACRO_OBSERVATIONS = "macro_observations"
TICKER_DOCS = "ticker_docs"
CATEGORY_OVERRIDES = "category_overrides"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
