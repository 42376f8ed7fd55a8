"""Reference SQL for the results plain SQL can state, as DuckDB text.

Each ``.sql`` file sits beside the code of the result it states and runs over views
named after the raw tables. Shared steps (typed statement rows, the deduplicated
history, the macro table, the current category snapshot, the house fund ledgers)
are written once as fragments and referenced as ``{name}`` placeholders.
"""

from __future__ import annotations

from importlib import resources

from fundspark.operators.returns import DAY_TIEBREAK

# Fragment or result name -> package holding its .sql file.
SQL_FILES = {
    "clean": ("fundspark.sources", "statement_clean"),
    "statement_clean": ("fundspark.sources", "statement_clean"),
    "statement_rejects": ("fundspark.sources", "statement_rejects"),
    "landing_file_screen": ("fundspark.sources", "landing_file_screen"),
    "duplicate_keys": ("fundspark.sources", "duplicate_keys"),
    "fund_registry_scan": ("fundspark.sources", "fund_registry_scan"),
    "category_feed_flatten": ("fundspark.sources", "category_feed_flatten"),
    "ticker_catalog": ("fundspark.sources", "ticker_catalog"),
    "macro_table": ("fundspark.sources", "macro_table"),
    "fx_rates": ("fundspark.sources", "fx_rates"),
    "macro_subset": ("fundspark.sources", "macro_subset"),
    "latest_snapshot": ("fundspark.sources", "latest_snapshot"),
    "loaded_dates": ("fundspark.operators", "loaded_dates"),
    "missing_dates": ("fundspark.operators", "missing_dates"),
    "calendar": ("fundspark.operators", "calendar"),
    "date_islands": ("fundspark.operators", "date_islands"),
    "backfill_ranges": ("fundspark.operators", "backfill_ranges"),
    "series_gap_ranges": ("fundspark.operators", "series_gap_ranges"),
    "report_anchors": ("fundspark.operators", "report_anchors"),
    "matrix_anchors": ("fundspark.operators", "matrix_anchors"),
    "latest_date": ("fundspark.operators", "latest_date"),
    "analysis_universe": ("fundspark.operators", "analysis_universe"),
    "flow_by_manager": ("fundspark.operators", "flow_by_manager"),
    "product_flows": ("fundspark.operators", "product_flows"),
    "term_lookup": ("fundspark.operators", "term_lookup"),
    "monthly_manager_flows": ("fundspark.operators", "monthly_manager_flows"),
    "series_ledger_full": ("fundspark.operators", "series_ledger_full"),
    "series_ledger": ("fundspark.operators", "series_ledger"),
    "fund_ledger_full": ("fundspark.operators", "fund_ledger_full"),
    "fund_ledger": ("fundspark.operators", "fund_ledger"),
    "series_cost_ratios": ("fundspark.operators", "series_cost_ratios"),
    "fund_cost_ratios": ("fundspark.operators", "fund_cost_ratios"),
    "expense_cap_breaches": ("fundspark.operators", "expense_cap_breaches"),
    "dividend_decomposition": ("fundspark.operators", "dividend_decomposition"),
    "implied_flow": ("fundspark.operators", "implied_flow"),
    "fund_directory": ("fundspark.operators", "fund_directory"),
    "panel_full": ("fundspark.operators", "panel_full"),
    "peso_panel": ("fundspark.operators", "peso_panel"),
    "period_index": ("fundspark.operators", "period_index"),
    "period_returns": ("fundspark.operators", "period_returns"),
    "peer_detail_full": ("fundspark.operators", "peer_detail_full"),
    "peer_summary": ("fundspark.operators", "peer_summary"),
    "peer_report_detail": ("fundspark.operators", "peer_report_detail"),
    "benchmark_relative": ("fundspark.operators", "benchmark_relative"),
    "peer_rank": ("fundspark.operators", "peer_rank"),
    "peer_stats": ("fundspark.operators", "peer_stats"),
    "peer_report": ("fundspark.operators", "peer_report"),
    "latest_returns_full": ("fundspark.operators", "latest_returns_full"),
    "return_to_latest": ("fundspark.operators", "return_to_latest"),
    "latest_cross_section": ("fundspark.operators", "latest_cross_section"),
    "anchored_returns": ("fundspark.operators", "anchored_returns"),
    "cross_section_stats": ("fundspark.operators", "cross_section_stats"),
    "return_table": ("fundspark.operators", "return_table"),
    "profit_clp": ("fundspark.operators", "profit_clp"),
    "foreign_currency_return": ("fundspark.operators", "foreign_currency_return"),
    "total_return": ("fundspark.operators", "total_return"),
    "retirement_bound": ("fundspark.plans", "retirement_bound"),
    "retirement_extract": ("fundspark.plans", "retirement_extract"),
    "uf_extract": ("fundspark.plans", "uf_extract"),
    "update_history": ("fundspark.sources", "update_history"),
    "history_scan": ("fundspark.sources", "history_scan"),
    "history_merge_single": ("fundspark.sources", "history_merge_single"),
    "fund_ratios_full": ("fundspark.operators", "fund_ratios_full"),
    "fund_cost_report": ("fundspark.plans", "fund_cost_report"),
    "category_snapshot_store": ("fundspark.sources", "category_snapshot_store"),
    "macro_refresh": ("fundspark.sources", "macro_refresh"),
    "peer_report_grid": ("fundspark.operators", "peer_report_grid"),
    "report_anchors_range": ("fundspark.plans", "report_anchors_range"),
    "peer_rank_history": ("fundspark.plans", "peer_rank_history"),
    "category_override_apply": ("fundspark.operators", "category_override_apply"),
    "peer_report_override": ("fundspark.plans", "peer_report_override"),
    "return_index": ("fundspark.operators", "return_index"),
    "peer_universe": ("fundspark.operators", "peer_universe"),
    "override_violations": ("fundspark.operators", "override_violations"),
    "category_name_lookup": ("fundspark.operators", "category_name_lookup"),
    "date_functions": ("fundspark.functions", "date_functions"),
    "numeric_functions": ("fundspark.functions", "numeric_functions"),
    "current_history": ("fundspark.sources", "current_history"),
    "manager_names": ("fundspark.operators", "manager_names"),
    "string_functions": ("fundspark.functions", "string_functions"),
}

# Inline fragment: typed statement rows with exact repeats kept once.
HISTORY_SQL = "SELECT DISTINCT * FROM ({clean}) c"

# Window order of a series: day, then every value column, nulls first as in Spark.
DAY_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["as_of", *DAY_TIEBREAK])

FRAGMENTS = {"clean", "series_ledger_full", "fund_ledger_full", "panel_full", "period_index",
             "peer_detail_full", "peer_summary", "latest_returns_full", "anchored_returns",
             "retirement_bound", "fund_ratios_full", "report_anchors_range"}
PLACEHOLDERS = ["day_order", "history", "clean", "macro_table", "category_feed_flatten",
                "latest_snapshot", "series_ledger_full", "fund_ledger_full", "fund_registry_scan",
                "panel_full", "period_index", "peer_detail_full", "peer_summary",
                "report_anchors", "peer_universe", "latest_returns_full", "anchored_returns",
                "matrix_anchors", "cross_section_stats", "retirement_bound", "landing_file_screen",
                "update_history", "fund_ratios_full", "category_name_lookup",
                "category_override_apply"]

# Results whose text swaps one fragment for another: the rank history runs the peer
# report over twelve report months instead of one, and the override report runs it
# over the universe after the override.
OVERRIDES = {"peer_rank_history": {"report_anchors": "report_anchors_range"},
             "peer_report_override": {"peer_universe": "category_override_apply"}}


def _raw(name: str) -> str:
    if name == "history":
        return HISTORY_SQL
    if name == "day_order":
        return DAY_ORDER
    package, stem = SQL_FILES[name]
    return resources.files(package).joinpath(f"{stem}.sql").read_text(encoding="utf-8")


def sql_text(name: str) -> str:
    """Self-contained DuckDB text of one result, fragments expanded."""
    text = _raw(name)
    swap = OVERRIDES.get(name, {})
    for _ in range(10):
        found = [p for p in PLACEHOLDERS if "{" + p + "}" in text]
        if not found:
            return text
        for p in found:
            text = text.replace("{" + p + "}", _raw(swap.get(p, p)).strip() + "\n")
    raise ValueError(f"fragments of {name} nest too deeply")


def oracle_queries() -> dict[str, str]:
    """Every result with reference SQL, by result name."""
    return {name: sql_text(name) for name in SQL_FILES if name not in FRAGMENTS}
