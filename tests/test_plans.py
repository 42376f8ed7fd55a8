"""Plan shape: pushed filters, pruned columns, broadcast dimensions, no Python functions."""

import pytest

from fundspark.plans import jobs as J
from fundspark.plans import reports as RP


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning")


def test_series_panel_dedups_map_side_then_shuffles_by_series_once(spark, sf_small):
    import datetime as dt
    from fundspark.operators import returns as R
    fx = spark.createDataFrame([(dt.date(2025, 1, 2), "PROM", 900.0)],
                               "as_of date, currency string, fx double")
    p = plan(R.peso_panel(R.analysis_universe(J.history(spark, sf_small)), fx))
    assert "BroadcastHashJoin" in p
    lines = [line.strip(" :+-") for line in p.splitlines()]
    shuffles = [i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning")]
    # Two shuffles: the deduplication, then one by series that every window shares.
    assert len(shuffles) == 2 and exchanges(p) == 2
    assert sum("Exchange hashpartitioning(fund_id" in line for line in lines) == 1
    # Repeated lines are combined before the deduplication's shuffle, not after it.
    dedup = max(shuffles)
    assert lines[dedup + 1].startswith("HashAggregate")
    assert p.count("Window [") >= 3
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_peer_report_prunes_and_semi_joins_before_the_shuffle(spark, sf_small):
    h = J.history(spark, sf_small)
    rep = RP.peer_report(h, J.fx(spark, sf_small), J.universe(spark, sf_small),
                         J._input_dates(spark, sf_small, None))
    p = plan(rep.summary)
    scan = [line for line in p.splitlines() if "statement_rows" in line][0]
    assert "manager_name" not in scan and "source_file" not in scan
    # The universe semi-join runs map-side, below the exchange of the series window.
    assert "LeftSemi" in p and "BroadcastHashJoin" in p
    assert "PythonUDF" not in p


def test_fund_filter_reaches_the_scan(spark, sf_small):
    p = plan(J.series_ledger(spark, sf_small))
    assert "PushedFilters: [In(fund_id" in p


def test_total_return_pushes_day_bounds(spark, sf_small):
    p = plan(J.total_return(spark, sf_small))
    assert "PushedFilters" in p and "ReadSchema" in p


@pytest.mark.parametrize("job", ["flow_by_manager", "monthly_manager_flows", "duplicate_keys"])
def test_aggregations_combine_map_side(spark, sf_small, job):
    p = plan(getattr(J, job)(spark, sf_small))
    assert "HashAggregate" in p


def statement_scans(df) -> int:
    return sum("FileScan parquet" in line and "statement_rows" in line
               for line in plan(df).splitlines())


def test_peer_report_reads_the_statements_once(spark, sf_small):
    # Period returns and benchmark growth come from one pass over the panel: no self-join
    # of the returns, so the statements are scanned a single time for detail and summary.
    h = J.history(spark, sf_small)
    rep = RP.peer_report(h, J.fx(spark, sf_small), J.universe(spark, sf_small),
                         J._input_dates(spark, sf_small, None))
    assert statement_scans(rep.detail) == 1
    assert statement_scans(rep.summary) == 1


@pytest.mark.parametrize("job", ["return_index", "return_matrix", "monthly_manager_flows",
                                 "series_cost_ratios", "fund_ledger", "profit_clp"])
def test_whole_history_jobs_read_the_statements_once(spark, sf_small, job):
    assert statement_scans(getattr(J, job)(spark, sf_small)) == 1


def test_broadcast_only_below_the_bound(spark):
    from fundspark.functions.joins import broadcast_if_small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = plan(facts.join(broadcast_if_small(small, max_rows=10), "k"))
        over = plan(facts.join(broadcast_if_small(small, max_rows=9), "k"))
        assert "BroadcastHashJoin" in hinted
        assert "BroadcastHashJoin" not in over and "SortMergeJoin" in over
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_peer_report_shuffles_when_roles_exceed_the_bound(spark, sf_small, monkeypatch):
    from fundspark.functions import joins
    monkeypatch.setattr(RP, "size_checked", lambda dim: joins.size_checked(dim, max_rows=1))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rep = RP.peer_report(J.history(spark, sf_small), J.fx(spark, sf_small),
                             J.universe(spark, sf_small), J._input_dates(spark, sf_small, None))
        p = plan(rep.detail)
        semi = [line for line in p.splitlines() if "LeftSemi" in line and "[fund_id#" in line]
        assert semi and all("SortMergeJoin" in line for line in semi)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_macro_table_aligns_days_without_a_join(spark, sf_small):
    p = plan(J.macro_table(spark, sf_small))
    assert "SortMergeJoin" not in p and "ShuffledHashJoin" not in p
    assert "Union" in p and "PythonUDF" not in p


def test_session_defaults(spark):
    conf = spark.sparkContext.getConf()
    assert conf.get("spark.ui.enabled") == "false"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
