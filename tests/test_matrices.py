"""Wide tables against their long forms: every cell is the long value, and nothing else."""

import os

import pytest
from pyspark.sql import functions as F

from fundspark.functions import exprs as X
from fundspark.operators import returns as R
from fundspark.plans import jobs as J


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_flow_matrix_cells_equal_manager_flows(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    wide = J.flow_matrix(spark, folder)
    long = J.flow_by_manager(spark, folder).collect()
    managers = [*map(str, sorted({r["manager_id"] for r in long} - {None})), "unknown"]
    assert wide.columns == ["as_of", *managers]
    cells = {(r["as_of"], str(r["manager_id"] or "unknown")): r["flow"] for r in long}
    rows = wide.collect()
    assert len(rows) == len({d for d, _ in cells})
    for row in rows:
        for m in managers:
            want = cells.get((row["as_of"], m))
            # Missing cells and null sums show as 0.
            assert row[m] == pytest.approx(0.0 if want is None else want, rel=1e-12)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_return_matrix_cells_equal_day_index(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    wide = J.return_matrix(spark, folder)
    panel = J.panel(spark, folder)
    long = (R.day_index(panel).select("as_of", X.series_label("fund_id", "series").alias("label"),
                                      "index")
            .where(F.col("label").isNotNull()).collect())
    labels = sorted({r["label"] for r in long})
    assert wide.columns == ["as_of", *labels]
    cells = {(r["as_of"], r["label"]): r["index"] for r in long}
    seen = 0
    for row in wide.collect():
        for label in labels:
            want = cells.get((row["as_of"], label))
            if want is None:
                assert row[label] is None
            else:
                seen += 1
                assert row[label] == pytest.approx(want, rel=1e-12)
    assert seen == len(cells)
