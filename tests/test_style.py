"""Mix of categories that made-up series behave like."""

import datetime as dt

import numpy as np
import pytest

from fundspark.operators import style as ST

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(8)]


def test_no_mix_is_closer():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 5, 9):
        for _ in range(20):
            points = rng.normal(size=(size, 6)) + rng.normal(size=6)
            weights = ST.nearest_mix(points)
            least = np.linalg.norm(weights @ points)
            assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
            tried = rng.dirichlet(np.full(size, 0.5), 3000)
            near = weights + 0.01 * (tried - weights)
            assert min(np.linalg.norm(w @ points, axis=1).min() for w in (tried, near)) >= least * (1 - 1e-3)


@pytest.mark.parametrize("points", [np.zeros((3, 4)), np.ones((3, 4)), np.array([[1.0, 0], [1.0, 0], [-1.0, 0]])])
def test_equal_and_empty_points(points):
    weights = ST.nearest_mix(points)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.linalg.norm(weights @ points) == pytest.approx(2.0 if points.all() else 0.0, abs=1e-7)


def test_mix_of_categories(spark):
    shares = [1.01, 0.98, 1.03, 1.00, 0.99, 1.02, 1.01, 0.97]
    bonds = [1.001, 1.002, 1.000, 1.001, 0.999, 1.003, 1.001, 1.002]
    mixed = [0.25 * s + 0.75 * b for s, b in zip(shares, bonds)]
    series = {(1, "A"): mixed, (2, "A"): [s + 0.01 for s in shares], (2, "B"): [s - 0.01 for s in shares], (3, "A"): bonds,
              (4, "A"): shares[:3] + [None] * 5, (5, "A"): mixed[:4] + [None] * 4}
    growths = spark.createDataFrame([(f, s, d, g) for (f, s), gs in series.items() for d, g in zip(DAYS, gs)],
                                    "fund_id long, series string, as_of date, growth double")
    # Category RARE has too few days for fund 1 but enough for fund 5; fund 4 is also balanced, which doesn't count.
    listed = [("SHARES", 2, "A"), ("SHARES", 2, "B"), ("SHARES", 2, "B"), ("BONDS", 3, "A"), ("RARE", 4, "A"), ("BALANCEADO X", 1, "A"),
              ("BALANCEADO X", 5, "A"), ("BALANCEADO X", 6, "A")]
    snapshot = spark.createDataFrame([(*row, "Retail / Pequeño Inversor") for row in listed],
                                     "category string, fund_id long, series string, investor_type string")
    universe = snapshot.where("category = 'BALANCEADO X'")
    got = {(r["fund_id"], r["category"]): r for r in ST.style_mix(growths, snapshot, universe, DAYS[-1], min_days=4).collect()}
    assert set(got) == {(1, "SHARES"), (1, "BONDS")}
    assert [got[1, c]["weight"] for c in ("SHARES", "BONDS")] == pytest.approx([0.25, 0.75])
    assert got[1, "BONDS"]["days"] == 8 and got[1, "BONDS"]["tracking_error"] == pytest.approx(0, abs=1e-9)
    fewer = ST.style_mix(growths, snapshot, universe, DAYS[-1], min_days=3).where("fund_id = 5").collect()
    assert {(r["category"], r["days"]) for r in fewer} == {("SHARES", 3), ("BONDS", 3), ("RARE", 3)}
