from __future__ import annotations

import numpy as np
import pytest

from conftest import check_against_sql, tables
from tickframe.operators import correlation
from tickframe.plans import market


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [64, 3])
def test_symbol_correlation_matches_sql(spark, scale, block, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_SERIES", block)
    check_against_sql(market.symbol_correlation(spark, tables(scale)), market.SYMBOL_CORRELATION_SQL, tables(scale),
                      ["symbol_a", "symbol_b"])


def test_only_common_points_count(spark):
    series = {"A": {1: 1.0, 2: 2.0, 3: 4.0, 9: -50.0}, "B": {1: -1.0, 2: -2.0, 3: -4.0, 5: 7.0},
              "flat": {1: 0.1, 2: 0.1, 3: 0.1}, "single": {3: 1.0}, "apart": {100: 1.0, 101: 2.0}}
    rows = spark.createDataFrame([(k, p, v) for k, s in series.items() for p, v in s.items()], "s string, p long, v double")
    found = {(r.s_a, r.s_b): (r.n, r.correlation) for r in correlation.pairwise_correlation(rows, "s", "p", "v").collect()}
    assert found.pop(("A", "B")) == (3, pytest.approx(-1.0))
    assert found == {("A", "flat"): (3, None), ("B", "flat"): (3, None), ("A", "single"): (1, None),
                     ("B", "single"): (1, None), ("flat", "single"): (1, None)}
    assert correlation.pairwise_correlation(rows.limit(0), "s", "p", "v").count() == 0


def test_agrees_with_numpy_far_from_zero():
    values = np.random.default_rng(1).normal(1e6, 1, (5, 400))
    n, found = correlation._correlate(values[0], values[1:])
    assert (n == 400).all()
    np.testing.assert_allclose(found, np.corrcoef(values)[0, 1:], atol=1e-9)
