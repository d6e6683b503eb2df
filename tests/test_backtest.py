from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from conftest import check_against_sql
from tickframe.operators.trip_walk import BlockWalk, Rule, walk_trips
from tickframe.plans import backtest as bt

CASES = [
    (bt.round_trips, bt.ROUND_TRIPS_SQL, ["symbol", "trip_no"]),
    (bt.compounded_pnl, bt.COMPOUNDED_PNL_SQL, ["symbol", "trip_no"]),
    (bt.strategy_summary, bt.STRATEGY_SUMMARY_SQL, ["symbol"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_backtest_job_matches_sql(spark, request, scale, job, sql, keys):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(job(spark, tables_dir), sql, tables_dir, keys, rtol=1e-9, atol=1e-7)


RULE = Rule(0.6, -0.05)


def walked(prices, scores):
    rows = pd.DataFrame({"i": range(len(prices)), "micros": range(len(prices)), "current_price": prices, "prob_up": scores})
    return BlockWalk(rows, RULE).trips()


def test_stop_then_signal_exit_without_take_profit():
    trips, left = walked([100.0, 94.0, 95.0, 120.0, 90.0], [0.7, 0.7, 0.7, 0.5, 0.3])
    assert [t[1::2] for t in trips] == [(100.0, 94.0), (95.0, 90.0)]
    assert [t[-1] for t in trips] == ["STOP-LOSS", "SIGNAL"] and math.isnan(left[0])


def plain_walk(rows):
    """Trips of one symbol, row by row."""
    trips, entry = [], None
    for at, price, up in rows:
        if entry is None and up is not None and up >= 0.6:
            entry = (at, price)
        elif entry and up is not None and 1 - up >= 0.6:
            trips.append((*entry, at, price, "SIGNAL"))
            entry = None
        if entry and entry[1] and (price - entry[1]) / entry[1] <= -0.05:
            trips.append((*entry, at, price, "STOP-LOSS"))
            entry = None
    return trips + ([(*entry, None, None, None)] if entry else [])


@pytest.mark.parametrize("block_rows", [1, 7, 64, 4096])
def test_blocks_equal_the_plain_walk(spark, block_rows):
    """Symbols without a sell row, with stops only, with long open trips, falling prices and missing scores."""
    rng, rows = random.Random(11), []
    kinds = {"NOSELL": ([0.5, 0.5, 0.9, None], 0.03), "CALM": ([0.5] * 30 + [0.9, 0.2], 0.001), "WILD": ([0.1, 0.5, 0.7], 0.05),
             "FALL": ([0.9, 0.5], 0.0), "NEVER": ([0.5, None], 0.02)}
    for symbol, (scores, swing) in kinds.items():
        price = 100.0
        for i in range(300):
            price = 0.0 if i == 150 and symbol == "WILD" else max(price, 1.0) * (1 + rng.uniform(-swing, swing) - 0.004 * (symbol == "FALL"))
            rows.append((symbol, i, dt.datetime(2026, 5, 4) + dt.timedelta(seconds=i), price, rng.choice(scores)))
    df = spark.createDataFrame(rows, "symbol string, i long, fetched_at timestamp, current_price double, prob_up double")
    found = walk_trips(df, RULE, block_rows).collect()
    want = [(s, *trip) for s in kinds for trip in plain_walk([r[2:] for r in rows if r[0] == s])]
    order = lambda trip: trip[:2]
    assert len(want) > 50 and sorted(map(tuple, found), key=order) == sorted(want, key=order)


def test_compounding_matches_worked_case(spark):
    t0 = dt.datetime(2026, 5, 4)
    trips = spark.createDataFrame(
        [("S", 1, t0, 100.0, t0 + dt.timedelta(hours=1), 110.0, "SIGNAL")],
        "symbol STRING, trip_no INT, entered_at TIMESTAMP, entry_price DOUBLE, "
        "exited_at TIMESTAMP, exit_price DOUBLE, note STRING")
    [row] = bt.compound(trips).collect()
    assert row.pnl == pytest.approx(197.6022)
    assert row.cash == pytest.approx(10195.6022)
    assert row.entry_fee == pytest.approx(2.0)


def test_running_sum_across_blocks(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from tickframe.operators.series import running_sum
    rng = np.random.default_rng(7)
    rows = [(s, i, float(v)) for s in ("A", "B") for i, v in enumerate(rng.integers(0, 5, 50))]
    df = spark.createDataFrame(rows, "k STRING, i INT, v DOUBLE")
    got = running_sum(df, "k", "i", F.col("v"), "c", inclusive=False, block_rows=8).toPandas()
    got = got.sort_values(["k", "i"])
    want = got.groupby("k")["v"].cumsum() - got["v"]
    assert np.allclose(got["c"].to_numpy(), want.to_numpy())
