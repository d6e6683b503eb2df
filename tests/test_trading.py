from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from tickframe.plans import backtest, evaluation, features, trading
from tickframe.sources.tables import read_table


def walk(rows: pd.DataFrame, last_price: float) -> dict:
    """The strategy's value row by row, as a plain loop."""
    cash, quantity, entry, values = 10_000.0, 0.0, None, []
    for price, up in zip(rows["current_price"], rows["prob_up"]):
        if entry is None and up >= 0.6:
            stake = 0.2 * cash
            cash, quantity, entry = cash - stake, 0.999 * stake / price, price
        elif entry is not None and (1 - up >= 0.6 or (price - entry) / entry <= -0.05):
            cash, quantity, entry = cash + 0.999 * quantity * price, 0.0, None
        values.append(cash + quantity * price)
    values = np.array(values + [cash + quantity * last_price])
    returns = values / np.concatenate([[10_000.0], values[:-1]]) - 1
    peak = np.maximum(np.maximum.accumulate(values), 10_000.0)
    spread = returns.std(ddof=1)
    return {"points": len(values), "final_value": values[-1], "max_drawdown_pct": ((peak - values) / peak).max() * 100,
            "sharpe": returns.mean() / spread if spread else None}


def test_backtest_risk_equals_a_plain_walk(spark, sf001):
    matrix = features.feature_matrix(spark, sf001)
    last = matrix.groupBy("symbol").agg(F.max_by("current_price", "fetched_at").alias("p")).toPandas()
    last = dict(zip(last["symbol"], last["p"]))
    rows = evaluation.evaluation_slice(spark, sf001).toPandas().sort_values("i")
    want = pd.DataFrame([{"symbol": s, **walk(part, last[s])} for s, part in rows.groupby("symbol")])
    assert_frames_match(backtest.backtest_risk(spark, sf001).toPandas(), want, ["symbol"], atol=1e-8)


def test_risk_figures_carry_over_blocks(spark):
    values = [10_000.0, 10_500.0, 10_200.0, 9_900.0, 10_100.0, 11_000.0, 10_900.0]
    rows = spark.createDataFrame([("S", k, v) for k, v in enumerate(values, start=5)], "symbol STRING, i INT, value DOUBLE")
    whole, parts = (backtest.risk_figures(rows, size).first() for size in (100, 2))
    assert parts.max_drawdown_pct == pytest.approx((10_500 - 9_900) / 105) == pytest.approx(whole.max_drawdown_pct)
    assert parts.sharpe == pytest.approx(whole.sharpe)


def test_refresh_replaces_only_the_chosen_rows(spark, sf001, tmp_path):
    path = str(tmp_path / "features")
    matrix = features.feature_matrix(spark, sf001).cache()
    # Made-up damage for the test: prices off by one everywhere, and a row that the ticks do not have.
    ghost = matrix.where("symbol = 'KVX' and fetched_at >= '2026-05-17 12:00:00 UTC'").limit(1).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("interval 1 second"))
    features.write_feature_table(matrix.union(ghost).withColumn("current_price", F.col("current_price") + 1), path)
    fresh = features.feature_refresh(spark, sf001, ["KVX"], path=path)
    inside = "symbol = 'KVX' and fetched_at >= '2026-05-17 00:00:00 UTC' and fetched_at < '2026-05-18 00:00:00 UTC'"
    want = matrix.withColumn("current_price", F.when(F.expr(inside), F.col("current_price"))
                                               .otherwise(F.col("current_price") + 1))
    stored = features.read_feature_table(spark, path)
    assert stored.count() == matrix.count() and stored.exceptAll(want).isEmpty()
    assert fresh.count() == matrix.where(inside).count() > 0 and fresh.exceptAll(matrix.where(inside)).isEmpty()


def test_walk_forward_trips_follow_from_unseen_scores(spark, sf001, tmp_path):
    trips = trading.walk_forward_backtest(spark, sf001, str(tmp_path / "out")).toPandas()
    assert len(trips) and (trips["entry_prob"] >= 0.6).all()
    sold, stopped = (trips[trips["note"] == note] for note in ("SIGNAL", "STOP-LOSS"))
    assert (1 - sold["exit_prob"] >= 0.6).all()
    assert (stopped["exit_price"] <= 0.95 * stopped["entry_price"] * (1 + 1e-12)).all()
    scored = spark.read.parquet(str(tmp_path / "out" / "scored_rows.parquet"))
    assert scored.where("i < floor(0.6 * n) or i > n - 2").isEmpty()


def test_trading_run_stores_signals_and_trades_on_them(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    run = trading.signal_trading_run(spark, sf001, out_dir=out).toPandas().sort_values("symbol")
    old = read_table(spark, sf001, "trade_signals")
    first = old.agg(F.max("signal_id")).first()[0] + 1
    assert run["signal_id"].tolist() == list(range(first, first + len(run)))
    assert read_table(spark, out, "trade_signals").count() == old.count() + len(run)
    assert (run.loc[run["signal"] != "BUY", "buys"] == 0).all()
    assert (run.loc[run["signal"] != "SELL", "signal_sells"] == 0).all()
    last = read_table(spark, sf001, "paper_trades").agg(F.max("seq")).first()[0]
    fills = read_table(spark, out, "paper_trades").where(F.col("seq") > last).groupBy("side").count().collect()
    fills = {r.side: r["count"] for r in fills}
    assert fills.get("BUY", 0) == run["buys"].sum()
    assert fills.get("SELL", 0) == run[["stop_losses", "take_profits", "signal_sells"]].to_numpy().sum()
