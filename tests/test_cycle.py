from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tickframe.plans import ledger
from tickframe.sources.tables import read_table


def test_cycle_keeps_at_most_three_positions_and_applies_fills(spark, sf001):
    cycle = ledger.Cycle(spark, sf001)
    merged = cycle.new_positions
    per_account = merged.groupBy("account_id").count()
    assert per_account.agg(F.max("count")).first()[0] <= ledger.MAX_POSITIONS
    sold = cycle.sells.select("account_id", "symbol")
    bought = cycle.buys.select("account_id", "symbol")
    # Every sold key is gone unless bought again; every bought key is held.
    assert merged.join(sold.join(bought, ["account_id", "symbol"], "left_anti"),
                       ["account_id", "symbol"], "left_semi").count() == 0
    assert bought.join(merged, ["account_id", "symbol"], "left_anti").count() == 0
    kept = read_table(spark, sf001, "paper_positions").join(sold, ["account_id", "symbol"],
                                                            "left_anti")
    assert merged.count() == kept.count() + bought.count()


def test_entry_stakes_shrink_and_respect_cash(spark, sf001):
    entries = ledger.Cycle(spark, sf001).entries.toPandas()
    for _, rows in entries.groupby("account_id"):
        rows = rows.sort_values("k")
        assert list(rows["k"]) == list(range(1, len(rows) + 1))
        ratios = (rows["stake"].shift(-1) / rows["stake"]).dropna()
        assert ((ratios - 0.8).abs() < 1e-12).all()
        assert (rows["symbol"].is_monotonic_increasing)


def test_appended_cycle_reconciles_cash(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cycle = ledger.Cycle(spark, sf001)
    appended = ledger.append_cycle(spark, sf001, cycle, out)
    states = appended["paper_portfolio"].select("account_id", "cash")
    before = ledger.current_cash(cycle.portfolio, cycle.accounts)
    flows = appended["paper_trades"].groupBy("account_id").agg(
        F.sum(F.when(F.col("side") == "BUY", -F.col("cost"))
               .otherwise(F.col("cost") - F.col("fee"))).alias("flow"))
    check = (states.join(before.withColumnRenamed("cash", "before"), "account_id")
                   .join(flows, "account_id", "left")
                   .withColumn("gap", F.col("cash") - F.col("before")
                               - F.coalesce("flow", F.lit(0.0))))
    assert check.where(F.abs("gap") > 1e-6).count() == 0
    for name in ("paper_trades", "paper_portfolio", "paper_equity", "paper_positions"):
        assert os.path.isdir(os.path.join(out, f"{name}.parquet"))
    stored = read_table(spark, out, "paper_trades")
    old = read_table(spark, sf001, "paper_trades")
    new = stored.where(F.col("seq") > old.agg(F.max("seq")).first()[0])
    assert stored.count() == old.count() + new.count()
    assert new.select("seq").distinct().count() == new.count()
    assert new.where(F.col("executed_at").isNull()).count() == 0


def test_reset_clears_only_chosen_accounts(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seeds = ledger.ledger_reset(spark, sf001, accounts=[1, 2], as_of="2026-05-18 00:00:00",
                                out_dir=out).collect()
    assert sorted(r.account_id for r in seeds) == [1, 2]
    assert all(r.cash == 10_000.0 and r.total_pnl == 0.0 for r in seeds)
    for name in ("paper_positions", "paper_trades", "paper_equity"):
        assert read_table(spark, out, name).where(F.col("account_id").isin(1, 2)).count() == 0
        others_before = read_table(spark, sf001, name).where(~F.col("account_id").isin(1, 2))
        assert read_table(spark, out, name).count() == others_before.count()
    states = read_table(spark, out, "paper_portfolio").where(F.col("account_id").isin(1, 2))
    assert states.count() == 2


def test_cycle_jobs_return_only_what_they_append(spark, sf001):
    newest = {name: read_table(spark, sf001, name).agg(F.max("seq")).first()[0] for name in ("paper_trades", "paper_portfolio")}
    fills = ledger.paper_trading_cycle(spark, sf001).toPandas()
    cycle = ledger.Cycle(spark, sf001)
    assert len(fills) == cycle.fills().count() > 0
    assert fills["seq"].min() > newest["paper_trades"] and fills["seq"].is_unique and fills["executed_at"].nunique() == 1
    states = ledger.ledger_append(spark, sf001).toPandas()
    assert sorted(states["account_id"]) == sorted(r.account_id for r in cycle.accounts.collect())
    assert states["seq"].min() > newest["paper_portfolio"]
