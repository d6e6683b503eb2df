from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from tickframe.plans import ledger
from tickframe.sources.tables import read_table

TABLES = ["trade_signals", "paper_portfolio", "paper_positions", "paper_trades", "paper_equity"]


def files(folder: str) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f))
            for at, _, names in os.walk(folder) for f in names if f.startswith("part-")}


@pytest.fixture()
def folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        read_table(spark, sf001, name).write.parquet(f"{out}/{name}.parquet")
    return out


def test_cycles_recorded_in_place_equal_whole_versions(spark, sf001, folder):
    """Two cycles, the first of them cut short once, leave the ledger that rewriting all tables leaves."""
    span = read_table(spark, sf001, "trade_signals").agg(F.min("predicted_at"), F.max("predicted_at")).first()
    whole = sf001
    for number, as_of in enumerate([span[0] + (span[1] - span[0]) / 2, span[1]]):
        before = files(folder)
        cycle = ledger.Cycle(spark, folder, as_of)
        if number == 0:
            fills = ledger.cycle_rows(spark, folder, cycle)["paper_trades"].toPandas()
            spark.createDataFrame(fills, read_table(spark, folder, "paper_trades").schema).write.mode("append").parquet(
                f"{folder}/paper_trades.parquet")
            cycle = ledger.Cycle(spark, folder, as_of)
        ledger.record_cycle(spark, folder, cycle, folder)
        assert before.items() <= files(folder).items()

        version = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        read_table(spark, whole, "trade_signals").write.parquet(f"{version}/trade_signals.parquet")
        ledger.append_cycle(spark, whole, ledger.Cycle(spark, whole, as_of), version)
        whole = version
    key = ["account_id", "symbol"]
    held = ledger.stored_positions(spark, folder)
    assert held.select("position_id").distinct().count() == held.count()
    assert_frames_match(held.drop("position_id").toPandas(),
                        read_table(spark, whole, "paper_positions").drop("position_id").toPandas(), key)
    for name, order in (("paper_trades", [*key, "side", "executed_at", "price"]), ("paper_portfolio", ["account_id", "updated_at", "cash"]),
                        ("paper_equity", ["account_id", "recorded_at", "cash"])):
        assert_frames_match(read_table(spark, folder, name).drop("seq").toPandas(),
                            read_table(spark, whole, name).drop("seq").toPandas(), order)

    after = files(folder)
    again = ledger.ledger_append(spark, folder, str(span[1]), folder)
    assert again.count() == ledger.Cycle(spark, folder).accounts.count() and files(folder) == after
