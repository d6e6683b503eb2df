from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, check_against_sql, tables
from tickframe.schemas import TABLE_SCHEMAS
from tickframe.sources.tables import read_table
from tickframe.streaming import exits
from tickframe.streaming.ticks import table_stream

POSITION_COLUMNS = [*exits.POSITION_KEY, "quantity", "entry_price", "entry_cost", "opened_at"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [4096, 50])
def test_exits_match_sql(spark, scale, block, monkeypatch):
    monkeypatch.setattr(exits, "BLOCK_SEQS", block)
    check_against_sql(exits.stream_risk_exits(spark, tables(scale)), exits.STREAM_RISK_EXITS_SQL, tables(scale),
                      exits.POSITION_KEY)


def test_batches_and_restarts_change_nothing(spark, odd):
    """Ticks that land in order, each part followed by a stop of the stream, close the positions of one run."""
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    ticks, positions = read_table(spark, odd, "market_ticks"), read_table(spark, odd, "paper_positions")
    for part in range(4):
        ticks.where(F.floor(F.col("seq") / 2500) == part).coalesce(1).write.mode("append").parquet(landing)
        table = exits.start_risk_exits(table_stream(spark, landing, "market_ticks", "*.parquet"),
                                       positions.select(*POSITION_COLUMNS), out)
    assert_frames_match(spark.read.parquet(table).toPandas(), exits.stream_risk_exits(spark, odd).toPandas(),
                        exits.POSITION_KEY)


def test_late_ticks_and_prices_before_the_opening_trigger_nothing(spark):
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    positions = spark.createDataFrame([(1, "A", 2.0, 100.0, 200.0, 15), (2, "A", 1.0, 100.0, 100.0, None)],
                                      ", ".join(["account_id long, symbol string, quantity double, entry_price double",
                                                 "entry_cost double, opened_at long"])
                                      ).withColumn("opened_at", F.timestamp_seconds("opened_at"))

    def land(*rows):
        made = spark.createDataFrame(rows, "seq long, symbol string, time long, current_price double").withColumn(
            "fetched_at", F.timestamp_seconds("time")).drop("time")
        full = spark.createDataFrame([], TABLE_SCHEMAS["market_ticks"]).unionByName(made, allowMissingColumns=True)
        full.coalesce(1).write.mode("append").parquet(landing)
        table = exits.start_risk_exits(table_stream(spark, landing, "market_ticks", "*.parquet"), positions, out)
        return {(r.account_id, r.tick_seq, r.reason) for r in spark.read.parquet(table).collect()}

    assert land((1, "A", 10, 50.0), (2, "A", 20, 101.0), (3, "A", 18, 10.0)) == {(2, 1, "STOP_LOSS")}
    assert land((4, "A", 19, 10.0), (5, "A", 20, 10.0), (6, "A", 21, None), (7, "A", 22, 0.0)) == {(2, 1, "STOP_LOSS")}
    assert land((8, "A", 30, 110.0), (9, "A", 31, 10.0)) == {(2, 1, "STOP_LOSS"), (1, 8, "TAKE_PROFIT")}
