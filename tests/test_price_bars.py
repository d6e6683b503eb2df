from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, check_against_sql, tables
from tickframe.schemas import TABLE_SCHEMAS
from tickframe.sources.tables import read_table
from tickframe.streaming import bars
from tickframe.streaming.ticks import table_stream


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bars_match_sql(spark, scale):
    check_against_sql(bars.stream_price_bars(spark, tables(scale)), bars.STREAM_PRICE_BARS_SQL, tables(scale), bars.BAR_KEY)


def test_bars_do_not_depend_on_arrival(spark, odd):
    """Ticks that land newest first, in several runs, give the bars of one run."""
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    ticks = read_table(spark, odd, "market_ticks")
    for part in (2, 0, 1):
        ticks.where(F.pmod("seq", F.lit(3)) == part).orderBy(F.desc("seq")).coalesce(1).write.mode("append").parquet(landing)
        table = bars.start_price_bars(table_stream(spark, landing, "market_ticks", "*.parquet", 1), out)
    assert_frames_match(bars.current_bars(spark.read.parquet(table)).toPandas(),
                        bars.stream_price_bars(spark, odd).toPandas(), bars.BAR_KEY)


def test_an_earlier_unpriced_row_empties_a_bar(spark):
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def land(seq, price):
        row = spark.range(1).select(F.lit(seq).cast("long").alias("seq"), F.lit("A").alias("symbol"),
                                    F.timestamp_seconds(F.lit(90)).alias("fetched_at"),
                                    F.lit(price).cast("double").alias("current_price"))
        full = spark.createDataFrame([], TABLE_SCHEMAS["market_ticks"]).unionByName(row, allowMissingColumns=True)
        full.coalesce(1).write.mode("append").parquet(landing)
        return bars.start_price_bars(table_stream(spark, landing, "market_ticks", "*.parquet"), out)

    shown = bars.current_bars(spark.read.parquet(land(2, 5.0))).collect()
    assert {(r.width_minutes, r.open, r.n_ticks) for r in shown} == {(w, 5.0, 1) for w in bars.WIDTHS}
    assert bars.current_bars(spark.read.parquet(land(1, None))).count() == 0
