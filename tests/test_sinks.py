from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tickframe.plans import backtest, features, market
from tickframe.sources.tables import read_table


def copy_of(tables_dir, name):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target)
    shutil.copy(os.path.join(tables_dir, f"{name}.parquet"), os.path.join(target, "part-0.parquet"))
    return target


def test_partitioned_stores(spark, sf001, tmp_path):
    ticks = market.tick_store_dedup(spark, sf001)
    market.write_tick_store(ticks, str(tmp_path / "ticks"))
    back = spark.read.parquet(str(tmp_path / "ticks"))
    assert back.count() == ticks.count()
    assert back.select("tick_date").distinct().count() == 14
    fm = features.feature_matrix(spark, sf001)
    features.write_feature_table(fm, str(tmp_path / "features"))
    assert spark.read.parquet(str(tmp_path / "features")).count() == fm.count()
    backtest.write_backtest(spark, sf001, str(tmp_path / "bt"))
    summary = spark.read.parquet(str(tmp_path / "bt" / "strategy_summary.parquet"))
    assert summary.count() == backtest.strategy_summary(spark, sf001).count()
    trips = spark.read.parquet(str(tmp_path / "bt" / "round_trips.parquet"))
    assert trips.where(F.col("exited_at").isNotNull() & F.col("cash").isNull()).count() == 0
