from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, tables
from tickframe.operators.asof import asof_join
from tickframe.operators.quantiles import exact_median
from tickframe.plans import market, store


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_equals_a_plain_search(spark, inclusive):
    rng = random.Random(3)
    right = [(rng.choice("AB"), rng.randrange(0, 40_000), n) for n in range(300)]
    left = [(rng.choice("ABC"), rng.randrange(0, 40_000), n) for n in range(200)] + [(None, 5, 900), ("A", None, 901)]
    left += [(key, at, 1000 + n) for key, at, n in right[:50]]

    def frame(rows):
        return spark.createDataFrame(rows, "key STRING, s BIGINT, n INT").select("key", F.timestamp_seconds("s").alias("at"), "n")

    found = asof_join(frame(left), frame(right + [(None, 1, 1), ("A", None, 2)]), "key", "at", "at", ["n"], "hit",
                      inclusive=inclusive)
    got = {r.n: r.hit and (r.hit.micros // 1_000_000, r.hit.n) for r in found.collect()}
    expected = {}
    for key, at, n in left:
        older = [(s, m) for k, s, m in right
                 if k == key and at is not None and (s < at or (inclusive and s == at))]
        expected[n] = max(older, default=None)
    assert got == expected


def test_exact_median_of_small_and_large_groups(spark):
    rng = random.Random(4)
    groups = {name: [rng.choice([rng.random(), 0.5]) for _ in range(size)]
              for name, size in {"one": 1, "two": 2, "odd": 7, "even": 10, "large": 30_001, "wide": 30_000}.items()}
    groups["ties"] = [1.0] * 500 + [2.0] * 500
    rows = [(name, value) for name, values in groups.items() for value in values] + [("none", None), ("one", None)]
    found = exact_median(spark.createDataFrame(rows, "name STRING, v DOUBLE"), "name", "v").collect()
    assert {r.name: (r.n, r.median) for r in found} == {
        name: (len(values), statistics.median(values)) for name, values in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coins_match_their_symbols(spark, scale):
    check_against_sql(market.coin_symbol_match(spark, tables(scale)), market.COIN_SYMBOL_MATCH_SQL, tables(scale),
                      ["coin_id", "symbol"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_is_created_and_loaded_once(spark, scale):
    database = store.new_store(spark)
    first = store.create_tables(spark, tables(scale), database)
    check_against_sql(first, store.CREATE_TABLES_SQL, tables(scale), ["table_name"])
    again = store.create_tables(spark, tables(scale), database).collect()
    assert {r.table_name: r.rows_stored for r in again} == {r.table_name: r.rows_stored for r in first.collect()}
    assert not any(r.created or r.rows_added for r in again)


def test_store_keeps_the_lowest_row_and_what_it_holds(spark):
    database = store.new_store(spark)
    assert store.create_table(spark, database, "market_ticks")
    assert spark.table(f"{database}.market_ticks").count() == 0
    columns = [c for c in spark.table(f"{database}.market_ticks").columns if c != "tick_date"]

    def ticks(*rows):
        given = spark.createDataFrame(rows, "seq BIGINT, symbol STRING, at STRING, current_price DOUBLE")
        given = given.withColumn("fetched_at", F.col("at").cast("timestamp"))
        schema = spark.table(f"{database}.market_ticks").schema
        return given.select(*[F.col(c) if c in given.columns else F.lit(None).cast(schema[c].dataType).alias(c)
                              for c in columns])

    day = "2026-05-01 10:00:00"
    assert store.insert_absent(ticks((5, "A", day, 2.0), (4, "A", day, None), (6, None, None, 1.0)), database, "market_ticks") == 2
    assert store.insert_absent(ticks((1, "A", day, 9.0), (7, None, None, 3.0), (8, "a", day, 4.0)), database, "market_ticks") == 1
    held = {(r.seq, r.symbol, r.current_price) for r in spark.table(f"{database}.market_ticks").collect()}
    assert held == {(4, "A", None), (6, None, 1.0), (8, "a", 4.0)}


def test_store_load_reads_only_touched_dates(spark, sf001):
    database = store.new_store(spark)
    store.create_tables(spark, sf001, database)
    target = spark.table(f"{database}.market_ticks")
    one_day = target.where(F.col("tick_date") == target.agg(F.min("tick_date")).first()[0])
    plan = store.absent_rows(one_day.limit(5), target, ["symbol", "fetched_at"], "fetched_at")
    assert plan.count() == 0
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [tick_date" in text or "PartitionFilters: [isnotnull(tick_date" in text
