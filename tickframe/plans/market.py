"""Stored market tables: clean copies, latest rows, history loads and chart series.

Every job takes the folder holding the stored tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect,
tables as views under their names); tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import utc_date
from tickframe.operators.asof import asof_join
from tickframe.operators.correlation import pairwise_correlation
from tickframe.operators.quantiles import exact_median
from tickframe.operators.series import first_per_key, index_series, newest_per_key, small_side, top_per_key
from tickframe.sources.tables import read_table

HISTORY_COLUMNS = ["seq", "symbol", "fetched_at", "current_price", "total_volume",
                   "price_change_pct", "high_24h", "low_24h"]
DEFAULT_SELECTION = 5
CHART_HOURS = (1, 6, 24, 72, 168)


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per (symbol, fetched_at): the lowest ``seq`` wins, values as stored.

    A ``min_by`` aggregate on the tick key; it combines map-side, and the key
    includes the tick time, so a busy symbol spreads over many tasks.
    """
    return first_per_key(ticks, ["symbol", "fetched_at"], ["seq"]).select(*ticks.columns)


def tick_store_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean copy of the stored ticks, first insert winning, every column kept."""
    return dedup_ticks(read_table(spark, tables_dir, "market_ticks"))


def write_tick_store(ticks: DataFrame, path: str) -> None:
    """Write ticks as a new table partitioned by UTC tick date, sorted by symbol and time.

    Tasks take ranges of (date, symbol, time), so a busy day or symbol is shared by several.
    """
    (ticks.withColumn("tick_date", utc_date("fetched_at"))
          .repartitionByRange("tick_date", "symbol", "fetched_at")
          .sortWithinPartitions("symbol", "fetched_at")
          .write.partitionBy("tick_date").parquet(path))


LATEST_COLUMNS = ["symbol", "seq", "current_price", "price_change_pct", "high_24h", "low_24h",
                  "total_volume", "fetched_at"]


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """The newest row of every symbol (newest ``fetched_at``, then lowest ``seq``)."""
    return newest_per_key(ticks.select(*LATEST_COLUMNS), "symbol", "fetched_at", "seq")


def latest_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored tick of every symbol, null prices included."""
    return latest_ticks(read_table(spark, tables_dir, "market_ticks", LATEST_COLUMNS))


def latest_prices(ticks: DataFrame) -> DataFrame:
    """``symbol, price``: the newest non-null price of every symbol, ties by lowest ``seq``."""
    priced = ticks.where(F.col("current_price").isNotNull()).select("symbol", "fetched_at", "seq", "current_price")
    return newest_per_key(priced, "symbol", "fetched_at", "seq").select("symbol", F.col("current_price").alias("price"))


MATCH_SECONDS = 3600            # a snapshot is compared with a tick at most this much older
TRADED_DEVIATION = 0.05


def coin_symbol_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listed coins are the ones traded under their symbol.

    Several coins may share a symbol. Each snapshot's price is compared with the newest tick of its
    symbol; a coin whose median deviation is small is the one traded, others must stay out of its history.
    """
    def priced(rows: DataFrame) -> DataFrame:
        return rows.where("current_price is not null and current_price <> 0")

    ticks = read_table(spark, tables_dir, "market_ticks", ["seq", "symbol", "fetched_at", "current_price"])
    coin = F.struct("coin_id", "symbol").alias("coin")
    snapshots = read_table(spark, tables_dir, "market_snapshots", ["coin_id", "symbol", "fetched_at", "current_price"])
    found = asof_join(priced(snapshots), priced(dedup_ticks(ticks)), "symbol", "fetched_at", "fetched_at",
                      ["current_price"], "tick")
    recent = found.where(F.unix_micros("fetched_at") - F.col("tick.micros") <= MATCH_SECONDS * 1_000_000)
    deviation = F.abs(F.col("current_price") / F.col("tick.current_price") - 1)
    medians = exact_median(recent.select(coin, deviation.alias("deviation")), "coin", "deviation")
    verdict = (F.when(F.col("median") <= TRADED_DEVIATION, "traded")
                .when(F.col("median") > TRADED_DEVIATION, "other").otherwise("unknown"))
    return snapshots.select(coin).distinct().join(medians, "coin", "left").select(
        "coin.*", F.coalesce("n", F.lit(0)).cast("long").alias("n_compared"),
        F.col("median").alias("median_deviation"), verdict.alias("verdict"))


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """``symbol, hour, value``: the change of each hour's last price from that of the hour directly before."""
    series = dedup_ticks(ticks.where("symbol is not null and fetched_at is not null")).where("current_price is not null")
    closes = series.groupBy("symbol", F.expr("unix_micros(fetched_at) div 3600000000").alias("hour")).agg(
        F.max_by("current_price", "fetched_at").alias("close"))
    before = F.lag(F.struct("hour", "close")).over(Window.partitionBy("symbol").orderBy("hour"))
    return closes.withColumn("before", before).where("before.hour = hour - 1 and before.close <> 0").select(
        "symbol", "hour", (F.col("close") / F.col("before.close") - 1).alias("value"))


def symbol_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the hourly returns of each pair of symbols move together.

    Helps to choose positions that don't all fall at once.
    """
    ticks = read_table(spark, tables_dir, "market_ticks", ["seq", "symbol", "fetched_at", "current_price"])
    return pairwise_correlation(hourly_returns(ticks), "symbol", "hour", "value").withColumnRenamed("n", "n_hours")


SYMBOL_CORRELATION_SQL = """
WITH series AS (
  SELECT * FROM market_ticks QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) = 1),
closes AS (
  SELECT symbol, epoch_us(fetched_at) // 3600000000 AS hour, arg_max(current_price, fetched_at) AS close
  FROM series WHERE current_price IS NOT NULL GROUP BY ALL),
returns AS (
  SELECT b.symbol, b.hour, b.close / a.close - 1 AS r
  FROM closes a JOIN closes b ON a.symbol = b.symbol AND b.hour = a.hour + 1 WHERE a.close <> 0)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS n_hours,
       CASE WHEN min(x.r) < max(x.r) AND min(y.r) < max(y.r) THEN corr(x.r, y.r) END AS correlation
FROM returns x JOIN returns y ON x.hour = y.hour AND x.symbol < y.symbol
GROUP BY ALL"""


def symbol_list(ticks: DataFrame) -> DataFrame:
    """Distinct symbols in code-point order with a 1-based ``ordinal``.

    The window runs over the distinct symbols only, one row per symbol.
    """
    symbols = ticks.select("symbol").distinct()
    return symbols.withColumn("ordinal", F.row_number().over(Window.orderBy("symbol")))


def distinct_symbols(spark: SparkSession, tables_dir: str,
                     default_count: int = DEFAULT_SELECTION) -> DataFrame:
    """Sorted symbols with ticks and the default chart selection (the first five)."""
    ticks = read_table(spark, tables_dir, "market_ticks", ["symbol"])
    return (symbol_list(ticks)
            .withColumn("default_selected", F.col("ordinal") <= default_count)
            .select("symbol", "ordinal", "default_selected"))


# The time that charts are anchored to unless a caller names another.
CHART_AS_OF = "2026-05-18 00:00:00 UTC"


def as_of_column(value: datetime | str | Column) -> Column:
    """A timestamp literal from text (read in the session zone), a datetime or a column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def series_range(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
                 hours: int = 24, as_of: datetime | str | Column = CHART_AS_OF) -> DataFrame:
    """Ticks of the chosen symbols from ``as_of - hours`` on, as stored.

    ``symbols`` defaults to the default selection of ``distinct_symbols``;
    for live data pass the current time as ``as_of``. Both filters reach the parquet scan.
    """
    ticks = read_table(spark, tables_dir, "market_ticks",
                       ["seq", "symbol", "fetched_at", "current_price", "total_volume"])
    start = as_of_column(as_of) - F.make_dt_interval(hours=F.lit(int(hours)))
    picked = ticks.where(F.col("fetched_at") >= start)
    if symbols is not None:
        return picked.where(F.col("symbol").isin(list(symbols)))
    # The default selection holds at most five rows.
    chosen = distinct_symbols(spark, tables_dir).where("default_selected").select("symbol")
    return picked.join(F.broadcast(chosen), "symbol", "left_semi").select(*ticks.columns)


def rebased_series(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
                   hours: int = 24, as_of: datetime | str | Column = CHART_AS_OF) -> DataFrame:
    """Percent change of each chosen symbol's price from its first price in the range."""
    rows = series_range(spark, tables_dir, symbols, hours, as_of).where(
        F.col("current_price").isNotNull())
    base = rows.groupBy("symbol").agg(
        F.min_by("current_price", F.struct("fetched_at", "seq")).alias("_base"))
    return (rows.join(base, "symbol")
                .withColumn("rebased", F.try_divide(F.col("current_price") - F.col("_base"),
                                                    F.col("_base")) * 100)
                .select("seq", "symbol", "fetched_at", "current_price", "rebased"))


def history_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, its deduplicated ticks, or its stored snapshots if it has no ticks."""
    ticks = dedup_ticks(read_table(spark, tables_dir, "market_ticks", HISTORY_COLUMNS))
    from_ticks = ticks.select(F.lit("ticks").alias("source"), *HISTORY_COLUMNS)
    snaps = read_table(spark, tables_dir, "market_snapshots",
                       ["seq", "symbol", "fetched_at", "current_price", "total_volume",
                        "price_change_pct"])
    tick_symbols = ticks.select("symbol").distinct()
    from_snaps = (snaps.join(tick_symbols, "symbol", "left_anti")
                       .select(F.lit("snapshots").alias("source"), "seq", "symbol", "fetched_at",
                               "current_price", "total_volume", "price_change_pct",
                               F.lit(None).cast("double").alias("high_24h"),
                               F.lit(None).cast("double").alias("low_24h")))
    return from_ticks.unionByName(from_snaps)


def history_oldest_n(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    """The oldest ``n`` deduplicated ticks of every symbol, rank 1 the oldest.

    Ticks are counted per symbol and UTC day first. Only days up to the one that holds the
    ``n``-th distinct tick time are sorted; the bucketed ``index_series`` numbers them, so no
    series is sorted in one task.
    """
    ticks = read_table(spark, tables_dir, "market_ticks", HISTORY_COLUMNS)
    day = utc_date("fetched_at")
    days = ticks.groupBy("symbol", day.alias("day")).agg(F.approx_count_distinct("fetched_at", 0.02).alias("times"))
    before = F.sum("times").over(Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    # The counts are estimates within a few percent; twice n leaves them ample room, and a day too many does no harm.
    needed = days.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") <= 2 * n)
    ends = small_side(needed.groupBy("symbol").agg(F.max("day").alias("last_day")))
    early = ticks.join(ends, "symbol").where(day <= F.col("last_day")).drop("last_day")
    indexed = index_series(early, "symbol", "fetched_at", tiebreak=["seq"],
                           first_of=["fetched_at"], count_col=None)
    return (indexed.where(F.col("i") < n)
                   .select("symbol", (F.col("i") + 1).cast("int").alias("rank"), "seq",
                           "fetched_at", "current_price", "total_volume", "price_change_pct",
                           "high_24h", "low_24h"))


def history_newest_n(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` snapshots of every symbol in ascending time, rank 1 the oldest."""
    snaps = read_table(spark, tables_dir, "market_snapshots",
                       ["seq", "coin_id", "symbol", "fetched_at", "current_price"])
    newest = top_per_key(snaps, ["symbol"],
                         [F.col("fetched_at").desc_nulls_last(), F.col("seq").desc()], n, "_rn")
    kept = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return (newest.withColumn("rank", (kept - F.col("_rn") + 1).cast("int"))
                  .select("symbol", "rank", "seq", "coin_id", "fetched_at", "current_price"))


def top_by_market_cap(spark: SparkSession, tables_dir: str, page: int = 1,
                      per_page: int = 10) -> DataFrame:
    """One page of coins per stored fetch, by market cap (nulls last, ties by coin id)."""
    snaps = read_table(spark, tables_dir, "market_snapshots",
                       ["fetched_at", "coin_id", "symbol", "name", "current_price", "market_cap"])
    w = Window.partitionBy("fetched_at").orderBy(F.col("market_cap").desc_nulls_last(),
                                                 F.col("coin_id").asc())
    lo, hi = (page - 1) * per_page + 1, page * per_page
    return (snaps.withColumn("rank", F.row_number().over(w))
                 .where((F.col("rank") >= lo) & (F.col("rank") <= hi))
                 .select("fetched_at", "rank", "coin_id", "symbol", "name", "current_price",
                         "market_cap"))


TICK_STORE_DEDUP_SQL = """
SELECT * EXCLUDE (dup) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS dup
  FROM market_ticks) WHERE dup = 1"""

LATEST_PER_SYMBOL_SQL = """
SELECT symbol, seq, current_price, price_change_pct, high_24h, low_24h, total_volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, seq) AS r
      FROM market_ticks) WHERE r = 1"""

DISTINCT_SYMBOLS_SQL = """
SELECT symbol, CAST(row_number() OVER (ORDER BY symbol COLLATE C) AS INTEGER) AS ordinal,
       row_number() OVER (ORDER BY symbol COLLATE C) <= 5 AS default_selected
FROM (SELECT DISTINCT symbol FROM market_ticks)"""

_CHOSEN_SQL = """
chosen AS (SELECT symbol FROM (SELECT DISTINCT symbol FROM market_ticks)
           ORDER BY symbol COLLATE C LIMIT 5),
bound AS (SELECT to_timestamp((CAST(floor(epoch(max(fetched_at))) AS BIGINT) // 86400 + 1) * 86400)
                 - INTERVAL 24 HOUR AS t
          FROM market_ticks)"""

SERIES_RANGE_SQL = f"""
WITH {_CHOSEN_SQL}
SELECT seq, symbol, fetched_at, current_price, total_volume
FROM market_ticks WHERE symbol IN (SELECT symbol FROM chosen)
  AND fetched_at >= (SELECT t FROM bound)"""

REBASED_SERIES_SQL = f"""
WITH {_CHOSEN_SQL},
r AS (SELECT seq, symbol, fetched_at, current_price FROM market_ticks
      WHERE symbol IN (SELECT symbol FROM chosen) AND fetched_at >= (SELECT t FROM bound)
        AND current_price IS NOT NULL),
b AS (SELECT symbol, arg_min(current_price, (fetched_at, seq)) AS base FROM r GROUP BY symbol)
SELECT seq, r.symbol, fetched_at, current_price,
       (current_price - base) / nullif(base, 0) * 100 AS rebased
FROM r JOIN b USING (symbol)"""

HISTORY_WITH_FALLBACK_SQL = f"""
WITH t AS ({TICK_STORE_DEDUP_SQL})
SELECT 'ticks' AS source, seq, symbol, fetched_at, current_price, total_volume, price_change_pct,
       high_24h, low_24h FROM t
UNION ALL
SELECT 'snapshots', seq, symbol, fetched_at, current_price, total_volume, price_change_pct,
       NULL::DOUBLE, NULL::DOUBLE
FROM market_snapshots WHERE symbol NOT IN (SELECT symbol FROM market_ticks)"""

HISTORY_OLDEST_N_SQL = f"""
SELECT symbol, rank, seq, fetched_at, current_price, total_volume, price_change_pct, high_24h, low_24h
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) AS INTEGER) AS rank
      FROM ({TICK_STORE_DEDUP_SQL})) WHERE rank <= 2000"""

HISTORY_NEWEST_N_SQL = """
SELECT symbol, CAST(count(*) OVER (PARTITION BY symbol) - rn + 1 AS INTEGER) AS rank,
       seq, coin_id, fetched_at, current_price
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC NULLS LAST, seq DESC) AS rn
      FROM market_snapshots) WHERE rn <= 100"""

TOP_BY_MARKET_CAP_SQL = """
SELECT fetched_at, rank, coin_id, symbol, name, current_price, market_cap
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY fetched_at
                                        ORDER BY market_cap DESC NULLS LAST, coin_id) AS INTEGER) AS rank
      FROM market_snapshots) WHERE rank BETWEEN 1 AND 10"""

COIN_SYMBOL_MATCH_SQL = """
WITH series AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS copy FROM market_ticks)
  WHERE copy = 1 AND current_price <> 0),
compared AS (
  SELECT s.coin_id, s.symbol, abs(s.current_price / t.current_price - 1) AS deviation
  FROM (SELECT * FROM market_snapshots WHERE current_price <> 0) s
  ASOF JOIN series t ON s.symbol = t.symbol AND s.fetched_at >= t.fetched_at
  WHERE s.fetched_at - t.fetched_at <= INTERVAL 1 HOUR),
medians AS (SELECT coin_id, symbol, count(*) AS n, median(deviation) AS m FROM compared GROUP BY ALL)
SELECT c.coin_id, c.symbol, coalesce(n, 0) AS n_compared, m AS median_deviation,
       CASE WHEN m <= 0.05 THEN 'traded' WHEN m > 0.05 THEN 'other' ELSE 'unknown' END AS verdict
FROM (SELECT DISTINCT coin_id, symbol FROM market_snapshots) c
LEFT JOIN medians ON c.coin_id IS NOT DISTINCT FROM medians.coin_id AND c.symbol IS NOT DISTINCT FROM medians.symbol"""
