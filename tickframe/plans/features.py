"""Indicator and feature-matrix jobs over the stored tick table.

Each job takes the folder holding the stored tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect,
tables as views under their names); tests compare the jobs with them.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.indicators import (DEFAULT_HORIZON, MIN_SERIES_ROWS, add_indicators,
                                            add_labels, price_series)
from tickframe.schemas import FEATURE_COLUMNS
from tickframe.session import materialize
from tickframe.sources.tables import read_table
from tickframe.functions.dates import utc_date

TICK_COLUMNS = ["seq", "symbol", "fetched_at", "current_price", "total_volume",
                "price_change_pct", "high_24h", "low_24h"]


def load_series(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """The deduplicated, priced tick series of every (or every named) symbol, with ``i`` and ``n``."""
    ticks = read_table(spark, tables_dir, "market_ticks", TICK_COLUMNS)
    if symbols is not None:
        ticks = ticks.where(F.col("symbol").isin(symbols))
    return materialize(price_series(ticks))


def indicator_table(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON,
                    shared: bool = True, symbols: list[str] | None = None) -> DataFrame:
    """Every series row with all indicators (warm-up rows included).

    ``shared``: the result feeds several branches, so it is computed once into
    the checkpoint folder; a single projection of it needs no copy.
    """
    table = add_indicators(load_series(spark, tables_dir, symbols), horizon=horizon)
    return materialize(table) if shared else table


def feature_rows(indicators: DataFrame, min_rows: int = MIN_SERIES_ROWS) -> DataFrame:
    """Complete rows of series that pass the history gate."""
    return indicators.where(F.col("n") >= min_rows).dropna(subset=FEATURE_COLUMNS)


FEATURE_MATRIX_COLUMNS = (["symbol", "fetched_at", "seq", "current_price", "high_24h", "low_24h",
                           "total_volume"] + FEATURE_COLUMNS + ["target", "label_known"])


def feature_matrix(spark: SparkSession, tables_dir: str, horizon: int = DEFAULT_HORIZON,
                   min_rows: int = MIN_SERIES_ROWS, symbols: list[str] | None = None) -> DataFrame:
    """Model-ready rows: 25 indicators, label and label flag, complete rows only.

    ``symbols`` restricts the work, from the tick scan on, to the series of these symbols.
    """
    rows = feature_rows(indicator_table(spark, tables_dir, horizon, symbols=symbols), min_rows)
    return rows.select(*FEATURE_MATRIX_COLUMNS)


def features_from_ticks(ticks: DataFrame, horizon: int = DEFAULT_HORIZON,
                        min_rows: int = MIN_SERIES_ROWS) -> DataFrame:
    """The feature matrix of any tick frame with the stored tick columns."""
    series = materialize(price_series(ticks.select(*TICK_COLUMNS)))
    indicators = materialize(add_indicators(series, horizon=horizon))
    return feature_rows(indicators, min_rows).select(*FEATURE_MATRIX_COLUMNS)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store feature rows by UTC tick date, sorted by symbol and time, as the dates' newest version.

    Nothing is overwritten: readers take each date's newest version. Tasks take ranges of
    (date, symbol, time), so a busy day or symbol is shared by several.
    """
    (features.withColumns({"tick_date": utc_date("fetched_at"), "version": F.lit(time.time_ns())})
             .repartitionByRange("tick_date", "symbol", "fetched_at")
             .sortWithinPartitions("tick_date", "symbol", "fetched_at")
             .write.mode("append").partitionBy("tick_date", "version").parquet(path))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """A feature table stored by ``write_feature_table``, in feature-matrix columns."""
    stored = spark.read.parquet(path)
    newest = stored.groupBy("tick_date").agg(F.max("version").alias("version"))
    return stored.join(newest, ["tick_date", "version"]).where("symbol is not null").select(*FEATURE_MATRIX_COLUMNS)


REFRESH_START = "2026-05-17 00:00:00 UTC"
REFRESH_END = "2026-05-18 00:00:00 UTC"


def feature_refresh(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                    start: datetime | str = REFRESH_START, end: datetime | str = REFRESH_END,
                    path: str | None = None) -> DataFrame:
    """Recompute the feature rows of chosen (or all) symbols with ``start <= fetched_at < end``.

    Every value rests on the symbol's whole history. With ``path``, these rows replace those of
    the same symbols and range in the feature table stored there; rows that no longer exist go.
    """
    begin, stop = (F.lit(t).cast("timestamp") for t in (start, end))
    inside = (F.col("fetched_at") >= begin) & (F.col("fetched_at") < stop)
    fresh = materialize(feature_matrix(spark, tables_dir, symbols=symbols).where(inside))
    if path:
        stored = read_feature_table(spark, path)
        dated = utc_date("fetched_at").between(utc_date(begin), utc_date(stop - F.expr("interval 1 microsecond")))
        replaced = inside if symbols is None else inside & F.col("symbol").isin(symbols)
        old = stored.where(dated)
        # A row without a symbol gives every date a new version, also one that is left empty.
        marks = old.groupBy(utc_date("fetched_at").alias("d")).agg(F.min("fetched_at").alias("fetched_at")).drop("d")
        write_feature_table(old.where(~replaced).unionByName(fresh)
                               .unionByName(marks, allowMissingColumns=True), path)
    return fresh


def features_for(spark: SparkSession, tables_dir: str, features_path: str | None = None,
                 symbols: list[str] | None = None) -> DataFrame:
    """The stored feature table at ``features_path`` if given, else the one computed from the ticks."""
    if features_path:
        stored = read_feature_table(spark, features_path)
        return stored if symbols is None else stored.where(F.col("symbol").isin(symbols))
    return feature_matrix(spark, tables_dir, symbols=symbols)


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7/14/30-row price means and the price's distance from each."""
    return indicator_table(spark, tables_dir, shared=False).select(
        "symbol", "fetched_at", "current_price", "ma_7", "ma_14", "ma_30",
        "price_to_ma7", "price_to_ma14", "price_to_ma30")


def ema_macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12- and 26-row EMAs, MACD line, 9-row signal and histogram."""
    return indicator_table(spark, tables_dir, shared=False).select(
        "symbol", "fetched_at", "current_price", "ema_12", "ema_26", "ema_cross", "macd",
        "macd_signal", "macd_hist")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14- and 7-row relative strength index with exponential smoothing."""
    return indicator_table(spark, tables_dir, shared=False).select(
        "symbol", "fetched_at", "current_price", "rsi_14", "rsi_7")


def bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-row Bollinger bands, width and position of the price within them."""
    return indicator_table(spark, tables_dir, shared=False).select(
        "symbol", "fetched_at", "current_price", "bb_upper", "bb_lower", "bb_width", "bb_position")


def momentum_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of change, return volatility, volume ratio and high-low range."""
    return indicator_table(spark, tables_dir, shared=False).select(
        "symbol", "fetched_at", "roc_1", "roc_5", "roc_14", "volatility_7", "volatility_14",
        "volume_ma14", "volume_ratio", "hl_range")


def direction_labels(spark: SparkSession, tables_dir: str,
                     horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Whether the price ``horizon`` rows later is strictly higher."""
    return add_labels(load_series(spark, tables_dir), horizon=horizon).select(
        "symbol", "fetched_at", "current_price", "target", "label_known")


def history_gate(spark: SparkSession, tables_dir: str, min_rows: int = MIN_SERIES_ROWS,
                 min_feature_rows: int = 100) -> DataFrame:
    """Per symbol: series rows, complete feature rows and the two eligibility flags."""
    indicators = indicator_table(spark, tables_dir)
    complete = F.col("n") >= min_rows
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    per_symbol = indicators.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete).alias("n_feature_rows"))
    symbols = read_table(spark, tables_dir, "market_ticks", ["symbol"]).distinct()
    return (symbols.join(per_symbol, "symbol", "left")
                   .select("symbol",
                           F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                           F.coalesce("n_feature_rows", F.lit(0)).cast("long").alias("n_feature_rows"))
                   .withColumn("eligible_features", F.col("n_rows") >= min_rows)
                   .withColumn("eligible_evaluation", F.col("n_feature_rows") >= min_feature_rows))


# SQL statement of the deduplicated, priced series with 1-based row numbers.
SERIES_SQL = """
series AS (
  SELECT symbol, fetched_at, seq, current_price AS p, total_volume AS v, high_24h, low_24h,
         row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, seq) AS r
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS dup
        FROM market_ticks) t
  WHERE dup = 1 AND current_price IS NOT NULL)"""

MOVING_AVERAGES_SQL = f"""
WITH {SERIES_SQL},
m AS (
  SELECT symbol, fetched_at, p AS current_price,
         CASE WHEN r >= 7 THEN avg(p) OVER (PARTITION BY symbol ORDER BY r ROWS 6 PRECEDING) END AS ma_7,
         CASE WHEN r >= 14 THEN avg(p) OVER (PARTITION BY symbol ORDER BY r ROWS 13 PRECEDING) END AS ma_14,
         CASE WHEN r >= 30 THEN avg(p) OVER (PARTITION BY symbol ORDER BY r ROWS 29 PRECEDING) END AS ma_30
  FROM series)
SELECT *, current_price / nullif(ma_7, 0) - 1 AS price_to_ma7,
          current_price / nullif(ma_14, 0) - 1 AS price_to_ma14,
          current_price / nullif(ma_30, 0) - 1 AS price_to_ma30
FROM m"""

# Exponential averages by plain recursion, one row step at a time.
EMA_MACD_SQL = f"""
WITH RECURSIVE {SERIES_SQL},
e(symbol, r, fetched_at, current_price, ema_12, ema_26, macd_signal) AS (
  SELECT symbol, r, fetched_at, p, p, p, CAST(0 AS DOUBLE) FROM series WHERE r = 1
  UNION ALL
  SELECT s.symbol, s.r, s.fetched_at, s.p,
         (1 - 2.0::DOUBLE / 13) * e.ema_12 + 2.0::DOUBLE / 13 * s.p,
         (1 - 2.0::DOUBLE / 27) * e.ema_26 + 2.0::DOUBLE / 27 * s.p,
         0.8::DOUBLE * e.macd_signal + 0.2::DOUBLE * (((1 - 2.0::DOUBLE / 13) * e.ema_12 + 2.0::DOUBLE / 13 * s.p)
                                   - ((1 - 2.0::DOUBLE / 27) * e.ema_26 + 2.0::DOUBLE / 27 * s.p))
  FROM e JOIN series s ON s.symbol = e.symbol AND s.r = e.r + 1)
SELECT symbol, fetched_at, current_price, ema_12, ema_26, ema_12 - ema_26 AS ema_cross,
       ema_12 - ema_26 AS macd, macd_signal, ema_12 - ema_26 - macd_signal AS macd_hist
FROM e"""

RSI_SQL = f"""
WITH RECURSIVE {SERIES_SQL},
d AS (
  SELECT symbol, r, fetched_at, p,
         greatest(p - lag(p) OVER (PARTITION BY symbol ORDER BY r), 0) AS gain,
         greatest(lag(p) OVER (PARTITION BY symbol ORDER BY r) - p, 0) AS loss
  FROM series),
g(symbol, r, g14, l14, g7, l7) AS (
  SELECT symbol, r, gain, loss, gain, loss FROM d WHERE r = 2
  UNION ALL
  SELECT d.symbol, d.r,
         (1 - 1.0::DOUBLE / 14) * g.g14 + d.gain / 14, (1 - 1.0::DOUBLE / 14) * g.l14 + d.loss / 14,
         (1 - 1.0::DOUBLE / 7) * g.g7 + d.gain / 7, (1 - 1.0::DOUBLE / 7) * g.l7 + d.loss / 7
  FROM g JOIN d ON d.symbol = g.symbol AND d.r = g.r + 1)
SELECT d.symbol, d.fetched_at, d.p AS current_price,
       CASE WHEN d.r >= 15 AND g.l14 <> 0 THEN 100 - 100 / (1 + g.g14 / g.l14) END AS rsi_14,
       CASE WHEN d.r >= 8 AND g.l7 <> 0 THEN 100 - 100 / (1 + g.g7 / g.l7) END AS rsi_7
FROM d LEFT JOIN g ON g.symbol = d.symbol AND g.r = d.r"""

BOLLINGER_SQL = f"""
WITH {SERIES_SQL},
b AS (
  SELECT symbol, fetched_at, r, p,
         avg(p) OVER w AS m0, stddev_samp(p) OVER w AS s0, min(p) OVER w AS lo, max(p) OVER w AS hi
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY r ROWS 19 PRECEDING)),
c AS (
  SELECT symbol, fetched_at, p, r,
         CASE WHEN r >= 20 THEN CASE WHEN lo = hi THEN lo ELSE m0 END END AS m,
         CASE WHEN r >= 20 THEN CASE WHEN lo = hi THEN 0 ELSE s0 END END AS s
  FROM b)
SELECT symbol, fetched_at, p AS current_price, m + 2 * s AS bb_upper, m - 2 * s AS bb_lower,
       (4 * s) / nullif(m, 0) AS bb_width,
       (p - (m - 2 * s)) / ((m + 2 * s) - (m - 2 * s) + 1e-10) AS bb_position
FROM c"""

MOMENTUM_VOLATILITY_SQL = f"""
WITH {SERIES_SQL},
a AS (
  SELECT *, p / nullif(lag(p, 1) OVER w, 0) - 1 AS roc_1,
            p / nullif(lag(p, 5) OVER w, 0) - 1 AS roc_5,
            p / nullif(lag(p, 14) OVER w, 0) - 1 AS roc_14,
            CASE WHEN count(v) OVER (w ROWS 13 PRECEDING) = 14
                 THEN avg(v) OVER (w ROWS 13 PRECEDING) END AS volume_ma14
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY r))
SELECT symbol, fetched_at, roc_1, roc_5, roc_14,
       CASE WHEN count(roc_1) OVER (w ROWS 6 PRECEDING) = 7
            THEN stddev_samp(roc_1) OVER (w ROWS 6 PRECEDING) END AS volatility_7,
       CASE WHEN count(roc_1) OVER (w ROWS 13 PRECEDING) = 14
            THEN stddev_samp(roc_1) OVER (w ROWS 13 PRECEDING) END AS volatility_14,
       volume_ma14, v / nullif(volume_ma14, 0) AS volume_ratio,
       (high_24h - low_24h) / nullif(p, 0) AS hl_range
FROM a WINDOW w AS (PARTITION BY symbol ORDER BY r)"""

DIRECTION_LABELS_SQL = f"""
WITH {SERIES_SQL}
SELECT symbol, fetched_at, p AS current_price,
       CAST(CASE WHEN lead(p, 5) OVER w > p THEN 1 ELSE 0 END AS INTEGER) AS target,
       lead(p, 5) OVER w IS NOT NULL AS label_known
FROM series WINDOW w AS (PARTITION BY symbol ORDER BY r)"""

FEATURE_MATRIX_SQL = f"""
WITH ma AS ({MOVING_AVERAGES_SQL}), em AS ({EMA_MACD_SQL}), rs AS ({RSI_SQL}),
bb AS ({BOLLINGER_SQL}), mv AS ({MOMENTUM_VOLATILITY_SQL}), dl AS ({DIRECTION_LABELS_SQL}),
s AS (
  SELECT symbol, fetched_at, seq, current_price, high_24h, low_24h, total_volume,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS dup
        FROM market_ticks) t
  WHERE dup = 1 AND current_price IS NOT NULL)
SELECT s.symbol, s.fetched_at, s.seq, s.current_price, s.high_24h, s.low_24h, s.total_volume,
       ma_7, ma_14, ma_30, price_to_ma7, price_to_ma14, price_to_ma30,
       ema_12, ema_26, ema_cross, macd, macd_signal, macd_hist, rsi_14, rsi_7,
       bb_upper, bb_lower, bb_width, bb_position, volume_ratio, roc_1, roc_5, roc_14,
       volatility_7, volatility_14, hl_range, target, label_known
FROM s JOIN ma USING (symbol, fetched_at) JOIN em USING (symbol, fetched_at)
       JOIN rs USING (symbol, fetched_at) JOIN bb USING (symbol, fetched_at)
       JOIN mv USING (symbol, fetched_at) JOIN dl USING (symbol, fetched_at)
WHERE n >= 50 AND ma_7 IS NOT NULL AND ma_14 IS NOT NULL AND ma_30 IS NOT NULL
  AND price_to_ma7 IS NOT NULL AND price_to_ma14 IS NOT NULL AND price_to_ma30 IS NOT NULL
  AND ema_12 IS NOT NULL AND ema_26 IS NOT NULL AND macd_signal IS NOT NULL
  AND rsi_14 IS NOT NULL AND rsi_7 IS NOT NULL AND bb_upper IS NOT NULL AND bb_lower IS NOT NULL
  AND bb_width IS NOT NULL AND bb_position IS NOT NULL AND volume_ratio IS NOT NULL
  AND roc_1 IS NOT NULL AND roc_5 IS NOT NULL AND roc_14 IS NOT NULL
  AND volatility_7 IS NOT NULL AND volatility_14 IS NOT NULL AND hl_range IS NOT NULL"""

HISTORY_GATE_SQL = f"""
WITH fm AS ({FEATURE_MATRIX_SQL}),
s AS (SELECT symbol, count(*) FILTER (WHERE current_price IS NOT NULL) AS n_rows
      FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS dup
            FROM market_ticks) WHERE dup = 1 GROUP BY symbol),
f AS (SELECT symbol, count(*) AS n_feature_rows FROM fm GROUP BY symbol)
SELECT s.symbol, s.n_rows, coalesce(f.n_feature_rows, 0) AS n_feature_rows,
       s.n_rows >= 50 AS eligible_features, coalesce(f.n_feature_rows, 0) >= 100 AS eligible_evaluation
FROM s LEFT JOIN f USING (symbol)"""
