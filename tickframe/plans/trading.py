"""Jobs that tie models, signals, the ledger and the backtest together."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import utc_date
from tickframe.operators.asof import asof_join
from tickframe.operators.indicators import price_series
from tickframe.operators.metrics import auc_by_group
from tickframe.plans.backtest import compound, summarise, trips_from_slice
from tickframe.plans.evaluation import EVAL_START_SHARE, MIN_EVAL_ROWS, numbered
from tickframe.plans.features import feature_rows, indicator_table
from tickframe.plans.ledger import Cycle, append_cycle
from tickframe.plans.market import CHART_AS_OF
from tickframe.plans.models import DEFAULT_HORIZON, Boosting, fit_models, latest_signals, score_rows, train
from tickframe.session import fresh_dir, materialize
from tickframe.sources.tables import read_table

CHANCE = 0.5


def signal_trading_run(spark: SparkSession, tables_dir: str, as_of: datetime | str = CHART_AS_OF,
                       root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every symbol, store the fresh signals and trade all paper accounts on them alone.

    New versions of ``trade_signals`` and of the ledger tables are written under ``out_dir``.
    Returns one row per signal with the positions it closed and opened.
    """
    out_dir = out_dir or fresh_dir(spark, "trading")
    stored = read_table(spark, tables_dir, "trade_signals")
    last_id = stored.agg(F.max("signal_id")).first()[0] or 0
    fresh = latest_signals(spark, tables_dir, root, as_of)
    # The window holds one row per symbol.
    place = F.row_number().over(Window.orderBy("symbol"))
    fresh = materialize(fresh.withColumn("signal_id", (place + last_id).cast("long")).select(*stored.columns))
    stored.unionByName(fresh).write.parquet(f"{out_dir}/trade_signals.parquet")

    cycle = Cycle(spark, tables_dir, as_of, fresh)
    append_cycle(spark, tables_dir, cycle, out_dir)
    moves = (cycle.risk.select("symbol", "reason").union(cycle.signal.select("symbol", "reason"))
                  .union(cycle.entries.select("symbol", F.lit("BUY"))))
    names = {"STOP_LOSS": "stop_losses", "TAKE_PROFIT": "take_profits", "SIGNAL": "signal_sells", "BUY": "buys"}
    counts = moves.groupBy("symbol").agg(*[F.count_if(F.col("reason") == k).alias(v) for k, v in names.items()])
    return (fresh.join(counts, "symbol", "left").fillna(0, list(names.values()))
                 .select("symbol", "signal_id", "price", "signal", "prob_up", "confidence", "predicted_at",
                         *names.values()))


def unseen_scores(indicators: DataFrame, horizon: int = DEFAULT_HORIZON, params: Boosting = Boosting()) -> DataFrame:
    """The last 40% of each symbol's feature rows, scored by a model of the rows before them.

    A training row's label must be known before the first scored row. The newest row is left out, as
    in every evaluation slice; so are symbols with fewer than 100 feature rows.
    """
    rows = numbered(feature_rows(indicators).drop("n").withColumnRenamed("i", "tick")).where(
        F.col("n") >= MIN_EVAL_ROWS)
    start = F.floor(F.lit(EVAL_START_SHARE) * F.col("n"))
    first = rows.where(F.col("i") == start).select("symbol", F.col("tick").alias("_first"))
    known = rows.join(first, "symbol").where(F.col("tick") + horizon < F.col("_first"))
    later = rows.where((F.col("i") >= start) & (F.col("i") <= F.col("n") - 2))
    return materialize(score_rows(later, fit_models(known, params=params),
                                  ["symbol", "fetched_at", "seq", "i", "n", "current_price"]))


def walk_forward_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          params: Boosting = Boosting()) -> DataFrame:
    """Trade each symbol by its own model on history that the model has not seen; one row per trip.

    The scored rows and a summary per symbol are written under ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "walk-forward")
    indicators = indicator_table(spark, tables_dir)
    scored = unseen_scores(indicators, params=params)
    trips = materialize(trips_from_slice(scored))
    money = materialize(compound(trips))
    scored.write.parquet(f"{out_dir}/scored_rows.parquet")
    summarise(trips, money, feature_rows(indicators)).write.parquet(f"{out_dir}/strategy_summary.parquet")
    entry, exit_ = (scored.select("symbol", F.col("fetched_at").alias(at), F.col("prob_up").alias(prob))
                    for at, prob in (("entered_at", "entry_prob"), ("exited_at", "exit_prob")))
    return (trips.join(entry, ["symbol", "entered_at"]).join(exit_, ["symbol", "exited_at"], "left")
                 .join(money.select("symbol", "trip_no", "pnl", "cash"), ["symbol", "trip_no"], "left")
                 .select("symbol", "trip_no", "entered_at", "entry_price", "entry_prob", "exited_at", "exit_price",
                         "exit_prob", "note", "pnl", "cash"))


def signal_outcomes(signals: DataFrame, ticks: DataFrame) -> DataFrame:
    """Signals with ``up``: whether the price ``horizon`` ticks after the signal's base is higher.

    The base is the symbol's newest priced tick at the signal's time.
    """
    series = materialize(price_series(ticks).select("symbol", "fetched_at", "i", "current_price"))
    based = asof_join(signals, series, "symbol", "predicted_at", "fetched_at", ["i", "current_price"], "_base")
    ahead = series.select("symbol", F.col("i").alias("_i"), F.col("current_price").alias("_later"))
    return (based.withColumn("_i", F.col("_base.i") + F.col("horizon")).join(ahead, ["symbol", "_i"])
                 .select(*signals.columns, (F.col("_later") > F.col("_base.current_price")).alias("up")))


def model_drift(spark: SparkSession, tables_dir: str, root: str | None = None,
                params: Boosting = Boosting()) -> DataFrame:
    """Judge stored signals by what prices did next, per symbol and day.

    Models of symbols that were no better than chance on their newest day are trained anew and
    saved under ``root``; all others stay as they are.
    """
    ticks = read_table(spark, tables_dir, "market_ticks", ["seq", "symbol", "fetched_at", "current_price"])
    signals = read_table(spark, tables_dir, "trade_signals")
    judged = signal_outcomes(signals.select("symbol", "predicted_at", "horizon", "signal", "prob_up"), ticks).select(
        "symbol", utc_date("predicted_at").alias("day"), "signal", "prob_up", F.col("up").cast("int").alias("target"))
    judged = materialize(judged)
    right = F.when(F.col("signal") == "BUY", F.col("target")).when(F.col("signal") == "SELL", 1 - F.col("target"))
    counts = judged.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_signals"), F.sum("target").alias("n_up"), F.avg(right).alias("hit_rate"))
    quality = auc_by_group(judged.where("prob_up is not null"), ["symbol", "day"])
    drift = materialize(counts.join(quality.select("symbol", "day", "auc"), ["symbol", "day"], "left").select(
        "symbol", "day", "n_signals", "n_up", "auc", "hit_rate",
        F.coalesce(F.col("auc") <= CHANCE, F.lit(False)).alias("degraded")))
    newest = drift.groupBy("symbol").agg(F.max_by("degraded", "day").alias("degraded"))
    # One name per symbol whose model is to be replaced.
    stale = [r.symbol for r in newest.where("degraded").collect()]
    if stale:
        train(spark, tables_dir, root, params, symbols=stale)
    return drift


MODEL_DRIFT_SQL = """
WITH series AS (
  SELECT symbol, fetched_at, current_price AS p, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) AS i
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS dup FROM market_ticks)
  WHERE dup = 1 AND current_price IS NOT NULL),
based AS (SELECT s.*, b.i, b.p FROM trade_signals s ASOF JOIN series b
          ON s.symbol = b.symbol AND s.predicted_at >= b.fetched_at),
judged AS (SELECT based.symbol, CAST(timezone('UTC', predicted_at) AS DATE) AS day, signal, prob_up, later.p > based.p AS up
           FROM based JOIN series later ON later.symbol = based.symbol AND later.i = based.i + based.horizon),
pairs AS (SELECT a.symbol, a.day, avg(CASE WHEN a.prob_up > b.prob_up THEN 1.0
                                           WHEN a.prob_up = b.prob_up THEN 0.5 ELSE 0 END) AS auc
          FROM judged a JOIN judged b ON a.symbol = b.symbol AND a.day = b.day AND a.up AND NOT b.up
          WHERE a.prob_up IS NOT NULL AND b.prob_up IS NOT NULL GROUP BY ALL)
SELECT symbol, day, count(*) AS n_signals, count(*) FILTER (WHERE up) AS n_up, any_value(auc) AS auc,
       avg(CASE WHEN signal = 'BUY' THEN up::INT WHEN signal = 'SELL' THEN 1 - up::INT END) AS hit_rate,
       coalesce(any_value(auc) <= 0.5, false) AS degraded
FROM judged LEFT JOIN pairs USING (symbol, day) GROUP BY symbol, day"""
