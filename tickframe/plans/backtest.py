"""Walk-forward backtest of the score-driven long-only strategy.

On each row of a symbol's evaluation slice, in time order: when flat and
``prob_up >= 0.6``, enter at the price; else when long and
``1 - prob_up >= 0.6``, exit ('SIGNAL'); then, when still long and the price
is 5% or more below the entry, exit ('STOP-LOSS'). There is no take-profit.

The walk is path dependent; ``operators/trip_walk`` cuts it into blocks of
rows that are walked side by side. Money then follows trip by
trip as a running product (every entry stakes a fifth of cash), computed as
a blocked running sum of logarithms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.asof import asof_join
from tickframe.operators.series import index_series, running_sum
from tickframe.operators.trip_walk import Rule, walk_trips
from tickframe.plans.evaluation import BUY_THRESHOLD, EVALUATION_SLICE_SQL, slice_rows
from tickframe.plans.features import FEATURE_MATRIX_SQL, feature_matrix
from tickframe.session import materialize
from tickframe.sources.tables import read_table

STOP_LOSS = -0.05
FEE_RATE = 0.001
STAKE_FRACTION = 0.2
STARTING_CASH = 10_000.0

def trips_from_slice(slice_df: DataFrame) -> DataFrame:
    """Round trips of every symbol, numbered from 1 in entry order."""
    trips = materialize(walk_trips(slice_df, Rule(BUY_THRESHOLD, STOP_LOSS)))
    numbered = materialize(index_series(trips, "symbol", "entered_at", count_col=None))
    pnl = (F.lit(1 - FEE_RATE) * F.col("exit_price") / F.col("entry_price") - 1) * 100
    return numbered.select("symbol", (F.col("i") + 1).cast("int").alias("trip_no"),
                           "entered_at", "entry_price", "exited_at", "exit_price",
                           pnl.alias("pnl_pct"), "note")


def evaluation_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features = feature_matrix(spark, tables_dir)
    scores = read_table(spark, tables_dir, "tick_scores", ["tick_seq", "prob_up"])
    return features, slice_rows(features, scores)


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-only round trips per symbol from score thresholds and a stop-loss."""
    _, slice_df = evaluation_inputs(spark, tables_dir)
    return trips_from_slice(slice_df)


def compound(trips: DataFrame) -> DataFrame:
    """Money of each closed trip when every entry stakes a fifth of current cash.

    ``cash_after = cash_before · (1 - s + s · (1 - f)² · exit / entry)`` with
    stake share ``s`` and fee rate ``f``; the running product is a running
    sum of logarithms over the symbol's closed trips.
    """
    closed = trips.where(F.col("exited_at").isNotNull())
    keep = 1 - FEE_RATE
    growth = (1 - STAKE_FRACTION) + STAKE_FRACTION * keep * keep * F.col("exit_price") / F.col(
        "entry_price")
    # Closed trips are numbered 1..m without gaps: only a symbol's last trip can be open.
    with_log = closed.withColumn("_lg", F.log(growth))
    before = running_sum(with_log, "symbol", "trip_no", F.col("_lg"), "_lb", inclusive=False)
    cash_before = STARTING_CASH * F.exp(F.col("_lb"))
    stake = STAKE_FRACTION * cash_before
    entry_fee = FEE_RATE * stake
    cost = stake - entry_fee
    quantity = cost / F.col("entry_price")
    proceeds = quantity * F.col("exit_price")
    fee = FEE_RATE * proceeds
    pnl = proceeds - fee - cost
    return before.select(
        "symbol", "trip_no", "exited_at", "exit_price", entry_fee.alias("entry_fee"),
        pnl.alias("pnl"), (pnl / cost * 100).alias("pnl_pct"),
        (cash_before - stake + proceeds - fee).alias("cash"), "note")


def compounded_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money result of each closed round trip with compounding stakes and fees."""
    return compound(round_trips(spark, tables_dir))


def summarise(trips: DataFrame, money: DataFrame, features: DataFrame) -> DataFrame:
    """Per symbol with a closed trip: trips, win rate, profit, final value and return."""
    per_symbol = money.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trips"),
        (100.0 * F.avg(F.when(F.col("pnl") > 0, 1.0).otherwise(0.0))).alias("win_rate"),
        F.sum("pnl").alias("total_pnl"),
        F.max_by("cash", "trip_no").alias("_c"))
    still_open = trips.where(F.col("exited_at").isNull()).select(
        "symbol", F.col("entry_price").alias("_open_entry"))
    last_price = features.groupBy("symbol").agg(
        F.max_by("current_price", "fetched_at").alias("_last"))
    s = STAKE_FRACTION * F.col("_c")
    open_value = F.col("_c") - s + ((1 - FEE_RATE) * s / F.col("_open_entry")) * F.col("_last")
    final = F.when(F.col("_open_entry").isNull(), F.col("_c")).otherwise(open_value)
    out = (per_symbol.join(still_open, "symbol", "left")
                     .join(last_price, "symbol", "left")
                     .withColumn("final_value", final))
    return out.select("symbol", "trips", "win_rate", "total_pnl", "final_value",
                      ((F.col("final_value") - STARTING_CASH) / STARTING_CASH * 100)
                      .alias("return_pct"))


def strategy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest summary per symbol of the score-driven strategy."""
    features, slice_df = evaluation_inputs(spark, tables_dir)
    trips = trips_from_slice(slice_df)
    return summarise(trips, compound(trips), features)


def write_backtest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Store the round trips (with their money) and the summary as tables under ``out_dir``."""
    features, slice_df = evaluation_inputs(spark, tables_dir)
    trips = trips_from_slice(slice_df).cache()
    money = compound(trips).cache()
    trips.join(money.select("symbol", "trip_no", "entry_fee", "pnl", "cash"),
               ["symbol", "trip_no"], "left").write.parquet(
        f"{out_dir}/round_trips.parquet")
    summarise(trips, money, features).write.parquet(
        f"{out_dir}/strategy_summary.parquet")
    trips.unpersist()
    money.unpersist()


def account_values(slice_df: DataFrame, trips: DataFrame, features: DataFrame) -> DataFrame:
    """``symbol, i, value``: the account's worth after every slice row, and at the symbol's last feature row.

    A row belongs to the newest trip entered by then, which holds until its exit.
    """
    last = features.groupBy("symbol").agg(F.max_by(F.struct("fetched_at", "current_price"), "fetched_at").alias("_l"))
    end = slice_df.groupBy("symbol").agg((F.max("i") + 1).alias("i")).join(last, "symbol").select(
        "symbol", "i", "_l.fetched_at", "_l.current_price")
    points = slice_df.select("symbol", "i", "fetched_at", "current_price").unionByName(end)
    money = compound(trips).select("symbol", "trip_no", "cash")
    start = money.select("symbol", (F.col("trip_no") + 1).alias("trip_no"), F.col("cash").alias("before"))
    states = (trips.select("symbol", "trip_no", "entered_at", "entry_price", "exited_at")
                   .join(money, ["symbol", "trip_no"], "left").join(start, ["symbol", "trip_no"], "left"))
    placed = asof_join(points, materialize(states), "symbol", "fetched_at", "entered_at",
                       ["entry_price", "exited_at", "cash", "before"], "trip")
    before = F.coalesce("trip.before", F.lit(STARTING_CASH))
    held = before * ((1 - STAKE_FRACTION) + STAKE_FRACTION * (1 - FEE_RATE) * F.col("current_price")
                     / F.col("trip.entry_price"))
    value = (F.when(F.col("trip").isNull(), STARTING_CASH)
              .when(F.col("trip.exited_at") <= F.col("fetched_at"), F.col("trip.cash")).otherwise(held))
    return placed.select("symbol", "i", value.alias("value"))


def risk_figures(values: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Points, final value, largest drawdown in percent and Sharpe ratio per symbol.

    Peaks and previous values are found per block of rows and carried over from the blocks before.
    """
    rows = materialize(values.withColumn("_b", F.floor(F.col("i") / block_rows)))
    order = Window.partitionBy("symbol").orderBy("_b")
    carried = rows.groupBy("symbol", "_b").agg(F.max("value").alias("_top"), F.max_by("value", "i").alias("_end")).select(
        "symbol", "_b", F.max("_top").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_top"),
        F.lag("_end").over(order).alias("_end"))
    within = Window.partitionBy("symbol", "_b").orderBy("i")
    start = F.lit(STARTING_CASH)
    known = (rows.withColumns({"_max": F.max("value").over(within), "_lag": F.lag("value").over(within)})
                 .join(carried, ["symbol", "_b"])
                 .withColumns({"_peak": F.greatest(start, "_top", "_max"),
                               "_return": F.col("value") / F.coalesce("_lag", "_end", start) - 1}))
    return known.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("points"), F.max_by("value", "i").alias("final_value"),
        F.max((F.col("_peak") - F.col("value")) / F.col("_peak") * 100).alias("max_drawdown_pct"),
        F.try_divide(F.avg("_return"), F.stddev_samp("_return")).alias("sharpe"))


def backtest_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharpe ratio and maximum drawdown per symbol of the score-driven strategy, valued at every tick."""
    features, slice_df = evaluation_inputs(spark, tables_dir)
    slice_df = materialize(slice_df)
    return risk_figures(account_values(slice_df, trips_from_slice(slice_df), features))


# Plain SQL statement of the walk: one recursive step per row.
_WALK_SQL = """
ev AS MATERIALIZED (SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) AS INTEGER) AS k,
              fetched_at, current_price AS p, prob_up FROM slice),
walk(symbol, k, lg, ep, et, trip, action, t, p) AS (
  SELECT DISTINCT symbol, 0, false, NULL::DOUBLE, NULL::TIMESTAMPTZ, 0, NULL::VARCHAR,
         NULL::TIMESTAMPTZ, NULL::DOUBLE FROM ev
  UNION ALL
  SELECT ev.symbol, ev.k,
         CASE WHEN NOT w.lg AND ev.prob_up >= 0.6 THEN true
              WHEN w.lg AND 1 - ev.prob_up >= 0.6 THEN false
              WHEN w.lg AND (ev.p - w.ep) / w.ep <= -0.05 THEN false
              ELSE w.lg END,
         CASE WHEN NOT w.lg AND ev.prob_up >= 0.6 THEN ev.p ELSE w.ep END,
         CASE WHEN NOT w.lg AND ev.prob_up >= 0.6 THEN ev.fetched_at ELSE w.et END,
         CASE WHEN NOT w.lg AND ev.prob_up >= 0.6 THEN w.trip + 1 ELSE w.trip END,
         CASE WHEN NOT w.lg AND ev.prob_up >= 0.6 THEN 'ENTER'
              WHEN w.lg AND 1 - ev.prob_up >= 0.6 THEN 'SIGNAL'
              WHEN w.lg AND (ev.p - w.ep) / w.ep <= -0.05 THEN 'STOP-LOSS' END,
         ev.fetched_at, ev.p
  FROM walk w JOIN ev ON ev.symbol = w.symbol AND ev.k = w.k + 1),
trips AS MATERIALIZED (
  SELECT e.symbol, CAST(e.trip AS INTEGER) AS trip_no, e.t AS entered_at, e.p AS entry_price,
         x.t AS exited_at, x.p AS exit_price, (0.999 * x.p / e.p - 1) * 100 AS pnl_pct, x.action AS note
  FROM walk e LEFT JOIN walk x ON x.symbol = e.symbol AND x.trip = e.trip
                              AND x.action IN ('SIGNAL', 'STOP-LOSS')
  WHERE e.action = 'ENTER')"""


def _with_slice(sql: str) -> str:
    return (f"WITH RECURSIVE slice_all AS MATERIALIZED ({FEATURE_MATRIX_SQL}),\n"
            f"slice AS MATERIALIZED ({EVALUATION_SLICE_SQL}),{sql}")


ROUND_TRIPS_SQL = _with_slice(_WALK_SQL + "\nSELECT * FROM trips")

_MONEY_SQL = _WALK_SQL + """,
money(symbol, trip_no, cash) AS (
  SELECT DISTINCT symbol, 0, 10000::DOUBLE FROM trips
  UNION ALL
  SELECT t.symbol, t.trip_no,
         m.cash - 0.2 * m.cash + (0.2 * m.cash - 0.001 * 0.2 * m.cash) / t.entry_price * t.exit_price
                - 0.001 * ((0.2 * m.cash - 0.001 * 0.2 * m.cash) / t.entry_price * t.exit_price)
  FROM money m JOIN trips t ON t.symbol = m.symbol AND t.trip_no = m.trip_no + 1
  WHERE t.exited_at IS NOT NULL),
pnl AS (
  SELECT t.symbol, t.trip_no, t.exited_at, t.exit_price, 0.001 * 0.2 * m.cash AS entry_fee,
         (0.2 * m.cash - 0.001 * 0.2 * m.cash) / t.entry_price * t.exit_price * 0.999
           - (0.2 * m.cash - 0.001 * 0.2 * m.cash) AS pnl,
         ((0.2 * m.cash - 0.001 * 0.2 * m.cash) / t.entry_price * t.exit_price * 0.999
           - (0.2 * m.cash - 0.001 * 0.2 * m.cash)) / (0.2 * m.cash - 0.001 * 0.2 * m.cash) * 100 AS pnl_pct,
         a.cash, t.note
  FROM trips t JOIN money m ON m.symbol = t.symbol AND m.trip_no = t.trip_no - 1
               JOIN money a ON a.symbol = t.symbol AND a.trip_no = t.trip_no
  WHERE t.exited_at IS NOT NULL)"""

COMPOUNDED_PNL_SQL = _with_slice(_MONEY_SQL + "\nSELECT * FROM pnl")

STRATEGY_SUMMARY_SQL = _with_slice(_MONEY_SQL + """,
fm AS (SELECT symbol, arg_max(current_price, fetched_at) AS last_price FROM slice_all GROUP BY symbol),
op AS (SELECT symbol, entry_price FROM trips WHERE exited_at IS NULL),
agg AS (SELECT symbol, count(*) AS trips, 100.0 * avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
               sum(pnl) AS total_pnl, arg_max(cash, trip_no) AS c FROM pnl GROUP BY symbol)
SELECT agg.symbol, trips, win_rate, total_pnl,
       CASE WHEN op.entry_price IS NULL THEN c
            ELSE c - 0.2 * c + (0.999 * 0.2 * c / op.entry_price) * fm.last_price END AS final_value,
       (CASE WHEN op.entry_price IS NULL THEN c
             ELSE c - 0.2 * c + (0.999 * 0.2 * c / op.entry_price) * fm.last_price END - 10000) / 10000 * 100
         AS return_pct
FROM agg LEFT JOIN op USING (symbol) LEFT JOIN fm USING (symbol)""")
