"""Paper-trading ledger: account states, fills, positions, valuation and one trading cycle.

The ledger is a set of append-only tables (``paper_portfolio``,
``paper_trades``, ``paper_equity``) plus the current ``paper_positions``. A
trading cycle is a set of joins over them and the current signals:

1. risk exits (stop-loss, take-profit) at the cycle's signal prices,
2. signal exits for the remaining positions whose symbol shows SELL,
3. sell fills, then entries into BUY symbols with a shrinking stake,
4. the merged positions, the new account states and equity points.

Every step is keyed by account or symbol; nothing is looped per account.
The ``*_SQL`` constants state deterministic results in plain SQL (DuckDB
dialect, tables as views under their names); tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import round_half_even
from tickframe.operators.series import absent_rows, index_series, last_per_key, top_per_key
from tickframe.plans.market import as_of_column, latest_prices
from tickframe.session import fresh_dir, materialize
from tickframe.sources.tables import read_table

STARTING_CASH = 10_000.0
FEE_RATE = 0.001
STOP_LOSS = -0.05
TAKE_PROFIT = 0.10
MAX_POSITIONS = 3
STAKE_FRACTION = 0.2
MIN_CONFIDENCE = 0.6
MIN_STAKE = 1.0

# Ledger text of each exit reason.
EXIT_SIGNAL_TEXT = {
    "SIGNAL": "SELL (SIGNAL)",
    "STOP_LOSS": "STOP_LOSS (STOP-LOSS)",
    "TAKE_PROFIT": "TAKE_PROFIT (TAKE-PROFIT)",
}

POSITION_COLUMNS = ["account_id", "symbol", "quantity", "entry_price", "entry_cost", "opened_at"]


# ---------------------------------------------------------------- read views

def stored_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open positions: ``paper_positions`` with the recorded changes applied.

    A change without a quantity closes the position. Changes count once their cycle's account states are stored.
    """
    positions, changes = (read_table(spark, tables_dir, name) for name in ("paper_positions", "paper_position_changes"))
    if not changes.inputFiles():
        return positions
    cycles = read_table(spark, tables_dir, "paper_portfolio").select("account_id", "seq", F.col("updated_at").alias("changed_at"))
    newest = last_per_key(changes.join(cycles, ["account_id", "changed_at"]), ["account_id", "symbol"], ["seq"])
    return positions.join(newest, ["account_id", "symbol"], "left_anti").select(*positions.columns).unionByName(
        newest.where("quantity is not null").select(*positions.columns))


def latest_states(portfolio: DataFrame) -> DataFrame:
    """The highest-``seq`` state row of every account, all columns."""
    return last_per_key(portfolio, ["account_id"], ["seq"])


def latest_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every paper account: its newest stored state row."""
    return latest_states(read_table(spark, tables_dir, "paper_portfolio")).select(
        "account_id", "seq", "cash", "total_value", "total_pnl", "total_pnl_pct", "updated_at")


def recent_trades(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` newest fills of every account, rank 1 the newest (unknown times last)."""
    trades = read_table(spark, tables_dir, "paper_trades")
    ranked = top_per_key(trades, ["account_id"],
                         [F.col("executed_at").desc_nulls_last(), F.col("seq").desc()], n)
    return ranked.select("account_id", F.col("rank").cast("int"), "seq", "symbol", "side",
                         "quantity", "price", "cost", "fee", "pnl", "pnl_pct", "signal",
                         "confidence", "executed_at")


def open_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open positions of every account, rank 1 the most recently opened."""
    positions = stored_positions(spark, tables_dir).select(*POSITION_COLUMNS)
    w = Window.partitionBy("account_id").orderBy(F.col("opened_at").desc_nulls_last(),
                                                 F.col("symbol").asc_nulls_last())
    return positions.withColumn("rank", F.row_number().over(w)).select(
        "account_id", "rank", "symbol", "quantity", "entry_price", "entry_cost", "opened_at")


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every equity point with its 1-based position in the account's history.

    Numbered with the bucketed ``index_series`` (time order, ties by ``seq``,
    unknown times last), so a long-lived account is not sorted in one task.
    """
    equity = read_table(spark, tables_dir, "paper_equity")
    last = F.timestamp_seconds(F.lit(253402300799))   # 9999-12-31 23:59:59 UTC
    keyed = equity.withColumn("_t", F.coalesce("recorded_at", last))
    indexed = index_series(keyed, "account_id", "_t", tiebreak=["seq"], count_col=None,
                           bucket_seconds=3600)
    return indexed.select("account_id", (F.col("i") + 1).cast("int").alias("point"), "seq",
                          "recorded_at", "total_value", "cash", "positions_value")


def ledger_cash_check(spark: SparkSession, tables_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Stored cash against the cash implied by the fills, per account."""
    states = latest_states(read_table(spark, tables_dir, "paper_portfolio",
                                      ["account_id", "seq", "cash"]))
    trades = read_table(spark, tables_dir, "paper_trades", ["account_id", "side", "cost", "fee"])
    flows = trades.groupBy("account_id").agg(
        F.sum(F.when(F.col("side") == "BUY", F.col("cost"))).alias("_buys"),
        F.sum(F.when(F.col("side") == "SELL", F.col("cost") - F.col("fee"))).alias("_sells"),
        F.count(F.lit(1)).alias("n_trades"))
    implied = (F.lit(STARTING_CASH) - F.coalesce("_buys", F.lit(0.0))
               + F.coalesce("_sells", F.lit(0.0)))
    out = (states.join(flows, "account_id", "left")
                 .select("account_id", F.col("cash").alias("stored_cash"),
                         implied.alias("implied_cash"),
                         F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades")))
    diff = F.col("stored_cash") - F.col("implied_cash")
    return (out.withColumn("diff", diff)
               .withColumn("ok", F.abs(diff) <= tolerance * F.greatest(F.lit(1.0),
                                                                       F.abs("implied_cash")))
               .select("account_id", "stored_cash", "implied_cash", "diff", "ok", "n_trades"))


# ------------------------------------------------------------------ valuation

def marks(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions with the latest price of their symbol (``current_price``, null if none)."""
    return positions.join(prices.withColumnRenamed("price", "current_price"), "symbol", "left")


def position_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every open position marked to the latest stored price, with value and profit."""
    positions = stored_positions(spark, tables_dir).select(*POSITION_COLUMNS)
    ticks = read_table(spark, tables_dir, "market_ticks",
                       ["symbol", "seq", "fetched_at", "current_price"])
    value = F.col("quantity") * F.col("current_price")
    return (marks(positions, latest_prices(ticks))
            .withColumn("value", value)
            .withColumn("pnl", F.col("value") - F.col("entry_cost"))
            .withColumn("pnl_pct", F.col("pnl") / F.col("entry_cost") * 100)
            .select("account_id", "symbol", "quantity", "entry_price", "entry_cost",
                    "current_price", "value", "pnl", "pnl_pct"))


def account_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trader's status view: positions at the latest price (entry price if none), rounded."""
    positions = stored_positions(spark, tables_dir).select(*POSITION_COLUMNS)
    ticks = read_table(spark, tables_dir, "market_ticks",
                       ["symbol", "seq", "fetched_at", "current_price"])
    price = F.coalesce("current_price", "entry_price")
    value = F.col("quantity") * F.col("price")
    pnl = F.col("value") - F.col("entry_cost")
    return (marks(positions, latest_prices(ticks))
            .withColumn("price", price).withColumn("value", value).withColumn("pnl", pnl)
            .withColumn("pnl_pct", F.col("pnl") / F.col("entry_cost") * 100)
            .select("account_id", "symbol", round_half_even("quantity", 6).alias("quantity"),
                    round_half_even("entry_price", 2).alias("entry_price"),
                    round_half_even("price", 2).alias("price"), round_half_even("value", 2).alias("value"),
                    round_half_even("pnl", 2).alias("pnl"), round_half_even("pnl_pct", 2).alias("pnl_pct")))


def account_ids(portfolio: DataFrame, positions: DataFrame) -> DataFrame:
    """Every account that has a state row or a position."""
    return (portfolio.select("account_id").union(positions.select("account_id"))).distinct()


def current_cash(portfolio: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id, cash``: the newest state's cash, the starting cash if none."""
    states = latest_states(portfolio.select("account_id", "seq", "cash"))
    return (accounts.join(states, "account_id", "left")
                    .select("account_id", F.coalesce("cash", F.lit(STARTING_CASH)).alias("cash")))


def valuation(cash: DataFrame, positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Total value per account: cash plus positions at ``prices`` (entry price if none)."""
    held = (marks(positions, prices)
            .groupBy("account_id")
            .agg(F.sum(F.col("quantity") * F.coalesce("current_price", "entry_price"))
                  .alias("positions_value")))
    total = F.col("cash") + F.col("positions_value")
    return (cash.join(held, "account_id", "left")
                .withColumn("positions_value", F.coalesce("positions_value", F.lit(0.0)))
                .withColumn("total_value", total)
                .withColumn("total_pnl", F.col("total_value") - STARTING_CASH)
                .withColumn("total_pnl_pct", F.col("total_pnl") / STARTING_CASH * 100)
                .select("account_id", "cash", "positions_value", "total_value", "total_pnl",
                        "total_pnl_pct"))


def portfolio_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total value, positions value and profit of every account at the latest prices."""
    portfolio = read_table(spark, tables_dir, "paper_portfolio", ["account_id", "seq", "cash"])
    positions = stored_positions(spark, tables_dir).select(*POSITION_COLUMNS)
    ticks = read_table(spark, tables_dir, "market_ticks",
                       ["symbol", "seq", "fetched_at", "current_price"])
    cash = current_cash(portfolio, account_ids(portfolio, positions))
    return valuation(cash, positions, latest_prices(ticks))


# -------------------------------------------------------------- trading cycle

def current_signals(signals: DataFrame, as_of: datetime | str | Column | None = None) -> DataFrame:
    """The newest signal of every symbol at ``as_of`` (all signals when None), ties by higher id."""
    if as_of is not None:
        signals = signals.where(F.col("predicted_at") <= as_of_column(as_of))
    return last_per_key(signals, ["symbol"], ["predicted_at", "signal_id"])


def risk_exit_rows(positions: DataFrame, current: DataFrame) -> DataFrame:
    """Positions whose cycle price hits the stop-loss or the take-profit."""
    priced = positions.join(current.select("symbol", "price"), "symbol").where(
        F.col("price").isNotNull() & (F.col("price") != 0))
    r = (F.col("price") - F.col("entry_price")) / F.col("entry_price")
    reason = (F.when(F.col("r") <= STOP_LOSS, "STOP_LOSS")
               .when(F.col("r") >= TAKE_PROFIT, "TAKE_PROFIT"))
    return (priced.withColumn("r", r).withColumn("reason", reason)
                  .where(F.col("reason").isNotNull())
                  .select("account_id", "symbol", "price", "r", "reason",
                          F.lit(1.0).alias("confidence")))


def signal_exit_rows(positions: DataFrame, current: DataFrame, risk: DataFrame) -> DataFrame:
    """Positions whose symbol shows SELL and that no risk exit closes."""
    sells = current.where(F.col("signal") == "SELL").select("symbol", "price", "confidence")
    return (positions.select("account_id", "symbol")
                     .join(sells, "symbol")
                     .join(risk.select("account_id", "symbol"), ["account_id", "symbol"],
                           "left_anti")
                     .select("account_id", "symbol", "price", "confidence",
                             F.lit("SIGNAL").alias("reason")))


def sell_fill_rows(positions: DataFrame, risk: DataFrame, signal: DataFrame) -> DataFrame:
    """Whole-position sells with proceeds, fee and realised profit (entry fee excluded)."""
    exits = (risk.select("account_id", "symbol", "price", "confidence", "reason")
                 .unionByName(signal.select("account_id", "symbol", "price", "confidence",
                                            "reason")))
    text = F.create_map(*[F.lit(x) for kv in EXIT_SIGNAL_TEXT.items() for x in kv])
    proceeds = F.col("quantity") * F.col("price")
    fee = FEE_RATE * F.col("cost")
    pnl = F.col("cost") - F.col("fee") - F.col("entry_cost")
    return (exits.join(positions, ["account_id", "symbol"])
                 .withColumn("cost", proceeds).withColumn("fee", fee).withColumn("pnl", pnl)
                 .select("account_id", "symbol", F.lit("SELL").alias("side"), "quantity", "price",
                         "cost", "fee", "pnl",
                         (F.col("pnl") / F.col("entry_cost") * 100).alias("pnl_pct"),
                         text[F.col("reason")].alias("signal"), "confidence",
                         (F.col("cost") - F.col("fee")).alias("cash_delta")))


def entry_rows(spark: SparkSession, accounts: DataFrame, cash: DataFrame, positions: DataFrame,
               sells: DataFrame, current: DataFrame) -> DataFrame:
    """New positions per account: BUY symbols not held, in symbol order, shrinking stakes.

    An account holds at most three symbols after exits, so its first free
    BUY symbols are always among the first three BUY symbols overall. Only
    those (at most three rows) are fetched and paired with every account.
    """
    buys = (current.where((F.col("signal") == "BUY") & (F.col("confidence") >= MIN_CONFIDENCE)
                          & (F.col("price") > 0))
                   .select("symbol", "price", "confidence")
                   .orderBy("symbol").limit(MAX_POSITIONS).collect())
    if not buys:
        return spark.createDataFrame(
            [], "account_id BIGINT, symbol STRING, k INT, price DOUBLE, confidence DOUBLE, "
                "stake DOUBLE")
    offers = F.array(*[F.struct(F.lit(b["symbol"]).alias("symbol"),
                                F.lit(b["price"]).cast("double").alias("price"),
                                F.lit(b["confidence"]).cast("double").alias("confidence"))
                       for b in buys])
    held = positions.select("account_id", "symbol").join(
        sells.select("account_id", "symbol"), ["account_id", "symbol"], "left_anti")
    open_after = held.groupBy("account_id").agg(F.count(F.lit(1)).alias("_open"))
    cash_before = (cash.join(sells.groupBy("account_id").agg(F.sum("cash_delta").alias("_in")),
                             "account_id", "left")
                       .select("account_id",
                               (F.col("cash") + F.coalesce("_in", F.lit(0.0))).alias("_cash")))
    free = (accounts.select("account_id", F.explode(offers).alias("_o"))
                    .select("account_id", "_o.*")
                    .join(held, ["account_id", "symbol"], "left_anti"))
    k = F.row_number().over(Window.partitionBy("account_id").orderBy("symbol"))
    stake = F.col("_cash") * STAKE_FRACTION * F.pow(F.lit(1 - STAKE_FRACTION), F.col("k") - 1)
    return (free.withColumn("k", k)
                .join(open_after, "account_id", "left")
                .join(cash_before, "account_id")
                .where(F.col("k") <= MAX_POSITIONS - F.coalesce("_open", F.lit(0)))
                .withColumn("stake", stake)
                .where(F.col("stake") >= MIN_STAKE)
                .select("account_id", "symbol", F.col("k").cast("int"), "price", "confidence",
                        "stake"))


def buy_fill_rows(entries: DataFrame, as_of: Column) -> DataFrame:
    """Fills and position rows for the entries: the fee comes out of the stake."""
    fee = FEE_RATE * F.col("stake")
    return (entries.withColumn("fee", fee)
                   .withColumn("entry_cost", F.col("stake") - F.col("fee"))
                   .select("account_id", "symbol", F.lit("BUY").alias("side"),
                           (F.col("entry_cost") / F.col("price")).alias("quantity"), "price",
                           F.col("stake").alias("cost"), "fee", "entry_cost",
                           F.lit(None).cast("double").alias("pnl"),
                           F.lit(None).cast("double").alias("pnl_pct"),
                           F.lit("BUY").alias("signal"), "confidence",
                           (-F.col("stake")).alias("cash_delta"),
                           as_of.alias("opened_at")))


def merge_positions(positions: DataFrame, sells: DataFrame, buys: DataFrame) -> DataFrame:
    """Positions after the cycle: sold keys removed, bought keys inserted or replaced.

    A replaced key keeps its original ``opened_at``.
    """
    kept = positions.select(*POSITION_COLUMNS).join(
        sells.select("account_id", "symbol"), ["account_id", "symbol"], "left_anti")
    new = buys.select("account_id", "symbol", F.col("quantity").alias("_q"),
                      F.col("price").alias("_p"), F.col("entry_cost").alias("_c"),
                      F.col("opened_at").alias("_t"))
    merged = kept.join(new, ["account_id", "symbol"], "full")
    bought = F.col("_q").isNotNull()
    return merged.select(
        "account_id", "symbol",
        F.when(bought, F.col("_q")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(bought, F.col("_p")).otherwise(F.col("entry_price")).alias("entry_price"),
        F.when(bought, F.col("_c")).otherwise(F.col("entry_cost")).alias("entry_cost"),
        F.when(F.col("quantity").isNotNull(), F.col("opened_at")).otherwise(F.col("_t"))
         .alias("opened_at"))


class Cycle:
    """The joins of one trading cycle at ``as_of`` over a folder of ledger tables.

    ``as_of`` defaults to the newest signal time. ``current``, one signal per symbol,
    takes the place of the stored signals. Intermediate frames are
    attributes so that callers (and the per-step jobs) share one definition.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 as_of: datetime | str | None = None, current: DataFrame | None = None):
        self.spark = spark
        signals = read_table(spark, tables_dir, "trade_signals") if current is None else current
        if as_of is None:
            newest = signals.agg(F.max(F.unix_micros("predicted_at")).alias("t")).first()["t"]
            self.as_of = F.timestamp_micros(F.lit(newest or 0))
            self.current = current_signals(signals)
        else:
            self.as_of = as_of_column(as_of)
            self.current = current_signals(signals, self.as_of)
        self.portfolio = read_table(spark, tables_dir, "paper_portfolio")
        self.positions = stored_positions(spark, tables_dir).select(*POSITION_COLUMNS)
        self.accounts = account_ids(self.portfolio, self.positions)
        self.cash = current_cash(self.portfolio, self.accounts)
        self.risk = risk_exit_rows(self.positions, self.current)
        self.signal = signal_exit_rows(self.positions, self.current, self.risk)
        self.sells = sell_fill_rows(self.positions, self.risk, self.signal)
        self.entries = entry_rows(spark, self.accounts, self.cash, self.positions, self.sells,
                                  self.current)
        self.buys = buy_fill_rows(self.entries, self.as_of)
        self.new_positions = merge_positions(self.positions, self.sells, self.buys)

    def fills(self) -> DataFrame:
        """All fills of the cycle: sells first, then buys."""
        cols = ["account_id", "symbol", "side", "quantity", "price", "cost", "fee", "pnl",
                "pnl_pct", "signal", "confidence", "cash_delta"]
        return self.sells.select(*cols).unionByName(self.buys.select(*cols))

    def states(self, prices: DataFrame) -> DataFrame:
        """Account states after the cycle, positions valued at ``prices`` (entry price if none)."""
        delta = self.fills().groupBy("account_id").agg(F.sum("cash_delta").alias("_d"))
        cash = (self.cash.join(delta, "account_id", "left")
                         .select("account_id",
                                 (F.col("cash") + F.coalesce("_d", F.lit(0.0))).alias("cash")))
        return valuation(cash, self.new_positions, prices)

    def cycle_prices(self) -> DataFrame:
        """``symbol, price``: the cycle's signal prices."""
        return self.current.where(F.col("price").isNotNull()).select("symbol", "price")


def risk_exits(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Positions a cycle closes by stop-loss or take-profit at the signal prices."""
    return Cycle(spark, tables_dir, as_of).risk


def signal_exits(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Positions a cycle closes because their symbol's current signal is SELL."""
    return Cycle(spark, tables_dir, as_of).signal


def sell_fills(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Ledger fills for every position a cycle closes."""
    return Cycle(spark, tables_dir, as_of).sells


def entry_candidates(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """New positions every account opens in a cycle, with their stakes."""
    return Cycle(spark, tables_dir, as_of).entries


def buy_fills(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Ledger fills and position rows for every entry of a cycle."""
    return Cycle(spark, tables_dir, as_of).buys


def position_merge(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The positions table after a cycle's sells and buys."""
    return Cycle(spark, tables_dir, as_of).new_positions


# ------------------------------------------------------------- ledger writes

def _next_seq(table: DataFrame) -> int:
    return (table.agg(F.max("seq").alias("m")).first()["m"] or 0) + 1


def _numbered(rows: DataFrame, first_seq: int, order: Sequence[str],
              col: str = "seq") -> DataFrame:
    """Give new ledger rows unique ``seq`` values from ``first_seq`` on, increasing in ``order``.

    A range-partitioned sort followed by ``monotonically_increasing_id``: the
    values increase with the order but are not contiguous, and no single
    task numbers all rows.
    """
    return rows.orderBy(*order).withColumn(
        col, (F.monotonically_increasing_id() + first_seq).cast("long"))


def cycle_rows(spark: SparkSession, tables_dir: str, cycle: Cycle, prices: DataFrame | None = None) -> dict[str, DataFrame]:
    """The fills, account states and equity points that a cycle adds, by table, stamped with its time."""
    prices = cycle.cycle_prices() if prices is None else prices
    states = cycle.states(prices).cache()
    fills = cycle.fills().withColumn("_o", F.when(F.col("side") == "SELL", 0).otherwise(1))
    added = {}
    for name, rows, time, order in (("paper_trades", fills, "executed_at", ["_o", "account_id", "symbol"]),
                                    ("paper_portfolio", states, "updated_at", ["account_id"]),
                                    ("paper_equity", states, "recorded_at", ["account_id"])):
        stored = read_table(spark, tables_dir, name)
        added[name] = _numbered(rows.withColumn(time, cycle.as_of), _next_seq(stored), order).select(*stored.columns)
    return added


def _with_ids(positions: DataFrame, old: DataFrame) -> DataFrame:
    """``positions`` with the ids that they have in ``old``, and new ones for those just opened."""
    first_id = (old.agg(F.max("position_id").alias("m")).first()["m"] or 0) + 1
    with_ids = positions.join(old.select("account_id", "symbol", "position_id"), ["account_id", "symbol"], "left")
    opened = _numbered(with_ids.where("position_id is null").drop("position_id"), first_id, ["account_id", "symbol"],
                       "position_id")
    return with_ids.where("position_id is not null").select(*old.columns).unionByName(opened.select(*old.columns))


def append_cycle(spark: SparkSession, tables_dir: str, cycle: Cycle, out_dir: str,
                 prices: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write complete new versions of the four ledger tables, the cycle's rows included, under ``out_dir``.

    Returns the appended rows by table. ``record_cycle`` writes only these.
    """
    appended = cycle_rows(spark, tables_dir, cycle, prices)
    for name, rows in appended.items():
        read_table(spark, tables_dir, name).unionByName(rows).write.parquet(f"{out_dir}/{name}.parquet")
    _with_ids(cycle.new_positions, stored_positions(spark, tables_dir)).write.parquet(f"{out_dir}/paper_positions.parquet")
    return appended


def record_cycle(spark: SparkSession, tables_dir: str, cycle: Cycle, out_dir: str) -> DataFrame:
    """Add only a cycle's rows to the ledger tables under ``out_dir``; returns its account states.

    With ``tables_dir`` as ``out_dir`` the ledger grows in place, whatever its length, and no stored file
    changes. Positions that were opened or closed go to ``paper_position_changes`` (see ``stored_positions``).
    The account states are written last and put the cycle in force: if it was cut short, running it again
    adds what is missing, and a cycle that is in force is not recorded twice.
    """
    recorded = read_table(spark, out_dir, "paper_portfolio").where(F.col("updated_at") == cycle.as_of)
    if not recorded.isEmpty():
        return recorded
    rows = {name: materialize(added) for name, added in cycle_rows(spark, tables_dir, cycle).items()}
    old = stored_positions(spark, tables_dir)
    key = ["account_id", "symbol"]
    touched = rows["paper_trades"].select(*key).distinct()
    held = _with_ids(cycle.new_positions.join(touched, key, "left_semi"), old)
    changes = materialize(touched.join(held, key, "left").withColumn("changed_at", cycle.as_of).select(
        *old.columns, "changed_at"))

    fills = absent_rows(rows["paper_trades"], read_table(spark, out_dir, "paper_trades"), [*key, "side", "executed_at"],
                        "executed_at")
    points = absent_rows(rows["paper_equity"], read_table(spark, out_dir, "paper_equity"), ["account_id", "recorded_at"],
                         "recorded_at")
    for name, added in (("paper_trades", fills), ("paper_equity", points), ("paper_position_changes", changes),
                        ("paper_portfolio", rows["paper_portfolio"])):
        added.write.mode("append").parquet(f"{out_dir}/{name}.parquet")
    return rows["paper_portfolio"]


def paper_trading_cycle(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Run one full cycle and write the new ledger versions; returns the appended fills."""
    out_dir = out_dir or fresh_dir(spark, "ledger")
    cycle = Cycle(spark, tables_dir, as_of)
    first = _next_seq(read_table(spark, tables_dir, "paper_trades"))
    append_cycle(spark, tables_dir, cycle, out_dir)
    return read_table(spark, out_dir, "paper_trades").where(F.col("seq") >= first)


def ledger_append(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Record one cycle's rows, and nothing else, under ``out_dir``; returns the account states among them.

    Pass the ledger's own folder as ``out_dir`` to let it grow in place.
    """
    return record_cycle(spark, tables_dir, Cycle(spark, tables_dir, as_of), out_dir or fresh_dir(spark, "ledger"))


def ledger_reset(spark: SparkSession, tables_dir: str, accounts: Sequence[int] | None = None,
                 as_of: datetime | str | None = None, out_dir: str | None = None) -> DataFrame:
    """Reset accounts to a fresh state and write new ledger versions; returns the seed rows.

    ``accounts`` defaults to every account with a state row; ``as_of`` to
    the newest stored state time.
    """
    portfolio = read_table(spark, tables_dir, "paper_portfolio")
    if accounts is None:
        chosen = portfolio.select("account_id").distinct()
    else:
        chosen = spark.createDataFrame([(int(a),) for a in accounts], "account_id BIGINT")
    if as_of is None:
        newest = portfolio.agg(F.max(F.unix_micros("updated_at")).alias("t")).first()["t"]
        stamp = F.timestamp_micros(F.lit(newest or 0))
    else:
        stamp = as_of_column(as_of)
    seeds = chosen.select("account_id", F.lit(STARTING_CASH).alias("cash"),
                          F.lit(STARTING_CASH).alias("total_value"),
                          F.lit(0.0).alias("total_pnl"), F.lit(0.0).alias("total_pnl_pct"),
                          stamp.alias("updated_at"))
    out_dir = out_dir or fresh_dir(spark, "ledger")
    for name in ("paper_positions", "paper_trades", "paper_equity"):
        table = stored_positions(spark, tables_dir) if name == "paper_positions" else read_table(spark, tables_dir, name)
        table.join(chosen, "account_id", "left_anti").select(*table.columns).write.parquet(f"{out_dir}/{name}.parquet")
    kept = portfolio.join(chosen, "account_id", "left_anti")
    fresh = _numbered(seeds, _next_seq(portfolio), ["account_id"])
    kept.unionByName(fresh.select(*portfolio.columns)).write.parquet(
        f"{out_dir}/paper_portfolio.parquet")
    return seeds


# ---------------------------------------------------------------- oracle SQL

_CURRENT_SQL = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol
                                  ORDER BY predicted_at DESC, signal_id DESC) AS rn
                       FROM trade_signals) WHERE rn = 1)"""

_LATEST_PRICE_SQL = """
lp AS (SELECT symbol, arg_max(current_price, (fetched_at, -seq)) AS price
       FROM market_ticks WHERE current_price IS NOT NULL GROUP BY symbol)"""

LATEST_PORTFOLIO_SQL = """
SELECT account_id, seq, cash, total_value, total_pnl, total_pnl_pct, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS r
      FROM paper_portfolio) WHERE r = 1"""

RECENT_TRADES_SQL = """
SELECT * EXCLUDE (rank), CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY executed_at DESC NULLS LAST, seq DESC) AS rank
  FROM paper_trades) WHERE rank <= 50"""

OPEN_POSITIONS_SQL = """
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id
         ORDER BY opened_at DESC NULLS LAST, symbol NULLS LAST) AS INTEGER) AS rank,
       symbol, quantity, entry_price, entry_cost, opened_at
FROM paper_positions"""

EQUITY_CURVE_SQL = """
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id
         ORDER BY recorded_at NULLS LAST, seq) AS INTEGER) AS point,
       seq, recorded_at, total_value, cash, positions_value
FROM paper_equity"""

LEDGER_CASH_CHECK_SQL = f"""
WITH s AS ({LATEST_PORTFOLIO_SQL}),
f AS (SELECT account_id, sum(CASE WHEN side = 'BUY' THEN cost END) AS b,
             sum(CASE WHEN side = 'SELL' THEN cost - fee END) AS se, count(*) AS n
      FROM paper_trades GROUP BY account_id)
SELECT account_id, cash AS stored_cash, implied_cash, cash - implied_cash AS diff,
       abs(cash - implied_cash) <= 1e-6 * greatest(1, abs(implied_cash)) AS ok, n_trades
FROM (SELECT s.account_id, s.cash, 10000 - coalesce(f.b, 0) + coalesce(f.se, 0) AS implied_cash,
             coalesce(f.n, 0) AS n_trades
      FROM s LEFT JOIN f USING (account_id))"""

POSITION_MARKS_SQL = f"""
WITH {_LATEST_PRICE_SQL}
SELECT account_id, p.symbol, quantity, entry_price, entry_cost, lp.price AS current_price,
       quantity * lp.price AS value, quantity * lp.price - entry_cost AS pnl,
       (quantity * lp.price - entry_cost) / entry_cost * 100 AS pnl_pct
FROM paper_positions p LEFT JOIN lp USING (symbol)"""

ACCOUNT_STATUS_SQL = f"""
WITH {_LATEST_PRICE_SQL},
v AS (SELECT account_id, p.symbol, quantity, entry_price, entry_cost,
             coalesce(lp.price, entry_price) AS price
      FROM paper_positions p LEFT JOIN lp USING (symbol))
SELECT account_id, symbol, CAST(printf('%.6f', quantity) AS DOUBLE) AS quantity,
       CAST(printf('%.2f', entry_price) AS DOUBLE) AS entry_price,
       CAST(printf('%.2f', price) AS DOUBLE) AS price,
       CAST(printf('%.2f', quantity * price) AS DOUBLE) AS value,
       CAST(printf('%.2f', quantity * price - entry_cost) AS DOUBLE) AS pnl,
       CAST(printf('%.2f', (quantity * price - entry_cost) / entry_cost * 100) AS DOUBLE) AS pnl_pct
FROM v"""

PORTFOLIO_VALUATION_SQL = f"""
WITH {_LATEST_PRICE_SQL},
a AS (SELECT account_id FROM paper_portfolio UNION SELECT account_id FROM paper_positions),
c AS (SELECT account_id, arg_max(cash, seq) AS cash FROM paper_portfolio GROUP BY account_id),
pv AS (SELECT account_id, sum(quantity * coalesce(lp.price, entry_price)) AS v
       FROM paper_positions p LEFT JOIN lp USING (symbol) GROUP BY account_id)
SELECT account_id, coalesce(c.cash, 10000) AS cash, coalesce(pv.v, 0) AS positions_value,
       coalesce(c.cash, 10000) + coalesce(pv.v, 0) AS total_value,
       coalesce(c.cash, 10000) + coalesce(pv.v, 0) - 10000 AS total_pnl,
       (coalesce(c.cash, 10000) + coalesce(pv.v, 0) - 10000) / 10000 * 100 AS total_pnl_pct
FROM a LEFT JOIN c USING (account_id) LEFT JOIN pv USING (account_id)"""

_RISK_SQL = """
risk AS (SELECT account_id, symbol, price, r,
                CASE WHEN r <= -0.05 THEN 'STOP_LOSS' ELSE 'TAKE_PROFIT' END AS reason,
                1.0::DOUBLE AS confidence
         FROM (SELECT account_id, p.symbol, cur.price, (cur.price - entry_price) / entry_price AS r
               FROM paper_positions p JOIN cur USING (symbol)
               WHERE cur.price IS NOT NULL AND cur.price <> 0)
         WHERE r <= -0.05 OR r >= 0.10)"""

RISK_EXITS_SQL = f"""
WITH {_CURRENT_SQL}, {_RISK_SQL}
SELECT * FROM risk"""

SIGNAL_EXITS_SQL = f"""
WITH {_CURRENT_SQL}, {_RISK_SQL}
SELECT account_id, p.symbol, cur.price, cur.confidence, 'SIGNAL' AS reason
FROM paper_positions p JOIN cur USING (symbol)
WHERE cur.signal = 'SELL'
  AND NOT EXISTS (SELECT 1 FROM risk WHERE risk.account_id = p.account_id AND risk.symbol = p.symbol)"""

SELL_FILLS_SQL = f"""
WITH {_CURRENT_SQL},
x AS (SELECT account_id, p.symbol, quantity, entry_cost, cur.price, cur.signal, cur.confidence,
             (cur.price - entry_price) / entry_price AS r
      FROM paper_positions p JOIN cur USING (symbol)),
e AS (SELECT *, CASE WHEN price IS NOT NULL AND price <> 0 AND r <= -0.05 THEN 'STOP_LOSS (STOP-LOSS)'
                     WHEN price IS NOT NULL AND price <> 0 AND r >= 0.10 THEN 'TAKE_PROFIT (TAKE-PROFIT)'
                     WHEN signal = 'SELL' THEN 'SELL (SIGNAL)' END AS why,
             CASE WHEN price IS NOT NULL AND price <> 0 AND (r <= -0.05 OR r >= 0.10) THEN 1.0
                  ELSE confidence END AS conf
      FROM x)
SELECT account_id, symbol, 'SELL' AS side, quantity, price, quantity * price AS cost,
       0.001 * (quantity * price) AS fee,
       quantity * price - 0.001 * (quantity * price) - entry_cost AS pnl,
       (quantity * price - 0.001 * (quantity * price) - entry_cost) / entry_cost * 100 AS pnl_pct,
       why AS signal, conf AS confidence,
       quantity * price - 0.001 * (quantity * price) AS cash_delta
FROM e WHERE why IS NOT NULL"""

ENTRY_CANDIDATES_SQL = f"""
WITH {_CURRENT_SQL},
sells AS ({SELL_FILLS_SQL}),
acc AS (SELECT account_id FROM paper_portfolio UNION SELECT account_id FROM paper_positions),
cash AS (SELECT acc.account_id,
                coalesce((SELECT arg_max(cash, seq) FROM paper_portfolio q
                          WHERE q.account_id = acc.account_id), 10000)
                + coalesce((SELECT sum(cash_delta) FROM sells s WHERE s.account_id = acc.account_id), 0)
                AS c
         FROM acc),
held AS (SELECT account_id, symbol FROM paper_positions
         EXCEPT SELECT account_id, symbol FROM sells),
openn AS (SELECT account_id, count(*) AS o FROM held GROUP BY account_id),
buy AS (SELECT symbol, price, confidence FROM cur
        WHERE signal = 'BUY' AND confidence >= 0.6 AND price > 0),
cand AS (SELECT acc.account_id, buy.*,
                row_number() OVER (PARTITION BY acc.account_id ORDER BY buy.symbol) AS k
         FROM acc CROSS JOIN buy
         WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.account_id = acc.account_id
                                                  AND h.symbol = buy.symbol))
SELECT cand.account_id, symbol, CAST(k AS INTEGER) AS k, price, confidence,
       cash.c * 0.2 * pow(0.8, k - 1) AS stake
FROM cand JOIN cash USING (account_id) LEFT JOIN openn USING (account_id)
WHERE k <= 3 - coalesce(openn.o, 0) AND cash.c * 0.2 * pow(0.8, k - 1) >= 1"""

BUY_FILLS_SQL = f"""
SELECT account_id, symbol, 'BUY' AS side, (stake - 0.001 * stake) / price AS quantity, price,
       stake AS cost, 0.001 * stake AS fee, stake - 0.001 * stake AS entry_cost,
       NULL::DOUBLE AS pnl, NULL::DOUBLE AS pnl_pct, 'BUY' AS signal, confidence,
       -stake AS cash_delta, (SELECT max(predicted_at) FROM trade_signals) AS opened_at
FROM ({ENTRY_CANDIDATES_SQL})"""
