"""Close open paper positions at the first streamed price that breaches their limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.plans.ledger import FEE_RATE, POSITION_COLUMNS, STOP_LOSS, TAKE_PROFIT, stored_positions
from tickframe.session import fresh_dir
from tickframe.streaming.ticks import publish, read_or_none, run_until_caught_up, table_stream

BLOCK_SEQS = 4096       # ticks are searched in blocks of so many consecutive seq numbers
POSITION_KEY = ["account_id", "symbol"]
EXIT_SCHEMA = ("account_id BIGINT, symbol STRING, tick_seq BIGINT, triggered_at TIMESTAMP, price DOUBLE, r DOUBLE, "
               "reason STRING, pnl DOUBLE")


def _move(price: Column) -> Column:
    return (price - F.col("entry_price")) / F.col("entry_price")


def advancing_ticks(ticks: DataFrame, newest: DataFrame) -> DataFrame:
    """Ticks later than every tick of their symbol with a lower ``seq``, and than ``newest`` (``symbol, time``).

    The latest time is first carried from block to block, then from tick to tick within each, so no
    task sorts a whole symbol.
    """
    blocks = ticks.groupBy("symbol", "block").agg(F.max("fetched_at").alias("latest")).join(newest, "symbol", "left")
    earlier = F.max("latest").over(Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    entered = blocks.select("symbol", "block", F.greatest("time", earlier).alias("entered"))
    within = F.max("fetched_at").over(
        Window.partitionBy("symbol", "block").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1))
    return (ticks.withColumn("within", within).join(entered, ["symbol", "block"])
                 .withColumn("before", F.greatest("within", "entered"))
                 .where("before is null or fetched_at > before").select(*ticks.columns))


def price_blocks(ticks: DataFrame) -> DataFrame:
    """The priced ticks of every block in order, with their price range and latest time."""
    return ticks.where("current_price <> 0").groupBy("symbol", "block").agg(
        F.min("current_price").alias("low"), F.max("current_price").alias("high"), F.max("fetched_at").alias("latest"),
        F.array_sort(F.collect_list(F.struct("seq", "fetched_at", "current_price"))).alias("ticks"))


def first_breaches(positions: DataFrame, blocks: DataFrame) -> DataFrame:
    """The first tick in ``price_blocks`` of advancing ticks that breaches a limit of each position, if any does.

    Per symbol, the price range of every block shows where a limit is breached. A position is then
    compared with the ticks of two blocks at most: the one during which it was opened, whose extreme
    price may be older than the position, and the first later one with a breach.
    """
    after_opening = lambda time: F.col("opened_at").isNull() | (time > F.col("opened_at"))
    breached = lambda low, high: (_move(low) <= STOP_LOSS) | (_move(high) >= TAKE_PROFIT)
    ranges = blocks.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("block", "low", "high", "latest"))).alias("ranges"))
    where = F.filter("ranges", lambda b: after_opening(b["latest"]) & breached(b["low"], b["high"]))
    candidates = positions.join(ranges, "symbol").select(
        *positions.columns, F.explode(F.slice(where["block"], 1, 2)).alias("block"))
    hits = F.filter("ticks", lambda t: after_opening(t["fetched_at"]) & breached(t["current_price"], t["current_price"]))
    found = (candidates.join(blocks.select("symbol", "block", "ticks"), ["symbol", "block"])
                       .select(*positions.columns, F.get(hits, F.lit(0)).alias("tick")).where("tick is not null"))
    return found.groupBy(*positions.columns).agg(F.min("tick").alias("tick"))


def exit_rows(breaches: DataFrame) -> DataFrame:
    """The closed positions with trigger, reason and realised profit (entry fee excluded)."""
    price = F.col("tick.current_price")
    proceeds = F.col("quantity") * price
    return breaches.select(
        *POSITION_KEY, F.col("tick.seq").alias("tick_seq"), F.col("tick.fetched_at").alias("triggered_at"),
        price.alias("price"), _move(price).alias("r"),
        F.when(_move(price) <= STOP_LOSS, "STOP_LOSS").otherwise("TAKE_PROFIT").alias("reason"),
        (proceeds - FEE_RATE * proceeds - F.col("entry_cost")).alias("pnl"))


def start_risk_exits(ticks: DataFrame, positions: DataFrame, out_dir: str) -> str:
    """Watch ``positions`` over a tick stream and append each exit once to ``out_dir/exits``.

    A batch looks only at positions that have no exit yet, so a batch repeated after a crash adds just
    the exits that it had not written. ``out_dir/newest`` carries every symbol's latest tick time from
    batch to batch; late and repeated ticks trigger nothing.
    """
    spark, table, newest = ticks.sparkSession, f"{out_dir}/exits", f"{out_dir}/newest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("symbol is not null and fetched_at is not null").select(
            "symbol", "seq", "fetched_at", "current_price", F.floor(F.col("seq") / BLOCK_SEQS).alias("block")).persist()
        stored = read_or_none(spark, newest)
        known = (spark.createDataFrame([], "symbol STRING, time TIMESTAMP") if stored is None else
                 stored.where(F.col("batch_id") == batch_id - 1).groupBy("symbol").agg(F.max("time").alias("time")))
        closed = read_or_none(spark, table)
        watched = positions if closed is None else positions.join(closed.select(*POSITION_KEY), POSITION_KEY, "left_anti")
        blocks = price_blocks(advancing_ticks(rows, known)).persist()
        exit_rows(first_breaches(watched, blocks)).write.mode("append").parquet(table)
        times = known.union(rows.select("symbol", "fetched_at")).groupBy("symbol").agg(F.max("time").alias("time"))
        publish(times, newest, batch_id)
        blocks.unpersist()
        rows.unpersist()

    run_until_caught_up(ticks, handle, f"{out_dir}/checkpoint")
    return table


def stream_risk_exits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every open paper position that a streamed price closes by stop-loss or take-profit."""
    positions = stored_positions(spark, tables_dir).select(*POSITION_COLUMNS)
    table = start_risk_exits(table_stream(spark, tables_dir, "market_ticks"), positions,
                             out_dir or fresh_dir(spark, "risk-exits"))
    rows = read_or_none(spark, table)
    return spark.createDataFrame([], EXIT_SCHEMA) if rows is None else rows


STREAM_RISK_EXITS_SQL = f"""
WITH advancing AS (
  SELECT * FROM (SELECT *, max(fetched_at) OVER (PARTITION BY symbol ORDER BY seq
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
                 FROM market_ticks)
  WHERE (before IS NULL OR fetched_at > before) AND current_price <> 0),
moves AS (
  SELECT p.*, t.seq, t.fetched_at, t.current_price AS price, (t.current_price - entry_price) / entry_price AS r
  FROM paper_positions p JOIN advancing t ON t.symbol = p.symbol AND (opened_at IS NULL OR t.fetched_at > opened_at))
SELECT account_id, symbol, seq AS tick_seq, fetched_at AS triggered_at, price, r,
       CASE WHEN r <= {STOP_LOSS} THEN 'STOP_LOSS' ELSE 'TAKE_PROFIT' END AS reason,
       quantity * price - {FEE_RATE} * (quantity * price) - entry_cost AS pnl
FROM moves WHERE r <= {STOP_LOSS} OR r >= {TAKE_PROFIT}
QUALIFY row_number() OVER (PARTITION BY account_id, symbol ORDER BY seq) = 1"""
