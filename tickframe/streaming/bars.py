"""Open, high, low and close bars of every symbol, kept current as ticks stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.dates import utc_date
from tickframe.operators.series import first_per_key
from tickframe.session import fresh_dir
from tickframe.streaming.ticks import (TICK_KEY, append_absent, newest_batch_rows, publish, read_or_none,
                                       run_until_caught_up, table_stream)

WIDTHS = (1, 5, 60, 1440)       # minutes; each divides a day, so every bar lies within one UTC date
BAR_KEY = ["symbol", "width_minutes", "bar_start"]
BAR_COLUMNS = [*BAR_KEY, "open", "high", "low", "close", "n_ticks", "total_volume"]


def _start(time: str, minutes: Column) -> Column:
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, minutes.cast("long") * 60_000_000))


def _widths() -> Column:
    return F.explode(F.array(*[F.lit(w) for w in WIDTHS])).alias("width_minutes")


def price_bars(series: DataFrame) -> DataFrame:
    """Bars of all widths over a series with one priced row per symbol and time.

    Ticks are first summed up per minute; wider bars are made of these. ``total_volume`` is a rolling
    figure, so a bar shows its latest row's and never a sum.
    """
    minutes = series.groupBy("symbol", _start("fetched_at", F.lit(1)).alias("minute")).agg(
        F.min_by("current_price", "fetched_at").alias("open"), F.max("current_price").alias("high"),
        F.min("current_price").alias("low"), F.max_by("current_price", "fetched_at").alias("close"),
        F.count(F.lit(1)).alias("n_ticks"), F.max_by("total_volume", "fetched_at").alias("total_volume"))
    return minutes.select("*", _widths()).groupBy(
        "symbol", "width_minutes", _start("minute", F.col("width_minutes")).alias("bar_start")).agg(
        F.min_by("open", "minute").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "minute").alias("close"), F.sum("n_ticks").alias("n_ticks"),
        F.max_by("total_volume", "minute").alias("total_volume"))


def start_price_bars(ticks: DataFrame, out_dir: str) -> str:
    """Keep the bars of a tick stream current in ``out_dir/bars``.

    A batch adds its ticks to ``out_dir/ticks`` and publishes the bars that they fall into, computed from the
    stored ticks of the touched symbols and dates. A bar whose last priced row gave way to an unpriced
    one that came first is published with no ticks.
    """
    spark, store, table = ticks.sparkSession, f"{out_dir}/ticks", f"{out_dir}/bars"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("symbol is not null and fetched_at is not null").persist()
        append_absent(batch, store, TICK_KEY, ["seq"])
        days = batch.select("symbol", utc_date("fetched_at").alias("tick_date")).distinct()
        dates = [r.tick_date for r in days.select("tick_date").distinct().collect()]
        if dates:
            near = spark.read.parquet(store).where(F.col("tick_date").isin(dates)).join(
                days, ["symbol", "tick_date"], "left_semi")
            series = first_per_key(near.select("seq", *TICK_KEY, "current_price", "total_volume"), TICK_KEY, ["seq"])
            touched = batch.select("symbol", "fetched_at", _widths()).select(
                "symbol", "width_minutes", _start("fetched_at", F.col("width_minutes")).alias("bar_start")).distinct()
            bars = touched.join(price_bars(series.where("current_price is not null")), BAR_KEY, "left")
            publish(bars.fillna(0, ["n_ticks"]), table, batch_id)
        batch.unpersist()

    run_until_caught_up(ticks, handle, f"{out_dir}/checkpoint")
    return table


def current_bars(table: DataFrame) -> DataFrame:
    """The newest version of every bar that holds a tick."""
    return newest_batch_rows(table, *BAR_KEY).where("n_ticks > 0").select(*BAR_COLUMNS)


def stream_price_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bars of 1, 5, 60 and 1,440 minutes of every symbol, from the stored ticks read as a stream."""
    table = start_price_bars(table_stream(spark, tables_dir, "market_ticks"), out_dir or fresh_dir(spark, "price-bars"))
    rows = read_or_none(spark, table)
    if rows is None:
        return spark.createDataFrame([], "symbol STRING, width_minutes INT, bar_start TIMESTAMP, open DOUBLE, high DOUBLE, "
                                         "low DOUBLE, close DOUBLE, n_ticks BIGINT, total_volume DOUBLE")
    return current_bars(rows)


STREAM_PRICE_BARS_SQL = f"""
WITH series AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS copy FROM market_ticks)
  WHERE copy = 1 AND current_price IS NOT NULL AND symbol IS NOT NULL AND fetched_at IS NOT NULL)
SELECT symbol, width_minutes,
       make_timestamptz(epoch_us(fetched_at) - epoch_us(fetched_at) % (width_minutes * 60000000::BIGINT)) AS bar_start,
       arg_min(current_price, fetched_at) AS open, max(current_price) AS high, min(current_price) AS low,
       arg_max(current_price, fetched_at) AS close, count(*) AS n_ticks,
       arg_max_null(total_volume, fetched_at) AS total_volume
FROM series CROSS JOIN (SELECT unnest({list(WIDTHS)})::INTEGER AS width_minutes)
GROUP BY ALL"""
