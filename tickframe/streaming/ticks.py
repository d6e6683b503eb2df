"""Streaming jobs over landed frames and stored ticks.

Every job reads a table folder as a file stream, processes each micro-batch
with ``foreachBatch`` and writes to keyed, append-only tables:

* a batch is resolved to one row per key and appended unless the store (looked
  up only in the tick-date partitions the batch touches) has that key from the
  same or an earlier source row, so a batch replayed after a failure or restart
  appends nothing twice. An earlier source row that lands late is appended too,
  and readers take the earliest per key (``stored_ticks``);
* the stream's offsets live in its checkpoint folder, so a stopped job
  resumes where it left off;
* published tables carry the batch and the attempt that wrote each row; readers
  take the newest per key, so a half-written or replayed batch is never seen
  twice. What a batch publishes depends on its own rows, not on what it
  appended, so a replay completes what a crash cut short.

Ingestion and deduplication resolve late and repeated rows against the stored
ticks of the touched dates, so nothing valid is dropped however late it arrives.
Features and signals keep every symbol's series in the state of the stream.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickframe.functions.dates import utc_date
from tickframe.operators.indicators import DEFAULT_HORIZON, MIN_SERIES_ROWS
from tickframe.operators.series import first_per_key
from tickframe.plans.evaluation import signal_columns
from tickframe.plans.features import features_from_ticks
from tickframe.plans.market import LATEST_COLUMNS
from tickframe.schemas import TABLE_SCHEMAS
from tickframe.session import fresh_dir
from tickframe.sources.frames import parse_ticks
from tickframe.streaming.series_state import INPUT_COLUMNS, OUTPUT_SCHEMA, SeriesIndicators

TICK_KEY = ["symbol", "fetched_at"]
STREAM_TICK_COLUMNS = ["symbol", "coin_id", "fetched_at", "current_price", "price_change_pct",
                       "high_24h", "low_24h", "total_volume", "last_updated", "msg_id"]


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream with its declared schema.

    By default the table is ``<folder>/<name>.parquet``, one file or a folder of part
    files; with ``file_glob``, it is the files of ``folder`` that match.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # A file stream takes a single file only by a pattern; this one matches just the table's name.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
KEYED_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append", keyed_state: bool = False) -> None:
    """Process everything available now in micro-batches, then stop.

    ``keyed_state``: the stream has a stateful processor, which needs a state store with several
    values per key. A query takes this setting from the session when it starts.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    if keyed_state:
        conf.set(STATE_STORE, KEYED_STATE_STORE)
    try:
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
                       .option("checkpointLocation", checkpoint)
                       .trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def append_absent(batch: DataFrame, store: str, keys: Sequence[str], order: Sequence[str],
                  time_col: str = "fetched_at") -> None:
    """Append the first row in ``order`` of each of the batch's keys, unless the store has
    that key from the same or an earlier row.

    Stored keys are read only from the tick-date partitions that the batch touches.
    """
    spark = batch.sparkSession
    first = first_per_key(batch, list(keys), list(order)).withColumn(
        "tick_date", utc_date(time_col)).persist()
    dates = [r.tick_date for r in first.select("tick_date").distinct().collect()]
    stored = read_or_none(spark, store)
    fresh = first
    if stored is not None and dates:
        known = (stored.where(F.col("tick_date").isin(dates)).groupBy(*keys)
                       .agg(F.min(F.struct(*order)).alias("_known")))
        fresh = first.join(known, list(keys), "left").where(
            F.col("_known").isNull() | (F.struct(*order) < F.col("_known"))).drop("_known")
    if dates:
        fresh.write.mode("append").partitionBy("tick_date").parquet(store)
    first.unpersist()


def stored_ticks(spark: SparkSession, store: str, order: str) -> DataFrame:
    """The stored row of every (symbol, fetched_at) with the lowest ``order``; empty before the first batch."""
    rows = read_or_none(spark, store)
    if rows is None:
        return spark.createDataFrame([], TABLE_SCHEMAS["market_ticks"])
    return first_per_key(rows.drop("tick_date"), TICK_KEY, [order])


def publish(rows: DataFrame, table: str, batch_id: int) -> None:
    """Append a batch's version of its rows to a published table."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .withColumn("attempt", F.lit(time.time_ns()).cast("long"))
         .write.mode("append").parquet(table))


def newest_batch_rows(table: DataFrame, *key: str) -> DataFrame:
    """Rows written by the newest attempt of the newest batch of each key, by default each symbol."""
    key = key or ("symbol",)
    newest = table.groupBy(*key).agg(F.max(F.struct("batch_id", "attempt")).alias("_v")).select(*key, "_v.*")
    return table.join(newest, [*key, "batch_id", "attempt"], "left_semi")


# ----------------------------------------------------------------- ingestion

def start_tick_ingest(frames: DataFrame, out_dir: str) -> str:
    """Parse a stream of landed frames into the deduplicated tick table ``out_dir/ticks``."""
    store = f"{out_dir}/ticks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ticks = parse_ticks(batch).withColumn("last_updated", F.col("fetched_at"))
        append_absent(ticks.select(*STREAM_TICK_COLUMNS), store, TICK_KEY, ["msg_id"])

    run_until_caught_up(frames, handle, f"{out_dir}/checkpoint")
    return store


def tick_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed ticker frames, read as a stream, loaded into a deduplicated tick table."""
    out_dir = out_dir or fresh_dir(spark, "tick-ingest")
    store = start_tick_ingest(table_stream(spark, tables_dir, "ticker_frames"), out_dir)
    if read_or_none(spark, store) is None:
        return parse_ticks(spark.createDataFrame([], TABLE_SCHEMAS["ticker_frames"])).withColumn(
            "last_updated", F.col("fetched_at")).select(*STREAM_TICK_COLUMNS)
    return stored_ticks(spark, store, "msg_id").select(*STREAM_TICK_COLUMNS)


def start_tick_dedup(ticks: DataFrame, out_dir: str) -> str:
    """Keep one stored tick per (symbol, fetched_at), the lowest ``seq``, in ``out_dir/ticks``."""
    store = f"{out_dir}/ticks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_absent(batch, store, TICK_KEY, ["seq"])

    run_until_caught_up(ticks, handle, f"{out_dir}/checkpoint")
    return store


def tick_stream_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored ticks, read as a stream, kept to one row per symbol and tick time."""
    out_dir = out_dir or fresh_dir(spark, "tick-dedup")
    store = start_tick_dedup(table_stream(spark, tables_dir, "market_ticks"), out_dir)
    return stored_ticks(spark, store, "seq").select("seq", "symbol", "fetched_at", "current_price",
                                                    "total_volume")


# -------------------------------------------------------------- latest prices

def start_latest_prices(ticks: DataFrame, out_dir: str) -> str:
    """Keep every symbol's newest tick in ``out_dir/latest``, one version per batch.

    A streaming ``max_by`` aggregation holds one row per symbol as state; a
    late row with an older time never wins.
    """
    table = f"{out_dir}/latest"
    others = [c for c in LATEST_COLUMNS if c != "symbol"]
    latest = ticks.groupBy("symbol").agg(
        F.max_by(F.struct(*others), F.struct(F.col("fetched_at"), -F.col("seq"))).alias("_r"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("symbol", "_r.*"), table, batch_id)

    run_until_caught_up(latest, handle, f"{out_dir}/checkpoint", output_mode="update")
    return table


def stream_latest_prices(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Every symbol's newest tick, kept current as the stored ticks stream in."""
    out_dir = out_dir or fresh_dir(spark, "latest-prices")
    table = start_latest_prices(table_stream(spark, tables_dir, "market_ticks"), out_dir)
    rows = read_or_none(spark, table)
    if rows is None:
        return spark.createDataFrame([], TABLE_SCHEMAS["market_ticks"]).select(*LATEST_COLUMNS)
    return newest_batch_rows(rows).select(*LATEST_COLUMNS)


# ------------------------------------------------------------------ features

STREAM_FEATURE_COLUMNS = ["symbol", "fetched_at", "current_price", "ma_7", "ema_12",
                          "macd_signal", "rsi_14", "bb_position", "volume_ratio", "volatility_14",
                          "target", "label_known"]


def changed_features(ticks: DataFrame, horizon: int = DEFAULT_HORIZON, min_rows: int = MIN_SERIES_ROWS) -> DataFrame:
    """The feature rows that each batch of ticks adds or changes, from keyed state (see ``series_state``)."""
    series = ticks.select("symbol", F.unix_micros("fetched_at").alias("micros"), *INPUT_COLUMNS[1:])
    return series.groupBy("symbol").transformWithStateInPandas(
        SeriesIndicators(horizon, min_rows), OUTPUT_SCHEMA, "Update", "None").withColumn(
        "fetched_at", F.timestamp_micros("micros")).drop("micros")


def start_features(ticks: DataFrame, out_dir: str) -> str:
    """Maintain the feature rows of every symbol in ``out_dir/features``.

    A batch writes the rows that it adds or changes; ``current_features`` reads the newest version
    of each. Nothing stored is read: the state holds what the indicators need.
    """
    table = f"{out_dir}/features"
    run_until_caught_up(changed_features(ticks), lambda batch, batch_id: publish(batch.drop("price"), table, batch_id),
                        f"{out_dir}/checkpoint", output_mode="update", keyed_state=True)
    return table


def current_features(table: DataFrame) -> DataFrame:
    """The feature rows in force: complete ones of symbols with enough history."""
    return newest_batch_rows(table, "symbol", "fetched_at").where("complete")


def stream_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 25 indicators and label flag of every tick, maintained as ticks stream in."""
    out_dir = out_dir or fresh_dir(spark, "stream-features")
    table = start_features(table_stream(spark, tables_dir, "market_ticks"), out_dir)
    rows = read_or_none(spark, table)
    if rows is None:
        return features_from_ticks(spark.createDataFrame([], TABLE_SCHEMAS["market_ticks"])).select(
            *STREAM_FEATURE_COLUMNS)
    return current_features(rows).select(*STREAM_FEATURE_COLUMNS)


# ------------------------------------------------------------------- signals

def start_signals(ticks: DataFrame, out_dir: str, model_root: str, horizon: int = DEFAULT_HORIZON) -> str:
    """Append a fresh signal per touched symbol with a stored model to ``out_dir/signals``.

    Every batch uses the models that are in force when it starts. A signal rests on the symbol's newest
    complete feature row and on the newest price of all of its ticks, repeated ones included.
    """
    from tickframe.plans.models import newest_feature_rows, score_newest, stored_models
    spark = ticks.sparkSession
    table = f"{out_dir}/signals"

    def signal(batch: DataFrame, batch_id: int) -> None:
        newest = newest_feature_rows(batch.where("complete"))
        scored = score_newest(newest, stored_models(spark, model_root), ["symbol", "price"])
        publish(scored.select(
            "symbol", *signal_columns(F.col("prob_up"), F.col("price")), F.lit(horizon).cast("int").alias("horizon"),
            F.current_timestamp().alias("predicted_at")), table, batch_id)

    run_until_caught_up(changed_features(ticks, horizon), signal, f"{out_dir}/checkpoint", output_mode="update",
                        keyed_state=True)
    return table


def stream_signals(spark: SparkSession, tables_dir: str, root: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """A signal per symbol from its stored model, issued on each trigger as ticks stream in."""
    from tickframe.plans.models import model_root
    root = model_root(spark, tables_dir, root)
    out_dir = out_dir or fresh_dir(spark, "stream-signals")
    table = start_signals(table_stream(spark, tables_dir, "market_ticks"), out_dir, root)
    return newest_batch_rows(spark.read.parquet(table)).select(
        "symbol", "price", "signal", "prob_up", "prob_down", "confidence", "horizon")
