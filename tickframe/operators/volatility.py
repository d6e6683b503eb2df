"""Volatility index of a symbol's stored snapshots.

For a point in a symbol's snapshot series, take the newest ``LOOKBACK`` rows
before it, forward-fill null prices inside those rows (leading nulls stay
unknown), form returns ``p / previous - 1`` from the second known price on
(null after a zero price), and take the sample standard deviation of the
last ``RETURNS`` non-null returns (all if fewer; null with fewer than two).

Everything here is a bounded row frame, so rows are cut into blocks with
halo rows (``halo_blocks``) and no window spans a whole symbol:

* every stored row ``j`` gets its return ``r_j`` and ``known_j``, the index
  of the last known price before it, from a frame of ``LOOKBACK + 1`` rows;
* every stored row ``e`` gets the list of ``(r_j, known_j)`` over rows
  ``e - LOOKBACK + 1 .. e``: the material of the index for a point right
  after ``e``. A return belongs to that window only when ``known_j`` lies in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.asof import asof_join
from tickframe.operators.series import halo_blocks, index_series, top_per_key
from tickframe.session import materialize

LOOKBACK = 100
RETURNS = 24
BLOCK_ROWS = 1024


def _sample_std(values: str) -> Column:
    """Sample standard deviation of an array column; null with fewer than two values.

    ``values`` and ``_mean`` are columns, so the lambda reads the mean once
    per array instead of recomputing it per element.
    """
    n = F.size(values)
    ss = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean")))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))


def with_volatility(df: DataFrame, lists: str, end_index: Column, vol_col: str,
                    count_col: str | None = None) -> DataFrame:
    """Add the volatility of the window of ``LOOKBACK`` rows ending at ``end_index``.

    Each intermediate array is its own column, computed once per row.
    """
    start = F.greatest(end_index - (LOOKBACK - 1), F.lit(0))
    usable = F.transform(
        F.filter(F.col(lists), lambda e: e["r"].isNotNull() & (e["k"] >= start)),
        lambda e: e["r"])
    df = df.withColumn("_usable", usable)
    last = F.slice("_usable", F.greatest(F.size("_usable") - (RETURNS - 1), F.lit(1)), RETURNS)
    df = df.withColumn("_last", last)
    df = df.withColumn("_mean", F.try_divide(F.aggregate("_last", F.lit(0.0), lambda acc, x: acc + x),
                                             F.size("_last")))
    df = df.withColumn(vol_col, _sample_std("_last"))
    if count_col:
        df = df.withColumn(count_col, F.size("_last").cast("int"))
    return df.drop("_usable", "_last", "_mean")


def window_lists(series: DataFrame, key: str = "symbol", index_col: str = "i",
                 price_col: str = "current_price") -> DataFrame:
    """Add ``_vol_list``: the returns material of the ``LOOKBACK`` rows ending at each row.

    ``series`` is numbered 0..n-1 per key in ``index_col``.
    """
    halo = 2 * LOOKBACK + 2
    blocks = halo_blocks(series, index_col, BLOCK_ROWS, before=halo, after=0)
    w = Window.partitionBy(key, "_blk").orderBy(index_col)
    back = w.rowsBetween(-(LOOKBACK + 1), 0)
    i = F.col(index_col)
    p = F.col(price_col)
    stage = blocks.withColumns({
        "_ff": F.last(p, ignorenulls=True).over(back),
        "_known": F.last(F.when(p.isNotNull(), i), ignorenulls=True).over(back),
    })
    prev_ff = F.lag("_ff").over(w)
    prev_known = F.lag("_known").over(w)
    stage = stage.withColumns({
        "_r": F.try_divide(F.col("_ff"), prev_ff) - 1,
        "_rk": prev_known,
    })
    listed = stage.withColumn(
        "_vol_list",
        F.collect_list(F.struct(F.col("_r").alias("r"), F.col("_rk").alias("k")))
         .over(w.rowsBetween(-(LOOKBACK - 1), 0)))
    return listed.where("_own").drop("_blk", "_own", "_ff", "_known", "_r", "_rk")


def indexed_snapshots(snapshots: DataFrame, key: str = "symbol") -> DataFrame:
    """Snapshots numbered 0..n-1 per symbol by (fetched_at, seq), with ``n`` and window lists."""
    numbered = index_series(snapshots, key, "fetched_at", tiebreak=["seq"], count_col="n",
                            bucket_seconds=3600)
    # Read by several branches (rows, window ends, as-of lookups): computed once.
    return materialize(window_lists(numbered, key))


def current_volatility(snapshots: DataFrame, key: str = "symbol") -> DataFrame:
    """``symbol, volatility, n_returns`` from each symbol's newest ``LOOKBACK`` rows."""
    # Each task sends at most LOOKBACK rows of a symbol on.
    newest = top_per_key(snapshots.select(key, "seq", "fetched_at", "current_price"), [key],
                         [F.desc("fetched_at"), F.desc("seq")], LOOKBACK).drop("rank")
    lists = indexed_snapshots(newest, key)
    last = lists.where(F.col("i") == F.col("n") - 1)
    return with_volatility(last, "_vol_list", F.col("i"), "volatility", "n_returns").select(
        key, "volatility", "n_returns")


def preceding_volatility(snapshots: DataFrame, key: str = "symbol") -> DataFrame:
    """Every row with ``volatility_index`` from the rows of its symbol strictly before its time.

    Rows sharing a time see the same earlier rows: the window ends just
    before the first row of that time.
    """
    lists = indexed_snapshots(snapshots, key)
    first_at = F.min("i").over(Window.partitionBy(key, "fetched_at"))
    with_first = lists.withColumn("_g", first_at)
    ends = lists.select(key, (F.col("i") + 1).alias("_g"), F.col("_vol_list").alias("_e"))
    joined = with_first.drop("_vol_list").join(ends, [key, "_g"], "left")
    return with_volatility(joined, "_e", F.col("_g") - 1, "volatility_index").drop(
        "_g", "_e", "i", "n")


def volatility_before(targets: DataFrame, history: DataFrame, key: str = "symbol") -> DataFrame:
    """``targets`` with ``volatility_index`` from the ``history`` rows of the symbol before each.

    A target at time t sees the newest ``LOOKBACK`` history rows with a time before t: those that
    end at the last row before t. Window lists are built only for the blocks that hold such rows.
    """
    series = materialize(index_series(history.select(key, "seq", "fetched_at", "current_price"), key, "fetched_at",
                                      tiebreak=["seq"], count_col=None, bucket_seconds=3600))
    ends = materialize(asof_join(targets.select(key, "fetched_at").distinct(), series, key, "fetched_at", "fetched_at",
                                 ["i"], "_last", inclusive=False)
                       .select(key, "fetched_at", F.col("_last.i").alias("_e")))
    # A window reaches back into the block before its own.
    block = F.floor(F.col("_e") / BLOCK_ROWS)
    wanted = ends.where("_e is not null").select(key, F.explode(F.array(block, block - 1)).alias("_part")).distinct()
    near = series.withColumn("_part", F.floor(F.col("i") / BLOCK_ROWS)).join(wanted, [key, "_part"], "left_semi")
    lists = window_lists(near.drop("_part"), key).select(key, F.col("i").alias("_e"), "_vol_list")
    with_vol = with_volatility(ends.join(lists, [key, "_e"], "left"), "_vol_list", F.col("_e"), "volatility_index").select(
        key, "fetched_at", "volatility_index")
    return targets.join(with_vol, [key, "fetched_at"], "left")
