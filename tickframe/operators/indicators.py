"""Technical indicators of every row of every series, computed per row block.

A "period" is one row, never a time span. Every bounded frame runs in windows
partitioned by (key, block of rows) with halo rows copied from the neighbour
blocks (``halo_blocks``), and the exponential averages use the blocked scan
of ``smoothing``. No window is partitioned by the key alone.

Warm-up follows the series start: an n-row statistic is null until n rows
exist; returns, volatility and RSI need the rows they difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.series import halo_blocks, index_series
from tickframe.operators.smoothing import DEFAULT_BLOCK_ROWS, Smoothing, smooth, span_alpha

# The longest look-back of any frame: a 30-row mean needs 29 earlier rows.
LOOKBACK_ROWS = 29
DEFAULT_HORIZON = 5
MIN_SERIES_ROWS = 50
BB_WINDOW = 20
BB_STDS = 2.0
BB_EPSILON = 1e-10


def price_series(ticks: DataFrame, key: str = "symbol", time_col: str = "fetched_at",
                 seq_col: str = "seq", price_col: str = "current_price",
                 keep_null_prices: bool = False) -> DataFrame:
    """One row per (key, time): the lowest ``seq`` wins; then null prices are dropped.

    Adds ``i`` (0-based position in the key's series) and ``n`` (series rows).
    """
    keep = None if keep_null_prices else F.col(price_col).isNotNull()
    return index_series(ticks, key, time_col, tiebreak=[seq_col], first_of=[time_col], keep=keep)


def _frame_mean(x: Column, w: Window, n: int) -> Column:
    """Mean of the last n rows, null unless all n are present."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def _frame_std(x: Column, w: Window, n: int) -> Column:
    """Sample standard deviation of the last n rows, null unless all n are present."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


MACD_SIGNAL_SPAN = 9


def signal_line(fast: Column, fast_alpha: float, slow: Column, slow_alpha: float,
                direct: Column, alpha: float) -> Column:
    """``ewm(fast - slow, alpha)`` from the single averages of the same series.

    With ``E_a`` the average seeded by the first value, ``E_s(E_a(x)) =
    c·E_a(x) + (1 - c)·E_s(x)`` with ``c = s·(1 - a) / (s - a)``: both sides are
    the same linear filter and start from the same constant history.
    ``direct`` is ``E_s(x)``. Written as differences, so the first row gives 0.
    """
    def weight(a: float) -> float:
        return alpha * (1 - a) / (alpha - a)

    return (F.lit(weight(fast_alpha)) * (fast - direct)
            - F.lit(weight(slow_alpha)) * (slow - direct))


def add_labels(series: DataFrame, key: str = "symbol", index_col: str = "i",
               price_col: str = "current_price", horizon: int = DEFAULT_HORIZON,
               block_rows: int = 4096) -> DataFrame:
    """Add ``target`` (price ``horizon`` rows later is higher) and ``label_known`` only."""
    blocks = halo_blocks(series, index_col, block_rows, before=0, after=horizon)
    w = Window.partitionBy(key, "_blk").orderBy(index_col)
    ahead = F.lead(F.col(price_col), horizon).over(w)
    return (blocks.withColumn("_ahead", ahead).where("_own")
                  .withColumn("target", F.when(F.col("_ahead") > F.col(price_col), 1)
                                         .otherwise(0).cast("int"))
                  .withColumn("label_known", F.col("_ahead").isNotNull())
                  .drop("_ahead", "_blk", "_own"))


def add_indicators(series: DataFrame, key: str = "symbol", index_col: str = "i",
                   price_col: str = "current_price", volume_col: str = "total_volume",
                   high_col: str = "high_24h", low_col: str = "low_24h",
                   horizon: int = DEFAULT_HORIZON,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the 25 indicators, ``volume_ma14``, ``target`` and ``label_known``.

    ``series`` holds one row per series position ``index_col`` (0..n-1) with a
    non-null price. Results of a key depend only on that key's rows.
    """
    blocks = halo_blocks(series, index_col, block_rows, before=LOOKBACK_ROWS, after=horizon)
    w = Window.partitionBy(key, "_blk").orderBy(index_col)
    i = F.col(index_col)
    p = F.col(price_col)
    v = F.col(volume_col)

    bb = w.rowsBetween(-(BB_WINDOW - 1), 0)
    stage1 = {
        "ma_7": _frame_mean(p, w, 7),
        "ma_14": _frame_mean(p, w, 14),
        "ma_30": _frame_mean(p, w, 30),
        "_prev": F.lag(p, 1).over(w),
        "roc_5": F.try_divide(p, F.lag(p, 5).over(w)) - 1,
        "roc_14": F.try_divide(p, F.lag(p, 14).over(w)) - 1,
        "volume_ma14": _frame_mean(v, w, 14),
        "_bb_n": F.count(p).over(bb),
        "_bb_min": F.min(p).over(bb),
        "_bb_max": F.max(p).over(bb),
        "_bb_avg": F.avg(p).over(bb),
        "_bb_std": F.stddev_samp(p).over(bb),
        "_ahead": F.lead(p, horizon).over(w),
    }
    df = blocks.withColumns(stage1)
    d = p - F.col("_prev")
    df = df.withColumns({
        "roc_1": F.try_divide(p, F.col("_prev")) - 1,
        "_gain": F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))),
        "_loss": F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0))),
    })
    r1 = F.col("roc_1")
    df = df.withColumns({
        "volatility_7": _frame_std(r1, w, 7),
        "volatility_14": _frame_std(r1, w, 14),
    })

    # A flat window has its price as the exact mean and no spread.
    flat = F.col("_bb_min") == F.col("_bb_max")
    full = F.col("_bb_n") == BB_WINDOW
    mean = F.when(full, F.when(flat, F.col("_bb_min")).otherwise(F.col("_bb_avg")))
    std = F.when(full, F.when(flat, F.lit(0.0)).otherwise(F.col("_bb_std")))
    upper = mean + BB_STDS * std
    lower = mean - BB_STDS * std
    df = df.withColumns({
        "price_to_ma7": F.try_divide(p, F.col("ma_7")) - 1,
        "price_to_ma14": F.try_divide(p, F.col("ma_14")) - 1,
        "price_to_ma30": F.try_divide(p, F.col("ma_30")) - 1,
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_width": F.try_divide(upper - lower, mean),
        "bb_position": (p - lower) / (upper - lower + BB_EPSILON),
        "volume_ratio": F.try_divide(v, F.col("volume_ma14")),
        "hl_range": F.try_divide(F.col(high_col) - F.col(low_col), p),
        "target": F.when(F.col("_ahead") > p, 1).otherwise(0).cast("int"),
        "label_known": F.col("_ahead").isNotNull(),
    })

    # One smoothing pass. The signal line is an average of averages; the
    # filters are linear and share their seeding, so it is a fixed mix of
    # single averages of the price (see ``signal_line``).
    signal_alpha = span_alpha(MACD_SIGNAL_SPAN)
    smoothings = [
        Smoothing("ema_12", span_alpha(12), price_col),
        Smoothing("ema_26", span_alpha(26), price_col),
        Smoothing("_ema_sig", signal_alpha, price_col),
        Smoothing("_g14", 1 / 14, "_gain", start=1),
        Smoothing("_l14", 1 / 14, "_loss", start=1),
        Smoothing("_g7", 1 / 7, "_gain", start=1),
        Smoothing("_l7", 1 / 7, "_loss", start=1),
    ]
    df = smooth(df, [key], index_col, smoothings, block_col="_blk", own_col="_own",
                block_rows=block_rows)
    df = df.withColumns({
        "macd": F.col("ema_12") - F.col("ema_26"),
        "macd_signal": signal_line(F.col("ema_12"), span_alpha(12), F.col("ema_26"),
                                   span_alpha(26), F.col("_ema_sig"), signal_alpha),
    })

    def rsi(period: int, gain: str, loss: str) -> Column:
        ratio = F.try_divide(F.col(gain), F.col(loss))
        return F.when(i >= period, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio))

    df = df.withColumns({
        "ema_cross": F.col("macd"),
        "macd_hist": F.col("macd") - F.col("macd_signal"),
        "rsi_14": rsi(14, "_g14", "_l14"),
        "rsi_7": rsi(7, "_g7", "_l7"),
    })
    helpers = [c for c in df.columns if c.startswith("_")]
    return df.drop(*helpers)
