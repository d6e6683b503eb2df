"""Keyed, ordered series at any length.

A symbol's series can hold a large share of all rows, so nothing here uses a
window partitioned by the key alone: that would put a whole series into one
task. Instead:

* ``index_series`` numbers the rows of each key 0..n-1. Rows are partitioned
  by (key, time bucket), numbered inside the bucket, and offset by the counts of
  earlier buckets. Only the bucket-count table (at most one row per non-empty
  bucket) is windowed per key.
* ``halo_blocks`` cuts an indexed series into fixed blocks of rows and copies
  the few rows a bounded frame needs from the neighbouring blocks, so every
  bounded window (``rowsBetween``, ``lag``, ``lead``) runs per (key, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import utc_date
from tickframe.session import materialize

DEFAULT_BUCKET_SECONDS = 60
STORED_DATE = "tick_date"       # partition column of tables that are split by UTC date


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    """Integer bucket of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of every key by ``order``, all columns kept.

    A ``min_by`` aggregate: Spark combines it map-side before the shuffle, so
    repeated keys cost little network traffic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The last row of every key by ``order`` (a ``max_by``), all columns kept."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*")


def absent_rows(rows: DataFrame, stored: DataFrame, keys: Sequence[str], time_col: str | None = None) -> DataFrame:
    """The rows whose key ``stored`` does not hold; null keys are equal to each other.

    With ``time_col``, one of the keys, only stored rows of the time that ``rows`` cover are read: the
    touched dates of a table partitioned by date, otherwise the range from the first to the last time.
    """
    rows = materialize(rows)
    if time_col:
        if STORED_DATE in stored.columns:
            dates = [r[0] for r in rows.select(utc_date(time_col)).distinct().collect()]
            near = F.col(STORED_DATE).isin([d for d in dates if d is not None])
            unknown = F.col(STORED_DATE).isNull() if None in dates else F.lit(False)
        else:
            first, last = rows.agg(F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))).first()
            near = F.col(time_col).between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)])
            unknown = F.col(time_col).isNull()
        stored = stored.where(near | unknown)
    held = stored.select(*[F.col(c).alias(f"_held_{c}") for c in keys])
    same = [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in keys]
    return rows.join(held, same, "left_anti")


def small_side(df: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Compute a narrow table of a few columns once; mark it for broadcasting if it has at most ``limit`` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= limit else df


def newest_per_key(df: DataFrame, key: str, time_col: str, tiebreak: str) -> DataFrame:
    """The row with the newest time of every key, the lowest ``tiebreak`` first.

    The newest times are a hash aggregate of two columns. Only the rows of these times are
    compared any further, so nothing is sorted and no other row is shuffled.
    """
    newest = small_side(df.groupBy(key).agg(F.max(time_col).alias(time_col)))
    return first_per_key(df.join(newest, [key, time_col], "left_semi"), [key], [tiebreak]).select(*df.columns)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key in ``order``, numbered from 1.

    A ``row_number`` filter: Spark plans it as a window group limit that keeps
    at most ``n`` rows per key in every map task before the shuffle, so a
    heavy key ships only ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def index_series(df: DataFrame, key: str | Sequence[str], time_col: str,
                 tiebreak: Sequence[str] = (), index_col: str = "i",
                 count_col: str | None = "n", keep: Column | None = None,
                 first_of: Sequence[str] | None = None,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number each key's rows 0..n-1 in (time_col, *tiebreak) order.

    ``first_of``: keep only the first row (in that order) of every group of
    equal values of these columns, e.g. the lowest ``seq`` of each repeated
    tick. ``keep``: a further row condition, applied after ``first_of``.
    Both are resolved in the same shuffle as the numbering. ``count_col``, if
    given, receives the number of kept rows of the key.
    """
    keys = _cols(key)
    order = [F.col(time_col)] + [F.col(c) for c in tiebreak]
    df = df.withColumn("_b", time_bucket(time_col, bucket_seconds))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    flag = F.lit(True)
    if first_of is not None:
        # Rows of one group are adjacent in this order and share a bucket
        # because the group columns include the time column.
        same = None
        for c in first_of:
            eq = F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
            same = eq if same is None else (same & eq)
        flag = flag & ~F.coalesce(same, F.lit(False))
    df = df.withColumn("_keep", flag if keep is None else (flag & F.coalesce(keep, F.lit(False))))
    df = df.withColumn(
        "_r", F.sum(F.col("_keep").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.where("_keep").drop("_keep")

    counts = df.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_bn").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    out_cols = [*keys, "_b", "_off"]
    if count_col:
        offsets = offsets.withColumn("_n", F.sum("_bn").over(Window.partitionBy(*keys)))
        out_cols.append("_n")
    df = df.join(offsets.select(*out_cols), [*keys, "_b"])
    df = df.withColumn(index_col, (F.col("_off") + F.col("_r") - 1).cast("long"))
    if count_col:
        df = df.withColumnRenamed("_n", count_col)
    return df.drop("_b", "_r", "_off")


def halo_blocks(df: DataFrame, index_col: str, block_rows: int, before: int, after: int,
                block_col: str = "_blk", own_col: str = "_own") -> DataFrame:
    """Assign rows to blocks of ``block_rows`` and copy neighbours into each block.

    Every row appears once in its own block (``own_col`` true). The last
    ``before`` rows of a block are also copied into the next block and the
    first ``after`` rows into the previous one (``own_col`` false), so a window
    over (key, block) sees ``before`` rows back and ``after`` rows ahead.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("halo larger than a block")
    i = F.col(index_col)
    blk = F.floor(i / block_rows).cast("long")
    pos = i - blk * block_rows
    targets = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("own")),
        F.when(pos >= block_rows - before, F.struct((blk + 1).alias("b"), F.lit(False).alias("own"))),
        F.when((pos < after) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(False).alias("own"))),
    )
    return (df.withColumn("_t", F.explode(F.filter(targets, lambda t: t.isNotNull())))
              .withColumn(block_col, F.col("_t.b"))
              .withColumn(own_col, F.col("_t.own"))
              .drop("_t"))


def running_sum(df: DataFrame, key: str | Sequence[str], index_col: str, value: Column,
                out_col: str, inclusive: bool = True, block_rows: int = 4096) -> DataFrame:
    """Add the running sum of ``value`` per key in ``index_col`` order.

    Rows are windowed per (key, block of ``block_rows`` index values); each
    block adds the total of the blocks before it, taken from a small table
    of block totals. ``inclusive=False`` leaves the row's own value out.
    """
    keys = _cols(key)
    blk = F.floor(F.col(index_col) / block_rows).cast("long")
    df = df.withColumn("_rb", blk).withColumn("_rv", F.coalesce(value, F.lit(0)))
    end = 0 if inclusive else -1
    w = Window.partitionBy(*keys, "_rb").orderBy(index_col).rowsBetween(Window.unboundedPreceding, end)
    df = df.withColumn("_rin", F.coalesce(F.sum("_rv").over(w), F.lit(0)))
    totals = df.groupBy(*keys, "_rb").agg(F.sum("_rv").alias("_rt"))
    before = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_ro", F.coalesce(F.sum("_rt").over(before), F.lit(0)))
    return (df.join(offsets.select(*keys, "_rb", "_ro"), [*keys, "_rb"])
              .withColumn(out_col, F.col("_ro") + F.col("_rin"))
              .drop("_rb", "_rv", "_rin", "_ro"))
