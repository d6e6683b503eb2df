"""As-of join: every row with the newest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              columns: Sequence[str], matched: str = "matched", inclusive: bool = True,
              bucket_seconds: int = 3600) -> DataFrame:
    """``left`` with ``matched``: the newest ``right`` row of the same key at or before the row's time.

    ``matched`` is a struct of ``micros`` (the time found, in microseconds since 1970) and of right's
    ``columns``; null if there is no such row. Among right rows of one time, the largest columns win.
    With ``inclusive=False`` the right row must be older than the left one. Rows without key or time
    match nothing.

    Both sides are merged and searched within (key, stretch of time). What a stretch can't answer comes
    from the newest row of the stretches before it, a small table, so a busy key spreads over many tasks.
    """
    point = F.struct(F.unix_micros(right_time).alias("micros"), *columns)
    events = (right.where(F.col(right_time).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.unix_micros(right_time).alias("_at"), point.alias("_point"),
                      F.lit(None).alias("_row"))
              .union(left.select(F.col(key), F.unix_micros(left_time), F.lit(None), F.struct(*left.columns)))
              .withColumn("_stretch", F.floor(F.col("_at") / (bucket_seconds * 1_000_000))))
    before = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.where("_at is not null").groupBy("_key", "_stretch").agg(F.max("_point").alias("_newest"))
                     .select("_key", "_stretch", F.max("_newest").over(before).alias("_carried")))
    # A range frame takes in, or leaves out, all right rows of a left row's very time.
    within = Window.partitionBy("_key", "_stretch").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    searched = events.withColumn("_own", F.when(F.col("_at").isNotNull(), F.max("_point").over(within)))
    return (searched.where("_row is not null").join(carried, ["_key", "_stretch"], "left")
                    .select("_row.*", F.coalesce("_own", "_carried").alias(matched)))
