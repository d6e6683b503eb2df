"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import materialize

ACCURACY = 10_000       # a sketch's rank is off by at most 1/ACCURACY of a group
MARGIN = 2 / ACCURACY


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, n, median`` over the non-null values; the mean of the two middle ones for an even count.

    A quantile sketch gives each group two bounds that enclose its middle. Values outside them are only
    counted, so no task sorts more than a few ten-thousandths of a group. Use a struct as the key to group
    by several columns, nulls included.
    """
    values = materialize(df.where(F.col(value).isNotNull()).select(key, F.col(value).alias("_v")))
    bounds = values.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY).alias("_b"))
    # All values below the middle part count as one row, with its lower bound's rank.
    placed = values.join(bounds, key).where(F.col("_v") <= F.col("_b")[1]).withColumn(
        "_v", F.when(F.col("_v") >= F.col("_b")[0], F.col("_v")))
    counts = placed.groupBy(key, "n", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(key).orderBy(F.asc_nulls_first("_v")))
    ranked = counts.withColumn("_upto", upto)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return ranked.groupBy(key, "n").agg(
        ((F.min(F.when(F.col("_upto") >= low, F.col("_v")))
          + F.min(F.when(F.col("_upto") >= high, F.col("_v")))) / 2).alias("median"))
