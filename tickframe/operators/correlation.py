"""Correlation of every pair of series over the points that both have."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize

BLOCK_SERIES = 64       # series per block; a task compares two blocks


def _correlate(row: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common points of ``row`` with each of ``others`` and the correlation over them; NaN marks a missing point."""
    common = ~np.isnan(row) & ~np.isnan(others)
    n = common.sum(axis=1)
    sides = []
    for values in (np.broadcast_to(row, others.shape), others):
        flat = values.min(axis=1, where=common, initial=np.inf) >= values.max(axis=1, where=common, initial=-np.inf)
        mean = values.sum(axis=1, where=common) / np.maximum(n, 1)
        centred = np.where(common, values - mean[:, None], 0.0)
        norm = np.sqrt((centred ** 2).sum(axis=1))
        sides.append(np.divide(centred, norm[:, None], out=np.full_like(centred, np.nan),
                               where=(~flat & (norm > 0))[:, None]))
    return n, np.clip((sides[0] * sides[1]).sum(axis=1), -1, 1)


def _compare_blocks(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("name", ignore_index=True)
    points = np.unique(np.concatenate(series["points"].to_list()))
    matrix = np.full((len(series), len(points)), np.nan)
    for i, (at, values) in enumerate(zip(series["points"], series["values"])):
        matrix[i, np.searchsorted(points, at)] = values
    block = series["block"].to_numpy()
    found = [np.empty((4, 0))]
    for i in range(len(series) - 1):
        later = np.arange(i + 1, len(series))
        later = later[(block[later] != block[i]) | (key[0] == key[1])]
        n, correlation = _correlate(matrix[i], matrix[later])
        found.append(np.stack([np.full(len(later), i), later, n, correlation])[:, n > 0])
    first, second, n, correlation = np.concatenate(found, axis=1)
    names = series["name"].to_numpy(dtype=object)
    return pd.DataFrame({"a": pd.Series(names[first.astype(int)], dtype=object),
                         "b": pd.Series(names[second.astype(int)], dtype=object),
                         "n": n.astype(int), "correlation": correlation})


def pairwise_correlation(rows: DataFrame, name: str, point: str, value: str) -> DataFrame:
    """``<name>_a, <name>_b, n, correlation`` of each pair of series with a common point, ``a`` sorting first.

    ``rows`` has one non-null value per series and point. The Pearson correlation is over the ``n`` common
    points only, and null if either side doesn't vary there. Series are dealt to blocks, and each pair of
    blocks is one task's work, so that pairs are never joined point by point.
    """
    packed = materialize(rows.groupBy(F.col(name).alias("name")).agg(
        F.collect_list(F.struct(F.col(point).alias("point"), F.col(value).alias("value"))).alias("rows")).select(
        "name", F.col("rows.point").alias("points"), F.col("rows.value").alias("values")))
    blocks = -(-packed.count() // BLOCK_SERIES) or 1
    block, other = F.pmod(F.xxhash64("name"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = packed.select("*", block.alias("block"), other.alias("other")).select(
        "name", "points", "values", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.groupBy("low", "high").applyInPandas(
        _compare_blocks, "a STRING, b STRING, n BIGINT, correlation DOUBLE").withColumnsRenamed(
        {"a": f"{name}_a", "b": f"{name}_b"})
