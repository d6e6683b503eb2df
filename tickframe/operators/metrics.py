"""Classification metrics per group, computed from aggregated counts.

The exact ROC AUC (ties count half) needs, for every positive, the number of
negatives scored below it. Rows are first reduced to one row per
(group, score) with positive and negative counts, a map-side combined
aggregate. The running count of negatives then runs over narrow ranges of
scores, on top of a running count over the ranges, so no task sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Ranges that scores between 0 and 1 are divided into.
SCORE_RANGES = 10_000


def auc_by_group(df: DataFrame, keys: Sequence[str], score: str = "prob_up",
                 label: str = "target") -> DataFrame:
    """``keys, n_pos, n_neg, auc`` with the exact AUC; null when a class is missing."""
    keys = list(keys)
    counts = df.groupBy(*keys, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg"))
    counts = counts.withColumn("_range", F.floor(F.col(score) * SCORE_RANGES))
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_neg").alias("_n")).select(
        *keys, "_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_before"))
    below = Window.partitionBy(*keys, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("_in", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
                    .join(ranges, [*keys, "_range"]).withColumn("_below", F.col("_before") + F.col("_in")))
    wins = F.col("_pos") * (F.col("_below").cast("double") + 0.5 * F.col("_neg"))
    out = ranked.groupBy(*keys).agg(
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
        F.sum(wins).alias("_wins"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return out.select(*keys, "n_pos", "n_neg",
                      F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


def classification_counts(df: DataFrame, keys: Sequence[str], predicted_up, actual_up) -> DataFrame:
    """Confusion counts ``tp, fp, tn, fn`` per group."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return df.groupBy(*keys).agg(
        n(predicted_up & actual_up).alias("tp"), n(predicted_up & ~actual_up).alias("fp"),
        n(~predicted_up & ~actual_up).alias("tn"), n(~predicted_up & actual_up).alias("fn"))


def report_rows(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Five rows per group: DOWN, UP, accuracy, macro avg, weighted avg.

    An undefined ratio (nothing predicted or present) counts as 0.
    """
    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    p_up, r_up = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p_dn, r_dn = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s_up, s_dn = tp + fn, tn + fp
    base = counts.select(*keys, p_up.alias("p_up"), r_up.alias("r_up"), p_dn.alias("p_dn"),
                         r_dn.alias("r_dn"), s_up.alias("s_up"), s_dn.alias("s_dn"),
                         total.alias("total"), ratio(tp + tn, total).alias("acc"))
    c = F.col

    def row(label, precision, recall, f1_value, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_value.alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    f_dn, f_up = f1(c("p_dn"), c("r_dn")), f1(c("p_up"), c("r_up"))
    rows = F.array(
        row("DOWN", c("p_dn"), c("r_dn"), f_dn, c("s_dn")),
        row("UP", c("p_up"), c("r_up"), f_up, c("s_up")),
        row("accuracy", none, none, c("acc"), c("total")),
        row("macro avg", (c("p_dn") + c("p_up")) / 2, (c("r_dn") + c("r_up")) / 2,
            (f_dn + f_up) / 2, c("total")),
        row("weighted avg",
            ratio(c("p_dn") * c("s_dn") + c("p_up") * c("s_up"), c("total")),
            ratio(c("r_dn") * c("s_dn") + c("r_up") * c("s_up"), c("total")),
            ratio(f_dn * c("s_dn") + f_up * c("s_up"), c("total")), c("total")),
    )
    return (base.select(*keys, F.explode(rows).alias("_r"))
                .select(*keys, "_r.label", "_r.precision", "_r.recall", "_r.f1",
                        F.col("_r.support").cast("long").alias("support")))
