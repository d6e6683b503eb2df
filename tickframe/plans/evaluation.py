"""Time-ordered evaluation of direction scores: splits, folds, scaling, metrics, signals.

Rows are numbered per symbol with the bucketed ``index_series`` so a long
series is never sorted in one task; splits and folds are then plain
column arithmetic on the row number. The ``*_SQL`` constants state the
deterministic results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import round_half_even
from tickframe.operators.indicators import add_labels
from tickframe.operators.metrics import auc_by_group, classification_counts, report_rows
from tickframe.operators.series import DEFAULT_BUCKET_SECONDS, index_series, small_side, time_bucket
from tickframe.plans.features import FEATURE_MATRIX_SQL, feature_matrix, feature_rows, indicator_table, load_series
from tickframe.schemas import FEATURE_COLUMNS
from tickframe.session import materialize
from tickframe.sources.tables import read_table

TRAIN_SHARE = 0.8
FOLDS = 5
EVAL_START_SHARE = 0.6
MIN_EVAL_ROWS = 100
BUY_THRESHOLD = 0.6
HOUR = 3600


def numbered(rows: DataFrame, key: str = "symbol", time_col: str = "fetched_at",
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rows numbered ``i`` = 0..n-1 per key in time order, with ``n`` (computed once)."""
    return materialize(index_series(rows, key, time_col, count_col="n", bucket_seconds=bucket_seconds).withColumns(
        {"i": F.col("i").cast("int"), "n": F.col("n").cast("int")}))


def split_rows(features: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Labelled feature rows with ``i``, ``n`` and ``split`` ('train' for the first 80%)."""
    rows = numbered(features.where("label_known"))
    cut = F.floor(F.lit(train_share) * F.col("n"))
    return rows.withColumn("split", F.when(F.col("i") < cut, "train").otherwise("test"))


def split_features(features: DataFrame, train_share: float = TRAIN_SHARE, folds: int = FOLDS) -> DataFrame:
    """Labelled feature rows with ``split`` as in ``split_rows``, and ``held``: not before the last fold's validation rows.

    Only the times of the rows are numbered. Two times per symbol then divide its rows, so the many
    features of a row are not shuffled.
    """
    times = split_rows(features.select("symbol", "fetched_at", "label_known"), train_share)
    m = F.floor(F.lit(train_share) * F.col("n"))
    starts = times.groupBy("symbol").agg(
        F.min(F.when(F.col("i") >= m - F.floor(m / (folds + 1)), F.col("fetched_at"))).alias("_held"),
        F.min(F.when(F.col("split") == "test", F.col("fetched_at"))).alias("_test"))
    at = F.col("fetched_at")
    return (features.where(F.col("label_known") & at.isNotNull()).join(small_side(starts), "symbol")
                    .withColumns({"split": F.when(at < F.col("_test"), "train").otherwise("test"),
                                  "held": at >= F.col("_held")})
                    .drop("_held", "_test"))


def label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix without its features, for jobs that need only its rows and labels."""
    rows = feature_rows(indicator_table(spark, tables_dir, shared=False))
    return materialize(rows.select("symbol", "fetched_at", "target", "label_known"))


def train_rows(features: DataFrame) -> DataFrame:
    return split_rows(features).where(F.col("split") == "train")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-ordered train and test split of each symbol's labelled feature rows."""
    return split_rows(label_rows(spark, tables_dir)).select("symbol", "fetched_at", "i", "n", "split")


def balance(train: DataFrame, key: str = "symbol") -> DataFrame:
    """Up and down label shares per key and the positive-class weight."""
    out = train.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("long").alias("n_up"))
    return out.select(
        key, "n_rows", "n_up", (F.col("n_rows") - F.col("n_up")).alias("n_down"),
        (100.0 * F.col("n_up") / F.col("n_rows")).alias("pct_up"),
        (100.0 * (F.col("n_rows") - F.col("n_up")) / F.col("n_rows")).alias("pct_down"),
        round_half_even((F.col("n_rows") - F.col("n_up"))
                        / F.greatest(F.col("n_up"), F.lit(1)), 2).alias("pos_weight"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol label shares of the training rows and the positive-class weight."""
    return balance(train_rows(label_rows(spark, tables_dir)))


def scaling(train: DataFrame, key: str = "symbol") -> DataFrame:
    """``key, mean, scale``: arrays over the features, learned from ``train`` (population deviation)."""
    def scale(c: str) -> Column:
        deviation = F.stddev_pop(c)
        return F.when(deviation == 0, 1.0).otherwise(deviation)
    return train.groupBy(key).agg(F.array(*[F.avg(c) for c in FEATURE_COLUMNS]).alias("mean"),
                                  F.array(*[scale(c) for c in FEATURE_COLUMNS]).alias("scale"))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol scaling statistics of the 25 features from training rows only."""
    features = feature_matrix(spark, tables_dir)
    # Only times are numbered: the time of a symbol's last training row tells its training rows from the others.
    last = train_rows(features.select("symbol", "fetched_at", "label_known")).groupBy("symbol").agg(
        F.max("fetched_at").alias("_last"))
    train = features.where("label_known").join(small_side(last), "symbol").where(F.col("fetched_at") <= F.col("_last"))
    rows = F.arrays_zip(F.array(*[F.lit(c) for c in FEATURE_COLUMNS]).alias("feature"), "mean", "scale")
    return (scaling(train)
            .select("symbol", F.posexplode(rows).alias("_k", "_s"))
            .select("symbol", F.col("_s")["feature"].alias("feature"), (F.col("_k") + 1).alias("ordinal"),
                    "_s.mean", "_s.scale"))


def scaled_features() -> Column:
    """The features of a row as an array, scaled by its columns ``mean`` and ``scale``."""
    return F.array(*[(F.col(c) - F.col("mean")[k]) / F.col("scale")[k] for k, c in enumerate(FEATURE_COLUMNS)])


def fold_rows(train: DataFrame, folds: int = FOLDS,
              train_share: float = TRAIN_SHARE) -> DataFrame:
    """Expanding-window folds: fold k validates a slice and trains on every earlier row.

    ``train`` comes from ``split_rows``: its symbol has ``m = floor(0.8·n)``
    training rows, so no count over the symbol is needed.
    """
    m = F.floor(F.lit(train_share) * F.col("n"))
    rows = train.withColumn("_m", m).withColumn("_t", F.floor(F.col("_m") / (folds + 1)))
    k = F.col("fold")
    lo = F.col("_m") - (folds + 1 - k) * F.col("_t")
    hi = F.col("_m") - (folds - k) * F.col("_t")
    role = (F.when(F.col("i") < lo, "train")
             .when((F.col("i") >= lo) & (F.col("i") < hi), "validate"))
    return (rows.where(F.col("_t") > 0)
                .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
                .withColumn("role", role)
                .where(F.col("role").isNotNull())
                .drop("_m", "_t"))


def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding-window validation folds inside each symbol's training rows."""
    return fold_rows(train_rows(label_rows(spark, tables_dir))).select(
        "symbol", "fold", "fetched_at", "i", "role")


def scored_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known direction labels of the series joined to the stored tick scores."""
    labels = add_labels(load_series(spark, tables_dir)).where("label_known")
    scores = read_table(spark, tables_dir, "tick_scores", ["tick_seq", "prob_up"]).where(
        F.col("prob_up").isNotNull())
    return labels.join(scores, labels["seq"] == scores["tick_seq"]).select(
        "symbol", "fetched_at", "seq", "target", "prob_up")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol exact ROC AUC of the stored tick scores against the realised direction."""
    return auc_by_group(scored_labels(spark, tables_dir), ["symbol"])


def classification_report(spark: SparkSession, tables_dir: str,
                          threshold: float = 0.5) -> DataFrame:
    """Per-symbol precision, recall, F1 and accuracy of the stored scores at ``threshold``."""
    rows = scored_labels(spark, tables_dir)
    counts = classification_counts(rows, ["symbol"], F.col("prob_up") > threshold,
                                   F.col("target") == 1)
    return report_rows(counts, ["symbol"])


def signal_of(prob_up: Column, threshold: float = BUY_THRESHOLD) -> Column:
    """BUY, SELL or HOLD from an up-probability (decided on the unrounded value)."""
    return (F.when(prob_up >= threshold, "BUY")
             .when(F.lit(1.0) - prob_up >= threshold, "SELL")
             .otherwise("HOLD"))


def signal_columns(prob_up: Column, price: Column) -> list[Column]:
    """``price, signal, prob_up, prob_down, confidence``; numbers rounded to 4 places."""
    return [round_half_even(price, 4).alias("price"), signal_of(prob_up).alias("signal"),
            round_half_even(prob_up, 4).alias("prob_up"),
            round_half_even(F.lit(1.0) - prob_up, 4).alias("prob_down"),
            round_half_even(F.greatest(prob_up, F.lit(1.0) - prob_up), 4).alias("confidence")]


def signal_from_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored tick score as a BUY, SELL or HOLD signal with confidence."""
    ticks = read_table(spark, tables_dir, "market_ticks",
                       ["seq", "symbol", "fetched_at", "current_price"])
    scores = read_table(spark, tables_dir, "tick_scores", ["tick_seq", "prob_up"]).where(
        F.col("prob_up").isNotNull())
    joined = scores.join(ticks, scores["tick_seq"] == ticks["seq"])
    return joined.select("tick_seq", "symbol", "fetched_at",
                         *signal_columns(F.col("prob_up"), F.col("current_price")))


def hours_at(rows: DataFrame, share: float) -> DataFrame:
    """Per symbol: the ``hour`` that holds the row at ``share`` of its series, the rows ``before`` it and all ``rows``."""
    series = Window.partitionBy("symbol")
    hours = rows.groupBy("symbol", time_bucket("fetched_at", HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("_here"))
    counted = hours.withColumns({"_upto": F.sum("_here").over(series.orderBy("hour")), "rows": F.sum("_here").over(series)})
    return counted.where(F.col("_upto") > F.floor(F.lit(share) * F.col("rows"))).groupBy("symbol", "rows").agg(
        F.min("hour").alias("hour"), F.min(F.col("_upto") - F.col("_here")).alias("before"))


def slice_rows(features: DataFrame, scores: DataFrame) -> DataFrame:
    """The walk-forward slice: rows 60% in up to the second-to-last, with stored scores."""
    rows = features.select("symbol", "fetched_at", "seq", "current_price")
    # Counts per hour tell where each slice begins, so that only rows from that hour on are shuffled and numbered.
    late = rows.join(small_side(hours_at(rows, EVAL_START_SHARE)), "symbol").where(
        (F.col("rows") >= MIN_EVAL_ROWS) & (time_bucket("fetched_at", HOUR) >= F.col("hour"))).drop("hour")
    placed = numbered(late, bucket_seconds=HOUR).withColumns(
        {"i": (F.col("before") + F.col("i")).cast("int"), "n": F.col("rows").cast("int")})
    kept = placed.where((F.col("i") >= F.floor(F.lit(EVAL_START_SHARE) * F.col("n"))) & (F.col("i") <= F.col("n") - 2))
    return (kept.join(scores.select(F.col("tick_seq").alias("seq"), "prob_up"), "seq", "left")
                .select("symbol", "fetched_at", "seq", "i", "n", "current_price", "prob_up"))


def evaluation_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part of each symbol's feature rows on which strategies are evaluated."""
    scores = read_table(spark, tables_dir, "tick_scores", ["tick_seq", "prob_up"])
    return slice_rows(feature_matrix(spark, tables_dir), scores)


_SPLIT_SQL = f"""
fm AS ({FEATURE_MATRIX_SQL}),
sp AS (SELECT *, CASE WHEN i < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
       FROM (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) - 1 AS INTEGER) AS i,
                    CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS n
             FROM fm WHERE label_known))"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_SPLIT_SQL}
SELECT symbol, fetched_at, i, n, split FROM sp"""

CLASS_BALANCE_SQL = f"""
WITH {_SPLIT_SQL}
SELECT symbol, count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_up,
       count(*) FILTER (WHERE target = 0) AS n_down,
       100.0 * count(*) FILTER (WHERE target = 1) / count(*) AS pct_up,
       100.0 * count(*) FILTER (WHERE target = 0) / count(*) AS pct_down,
       CAST(printf('%.2f', count(*) FILTER (WHERE target = 0)
                           / greatest(count(*) FILTER (WHERE target = 1), 1)) AS DOUBLE) AS pos_weight
FROM sp WHERE split = 'train' GROUP BY symbol"""

STANDARDIZE_SQL = f"""
WITH {_SPLIT_SQL},
l AS (UNPIVOT (SELECT * FROM sp WHERE split = 'train')
      ON {", ".join(FEATURE_COLUMNS)} INTO NAME feature VALUE x)
SELECT symbol, feature,
       CAST(list_position([{", ".join(repr(c) for c in FEATURE_COLUMNS)}], feature) AS INTEGER) AS ordinal,
       avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1 ELSE stddev_pop(x) END AS scale
FROM l GROUP BY symbol, feature"""

EXPANDING_FOLDS_SQL = f"""
WITH {_SPLIT_SQL},
t AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS m FROM sp WHERE split = 'train'),
f AS (SELECT t.*, CAST(k AS INTEGER) AS fold, floor(m / 6) AS tt FROM t, range(1, 6) r(k))
SELECT symbol, fold, fetched_at, i,
       CASE WHEN i < m - (6 - fold) * tt THEN 'train' ELSE 'validate' END AS role
FROM f WHERE tt > 0 AND i < m - (5 - fold) * tt"""

_SCORED_SQL = """
series AS (
  SELECT symbol, fetched_at, seq, current_price AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY seq) AS dup
        FROM market_ticks) WHERE dup = 1 AND current_price IS NOT NULL),
lab AS (SELECT *, lead(p, 5) OVER (PARTITION BY symbol ORDER BY fetched_at) AS ahead FROM series),
sc AS (SELECT symbol, CASE WHEN ahead > p THEN 1 ELSE 0 END AS target, prob_up
       FROM lab JOIN tick_scores ON tick_seq = seq
       WHERE ahead IS NOT NULL AND prob_up IS NOT NULL)"""

ROC_AUC_SQL = f"""
WITH {_SCORED_SQL},
pairs AS (SELECT a.symbol, sum(CASE WHEN a.prob_up > b.prob_up THEN 1.0
                                    WHEN a.prob_up = b.prob_up THEN 0.5 ELSE 0 END) AS w
          FROM sc a JOIN sc b ON a.symbol = b.symbol AND a.target = 1 AND b.target = 0
          GROUP BY a.symbol),
cnt AS (SELECT symbol, count(*) FILTER (WHERE target = 1) AS n_pos,
               count(*) FILTER (WHERE target = 0) AS n_neg FROM sc GROUP BY symbol)
SELECT symbol, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN w / (n_pos * n_neg) END AS auc
FROM cnt LEFT JOIN pairs USING (symbol)"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED_SQL},
c AS (SELECT symbol,
             count(*) FILTER (WHERE prob_up > 0.5 AND target = 1) AS tp,
             count(*) FILTER (WHERE prob_up > 0.5 AND target = 0) AS fp,
             count(*) FILTER (WHERE prob_up <= 0.5 AND target = 0) AS tn,
             count(*) FILTER (WHERE prob_up <= 0.5 AND target = 1) AS fn
      FROM sc GROUP BY symbol),
m AS (SELECT symbol, tp + fp + tn + fn AS total, tp + fn AS s_up, tn + fp AS s_dn,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p_up, coalesce(tp / nullif(tp + fn, 0), 0) AS r_up,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p_dn, coalesce(tn / nullif(tn + fp, 0), 0) AS r_dn,
             (tp + tn) / (tp + fp + tn + fn) AS acc
      FROM c),
g AS (SELECT *, coalesce(2 * p_up * r_up / nullif(p_up + r_up, 0), 0) AS f_up,
                coalesce(2 * p_dn * r_dn / nullif(p_dn + r_dn, 0), 0) AS f_dn FROM m)
SELECT symbol, 'DOWN' AS label, p_dn AS precision, r_dn AS recall, f_dn AS f1, s_dn AS support FROM g
UNION ALL SELECT symbol, 'UP', p_up, r_up, f_up, s_up FROM g
UNION ALL SELECT symbol, 'accuracy', NULL, NULL, acc, total FROM g
UNION ALL SELECT symbol, 'macro avg', (p_dn + p_up) / 2, (r_dn + r_up) / 2, (f_dn + f_up) / 2, total FROM g
UNION ALL SELECT symbol, 'weighted avg', (p_dn * s_dn + p_up * s_up) / total,
                 (r_dn * s_dn + r_up * s_up) / total, (f_dn * s_dn + f_up * s_up) / total, total FROM g"""

SIGNAL_FROM_PROBABILITY_SQL = """
SELECT tick_seq, symbol, fetched_at, CAST(printf('%.4f', current_price) AS DOUBLE) AS price,
       CASE WHEN prob_up >= 0.6 THEN 'BUY' WHEN 1 - prob_up >= 0.6 THEN 'SELL' ELSE 'HOLD' END AS signal,
       CAST(printf('%.4f', prob_up) AS DOUBLE) AS prob_up,
       CAST(printf('%.4f', 1 - prob_up) AS DOUBLE) AS prob_down,
       CAST(printf('%.4f', greatest(prob_up, 1 - prob_up)) AS DOUBLE) AS confidence
FROM tick_scores JOIN market_ticks ON tick_seq = seq
WHERE prob_up IS NOT NULL"""

EVALUATION_SLICE_SQL = f"""
WITH fm AS ({FEATURE_MATRIX_SQL}),
r AS (SELECT symbol, fetched_at, seq, current_price,
             CAST(row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) - 1 AS INTEGER) AS i,
             CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS n
      FROM fm)
SELECT symbol, fetched_at, r.seq, i, n, current_price, tick_scores.prob_up
FROM r LEFT JOIN tick_scores ON tick_seq = r.seq
WHERE n >= 100 AND i >= floor(0.6 * n) AND i <= n - 2"""
