"""Price-direction models: boosted trees per symbol, or one for all symbols.

Training rows come from the time-ordered split of the feature matrix. A model sees features
scaled with the statistics of its own training rows, and positives weighted by its own class
balance. The tree count is the one with the lowest log loss on the last expanding fold's
validation rows. All symbols are fitted in one Spark job and scored in another.

Models are rows: ``symbol, best_iteration, gain, trees, mean, scale``. A model folder holds them
in two tables, ``trees`` and ``scaling``, by upper-cased symbol. Saving adds rows; the newest save
of a symbol counts, so other symbols' models are never touched.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.boosting import Boosting, fit_groups, probability, score_groups
from tickframe.operators.metrics import auc_by_group
from tickframe.operators.series import small_side
from tickframe.plans.evaluation import (FOLDS, balance, fold_rows, scaled_features, scaling, signal_columns,
                                        split_features, split_rows)
from tickframe.plans.features import feature_matrix, features_for
from tickframe.plans.market import CHART_AS_OF, as_of_column, distinct_symbols, latest_prices
from tickframe.schemas import FEATURE_COLUMNS
from tickframe.session import fresh_dir, materialize
from tickframe.sources.tables import read_table

log = logging.getLogger(__name__)

TOP_FEATURES = 10
MAX_SENT_STATS = 50_000     # statistics sent to every task, half a kilobyte each; more are joined by a shuffle
DEFAULT_HORIZON = 5
MODEL_PARTS = {"trees": ["best_iteration", "gain", "trees"], "scaling": ["mean", "scale"]}
SIGNAL_COLUMNS = ["symbol", "price", "signal", "prob_up", "prob_down", "confidence", "horizon", "predicted_at"]


# ---------------------------------------------------------------------- fits

def training_stats(train: DataFrame, key: str = "symbol") -> DataFrame:
    """Scaling statistics and class balance of each key."""
    return scaling(train, key).join(balance(train, key), key)


def training_inputs(train: DataFrame, stats: DataFrame, key: str = "symbol") -> DataFrame:
    """Rows as ``fit_groups`` takes them, scaled and weighted by ``stats``.

    The rows that are ``held`` choose the tree count. Without such a column, ``train`` numbers each key's
    rows from 0 in ``i``, and the last of them are held, as many as an expanding fold validates.
    """
    last = F.col("i") >= F.col("n_rows") - F.floor(F.col("n_rows") / (FOLDS + 1))
    held = F.col("held") if "held" in train.columns else last
    return train.join(stats, key).select(
        key, "seq", "target", scaled_features().alias("x"), held.alias("held"), F.col("n_rows").alias("n_fit"),
        F.when(F.col("target") == 1, F.col("pos_weight")).otherwise(1.0).alias("weight"))


def fit_models(train: DataFrame, key: str = "symbol", params: Boosting = Boosting()) -> DataFrame:
    """One model per key of ``train``, computed once."""
    # With the statistics at hand in every task, rows are scaled where they are and shuffled only to their fit.
    stats = small_side(training_stats(train, key), MAX_SENT_STATS)
    rows = training_inputs(train, stats, key)
    return materialize(fit_groups(rows, key, params).join(stats.select(key, "mean", "scale"), key))


def score_rows(rows: DataFrame, models: DataFrame, keep: Sequence[str], key: str = "symbol",
               model_of: Column | None = None) -> DataFrame:
    """``keep`` and ``prob_up`` of the rows that have a model; ``model_of`` gives a row's model key."""
    named = rows.select(F.struct(*keep).alias("_kept"), "seq", (F.col(key) if model_of is None else model_of).alias("_model"),
                        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("x"))
    fitted = models.select(F.col(key).alias("_model"), "trees", "mean", "scale")
    return score_groups(named, fitted, "_model").select("_kept.*", "prob_up")


def score_newest(rows: DataFrame, models: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``prob_up`` of one row per symbol, with models from a model folder."""
    fitted = models.select(F.col("symbol").alias("_model"), "trees", "mean", "scale")
    return rows.join(fitted, F.upper(rows["symbol"]) == F.col("_model")).select(
        *keep, probability(F.col("trees"), scaled_features()).alias("prob_up"))


def score_stored(rows: DataFrame, models: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``score_rows`` with models from a model folder, which go by upper-cased symbol."""
    return score_rows(rows, models, keep, model_of=F.upper("symbol"))


# ------------------------------------------------------------------- storage

def save_models(models: DataFrame, root: str) -> None:
    """Save models and their scaling statistics under ``root``; they replace older ones of their symbols."""
    first = F.row_number().over(Window.partitionBy(F.upper("symbol")).orderBy("symbol"))
    named = (models.withColumn("_k", first).where("_k = 1")
                   .withColumns({"symbol": F.upper("symbol"), "saved": F.lit(time.time_ns())}))
    # Trees go last: a save that was cut short leaves the older model in force.
    for part in ("scaling", "trees"):
        named.select("symbol", "saved", *MODEL_PARTS[part]).write.mode("append").parquet(f"{root}/{part}")


def stored_models(spark: SparkSession, root: str) -> DataFrame:
    """The newest saved model of every symbol under ``root``."""
    trees, stats = (spark.read.parquet(f"{root}/{part}") for part in ("trees", "scaling"))
    newest = trees.groupBy("symbol").agg(F.max("saved").alias("saved"))
    return trees.join(newest, ["symbol", "saved"]).join(stats, ["symbol", "saved"]).drop("saved")


def load_model(spark: SparkSession, root: str, symbol: str) -> DataFrame:
    """A symbol's model; raises if its trees or its scaling statistics are missing."""
    try:
        model = stored_models(spark, root).where(F.col("symbol") == symbol.upper())
        missing = model.isEmpty()
    except AnalysisException as err:
        raise FileNotFoundError(f"no stored models under {root}") from err
    if missing:
        raise FileNotFoundError(f"no stored model for {symbol.upper()} under {root}")
    return model


# ---------------------------------------------------------------------- jobs

def train(spark: SparkSession, tables_dir: str, root: str | None = None, params: Boosting = Boosting(),
          features_path: str | None = None, symbols: list[str] | None = None,
          features: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Fit and save the models of all (or the named) symbols; returns their quality and the model folder.

    ``features_path`` names a stored feature table to train from; ``features`` is one that is at hand.
    """
    root = root or fresh_dir(spark, "models")
    if features is None:
        features = features_for(spark, tables_dir, features_path, symbols)
    split = split_features(features)
    models = fit_models(split.where("split = 'train'"), params=params)
    save_models(models, root)
    tested = score_rows(split.where("split = 'test'"), models, ["symbol", "target"])
    counts = split.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                         F.count_if(F.col("split") == "test").alias("n_test"))
    quality = (counts.join(models.select("symbol", "best_iteration"), "symbol")
                     .join(auc_by_group(tested, ["symbol"]), "symbol", "left")
                     .select("symbol", "n_train", "n_test", "best_iteration", F.col("auc").alias("test_auc")))
    return quality, root


def model_root(spark: SparkSession, tables_dir: str, root: str | None = None) -> str:
    """The model folder ``root``, or a new one with models trained on these tables."""
    return root or train(spark, tables_dir)[1]


def train_direction_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and evaluate one class-weighted boosted-tree classifier per symbol."""
    return train(spark, tables_dir)[0]


def train_chosen_symbols(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
                         root: str | None = None, params: Boosting = Boosting()) -> DataFrame:
    """Train, save and score the models of chosen symbols, by default those a chart shows first.

    Names are upper-cased and count once. Only these symbols' ticks are read. A symbol without
    ticks or training rows has counts of 0 and nulls.
    """
    if symbols is None:
        # At most the five symbols of the default selection.
        symbols = [r.symbol for r in distinct_symbols(spark, tables_dir).where("default_selected").collect()]
    names = sorted({s.upper() for s in symbols})
    features = feature_matrix(spark, tables_dir, symbols=names)
    quality, root = train(spark, tables_dir, root, params, features=features)
    signals = signals_from_models(spark, tables_dir, root, symbols=names, features=features).select(
        "symbol", "price", "signal", "prob_up")
    asked = spark.createDataFrame([(s,) for s in names], "symbol STRING")
    return (asked.join(quality.join(signals, "symbol", "left"), "symbol", "left")
                 .fillna(0, ["n_train", "n_test"]))


def cross_validate_models(spark: SparkSession, tables_dir: str, params: Boosting = Boosting()) -> DataFrame:
    """Expanding-window cross-validated AUC of the per-symbol direction model.

    Each fold's model, its scaling, class weight and tree count come from the fold's training rows alone.
    """
    train = split_rows(feature_matrix(spark, tables_dir)).where("split = 'train'")
    folds = fold_rows(train).withColumn("part", F.concat_ws("#", "fold", "symbol"))
    models = fit_models(folds.where("role = 'train'"), "part", params)
    scored = score_rows(folds.where("role = 'validate'"), models, ["symbol", "fold", "target"], "part")
    return auc_by_group(scored, ["symbol", "fold"]).groupBy("symbol").agg(
        F.count("auc").cast("int").alias("n_folds"),
        F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std"))


def feature_importance(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The ten most important features of each symbol's stored model, by their share of its gain."""
    models = stored_models(spark, model_root(spark, tables_dir, root))
    total = F.aggregate("gain", F.lit(0.0), lambda a, b: a + b)
    share = F.when(total > 0, F.col("gain")[F.col("_k")] / total).otherwise(0.0)
    names = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])
    rows = models.select("symbol", "gain", F.posexplode(names).alias("_k", "feature")).select(
        "symbol", "feature", share.alias("importance"))
    # 25 rows per symbol.
    order = Window.partitionBy("symbol").orderBy(F.desc("importance"), "feature")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_FEATURES)
                .select("symbol", "rank", "feature", "importance"))


def score_history(spark: SparkSession, tables_dir: str, root: str | None = None,
                  features_path: str | None = None) -> DataFrame:
    """Up-probability of every feature row from its symbol's stored model."""
    models = stored_models(spark, model_root(spark, tables_dir, root))
    return score_stored(features_for(spark, tables_dir, features_path), models,
                        ["symbol", "fetched_at", "seq", "current_price"])


def newest_feature_rows(features: DataFrame) -> DataFrame:
    """The newest feature row of every symbol (a ``max_by`` aggregate)."""
    others = [c for c in features.columns if c != "symbol"]
    return (features.groupBy("symbol")
                    .agg(F.max_by(F.struct(*others), "fetched_at").alias("_r"))
                    .select("symbol", "_r.*"))


def signals_from_models(spark: SparkSession, tables_dir: str, root: str, as_of: datetime | str | None = None,
                        horizon: int = DEFAULT_HORIZON, symbols: list[str] | None = None,
                        features: DataFrame | None = None) -> DataFrame:
    """A fresh signal per symbol with a stored model and enough history; the others are logged.

    ``features`` is the feature matrix of these symbols, if it is at hand.
    """
    ticks = read_table(spark, tables_dir, "market_ticks", ["symbol", "seq", "fetched_at", "current_price"])
    if symbols is not None:
        ticks = ticks.where(F.col("symbol").isin(symbols))
    # The feature matrix leaves out symbols below the history gate.
    if features is None:
        features = feature_matrix(spark, tables_dir, symbols=symbols)
    newest = materialize(newest_feature_rows(features))
    scored = materialize(score_newest(newest, stored_models(spark, root), ["symbol"]))
    for row in skipped_symbols(ticks, newest, scored).toLocalIterator():
        log.info("no signal for %s: %s", row.symbol, row.reason)
    stamp = F.current_timestamp() if as_of is None else as_of_column(as_of)
    return (scored.join(latest_prices(ticks), "symbol")
                  .select("symbol", *signal_columns(F.col("prob_up"), F.col("price")),
                          F.lit(horizon).cast("int").alias("horizon"), stamp.alias("predicted_at"))
                  .select(*SIGNAL_COLUMNS))


def skipped_symbols(ticks: DataFrame, newest: DataFrame, scored: DataFrame) -> DataFrame:
    """Symbols with ticks that get no signal, with the reason ('no_model' or 'short_history')."""
    silent = ticks.select("symbol").distinct().join(scored, "symbol", "left_anti")
    return (silent.join(newest.select("symbol", F.lit("no_model").alias("_r")), "symbol", "left")
                  .select("symbol", F.coalesce("_r", F.lit("short_history")).alias("reason")))


def latest_signals(spark: SparkSession, tables_dir: str, root: str | None = None,
                   as_of: datetime | str | None = None) -> DataFrame:
    """A BUY, SELL or HOLD signal per symbol from its model and newest complete feature row."""
    features = feature_matrix(spark, tables_dir)
    root = root or train(spark, tables_dir, features=features)[1]
    return signals_from_models(spark, tables_dir, root, as_of, features=features)


@dataclass(frozen=True)
class PooledBoosting:
    """Settings of the model over all symbols, which Spark fits in parallel over the rows."""

    max_trees: int = 60
    depth: int = 5
    learning_rate: float = 0.2
    seed: int = 42


def pooled_scores(split: DataFrame, params: PooledBoosting = PooledBoosting()) -> DataFrame:
    """``symbol, seq, target, prob_up`` of the test rows, scored by one model of all training rows.

    Rows keep their own symbol's scaling; the class weight comes from all training rows together.
    The last rows of each symbol's training part choose the tree count.
    """
    train = split.where("split = 'train'")
    stats = materialize(training_stats(train))
    rows = training_inputs(train, stats)
    counts = rows.agg(F.count_if(F.col("target") == 0) / F.count_if(F.col("target") == 1)).first()
    weight = F.when(F.col("target") == 1, counts[0]).otherwise(1.0)
    # The trees are grown level by level over all rows, so the rows are computed once.
    inputs = materialize(rows.select(array_to_vector("x").alias("features"), F.col("target").cast("double").alias("label"),
                                     weight.alias("weight"), "held"))
    booster = GBTClassifier(maxIter=params.max_trees, maxDepth=params.depth, stepSize=params.learning_rate,
                            seed=params.seed, weightCol="weight", validationIndicatorCol="held")
    tested = split.where("split = 'test'").join(stats.select("symbol", "mean", "scale"), "symbol").select(
        "symbol", "seq", "target", array_to_vector(scaled_features()).alias("features"))
    scored = booster.fit(inputs).transform(tested)
    return scored.select("symbol", "seq", "target", vector_to_array("probability")[1].alias("prob_up"))


def pooled_direction_model(spark: SparkSession, tables_dir: str, params: PooledBoosting = PooledBoosting()) -> DataFrame:
    """One classifier over all symbols; per-symbol and overall ('ALL') hold-out AUC."""
    tested = materialize(pooled_scores(split_rows(feature_matrix(spark, tables_dir)), params))
    either = tested.withColumn("symbol", F.explode(F.array("symbol", F.lit("ALL"))))
    return auc_by_group(either, ["symbol"]).select(
        "symbol", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), F.col("auc").alias("test_auc"))


def model_store(spark: SparkSession, tables_dir: str, root: str | None = None,
                params: Boosting = Boosting()) -> DataFrame:
    """Save every symbol's model, reload it by upper-cased symbol and compare the scores.

    One row per symbol: the model folder, the tree count, and whether the reloaded model and
    statistics reproduce the trained model's scores exactly.
    """
    root = root or fresh_dir(spark, "models")
    split = split_rows(feature_matrix(spark, tables_dir))
    models = fit_models(split.where("split = 'train'"), params=params)
    save_models(models, root)
    trained = score_rows(split, models, ["symbol", "seq"]).withColumnRenamed("prob_up", "_p")
    reloaded = score_stored(split, stored_models(spark, root), ["symbol", "seq"])
    agree = reloaded.join(trained, ["symbol", "seq"]).groupBy("symbol").agg(
        F.max(F.abs(F.col("prob_up") - F.col("_p"))).alias("max_diff"), F.count(F.lit(1)).alias("rows_scored"))
    return (models.select("symbol", F.lit(root).alias("folder"), F.col("best_iteration").alias("trees"))
                  .join(agree, "symbol", "left")
                  .withColumn("reload_matches", F.coalesce(F.col("max_diff") == 0, F.lit(False))))
