from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickframe.operators.series import index_series
from tickframe.plans import models
from tickframe.plans.evaluation import split_features, split_rows
from tickframe.plans.features import feature_matrix
from tickframe.schemas import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def stored(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    params = models.Boosting(max_trees=40)
    report = models.model_store(spark, sf001, root=root, params=params)
    return root, report


def test_reloaded_fittedreproduce_scores(spark, stored):
    _, report = stored
    rows = report.collect()
    assert rows and all(r.reload_matches for r in rows)
    root = stored[0]
    assert all(models.load_model(spark, root, r.symbol.lower()).count() == 1 for r in rows[:2])


def test_loading_a_missing_symbol_fails(spark, stored):
    root, _ = stored
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, root, "NO-SUCH-SYMBOL")


def test_importances_are_ranked(spark, sf001, stored):
    root, _ = stored
    imp = models.feature_importance(spark, sf001, root=root).toPandas()
    assert (imp["importance"] >= 0).all()
    assert set(imp["feature"]) <= set(FEATURE_COLUMNS)
    for _, rows in imp.groupby("symbol"):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(rows) + 1))
        assert rows["importance"].is_monotonic_decreasing


def test_scores_are_probabilities_and_signals_follow_rule(spark, sf001, stored):
    root, _ = stored
    scores = models.score_history(spark, sf001, root=root)
    bad = scores.where((F.col("prob_up") < 0) | (F.col("prob_up") > 1) | F.col("prob_up").isNull())
    assert bad.count() == 0
    sig = models.latest_signals(spark, sf001, root=root).toPandas()
    for _, r in sig.iterrows():
        want = "BUY" if r.prob_up >= 0.6 else ("SELL" if r.prob_down >= 0.6 else "HOLD")
        # The rule is decided before rounding; only a value at the rounding edge may differ.
        if abs(r.prob_up - 0.6) > 1e-4 and abs(r.prob_down - 0.6) > 1e-4:
            assert r.signal == want


def test_stream_signals_equal_batch_signals(spark, sf001, stored, tmp_path):
    from tickframe.streaming import ticks as st
    root, _ = stored
    cols = ["symbol", "price", "signal", "prob_up", "prob_down", "confidence", "horizon"]
    streamed = st.stream_signals(spark, sf001, root=root, out_dir=str(tmp_path / "s")).select(*cols)
    batch = models.latest_signals(spark, sf001, root=root).select(*cols)
    got = sorted(tuple(r) for r in streamed.collect())
    want = sorted(tuple(r) for r in batch.collect())
    assert got == want and got


def test_scores_from_stored_feature_table(spark, sf001, stored, tmp_path):
    from tickframe.plans import features
    root, _ = stored
    path = str(tmp_path / "features")
    features.write_feature_table(features.feature_matrix(spark, sf001), path)
    a = models.score_history(spark, sf001, root=root, features_path=path)
    b = models.score_history(spark, sf001, root=root)
    joined = a.join(b.withColumnRenamed("prob_up", "p2"), ["symbol", "fetched_at", "seq",
                                                           "current_price"])
    assert joined.count() == b.count() == a.count()
    assert joined.where(F.abs(F.col("prob_up") - F.col("p2")) > 1e-12).count() == 0


def labelled_groups(spark, n=600):
    """Made-up groups: in A the label follows the first feature, in B it is a coin toss, C has one row."""
    rng = np.random.default_rng(3)
    rows = []
    for group, size in (("A", n), ("B", n), ("C", 1)):
        for k in range(size):
            x = rng.normal(size=3).tolist()
            target = int(x[0] > 0.2) if group == "A" else int(rng.random() < 0.5)
            rows.append((group, k, x, target, 1.0, k >= size - size // 6, size))
    return spark.createDataFrame(rows, "g STRING, seq LONG, x ARRAY<DOUBLE>, target INT, weight DOUBLE, "
                                       "held BOOLEAN, n_fit LONG")


def test_cross_validation_and_pooled_model(spark, sf001):
    folds = models.cross_validate_models(spark, sf001).collect()
    assert folds and all(0 <= r.n_folds <= 5 and 0 <= r.cv_auc_mean <= 1 for r in folds)
    pooled = {r.symbol: r for r in models.pooled_direction_model(spark, sf001).collect()}
    assert pooled["ALL"].n_test == sum(r.n_test for s, r in pooled.items() if s != "ALL")
    assert 0.5 < pooled["ALL"].test_auc <= 1


def test_chosen_symbols_leave_other_fittedalone(spark, sf001, stored):
    root, _ = stored
    before = {r.symbol: r for r in models.stored_models(spark, root).collect()}
    rows = {r.symbol: r for r in models.train_chosen_symbols(
        spark, sf001, ["kvx", "KVX", "no-such"], root=root, params=models.Boosting(max_trees=5)).collect()}
    after = {r.symbol: r for r in models.stored_models(spark, root).collect()}
    assert set(rows) == {"KVX", "NO-SUCH"}
    assert rows["NO-SUCH"].n_train == 0 and rows["NO-SUCH"].signal is None and rows["KVX"].signal
    assert after["KVX"].best_iteration <= 5 < before["KVX"].best_iteration
    assert {s: r for s, r in after.items() if s != "KVX"} == {s: r for s, r in before.items() if s != "KVX"}


def test_test_rows_do_not_shape_the_pooled_model(spark, odd):
    split = split_rows(feature_matrix(spark, odd)).cache()
    few = models.PooledBoosting(max_trees=3)
    changed = split.withColumn("target", F.when(F.col("split") == "test", 1 - F.col("target")).otherwise(F.col("target")))
    one, other = ({(r.symbol, r.seq): r.prob_up for r in models.pooled_scores(rows, few).collect()} for rows in (split, changed))
    assert one == pytest.approx(other, abs=1e-9) and len(set(one.values())) > 5


def test_fresh_signals_compute_the_features_once(spark, odd, monkeypatch):
    calls = []
    monkeypatch.setattr(models, "feature_matrix", lambda *a, **k: calls.append(a) or feature_matrix(*a, **k))
    monkeypatch.setattr(models, "features_for", lambda *a, **k: calls.append(a) or feature_matrix(spark, odd))
    assert models.latest_signals(spark, odd).count() > 0
    assert len(calls) == 1


def test_features_are_split_as_their_numbered_rows(spark):
    """Also with unknown labels, rows without a symbol or time, and symbols of very few rows."""
    rows = [(s, k, k % 7 != 3, float(k)) for s, n in (("A", 45), ("B", 8), ("C", 2), ("D", 1), (None, 5)) for k in range(n)]
    rows += [("A", None, True, 0.0), ("A", 50, None, 0.0)]
    features = spark.createDataFrame(rows, "symbol STRING, at LONG, label_known BOOLEAN, ma_7 DOUBLE").select(
        "symbol", F.timestamp_seconds("at").alias("fetched_at"), "label_known", "ma_7")
    train_rows = F.floor(0.8 * F.col("n"))
    want = split_rows(features).withColumn("held", F.col("i") >= train_rows - F.floor(train_rows / 6))
    got = split_features(features)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert got.where("split = 'train' and held").count() == 31 // 6       # only A has six training rows
