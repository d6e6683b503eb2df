from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from tickframe.operators.metrics import auc_by_group
from tickframe.plans import evaluation as ev
from tickframe.plans.features import feature_matrix
from tickframe.schemas import FEATURE_COLUMNS

CASES = [
    (ev.chronological_split, ev.CHRONOLOGICAL_SPLIT_SQL, ["symbol", "fetched_at"]),
    (ev.class_balance, ev.CLASS_BALANCE_SQL, ["symbol"]),
    (ev.standardize, ev.STANDARDIZE_SQL, ["symbol", "feature"]),
    (ev.expanding_folds, ev.EXPANDING_FOLDS_SQL, ["symbol", "fold", "fetched_at"]),
    (ev.roc_auc, ev.ROC_AUC_SQL, ["symbol"]),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, ["symbol", "label"]),
    (ev.signal_from_probability, ev.SIGNAL_FROM_PROBABILITY_SQL, ["tick_seq"]),
    (ev.evaluation_slice, ev.EVALUATION_SLICE_SQL, ["symbol", "fetched_at"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_evaluation_job_matches_sql(spark, request, scale, job, sql, keys):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(job(spark, tables_dir), sql, tables_dir, keys, rtol=1e-8, atol=1e-9)


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([("A", 0, 0.1), ("A", 0, 0.5), ("A", 1, 0.5), ("A", 1, 0.9),
                                ("B", 1, 0.3)], "symbol STRING, target INT, prob_up DOUBLE")
    got = {r.symbol: r for r in auc_by_group(df, ["symbol"]).collect()}
    assert got["A"].auc == pytest.approx(0.875)
    assert got["B"].auc is None and got["B"].n_pos == 1 and got["B"].n_neg == 0


def test_folds_of_eighty_rows(spark):
    rows = [("S", i, 100) for i in range(80)]
    df = spark.createDataFrame(rows, "symbol STRING, i INT, n INT")
    folds = ev.fold_rows(df).where("role = 'validate'").groupBy("fold").agg({"i": "min"})
    starts = sorted((r[0], r[1]) for r in folds.collect())
    assert starts == [(1, 15), (2, 28), (3, 41), (4, 54), (5, 67)]


def test_signal_rule_decides_before_rounding(spark):
    df = spark.createDataFrame([(0.6,), (0.59996,), (0.5,), (0.4,)], "p DOUBLE")
    import pyspark.sql.functions as F
    out = df.select(*ev.signal_columns(F.col("p"), F.lit(1.0))).collect()
    assert [r.signal for r in out] == ["BUY", "HOLD", "HOLD", "SELL"]
    assert out[1].prob_up == 0.6


def test_scaling_statistics_do_not_number_the_features(spark, odd, monkeypatch):
    """Only times are numbered to find the training rows, and the statistics are those of the numbered rows."""
    want = ev.scaling(ev.train_rows(feature_matrix(spark, odd))).toPandas()
    number, numbered = ev.index_series, []
    monkeypatch.setattr(ev, "index_series",
                        lambda rows, *a, **k: numbered.append(rows.columns) or number(rows, *a, **k))
    got = ev.standardize(spark, odd).toPandas().sort_values("ordinal")
    assert numbered and not any(set(columns) & set(FEATURE_COLUMNS) for columns in numbered)
    assert len(want) and len(got) == len(want) * len(FEATURE_COLUMNS)
    for r in want.itertuples():
        rows = got[got["symbol"] == r.symbol]
        assert rows["mean"].tolist() == pytest.approx(list(r.mean), rel=1e-9)
        assert rows["scale"].tolist() == pytest.approx(list(r.scale), rel=1e-9)


def test_slices_number_only_rows_from_their_first_hour_on(spark, monkeypatch):
    series = {"A": (250, 100), "B": (100, 1), "C": (99, 1), None: (120, 60)}      # rows, seconds between them
    made = [(s, k * step, 1000 * j + k, float(k)) for j, (s, (n, step)) in enumerate(series.items()) for k in range(n)]
    features = spark.createDataFrame(made, "symbol STRING, at LONG, seq LONG, current_price DOUBLE").withColumn(
        "fetched_at", F.timestamp_seconds("at"))
    scores = spark.createDataFrame([(200, 0.7), (1060, None), (5, 0.1)], "tick_seq LONG, prob_up DOUBLE")
    number, numbered = ev.index_series, []
    monkeypatch.setattr(ev, "index_series", lambda rows, *a, **k: numbered.append(rows.count()) or number(rows, *a, **k))
    got = ev.slice_rows(features, scores).select("symbol", "seq", "i", "n", "prob_up").collect()
    want = [("A", k, k, 250, 0.7 if k == 200 else None) for k in range(150, 249)]
    want += [("B", 1000 + k, k, 100, None) for k in range(60, 99)]
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert numbered == [250 - 144 + 100]        # row 150 of A lies in the hour that begins with row 144
