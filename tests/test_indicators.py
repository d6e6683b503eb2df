from __future__ import annotations

import pytest

from conftest import check_against_sql
from tickframe.plans import features as fp

KEY = ["symbol", "fetched_at"]


@pytest.mark.parametrize("job, sql", [
    (fp.moving_averages, fp.MOVING_AVERAGES_SQL),
    (fp.ema_macd, fp.EMA_MACD_SQL),
    (fp.rsi, fp.RSI_SQL),
    (fp.bollinger, fp.BOLLINGER_SQL),
    (fp.momentum_volatility, fp.MOMENTUM_VOLATILITY_SQL),
    (fp.direction_labels, fp.DIRECTION_LABELS_SQL),
])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_indicator_matches_sql(spark, request, scale, job, sql):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(job(spark, tables_dir), sql, tables_dir, KEY, rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("job, sql, keys", [
    (fp.feature_matrix, fp.FEATURE_MATRIX_SQL, KEY),
    (fp.history_gate, fp.HISTORY_GATE_SQL, ["symbol"]),
])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_feature_tables_match_sql(spark, request, scale, job, sql, keys):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(job(spark, tables_dir), sql, tables_dir, keys, rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("block_rows", [64, 200])
def test_indicators_do_not_depend_on_block_size(spark, sf001, block_rows):
    from tickframe.operators.indicators import add_indicators
    rows = add_indicators(fp.load_series(spark, sf001), block_rows=block_rows)
    cols = ["symbol", "fetched_at", "current_price", "ema_12", "ema_26", "ema_cross", "macd",
            "macd_signal", "macd_hist"]
    check_against_sql(rows.select(*cols), fp.EMA_MACD_SQL, sf001, KEY, rtol=1e-8, atol=1e-9)
    check_against_sql(rows.select("symbol", "fetched_at", "current_price", "rsi_14", "rsi_7"),
                      fp.RSI_SQL, sf001, KEY, rtol=1e-8, atol=1e-9)
    check_against_sql(rows.select("symbol", "fetched_at", "current_price", "ma_7", "ma_14",
                                  "ma_30", "price_to_ma7", "price_to_ma14", "price_to_ma30"),
                      fp.MOVING_AVERAGES_SQL, sf001, KEY, rtol=1e-8, atol=1e-9)
    check_against_sql(rows.select("symbol", "fetched_at", "current_price", "target", "label_known"),
                      fp.DIRECTION_LABELS_SQL, sf001, KEY)
