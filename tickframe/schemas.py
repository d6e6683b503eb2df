"""Declared schemas of stored tables and landed payloads. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, str] = {
    "market_ticks": (
        "seq BIGINT, symbol STRING, coin_id STRING, fetched_at TIMESTAMP, current_price DOUBLE, "
        "price_change_pct DOUBLE, high_24h DOUBLE, low_24h DOUBLE, total_volume DOUBLE, "
        "market_cap DOUBLE, volatility_index DOUBLE, last_updated TIMESTAMP"),
    "tick_scores": "tick_seq BIGINT, prob_up DOUBLE, scored_at TIMESTAMP",
    "ticker_frames": "msg_id BIGINT, received_at TIMESTAMP, body STRING",
    "market_pages": (
        "page_id BIGINT, requested_at TIMESTAMP, vs_currency STRING, page_no INT, body STRING"),
    "market_snapshots": (
        "seq BIGINT, coin_id STRING, symbol STRING, name STRING, fetched_at TIMESTAMP, "
        "current_price DOUBLE, market_cap DOUBLE, total_volume DOUBLE, price_change_pct DOUBLE, "
        "volatility_index DOUBLE, last_updated TIMESTAMP"),
    "trade_signals": (
        "signal_id BIGINT, symbol STRING, price DOUBLE, signal STRING, prob_up DOUBLE, "
        "prob_down DOUBLE, confidence DOUBLE, horizon INT, predicted_at TIMESTAMP"),
    "paper_portfolio": (
        "seq BIGINT, account_id BIGINT, cash DOUBLE, total_value DOUBLE, total_pnl DOUBLE, "
        "total_pnl_pct DOUBLE, updated_at TIMESTAMP"),
    "paper_positions": (
        "position_id BIGINT, account_id BIGINT, symbol STRING, quantity DOUBLE, entry_price DOUBLE, "
        "entry_cost DOUBLE, opened_at TIMESTAMP"),
    "paper_position_changes": (
        "position_id BIGINT, account_id BIGINT, symbol STRING, quantity DOUBLE, entry_price DOUBLE, "
        "entry_cost DOUBLE, opened_at TIMESTAMP, changed_at TIMESTAMP"),
    "paper_trades": (
        "seq BIGINT, account_id BIGINT, symbol STRING, side STRING, quantity DOUBLE, price DOUBLE, "
        "cost DOUBLE, fee DOUBLE, pnl DOUBLE, pnl_pct DOUBLE, signal STRING, confidence DOUBLE, "
        "executed_at TIMESTAMP"),
    "paper_equity": (
        "seq BIGINT, account_id BIGINT, total_value DOUBLE, cash DOUBLE, positions_value DOUBLE, "
        "recorded_at TIMESTAMP"),
}

# Model input order of the 25 indicator columns.
FEATURE_COLUMNS: list[str] = [
    "ma_7", "ma_14", "ma_30", "price_to_ma7", "price_to_ma14", "price_to_ma30",
    "ema_12", "ema_26", "ema_cross", "macd", "macd_signal", "macd_hist",
    "rsi_14", "rsi_7", "bb_upper", "bb_lower", "bb_width", "bb_position",
    "volume_ratio", "roc_1", "roc_5", "roc_14", "volatility_7", "volatility_14", "hl_range",
]

# Ticker frame as landed from the exchange socket. Numbers are read as text
# (a JSON number keeps its literal text) and parsed strictly afterwards.
TICKER_ITEM = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("change_pct", T.StringType()),
])
TICKER_FRAME = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("data", T.ArrayType(T.StringType())),  # items as JSON text
])

# One coin object of a market-listing page; numbers as text, as above.
MARKET_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.StringType()),
    T.StructField("market_cap", T.StringType()),
    T.StructField("total_volume", T.StringType()),
    T.StructField("price_change_percentage_24h", T.StringType()),
    T.StructField("last_updated", T.StringType()),
])
MARKET_PAGE = T.ArrayType(T.StringType())      # coins as JSON text
