from __future__ import annotations

import pytest

from conftest import check_against_sql
from tickframe.plans import ledger, market

CASES = [
    (market.tick_store_dedup, market.TICK_STORE_DEDUP_SQL, ["symbol", "fetched_at"]),
    (market.latest_per_symbol, market.LATEST_PER_SYMBOL_SQL, ["symbol"]),
    (market.distinct_symbols, market.DISTINCT_SYMBOLS_SQL, ["symbol"]),
    (market.series_range, market.SERIES_RANGE_SQL, ["seq"]),
    (market.rebased_series, market.REBASED_SERIES_SQL, ["seq"]),
    (market.history_with_fallback, market.HISTORY_WITH_FALLBACK_SQL, ["source", "seq"]),
    (market.history_oldest_n, market.HISTORY_OLDEST_N_SQL, ["symbol", "rank"]),
    (market.history_newest_n, market.HISTORY_NEWEST_N_SQL, ["symbol", "rank"]),
    (market.top_by_market_cap, market.TOP_BY_MARKET_CAP_SQL, ["fetched_at", "rank"]),
    (ledger.latest_portfolio, ledger.LATEST_PORTFOLIO_SQL, ["account_id"]),
    (ledger.recent_trades, ledger.RECENT_TRADES_SQL, ["account_id", "rank"]),
    (ledger.open_positions, ledger.OPEN_POSITIONS_SQL, ["account_id", "symbol"]),
    (ledger.equity_curve, ledger.EQUITY_CURVE_SQL, ["seq"]),
    (ledger.ledger_cash_check, ledger.LEDGER_CASH_CHECK_SQL, ["account_id"]),
    (ledger.position_marks, ledger.POSITION_MARKS_SQL, ["account_id", "symbol"]),
    (ledger.account_status, ledger.ACCOUNT_STATUS_SQL, ["account_id", "symbol"]),
    (ledger.portfolio_valuation, ledger.PORTFOLIO_VALUATION_SQL, ["account_id"]),
    (ledger.risk_exits, ledger.RISK_EXITS_SQL, ["account_id", "symbol"]),
    (ledger.signal_exits, ledger.SIGNAL_EXITS_SQL, ["account_id", "symbol"]),
    (ledger.sell_fills, ledger.SELL_FILLS_SQL, ["account_id", "symbol"]),
    (ledger.entry_candidates, ledger.ENTRY_CANDIDATES_SQL, ["account_id", "symbol"]),
    (ledger.buy_fills, ledger.BUY_FILLS_SQL, ["account_id", "symbol"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_table_job_matches_sql(spark, request, scale, job, sql, keys):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(job(spark, tables_dir), sql, tables_dir, keys)


def test_latest_rows_are_found_without_sorting_the_ticks(spark, sf001, capsys):
    market.latest_per_symbol(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
