"""Market time-series analytics on Spark: ticks, indicators, models, strategies, ledgers and reports."""
