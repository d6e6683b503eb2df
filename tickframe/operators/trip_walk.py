"""Round trips of a rule that depends on its own past, walked in blocks of rows side by side.

Whether a row opens or closes a trip depends on the rows before it, but only through one thing:
the price of the trip that is open when a block begins, if any. So every block is first summed up
for all cases. Started flat, it ends in one certain state. Started with an open trip, it goes on
as started until the first row that closes the trip: the first sell row, or an earlier new low of
the price that is far enough below the entry. The summaries of a series are chained to learn
how each block begins, and then all blocks are walked at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize

BLOCK_ROWS = 4096
FLAT = (np.nan, -1)     # no open trip: entry price and entry time

TRIP_SCHEMA = "symbol string, entered long, entry_price double, exited long, exit_price double, note string"
SUMMARY_SCHEMA = ("symbol string, block long, flat_price double, flat_entered long, lows array<double>, "
                  "then_price array<double>, then_entered array<long>")


@dataclass(frozen=True)
class Rule:
    """Enter at ``prob_up >= threshold``, leave at ``1 - prob_up >= threshold`` or a change of ``stop_loss`` or worse."""

    threshold: float
    stop_loss: float

    def stopped(self, prices: np.ndarray, entry_price: float) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return (prices - entry_price) / entry_price <= self.stop_loss


class BlockWalk:
    """The walk over consecutive rows with columns ``micros``, ``current_price`` and ``prob_up``."""

    def __init__(self, rows: pd.DataFrame, rule: Rule):
        rows = rows.sort_values("i", kind="stable")
        self.rule, self.times = rule, rows["micros"].to_numpy()
        self.prices, scores = rows["current_price"].to_numpy(float), rows["prob_up"].to_numpy(float)
        self.buys = np.flatnonzero(scores >= rule.threshold)
        self.sells = np.append(np.flatnonzero(1.0 - scores >= rule.threshold), len(rows))
        self.ends: dict[int, tuple[float, int]] = {}

    def exit(self, entry_price: float, start: int) -> tuple[int, str] | None:
        """Where and why a trip is closed at or after row ``start``."""
        sell = self.sells[np.searchsorted(self.sells, start)]
        stops = np.flatnonzero(self.rule.stopped(self.prices[start:sell], entry_price))
        if len(stops):
            return start + int(stops[0]), "STOP-LOSS"
        return (int(sell), "SIGNAL") if sell < len(self.prices) else None

    def trips(self, open_trip: tuple[float, int] = FLAT) -> tuple[list[tuple], tuple[float, int]]:
        """Closed trips ``(entered, entry_price, exited, exit_price, note)`` and the trip left open."""
        closed, at = [], 0
        while True:
            if np.isnan(open_trip[0]):
                buy = np.searchsorted(self.buys, at)
                if buy == len(self.buys):
                    return closed, FLAT
                at = int(self.buys[buy])
                open_trip = (float(self.prices[at]), int(self.times[at]))
                at += 1
            found = self.exit(open_trip[0], at)
            if found is None:
                return closed, open_trip
            at, note = found
            closed.append((open_trip[1], open_trip[0], int(self.times[at]), float(self.prices[at]), note))
            open_trip, at = FLAT, at + 1

    def end_from(self, at: int) -> tuple[float, int]:
        """The trip left open at the end when there is none before row ``at``."""
        passed, end = [], None
        while end is None:
            buy = np.searchsorted(self.buys, at)
            if buy == len(self.buys):
                end = FLAT
            elif (row := int(self.buys[buy])) in self.ends:
                end = self.ends[row]
            else:
                passed.append(row)
                found = self.exit(self.prices[row], row + 1)
                if found is None:
                    end = (float(self.prices[row]), int(self.times[row]))
                else:
                    at = found[0] + 1
        self.ends.update(dict.fromkeys(passed, end))
        return end

    def summary(self) -> dict:
        """How the block ends, flat at its start or with a trip that a new low or the first sell row closes."""
        first_sell = int(self.sells[0])
        before = np.minimum.accumulate(np.append(np.inf, self.prices[:first_sell]))[:-1]
        rows = np.flatnonzero(self.prices[:first_sell] < before).tolist()
        lows = self.prices[rows].tolist()
        if first_sell < len(self.prices):
            rows.append(first_sell)
            lows.append(-np.inf)        # a sell row closes a trip of any price
        flat, then = self.end_from(0), [self.end_from(row + 1) for row in rows]
        return {"flat_price": flat[0], "flat_entered": flat[1], "lows": lows,
                "then_price": [p for p, _ in then], "then_entered": [t for _, t in then]}


def chained(blocks: pd.DataFrame, rule: Rule) -> pd.DataFrame:
    """The open trip with which each block of one series begins, from the blocks' summaries."""
    state, begins = FLAT, []
    blocks = blocks.sort_values("block")
    for row in blocks.itertuples():
        begins.append(state)
        if np.isnan(state[0]):
            state = (row.flat_price, row.flat_entered)
        else:
            closing = np.flatnonzero(rule.stopped(np.asarray(row.lows, float), state[0]))
            if len(closing):
                state = (row.then_price[closing[0]], row.then_entered[closing[0]])
    return pd.DataFrame({"symbol": blocks["symbol"], "block": blocks["block"], "entry_price": [p for p, _ in begins],
                         "entered": [t for _, t in begins], "last": blocks["block"] == blocks["block"].max()})


def walk_trips(rows: DataFrame, rule: Rule, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Round trips of every symbol: ``symbol, entered_at, entry_price, exited_at, exit_price, note``.

    ``rows`` has ``symbol``, ``i`` (the order), ``fetched_at``, ``current_price`` and ``prob_up``. A null score
    neither opens nor closes a trip. A trip still open after the last row has no exit.
    """
    blocks = materialize(rows.select(
        "symbol", F.floor(F.col("i") / block_rows).cast("long").alias("block"), "i",
        F.unix_micros("fetched_at").alias("micros"), "current_price", "prob_up"))

    def sum_up(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"symbol": part["symbol"].iloc[0], "block": part["block"].iloc[0],
                              **BlockWalk(part, rule).summary()}])

    def walk(part: pd.DataFrame, begin: pd.DataFrame) -> pd.DataFrame:
        start = begin.iloc[0]
        trips, left = BlockWalk(part, rule).trips((start["entry_price"], start["entered"]))
        if start["last"] and not np.isnan(left[0]):
            trips.append((left[1], left[0], None, None, None))
        out = pd.DataFrame(trips, columns=["entered", "entry_price", "exited", "exit_price", "note"])
        return out.astype({"exited": "Int64", "exit_price": float}).assign(symbol=start["symbol"])

    summaries = blocks.groupBy("symbol", "block").applyInPandas(sum_up, SUMMARY_SCHEMA)
    begins = summaries.groupBy("symbol").applyInPandas(          # a row per block
        lambda part: chained(part, rule), "symbol string, block long, entry_price double, entered long, last boolean")
    trips = blocks.groupBy("symbol", "block").cogroup(begins.groupBy("symbol", "block")).applyInPandas(walk, TRIP_SCHEMA)
    return trips.select("symbol", F.timestamp_micros("entered").alias("entered_at"), "entry_price",
                        F.timestamp_micros("exited").alias("exited_at"), "exit_price", "note")
