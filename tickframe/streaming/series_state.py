"""Indicators of a growing tick series, kept current from streaming state.

The state of a symbol is its series in blocks of rows. Every block also holds what the rows
before it left behind: the last prices and volumes, and the smoothed values. New ticks at the end
of the series touch its last block only. A late tick is put in its place and the rows from there
on are recomputed, until a block is entered with the values that it was entered with before.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tickframe.operators.indicators import BB_EPSILON, BB_STDS, BB_WINDOW, MACD_SIGNAL_SPAN
from tickframe.operators.smoothing import span_alpha
from tickframe.schemas import FEATURE_COLUMNS

LOOKBACK = 30           # earlier rows that an indicator of one row needs
BLOCK_ROWS = 512        # priced rows per block; a block is cut when it holds twice as many
UNCHANGED = 1e-13       # relative difference below which a smoothed value counts as unchanged
VALUES = ["current_price", "high_24h", "low_24h", "total_volume"]
INPUT_COLUMNS = ["micros", "seq", *VALUES]
OUTPUT_SCHEMA = ", ".join(["symbol string", "micros long", "seq long", *(f"{c} double" for c in VALUES + FEATURE_COLUMNS),
                           "target int", "label_known boolean", "complete boolean", "price double"])


@dataclass
class Entry:
    """What the priced rows before a block leave behind."""

    rows: int
    prices: np.ndarray
    volumes: np.ndarray
    smoothed: np.ndarray

    @classmethod
    def empty(cls) -> Entry:
        return cls(0, np.empty(0), np.empty(0), np.full(7, np.nan))

    def same(self, other: Entry) -> bool:
        """Whether the rows that follow get the same indicators, up to rounding."""
        if min(self.rows, LOOKBACK) != min(other.rows, LOOKBACK):
            return False
        scale = np.abs(self.prices[-1]) if len(self.prices) else 0.0
        slack = UNCHANGED * np.array([scale] * 3 + [0.0] * 4)
        return (np.array_equal(self.prices, other.prices) and np.array_equal(self.volumes, other.volumes, equal_nan=True)
                and bool(np.isclose(self.smoothed, other.smoothed, rtol=UNCHANGED, atol=slack, equal_nan=True).all()))


def _windows(values: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The ``size`` values up to each of the last ``rows`` rows; NaN before the series starts."""
    padded = np.concatenate([np.full(size, np.nan), values])
    return np.lib.stride_tricks.sliding_window_view(padded, size)[len(padded) - size + 1 - rows:]


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)


def _smooth(values: np.ndarray, alpha: float, before: float) -> np.ndarray:
    """Exponential average that goes on from ``before``, or starts with the first value."""
    known = [] if np.isnan(before) else [before]
    return pd.Series([*known, *values]).ewm(alpha=alpha, adjust=False).mean().to_numpy()[len(known):]


def indicators(rows: pd.DataFrame, entry: Entry) -> tuple[pd.DataFrame, Entry]:
    """The indicators of consecutive priced rows, and what they leave behind."""
    n = len(rows)
    price, volume = rows["current_price"].to_numpy(), rows["total_volume"].to_numpy()
    prices, volumes = np.concatenate([entry.prices, price]), np.concatenate([entry.volumes, volume])
    earlier = lambda k: _windows(prices, n, k + 1)[:, 0]
    out = {f"roc_{k}": _ratio(price, earlier(k)) - 1 for k in (1, 5, 14)}
    for k in (7, 14, 30):
        out[f"ma_{k}"] = _windows(prices, n, k).mean(axis=1)
        out[f"price_to_ma{k}"] = _ratio(price, out[f"ma_{k}"]) - 1
    changes = _ratio(prices[1:], prices[:-1]) - 1
    for k in (7, 14):
        out[f"volatility_{k}"] = _windows(changes, n, k).std(axis=1, ddof=1)
    out["volume_ratio"] = _ratio(volume, _windows(volumes, n, 14).mean(axis=1))
    out["hl_range"] = _ratio((rows["high_24h"] - rows["low_24h"]).to_numpy(), price)

    band = _windows(prices, n, BB_WINDOW)
    flat = band.min(axis=1) == band.max(axis=1)         # a flat window is its price, without rounding
    mean = np.where(flat, band[:, 0], band.mean(axis=1))
    spread = BB_STDS * np.where(flat, 0.0, band.std(axis=1, ddof=1))
    out |= {"bb_upper": mean + spread, "bb_lower": mean - spread}
    width = out["bb_upper"] - out["bb_lower"]
    out |= {"bb_width": _ratio(width, mean), "bb_position": (price - out["bb_lower"]) / (width + BB_EPSILON)}

    before = entry.smoothed
    moves = price - earlier(1)
    out["ema_12"], out["ema_26"] = _smooth(price, span_alpha(12), before[0]), _smooth(price, span_alpha(26), before[1])
    out["macd"] = out["ema_cross"] = out["ema_12"] - out["ema_26"]
    out["macd_signal"] = _smooth(out["macd"], span_alpha(MACD_SIGNAL_SPAN), before[2])
    out["macd_hist"] = out["macd"] - out["macd_signal"]
    smoothed = [out["ema_12"], out["ema_26"], out["macd_signal"]]
    for at, k in ((3, 14), (5, 7)):
        gain, loss = _smooth(np.maximum(moves, 0), 1 / k, before[at]), _smooth(np.maximum(-moves, 0), 1 / k, before[at + 1])
        smoothed += [gain, loss]
        out[f"rsi_{k}"] = np.where(entry.rows + np.arange(n) >= k, 100 - 100 / (1 + _ratio(gain, loss)), np.nan)
    after = Entry(entry.rows + n, prices[-LOOKBACK:], volumes[-LOOKBACK:], np.array([s[-1] for s in smoothed]) if n else before)
    return pd.DataFrame(out, index=rows.index)[FEATURE_COLUMNS], after


@dataclass
class Block:
    """A run of the series. The first five fields are always at hand, the others are loaded when needed."""

    number: int
    start: int
    priced: int
    complete: bool                      # whether a row of it has all indicators
    rows: pd.DataFrame | None = None
    entry: Entry | None = None
    since: float = np.inf               # earliest change in the batch at hand

    def merge(self, ticks: pd.DataFrame) -> pd.DataFrame:
        """Put ticks in their place, the lowest ``seq`` first at each time. Returns those that stay."""
        both = pd.concat([self.rows.assign(new=False), ticks.assign(new=True)], ignore_index=True)
        both = both.sort_values(["micros", "seq", "new"], kind="stable").drop_duplicates("micros")
        self.rows, stay = both[INPUT_COLUMNS].reset_index(drop=True), both[both["new"]]
        if len(stay):
            self.start, self.since = int(self.rows["micros"].iloc[0]), min(self.since, stay["micros"].min())
            self.priced = int(self.rows["current_price"].count())
        return stay

    def cut(self, next_number: int) -> list[Block]:
        """The block itself, or pieces of ``BLOCK_ROWS`` priced rows if it has grown too large."""
        if self.priced < 2 * BLOCK_ROWS:
            return [self]
        place = np.minimum((self.rows["current_price"].notna().cumsum() - 1).clip(lower=0) // BLOCK_ROWS,
                           self.priced // BLOCK_ROWS - 1)
        pieces = []
        for _, rows in self.rows.groupby(place):
            number = self.number if not pieces else next_number + len(pieces) - 1
            pieces.append(Block(number, int(rows["micros"].iloc[0]), int(rows["current_price"].count()), False,
                                rows.reset_index(drop=True), None if pieces else self.entry, self.since))
        return pieces


class SeriesIndicators(StatefulProcessor):
    """Per symbol: the rows whose indicators or labels a batch changes, and always the newest complete one.

    ``price`` is the newest price of all ticks seen, repeated ones included. Rows are marked complete
    if all indicators are there and the series has ``min_rows`` rows.
    """

    def __init__(self, horizon: int, min_rows: int):
        self.horizon, self.min_rows = horizon, min_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.summary = handle.getValueState("summary", "content binary")
        self.stored = handle.getMapState("blocks", "number long", "content binary")

    def close(self) -> None:
        pass

    def _load(self, block: Block) -> Block:
        if block.rows is None:
            block.rows, block.entry = pickle.loads(self.stored.getValue((block.number,))[0])
        return block

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ticks = pd.concat(rows, ignore_index=True)[INPUT_COLUMNS]
        ticks[VALUES] = ticks[VALUES].astype(float)
        if self.summary.exists():
            fields, used, newest = pickle.loads(self.summary.get()[0])
            blocks = [Block(*f) for f in fields]
        else:
            start = Block(0, 0, 0, False, ticks.iloc[:0], Entry.empty())
            blocks, used, newest = [start], 1, None
        priced = ticks[ticks["current_price"].notna()].sort_values(["micros", "seq"], ascending=[False, True])
        if len(priced):
            best = (int(priced["micros"].iloc[0]), -int(priced["seq"].iloc[0]), float(priced["current_price"].iloc[0]))
            newest = best if newest is None else max(newest, best)

        total = sum(b.priced for b in blocks)
        place = np.maximum(np.searchsorted([b.start for b in blocks], ticks["micros"], "right") - 1, 0)
        gone = []
        for at, part in ticks.groupby(place):
            stay = self._load(blocks[at]).merge(part)
            gone.append(stay[stay["current_price"].isna()])
        cut = []
        for block in blocks:
            pieces = [block] if block.rows is None else block.cut(used)
            used += len(pieces) - 1
            cut += pieces
        long_enough = sum(b.priced for b in cut) >= self.min_rows
        if long_enough != (total >= self.min_rows):
            self._load(cut[0]).since = -np.inf          # a series this short has one block, or is new

        name, price = key[0], newest[2] if newest else np.nan
        finish = lambda frame: frame.assign(symbol=name, price=price)
        for frame in self._changed(cut, long_enough):
            yield finish(frame)
        empty = pd.concat(gone)[INPUT_COLUMNS].assign(target=0, label_known=False, complete=False)
        if len(empty):
            yield finish(empty.reindex(columns=[*INPUT_COLUMNS, *FEATURE_COLUMNS, "target", "label_known", "complete"]))
        self.summary.update((pickle.dumps(([(b.number, b.start, b.priced, b.complete) for b in cut], used, newest)),))

    def _changed(self, blocks: list[Block], long_enough: bool) -> Iterator[pd.DataFrame]:
        """Recompute what the merged ticks change, block by block, and store it."""
        last, at, left, everything = len(blocks) - 1, 0, None, False
        due = {k for b, block in enumerate(blocks) if block.since < np.inf for k in (b - 1, b)} | {last}
        seen = set()
        while at <= last:
            if at not in due and left is None:
                at += 1
                continue
            block = self._load(blocks[at])
            if left is not None:
                if block.entry is not None:
                    everything = not left.same(block.entry)
                if not everything and at not in due:
                    left = None
                    continue
                block.entry = left
            else:
                everything = False
            frame, left = self._block_rows(blocks, at, long_enough, everything)
            yield frame
            seen.add(at)
            self.stored.updateValue((block.number,), (pickle.dumps((block.rows, block.entry)),))
            at += 1
        held = [k for k, block in enumerate(blocks) if block.complete]
        if held and held[-1] not in seen:
            # The newest complete row lies in a block that did not change.
            yield self._block_rows(blocks, held[-1], long_enough, False)[0]

    def _block_rows(self, blocks: list[Block], at: int, long_enough: bool, everything: bool) -> tuple[pd.DataFrame, Entry]:
        """Changed rows of a block with their indicators, and the entry of the next block."""
        block = self._load(blocks[at])
        rows = block.rows[block.rows["current_price"].notna()]
        follows = self._load(blocks[at + 1]) if at + 1 < len(blocks) else None
        ahead = rows if follows is None else pd.concat(
            [rows, follows.rows[follows.rows["current_price"].notna()].head(self.horizon)])
        later = lambda column: np.concatenate([ahead[column].to_numpy(float)[self.horizon:], np.full(len(rows), np.nan)])[:len(rows)]
        found, left = indicators(rows, block.entry)
        price, when = later("current_price"), later("micros")
        full = found.notna().all(axis=1).to_numpy()
        block.complete = bool(full.any())
        since = min(block.since, np.inf if follows is None else follows.since)
        changed = everything | np.isnan(when) | (when >= since)
        changed[np.flatnonzero(full)[-1:]] = True       # the newest complete row always goes along
        out = rows.join(found).assign(target=(price > rows["current_price"]).astype("int32"), label_known=~np.isnan(price),
                                      complete=full & long_enough)
        return out[changed], left
