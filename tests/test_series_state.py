"""The streaming series state against one pass over the whole series, on made-up ticks in any order."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from tickframe.schemas import FEATURE_COLUMNS
from tickframe.streaming import series_state as ss


class Stored:
    """Stands in for a value state and a map state of one key, and counts the blocks read."""

    def __init__(self):
        self.content, self.reads = {}, 0

    def exists(self):
        return None in self.content

    def get(self):
        return self.content[None]

    def update(self, value):
        self.content[None] = value

    def getValue(self, key):
        self.reads += 1
        return self.content[key]

    def updateValue(self, key, value):
        self.content[key] = value


class Handle:
    def __init__(self):
        self.blocks = Stored()

    def getValueState(self, *_):
        return Stored()

    def getMapState(self, *_):
        return self.blocks


def run(batches, min_rows=50):
    """The rows in force after all batches, the newest price, and the blocks read by the last batch."""
    handle, processor, current = Handle(), ss.SeriesIndicators(5, min_rows), {}
    processor.init(handle)
    for batch in batches:
        handle.blocks.reads = 0
        frames = list(processor.handleInputRows(("KVX",), iter([batch]), None))
        newest = max((r.micros for f in frames for r in f.itertuples() if r.complete), default=None)
        for frame in frames:
            current |= {r["micros"]: r for r in frame.to_dict("records")}
        in_force = [m for m, r in current.items() if r["complete"]]
        assert newest == max(in_force, default=None)        # every batch carries the newest complete row
    rows = pd.DataFrame([r for r in current.values() if r["complete"]], columns=list(frames[0].columns))
    return rows.sort_values("micros").reset_index(drop=True), frames[0]["price"].iloc[0], handle.blocks.reads


def ticks(count, seed=1, flat=0.0):
    rng = random.Random(seed)
    price, rows = 10.0, []
    for seq in range(count):
        if rng.random() >= flat:
            price = max(0.5, price + rng.uniform(-1, 1))
        rows.append({"micros": (seq - (rng.randrange(count) if rng.random() < 0.03 else 0)) * 1000, "seq": seq,
                     "current_price": None if rng.random() < 0.03 else price, "high_24h": price + 2, "low_24h": price - 1,
                     "total_volume": None if rng.random() < 0.002 else rng.uniform(1, 9)})
    return pd.DataFrame(rows)


@pytest.mark.parametrize("count, size, flat", [(700, 90, 0.0), (900, 41, 0.97), (49, 10, 0.0), (120, 1, 0.3)])
def test_batches_in_any_order_equal_one_pass(monkeypatch, count, size, flat):
    rows = ticks(count, flat=flat)
    monkeypatch.setattr(ss, "BLOCK_ROWS", 10**9)
    whole, price, _ = run([rows])
    monkeypatch.setattr(ss, "BLOCK_ROWS", 32)
    shuffled = [rows[at:at + size] for at in range(0, count, size)]
    random.Random(4).shuffle(shuffled)
    for batches in ([rows[at:at + size] for at in range(0, count, size)], shuffled):
        found, newest, _ = run(batches)
        assert newest == price and len(found) == len(whole)
        for c in ["micros", "seq", "target", "label_known"]:
            assert found[c].tolist() == whole[c].tolist(), c
        for c in FEATURE_COLUMNS:
            np.testing.assert_allclose(found[c].astype(float), whole[c].astype(float), rtol=1e-9, atol=1e-9, err_msg=c)


def test_new_ticks_touch_only_the_end_of_the_series(monkeypatch):
    monkeypatch.setattr(ss, "BLOCK_ROWS", 32)
    steady = pd.DataFrame({"micros": range(3000), "seq": range(3000), "current_price": np.sin(np.arange(3000)) + 5,
                           "high_24h": 7.0, "low_24h": 3.0, "total_volume": 1.0})
    _, _, reads = run([steady[:2900], steady[2900:2950], steady[2950:]])
    assert reads <= 4
    late = steady[1000:1001].assign(micros=1000.5)
    _, _, reads = run([steady, late])
    assert reads <= 40           # a late tick is felt for some hundred rows, not to the end
