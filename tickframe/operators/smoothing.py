"""Exponential smoothing ``y = (1 - a)·y_prev + a·x`` as a blocked prefix scan.

The recurrence has unbounded memory and Spark has no such window function.
It is linear, so with ``b = 1 - a`` and rows cut into blocks of B rows:

1. Inside a block (offset ``j`` = 0..B-1) the scan with no carry-in is
   ``z_j = b^j · Σ_{k<=j} a·x_k·b^-k``: a running ``sum`` over (key, block).
   B is chosen so that ``b^-j`` cannot overflow.
2. The value entering block q is ``C_q = Σ_m g^(m-1)·z_end(q-m) + g^q·C_0``
   with ``g = b^B``. ``g`` is tiny, so after K blocks the weights underflow to
   exactly 0 in double precision: C_q only needs the K previous block ends,
   a bounded window over the (small) block table.
3. ``y = z_j + b^(j+1)·C_q``.

A series starts at row ``start`` with ``y = x_start``, which equals seeding
``y_(start-1) = x_start``; ``C_0 = b^-start · x_start`` encodes that seed.
All blocks except a key's last one are full, which keeps ``g`` a constant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.series import halo_blocks

DEFAULT_BLOCK_ROWS = 1024
# Blocks of the block table handled per window partition.
CARRY_SUPER_BLOCK = 4096
_UNDERFLOW_LOG = 750.0   # e^-750 is below the smallest positive double
_OVERFLOW_LOG = 600.0    # keeps b^-j far from the largest double


@dataclass(frozen=True)
class Smoothing:
    """One smoothed output: ``name = ewm(value, alpha)`` from row ``start``."""
    name: str
    alpha: float
    value: str
    start: int = 0

    @property
    def beta(self) -> float:
        return 1.0 - self.alpha

    def carry_blocks(self, block_rows: int) -> int:
        return int(math.ceil(_UNDERFLOW_LOG / (block_rows * -math.log(self.beta)))) + 1


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def _check(specs: Sequence[Smoothing], block_rows: int) -> None:
    for s in specs:
        if not 0.0 < s.alpha < 1.0:
            raise ValueError(f"{s.name}: alpha must lie strictly between 0 and 1")
        if (block_rows - 1) * -math.log(s.beta) > _OVERFLOW_LOG:
            raise ValueError(f"{s.name}: block of {block_rows} rows too long for alpha {s.alpha}")
        if s.start >= block_rows:
            raise ValueError(f"{s.name}: start must lie in the first block")


def smooth(df: DataFrame, keys: Sequence[str], index_col: str, specs: Sequence[Smoothing],
           block_col: str = "_blk", own_col: str | None = "_own",
           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add one column per spec; rows before a spec's ``start`` get null.

    ``df`` holds rows numbered 0..n-1 per key in ``index_col`` with
    ``block_col = index // block_rows``. Rows where ``own_col`` is false are
    halo copies: they are ignored by the scan and dropped from the result.
    Values must be non-null from each spec's start row on.
    """
    _check(specs, block_rows)
    keys = list(keys)
    i = F.col(index_col)
    blk = F.col(block_col)
    own = F.col(own_col) if own_col else F.lit(True)
    j = i - blk * block_rows
    running = Window.partitionBy(*keys, block_col).orderBy(index_col).rowsBetween(
        Window.unboundedPreceding, 0)

    z_cols = {}
    for s in specs:
        term = F.when(own & (i >= s.start), F.lit(s.alpha) * F.col(s.value) * F.pow(F.lit(s.beta), -j))
        z_cols[f"_z_{s.name}"] = F.pow(F.lit(s.beta), j) * F.sum(term).over(running)
    rows = df.withColumns(z_cols)
    if own_col:
        rows = rows.where(own)

    ends = rows.groupBy(*keys, block_col).agg(
        *[F.max_by(F.col(f"_z_{s.name}"), i).alias(f"_e_{s.name}") for s in specs],
        *[F.max(F.when(i == s.start, F.col(s.value) * F.pow(F.lit(s.beta), -float(s.start))))
          .alias(f"_s_{s.name}") for s in specs],
    )
    carries = block_carries(ends, keys, block_col, specs, block_rows)
    rows = rows.join(carries, [*keys, block_col], "left")
    out = {}
    for s in specs:
        y = F.col(f"_z_{s.name}") + F.pow(F.lit(s.beta), j + 1) * F.col(f"_c_{s.name}")
        out[s.name] = F.when(i >= s.start, y)
    rows = rows.withColumns(out)
    drop = [c for s in specs for c in (f"_z_{s.name}", f"_c_{s.name}")]
    return rows.drop(*drop)


def block_carries(ends: DataFrame, keys: Sequence[str], block_col: str,
                  specs: Sequence[Smoothing], block_rows: int) -> DataFrame:
    """Carry into every block from the ends of the K blocks before it."""
    k_max = max(s.carry_blocks(block_rows) for s in specs)
    blocks = halo_blocks(ends, block_col, CARRY_SUPER_BLOCK, before=k_max, after=0,
                         block_col="_sblk", own_col="_sown")
    w = Window.partitionBy(*keys, "_sblk").orderBy(block_col)
    q = F.col(block_col)
    carry_cols = {}
    for s in specs:
        k = s.carry_blocks(block_rows)
        gamma = s.beta ** block_rows
        total = None
        for m in range(1, k + 1):
            weight = gamma ** (m - 1)
            if weight == 0.0:
                break
            term = F.coalesce(F.lag(F.col(f"_e_{s.name}"), m).over(w), F.lit(0.0)) * F.lit(weight)
            total = term if total is None else total + term
        seed = F.max(F.col(f"_s_{s.name}")).over(w.rowsBetween(-k, 0))
        seed_term = F.coalesce(F.pow(F.lit(gamma), q.cast("double")) * seed, F.lit(0.0))
        carry_cols[f"_c_{s.name}"] = F.coalesce(total, F.lit(0.0)) + seed_term
    return (blocks.withColumns(carry_cols).where("_sown")
                  .select(*keys, block_col, *carry_cols.keys()))
