"""Repeatable pseudo-random draws computed from row ids.

``F.rand(seed)`` depends on how rows are partitioned; a hash of (seed, tag,
row id) does not, so generated tables are identical at any partition count.
Each draw is a 32-bit integer ``h``; fractions are ``h / 2**32`` and integer
ranges are rounded with integer arithmetic, so no float rounding creeps in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK32 = (1 << 32) - 1


def draw(seed: int, tag: str, *ids: Column) -> Column:
    """A uniform 32-bit integer in [0, 2**32) for the given seed, tag and ids."""
    return F.xxhash64(F.lit(seed), F.lit(tag), *ids).bitwiseAND(F.lit(_MASK32))


def round_scaled(h: Column, n: int) -> Column:
    """``round(u * n)`` for ``u = h / 2**32``, as a long (half rounds up).

    The two end values get half the weight of the inner ones, as rounding a
    uniform fraction does.
    """
    return F.shiftright(h * F.lit(2 * n) + F.lit(1 << 32), 33)


def floor_scaled(h: Column, n: int) -> Column:
    """``floor(u * n)`` for ``u = h / 2**32``: uniform over 0..n-1."""
    return F.shiftright(h * F.lit(n), 32)


def pick(h: Column, weighted: list[tuple[str, float]]) -> Column:
    """Choose a label by cumulative weight with one draw (weights sum to 1)."""
    expr = None
    total = 0.0
    for label, weight in weighted[:-1]:
        total += weight
        cond = h < F.lit(int(round(total * (1 << 32))))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(weighted[-1][0]))
