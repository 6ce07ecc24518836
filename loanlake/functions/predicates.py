"""Bounds, sentinels, flags and bins.

Comparisons keep the column's own type against Python float literals, which
Spark reads as doubles: a 32-bit value is widened exactly before it is
compared, so ``0.01f >= 0.01`` is false and ``0.2f`` lies just above ``0.2``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions._col import ColumnOrName, as_col


def null_outside_range(c: ColumnOrName, lo, hi) -> Column:
    """Keep values in the closed range ``[lo, hi]``; anything else is NULL."""
    c = as_col(c)
    return F.when(c.between(lo, hi), c)


def null_if_negative(c: ColumnOrName) -> Column:
    """Keep values >= 0; negatives become NULL (no upper bound)."""
    c = as_col(c)
    return F.when(c >= 0, c)


def null_if_sentinel(c: ColumnOrName, token: str) -> Column:
    """A whole-value, case-sensitive placeholder becomes NULL."""
    return F.nullif(as_col(c), F.lit(token))


def threshold_flag(c: ColumnOrName, threshold, strict: bool = False) -> Column:
    """1 if ``c >= threshold`` (``>`` when strict), else 0; NULL gives 0."""
    c = as_col(c)
    cond = c > threshold if strict else c >= threshold
    return F.when(cond, 1).otherwise(0).cast("int")


def band(c: ColumnOrName, uppers: Sequence, labels: Sequence[str], other: str | None) -> Column:
    """Label by the first ``c < upper`` that holds; everything else, NULL
    included, gets ``other``."""
    if len(uppers) != len(labels):
        raise ValueError("band needs one label per upper bound")
    c = as_col(c)
    expr = None
    for upper, label in zip(uppers, labels):
        expr = F.when(c < upper, label) if expr is None else expr.when(c < upper, label)
    return expr.otherwise(F.lit(other).cast("string"))


def cut(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Right-closed bins ``(edges[i], edges[i+1]]``.

    Returns ``(bucket_idx, bucket)``: the 1-based bin number and its label.
    NULL, the lowest edge itself and values outside every bin give NULL.
    An upper edge of ``float('inf')`` leaves the last bin open.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("cut needs len(labels) + 1 edges")
    c = as_col(c)
    idx = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (c > float(lo)) if hi == float("inf") else (c > float(lo)) & (c <= float(hi))
        idx = F.when(cond, i) if idx is None else idx.when(cond, i)
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), idx)
    return idx.cast("int"), label_of
