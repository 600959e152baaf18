"""Vector similarities from the three sparse sums ``dot``, ``qq`` and ``dd``.

For a query vector q and a field vector d, ``dot = sum(q*d)``, ``qq = sum(q*q)``
and ``dd = sum(d*d)`` over the buckets either uses.  The similarities follow from
these three numbers, so no vector is ever materialised densely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _clamp01(c: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))


def cosine(dot: Column, qq: Column, dd: Column) -> Column:
    """``dot / sqrt(qq*dd)``; 1 when either vector is zero (zero vectors look identical)."""
    return F.when(qq * dd == 0, F.lit(1.0)).otherwise(_clamp01(dot / F.sqrt(qq * dd)))


def euclidean(dot: Column, qq: Column, dd: Column) -> Column:
    """``1 / (1 + distance)`` on unnormalised weights.

    The squared distance ``qq + dd - 2*dot`` cancels for equal vectors; values
    below ``1e-12 * (qq + dd)`` are rounding residue and count as 0.
    """
    squared = qq + dd - F.lit(2.0) * dot
    squared = F.when(squared < F.lit(1e-12) * (qq + dd), F.lit(0.0)).otherwise(squared)
    return F.lit(1.0) / (F.lit(1.0) + F.sqrt(squared))


def tanimoto(dot: Column, qq: Column, dd: Column) -> Column:
    """Weighted Tanimoto ``dot / (qq + dd - dot)``; 1 when both vectors are zero."""
    denominator = qq + dd - dot
    return F.when(denominator == 0, F.lit(1.0)).otherwise(_clamp01(dot / denominator))
