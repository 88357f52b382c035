"""Dot products of factor vectors in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str | Column, right: str | Column, rank: int | None = None) -> Column:
    """Sum of element-wise products, each element widened to double first.

    With a known ``rank`` the sum is unrolled into plain arithmetic, which
    stays inside whole-stage code generation; otherwise a higher-order
    ``aggregate(zip_with(...))`` handles any length.  Both add the products
    left to right from 0.0, so they give identical doubles.  Vectors of
    different lengths give NULL.
    """
    lcol = F.col(left) if isinstance(left, str) else left
    rcol = F.col(right) if isinstance(right, str) else right
    if rank is not None and rank > 0:
        total = F.lit(0.0)
        for i in range(rank):
            total = total + F.get(lcol, i).cast("double") * F.get(rcol, i).cast("double")
        same = F.size(lcol) == F.size(rcol)
        return F.when(same, total)
    products = F.zip_with(lcol, rcol, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
