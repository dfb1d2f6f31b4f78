"""Vector expressions over ``array<float>`` columns, computed in double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dot(a: Column, b: Column) -> Column:
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def vector_norm(c) -> Column:
    a = _col(c)
    return F.sqrt(_dot(a, a))


def cosine_distance(a, b) -> Column:
    """``1 - a.b / (|a| |b|)``; null when sizes differ, either side is null or a norm is 0."""
    a, b = _col(a), _col(b)
    na, nb = vector_norm(a), vector_norm(b)
    ok = (F.size(a) == F.size(b)) & (na > 0) & (nb > 0)
    return F.when(ok, F.lit(1.0) - _dot(a, b) / (na * nb))


def vector_to_text(c) -> Column:
    """A vector as ``[x1,x2,...]`` text, the literal form relational vector types accept."""
    return F.to_json(_col(c))
