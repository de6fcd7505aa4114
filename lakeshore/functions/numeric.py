"""Arithmetic, money and labelling expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_units(c: Column | str, precision: int = 20) -> Column:
    """Integer cents to currency units, exactly, as DECIMAL(precision, 2)."""
    return (_col(c).cast("decimal(18,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 2, precision: int = 3) -> Column:
    """num / den in exact decimal arithmetic, rounded half up; NULL when den is 0."""
    q = F.try_divide(_col(num).cast("decimal(20,0)"), _col(den).cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def fill_null(c: Column | str, default) -> Column:
    return F.coalesce(_col(c), default if isinstance(default, Column) else F.lit(default))


def clip_lower(c: Column | str, floor) -> Column:
    """Raise values below floor to floor; NULL stays NULL."""
    x = _col(c)
    return F.when(x < F.lit(floor), F.lit(floor)).otherwise(x)


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Linear combination in which a missing term counts as 0."""
    terms = [F.lit(w) * F.coalesce(F.col(c), F.lit(0.0)) for c, w in weights.items()]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def flag_any(conditions: Sequence[Column]) -> Column:
    """True when any condition holds; a NULL test counts as false."""
    out = F.coalesce(conditions[0], F.lit(False))
    for c in conditions[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out


def bucketize(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins: label i covers (edges[i], edges[i+1]]; the last label is
    open-ended when there is one more label than inner intervals. Values at or below
    edges[0], and NULL, get NULL."""
    x = _col(c)
    out = None
    for i, label in enumerate(labels):
        lo = edges[i]
        cond = x > F.lit(lo)
        if i + 1 < len(edges):
            cond = cond & (x <= F.lit(edges[i + 1]))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching rule wins; a NULL test does not match."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))
