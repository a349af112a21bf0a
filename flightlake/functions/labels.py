"""Label mapping, domain restriction and banding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_labels(col: Column | str, mapping: Mapping[str, str], keep_unmapped: bool = True) -> Column:
    """Replace values found in ``mapping``; others stay (or become null)."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    mapped = F.try_element_at(F.create_map(*pairs), c)
    return F.coalesce(mapped, c) if keep_unmapped else mapped


def restrict_domain(col: Column | str, allowed: Iterable[str], other: str) -> Column:
    """Keep allowed values; anything else, null included, becomes ``other``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(other))


def band(col: Column | str, thresholds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label a number by strict lower thresholds, checked from the first."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for limit, label in thresholds:
        expr = (F.when(c > F.lit(limit), F.lit(label)) if expr is None
                else expr.when(c > F.lit(limit), F.lit(label)))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))
