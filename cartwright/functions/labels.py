"""Mapping free-text labels onto a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.config import COUNTRY_ALIASES, STATUS_ALIASES, STATUS_OTHER, WAREHOUSE_ALIASES


def map_labels(
    col: Column | str,
    aliases: Mapping[str, Sequence[str]],
    fold: Callable[[Column], Column] = F.lower,
    default: Column | None = None,
) -> Column:
    """Map ``fold(col)`` through ``aliases`` (canonical -> spellings).

    Values that match no alias get ``default``; when ``default`` is None the raw
    value passes through unchanged (NULL stays NULL). Nothing is trimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = fold(c)
    out = None
    for canonical, spellings in aliases.items():
        cond = key.isin(list(spellings))
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(c if default is None else default)


def standardize_country(col: Column | str, aliases: Mapping[str, Sequence[str]] = COUNTRY_ALIASES) -> Column:
    """Buyer country: lower-cased aliases map to ten countries, the rest pass through."""
    return map_labels(col, aliases, F.lower)


def standardize_warehouse_country(col: Column | str, aliases: Mapping[str, Sequence[str]] = WAREHOUSE_ALIASES) -> Column:
    """Warehouse country: only Czech Republic, Germany and Poland are mapped."""
    return map_labels(col, aliases, F.lower)


def standardize_status(col: Column | str, aliases: Mapping[str, Sequence[str]] = STATUS_ALIASES, other: str = STATUS_OTHER) -> Column:
    """Order status: upper-cased labels map to three statuses; all else, NULL included, is OTHER."""
    return map_labels(col, aliases, F.upper, default=F.lit(other))
