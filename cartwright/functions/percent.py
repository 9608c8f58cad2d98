"""Parsing percentages typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.config import UNSIGNED_DECIMAL


def parse_percent(col: Column | str, target: str = "decimal(5,2)") -> Column:
    """Percent text to a decimal: drop every '%', trim spaces, accept digits with an
    optional '.digits' fraction. ``10%`` gives 10.00 (not 0.10).

    The value is rounded half-up to the target scale; values that do not fit the
    target (1000 and more for decimal(5,2)) and anything else give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.trim(F.replace(c, F.lit("%"), F.lit("")))
    return F.when(stripped.rlike(UNSIGNED_DECIMAL), stripped.try_cast(target)).otherwise(F.lit(None).cast(target))
