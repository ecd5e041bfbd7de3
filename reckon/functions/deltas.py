"""NULL-aware arithmetic for drift deltas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nz(value: Column) -> Column:
    """Read NULL as 0, as every storage delta does."""
    return F.coalesce(value, F.lit(0).cast("long"))


def any_nonzero(columns: list[Column]) -> Column:
    """True when any of the (non-NULL) columns is not 0."""
    return reduce(lambda a, b: a | b, [c != 0 for c in columns])
