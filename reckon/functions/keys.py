"""Parsing of integer keys held in text columns.

Asset ids embed the owning customer and space (``{customer}/{space}/{name}``) and
customer counters keep the customer id in their ``scope``. An *integer text* is an
optional sign and decimal digits in the 32-bit range, surrounding white space
allowed; anything else is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits, optional white space.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def integer_value(text: Column) -> Column:
    """The int an integer text denotes, or NULL when the text is not one."""
    # The cast itself skips surrounding white space and yields NULL out of range.
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an integer text within the int range; NULL text is not."""
    return F.coalesce(integer_value(text).isNotNull(), F.lit(False))


def required_integer(text: Column, what: str, shown: Column | None = None) -> Column:
    """Parse ``text`` as an integer text and fail the query on the first row that is not.

    ``what`` names the field in the error message and ``shown`` is the value put in
    it (``text`` by default). Wrap the call in ``F.when(guard, ...)`` to limit the
    rows that are parsed: the guard then protects the parse wherever the optimizer
    places the expression.
    """
    shown = text if shown is None else shown
    message = F.concat(F.lit(f"malformed {what}: '"), F.coalesce(shown, F.lit("NULL")), F.lit("'"))
    parsed = F.when(is_integer_text(text), integer_value(text)).otherwise(F.raise_error(message).cast("int"))
    # The parse yields an int or raises, never NULL. Saying so (the 0 is never used)
    # lets the optimizer drop NULL checks it would otherwise push below the parse
    # and evaluate once more on every row.
    return F.coalesce(parsed, F.lit(0))


def asset_segment(asset_id: Column, n: int) -> Column:
    """The ``n``-th '/'-separated segment (1-based) of an asset id; '' when missing."""
    return F.split_part(asset_id, F.lit("/"), F.lit(n))


def asset_prefix(asset_id: Column) -> Column:
    """The asset id cut at its first two '/' only: [customer, space, rest].

    Splitting stops after the second '/', however long the rest of the name is.
    Take the segments with :func:`prefix_segment` from a column holding this value.
    """
    return F.split(asset_id, "/", 3)


def prefix_segment(prefix: Column, n: int) -> Column:
    """Segment ``n`` (1 or 2) of an :func:`asset_prefix`; '' when missing, like ``split_part``."""
    return F.coalesce(F.try_element_at(prefix, F.lit(n)), F.lit(""))


def space_text(space: Column) -> Column:
    """A space id written as plain decimal text, as space counters store it in ``scope``."""
    return space.cast("string")
