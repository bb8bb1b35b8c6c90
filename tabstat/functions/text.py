"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as surrounding white space: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space; case is kept; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def code(c: str | Column) -> Column:
    """A one-letter category code: surrounding white space removed, upper-cased."""
    return F.upper(strip(c))


def recode(c: str | Column, mapping: dict[str, str]) -> Column:
    """Relabel values through an explicit mapping; unmapped values and nulls give null.

    The mapping is applied by value, never by level position.
    """
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, _col(c))
