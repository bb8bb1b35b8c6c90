"""Named regression design terms: originals, pairwise products and squares.

Terms are named 'a', 'a*b' and 'a^2'.  Order: the originals, then (for the
full degree-two design) the squares, then the products of distinct pairs in
the order (a1, a2), (a1, a3), ..., (a2, a3), ...
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def interaction_terms(cols: Sequence[str]) -> list[tuple[str, Column]]:
    """The columns plus every pairwise product of distinct columns (no constant)."""
    cols = list(cols)
    out = [(c, F.col(c)) for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            out.append((f"{a}*{b}", F.col(a) * F.col(b)))
    return out


def polynomial_terms(cols: Sequence[str]) -> list[tuple[str, Column]]:
    """Full degree two without bias: the columns, their squares and every pairwise product."""
    cols = list(cols)
    base = interaction_terms(cols)
    squares = [(f"{c}^2", F.col(c) * F.col(c)) for c in cols]
    return base[: len(cols)] + squares + base[len(cols):]


def plain_terms(cols: Sequence[str]) -> list[tuple[str, Column]]:
    return [(c, F.col(c)) for c in cols]


def squared_columns(cols: Sequence[str], suffix: str = "_sq") -> list[Column]:
    """Each column unchanged followed by its square named ``col + suffix``."""
    out = []
    for c in cols:
        out += [F.col(c), (F.col(c) * F.col(c)).alias(c + suffix)]
    return out


def long_terms(key: str, terms: Sequence[tuple[str, Column]]) -> Column:
    """An ``inline`` generator giving one (term, value) row per term."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias("term"), e.cast("double").alias("value")) for n, e in terms]))


def level_indicators(levels: dict[str, Sequence[str]]) -> dict[str, Column]:
    """One 0/1 column per level of each text column, named ``column_level``; other values set none."""
    return {
        f"{c}_{level}": F.coalesce(F.col(c) == F.lit(level), F.lit(False)).cast("double")
        for c, known in levels.items()
        for level in known
    }
