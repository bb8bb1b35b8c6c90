"""Keyed pseudo-random numbers.

A row's draw is a pure function of (seed, purpose tag, row key), so splits,
folds and bootstrap noise do not change with partitioning, row order or
retries of lost tasks -- unlike ``rand()``, whose value depends on which
partition a row lands in.  The hash is the first 32 bits of MD5, which SQL
engines other than Spark can reproduce as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_hash32(seed: int, tag: str, *keys: str | Column) -> Column:
    """Unsigned 32-bit hash of ``seed:tag:key...`` as a bigint."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) determined by seed, tag and key."""
    return (keyed_hash32(seed, tag, *keys).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def keyed_normal(seed: int, tag: str, *keys: str | Column) -> Column:
    """A standard normal draw (Box-Muller on two keyed uniforms)."""
    u1 = keyed_uniform(seed, f"{tag}/u1", *keys)
    u2 = keyed_uniform(seed, f"{tag}/u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def fast_uniform_pair(seed: int, tag: str, *keys: str | Column) -> tuple[Column, Column]:
    """Two independent uniforms in (0, 1) from one 64-bit xxhash of (seed, tag, keys).

    Cheaper than MD5 when millions of draws are needed per row group (for
    example bootstrap noise); like the MD5 draws, they depend only on the key.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[_col(k) for k in keys])
    hi = F.shiftrightunsigned(h, 32)
    lo = h.bitwiseAND(F.lit(0xFFFFFFFF))
    return (hi.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32), (lo.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def fast_normal(seed: int, tag: str, *keys: str | Column) -> Column:
    """A standard normal draw by Box-Muller on ``fast_uniform_pair``."""
    u1, u2 = fast_uniform_pair(seed, tag, *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def fast_normal_pair(seed: int, tag: str, *keys: str | Column) -> tuple[Column, Column]:
    """Two independent standard normal draws from one keyed hash (both Box-Muller outputs)."""
    u1, u2 = fast_uniform_pair(seed, tag, *keys)
    radius = F.sqrt(F.lit(-2.0) * F.log(u1))
    angle = F.lit(2.0 * math.pi) * u2
    return radius * F.cos(angle), radius * F.sin(angle)
