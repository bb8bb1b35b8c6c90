"""Reusable Column expressions."""

from tabstat.functions.numeric import coerce_int, coerce_number, nan_to_null, pow2, safe_ratio, to_double
from tabstat.functions.random import keyed_hash32, keyed_normal, keyed_uniform
from tabstat.functions.text import code, recode, strip

__all__ = [
    "code",
    "coerce_int",
    "coerce_number",
    "keyed_hash32",
    "keyed_normal",
    "keyed_uniform",
    "nan_to_null",
    "pow2",
    "recode",
    "safe_ratio",
    "strip",
    "to_double",
]
