"""Repeatable uniform noise keyed by row content, not by partitioning or order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2 ** 52  # (low + 0.5) stays exact below 2 ** 52


def unit_uniform(keys: list[Column | str], salt: str, seed: int) -> Column:
    """A value strictly inside (0, 1) from a 64-bit hash of key, salt and seed.

    The same key, salt and seed always give the same value on any
    partitioning; a different seed or salt gives an independent value.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(seed).cast("long"), *cols)
    low_bits = F.shiftright(h, 12).bitwiseAND(F.lit(_MANTISSA - 1))
    return (low_bits.cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def symmetric_noise(keys: list[Column | str], salt: str, seed: int, amount: Column) -> Column:
    """Uniform noise strictly within plus or minus ``amount``."""
    return (unit_uniform(keys, salt, seed) * 2.0 - 1.0) * amount
