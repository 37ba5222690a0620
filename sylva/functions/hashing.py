"""Reproducible per-key random numbers.

A value drawn from a key depends only on the seed and the key, never on
partitioning, row order or the number of executors, so a rerun or a
repartitioned input makes the same choices. The same expression can be
written in any SQL engine that has md5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _digest(seed: int | str, key: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hashed_uniform(seed: int | str, key: Column) -> Column:
    """Uniform double in [0, 1): the first 8 hex digits of md5('seed:key') over 2**32."""
    hex8 = F.substring(_digest(seed, key), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") / F.lit(_TWO_32)


def hashed_order(seed: int | str, key: Column) -> Column:
    """A 60-bit integer from the same digest, for ordering rows at random without ties in practice."""
    hex15 = F.substring(_digest(seed, key), 1, 15)
    return F.conv(hex15, 16, 10).cast("bigint")


def hashed_normal(seed: int | str, key: Column) -> Column:
    """Standard-normal double by Box-Muller from two independent hashed uniforms."""
    u1 = hashed_uniform(f"{seed}/r", key)
    u2 = hashed_uniform(f"{seed}/t", key)
    radius = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1))
    return radius * F.cos(F.lit(2.0 * math.pi) * u2)
