"""Reproducible row and block samples.

A key passes at fraction ``f`` under a salt when the first eight hex digits of
``md5(salt + ':' + key)``, read as an unsigned 32-bit integer, are below
``floor(f * 2**32)``.  The test depends on the key alone, so a sample is the
same however the data is partitioned or how often it is recomputed, and
independent draws just use different salts.  It is a plain filter: no
shuffle, and it runs inside code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash32(key: Column | str, salt: str) -> Column:
    """The unsigned 32-bit hash of ``salt:key`` (key in decimal)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def threshold(fraction: float) -> int:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return math.floor(fraction * 2**32)


def passes(key: Column | str, fraction: float, salt: str) -> Column:
    """True when ``key`` passes the hash rule at ``fraction`` with ``salt``."""
    return hash32(key, salt) < F.lit(threshold(fraction))


def block_of(key: Column | str, block_size: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k / F.lit(block_size)).cast("long")


def sample_rows(df: DataFrame, key: str = "id", fraction: float = 0.1,
                salt: str = "stories") -> DataFrame:
    """Keep each row whose ``key`` passes; copies of a row share the fate of their key."""
    return df.where(passes(key, fraction, salt))


def sample_blocks(df: DataFrame, key: str = "id", fraction: float = 0.5,
                  block_size: int = 1000, salt: str = "blocks") -> DataFrame:
    """Keep or drop whole id ranges ``floor(key / block_size)`` together."""
    return df.where(passes(block_of(key, block_size), fraction, salt))
