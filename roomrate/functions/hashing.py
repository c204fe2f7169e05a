"""Reproducible pseudo-random numbers from row keys.

A seeded shuffle depends on partitioning; a hash of the key does not. The
first 15 hex digits of an MD5 digest fit in a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(salt: str, *keys) -> Column:
    """Integer in [0, 16**15) from md5(salt + key1 + ':' + key2 ...)."""
    parts = [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    text = F.concat(F.lit(salt), F.concat_ws(":", *parts))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def split_label(id_col="id", city_col="city", seed: int = 42, test_per_mille: int = 200) -> Column:
    """'test' for about test_per_mille / 1000 of keys, else 'train'; stable as data grows."""
    u = key_hash(f"split:{seed}:", id_col, city_col)
    return F.when(u % 1000 < test_per_mille, F.lit("test")).otherwise(F.lit("train"))
