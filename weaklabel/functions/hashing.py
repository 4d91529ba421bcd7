"""Repeatable, partitioning-independent randomness.

``rand(seed)`` depends on how rows fall into partitions, so every random
choice here is derived from a keyed hash instead: the first 8 hex digits of
the MD5 of the key parts joined by ``:``, read as an unsigned 32-bit integer.
A purpose tag as the first part keeps draws for different purposes
independent.  DuckDB computes the same value with
``('0x' || substr(md5(s), 1, 8))::bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def _as_col(part) -> Column:
    return part if isinstance(part, Column) else F.lit(str(part))


def hash_key(*parts) -> Column:
    """The string that is hashed: parts cast to string and joined by ':'."""
    return F.concat_ws(":", *[_as_col(p).cast("string") for p in parts])


def hex_int(digest: Column) -> Column:
    """First 8 digits of a hexadecimal digest as a bigint in [0, 2^32)."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def md5_int(s: Column) -> Column:
    """First 8 hex digits of MD5(s) as a bigint in [0, 2^32)."""
    return hex_int(F.md5(s))


def h(*parts) -> Column:
    """Keyed hash of the parts joined by ':' as a bigint in [0, 2^32)."""
    return md5_int(hash_key(*parts))


def uniform(*parts) -> Column:
    """A uniform draw in [0, 1) keyed by the parts."""
    return h(*parts) / F.lit(TWO_32)


def prefixed_uniform(prefix: str, key: Column) -> Column:
    """Uniform draw from MD5 of ``prefix`` directly followed by the key (no separator)."""
    return md5_int(F.concat(F.lit(prefix), key.cast("string"))) / F.lit(TWO_32)
