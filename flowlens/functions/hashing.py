"""Stable, seeded hashes.

Two families are used:

* ``md5_unit`` -- a uniform number in [0, 1) from the first 32 bits of ``md5(seed || ':' || value)``.
  It is portable (the same value is produced by any SQL engine with ``md5``) and is used wherever a
  result must be reproducible outside Spark: holdout splits and samples.
* ``xx_bucket`` / ``xx_unit`` -- built on Spark's ``xxhash64``; faster, used on hot paths such as
  sketch cells and random projections.

Both depend only on the seed and the value, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0
TWO_53 = 9007199254740992


def md5_bits(seed, value: Column, digits: int = 8) -> Column:
    """The first hexadecimal digits of md5(seed ':' value), four bits each, as a non-negative BIGINT."""
    text = F.concat(F.lit(str(seed)), F.lit(":"), value.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def md5_unit(seed, value: Column) -> Column:
    """Uniform number in [0, 1) from md5(seed ':' value)."""
    return md5_bits(seed, value) / F.lit(TWO_32)


def xx_hash(*cols: Column) -> Column:
    """Spark's 64-bit xxhash of the given columns (seeded internally with 42)."""
    return F.xxhash64(*cols)


def xx_bucket(width: int, *cols: Column) -> Column:
    """Bucket in [0, width) from xxhash64 of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(width)).cast("int")


def xx_unit(*cols: Column) -> Column:
    """Uniform number in [0, 1) from the top 53 bits of xxhash64 of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(TWO_53)).cast("double") / F.lit(float(TWO_53))


def xx_normal(*cols: Column) -> Column:
    """A standard-normal draw from two independent uniforms (Box-Muller), keyed by the columns."""
    u1 = F.lit(1.0) - xx_unit(F.lit("u1"), *cols)  # in (0, 1]
    u2 = xx_unit(F.lit("u2"), *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
