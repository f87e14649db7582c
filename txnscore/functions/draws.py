"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike `rand`, they don't depend on row position, so they are reproducible across task retries, file layouts
and runs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def random_bits(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudo-random bigint. Distinct values of a single integer key never collide."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return (
        shiftrightunsigned(random_bits(seed, *keys), 64 - _MANTISSA_BITS)
        * 2.0**-_MANTISSA_BITS
    )
