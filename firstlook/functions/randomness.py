"""Deterministic random values derived from a row's key.

``rand`` and ``randn`` depend on partitioning and row order, so a task retry could change the
result. Hashing the seed, a stream name and the key gives the same value on every run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def random_bits(key: Column, seed: int, stream: str = "") -> Column:
    """Return 64 pseudorandom bits per key, independent across seeds and stream names."""
    return F.xxhash64(F.xxhash64(F.lit(f"{seed}:{stream}"), key))


def uniform(key: Column, seed: int, stream: str = "") -> Column:
    """A uniform draw strictly between 0 and 1."""
    bits = F.shiftrightunsigned(random_bits(key, seed, stream), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def gaussian(key: Column, seed: int, stream: str = "") -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(key, seed, f"{stream}:radius")))
    return radius * F.cos(math.tau * uniform(key, seed, f"{stream}:angle"))
