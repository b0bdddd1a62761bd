"""Deterministic pseudo-random values.

Values are hashes of a seed and the row's columns. Unlike ``rand``, they are stable across
repartitioning and task retries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(seed: int, *columns: Column | str) -> Column:
    """Return a 64-bit sort key that puts rows in pseudo-random order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *columns)


def random_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform pseudo-random value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_key(seed, *columns), 12) + 0.5) / float(1 << 52)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers within a task."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
