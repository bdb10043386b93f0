"""Parity sketches: a short record of a set from which a least number of differences to other sets follows."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of 64 bits in the parity sketch of a set.
WORDS = 16


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Which slots an odd number of the set's hashes falls into."""
    return np.packbits(np.bincount(hashes.view(np.int64) % (WORDS * 64), minlength=WORDS * 64) & 1).view(np.uint64)


def least_differences(a: str, b: str) -> Column:
    """A least number of elements that only one of two sets has, from their sketches in columns `a` and `b`."""
    return reduce(Column.__add__, (F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(WORDS)))
