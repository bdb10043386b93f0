"""Joins that stay balanced when one key holds a large share of the rows.

Page requests are skewed: one selection, and so one match, can take a tenth
of all requests. A plain shuffle join sends every row of that key to one
task. :func:`salted_left_join` spreads the large side's rows of each key over
``buckets`` sub-keys by a hash of a row identifier (deterministic, so a
retried task sees the same split) and copies each row of the small side once
per sub-key. The small side is one row per key, so the copies cost
``buckets`` times a relation that is already compact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def salted_left_join(
    big: DataFrame, small: DataFrame, on: Sequence[str], salt_of: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """``big LEFT JOIN small USING (on)``, with ``big``'s hot keys split over salt buckets.

    ``small`` must hold at most one row per key of ``on``; ``salt_of`` names
    columns of ``big`` that identify its rows.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_of), F.lit(buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], "left").drop("_salt")
