"""Top-k with ties, safe against a hot group.

``rank = 1 + number of rows strictly better`` and rows with ``rank <= k`` are
kept, ties at the boundary included. A single window over a group would put a
hot group (one competition holds a tenth of all matches) in one task, so the
ranking runs in two steps:

1. Each group is split into salt buckets by a hash of the row. Within a bucket a
   row's rank can only be smaller than its rank in the whole group, so keeping
   rows with bucket rank <= k keeps every row of the answer.
2. The survivors (at most about ``buckets x k`` per group, plus ties) are
   ranked again per group. Every row better than a kept row is itself kept, so
   this second rank is the exact group rank for every row with rank <= k, and
   exceeds k for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_with_ties(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of ``df`` whose rank within ``group`` by ``order`` is at most ``k``.

    ``salt_of`` names columns that spread a group's rows over buckets (usually
    the row's key). An empty ``group`` ranks the whole relation.
    """
    salt = F.pmod(F.xxhash64(*salt_of), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    kept = salted.withColumn("_local", F.rank().over(local)).filter(F.col("_local") <= k).drop("_local", "_salt")
    final = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    ranked = kept.withColumn(rank_col, F.rank().over(final).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)
