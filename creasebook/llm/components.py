"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.llm.shared import kept


def components(links: DataFrame) -> DataFrame:
    """Label the ends of `links` (two columns of one type, no nulls): text_id, class_id, the least end of its component.

    Each end keeps the link to its least neighbour below it, and its other neighbours below it are linked
    to that one instead, until every end has a single neighbour below it. Then each end skips from one to
    the next down to the least. The least ends themselves are not among the rows.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("text_id"), F.least(a, b).alias("class_id"))
    links = kept(links.distinct())
    while True:
        least = kept(links.groupBy("text_id").agg(F.min("class_id").alias("least")))
        others = links.join(least, "text_id").where("class_id != least")
        others = kept(others.select(F.col("class_id").alias("text_id"), F.col("least").alias("class_id")).distinct())
        links = least.withColumnRenamed("least", "class_id")
        if others.isEmpty():
            break
        links = kept(links.union(others).distinct())
    while True:
        below = links.select(F.col("text_id").alias("class_id"), F.col("class_id").alias("least"))
        stepped = kept(links.join(below, "class_id", "left"))
        links = stepped.select("text_id", F.coalesce("least", "class_id").alias("class_id"))
        if stepped.where("least is not null").isEmpty():
            return links
