"""Bowling analytics: figures, bowling order and the bowling card.

``team`` is always the batting side, as in the delivery table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dismissal kinds credited to the bowler.
BOWLER_WICKET_KINDS = ["bowled", "caught", "stumped", "caught and bowled", "lbw"]


def bowling_score(deliveries: DataFrame) -> DataFrame:
    """Figures of each bowler in each innings.

    overs counts distinct overs bowled in (part of an over counts as one);
    runs include byes and leg byes; wd and nb are NULL for a bowler with none.
    """
    return deliveries.groupBy("id", "meta_date", "team", "bowler").agg(
        F.count_distinct("over_no").alias("overs"),
        F.sum("total").alias("runs"),
        F.sum("wides").alias("wd"),
        F.sum("noballs").alias("nb"),
        F.count_if(F.col("wickets_kind").isin(*BOWLER_WICKET_KINDS)).alias("w"),
    )


def bowler_order(deliveries: DataFrame) -> DataFrame:
    """Order in which bowlers came on: dense rank of each bowler's first over."""
    first = deliveries.groupBy("id", "team", "bowler").agg(F.min("over_no").alias("min_over_no"))
    w = Window.partitionBy("id", "team").orderBy("min_over_no")
    return first.select("id", "team", "bowler", "min_over_no", F.dense_rank().over(w).cast("int").alias("bowler_order"))


def bowling_score_ordered(bowling: DataFrame, order: DataFrame) -> DataFrame:
    """Bowling figures with each bowler's order."""
    return bowling.join(order.drop("min_over_no"), ["id", "team", "bowler"], "left").select(
        "id", "meta_date", "team", "bowler", "overs", "runs", "wd", "nb", "w", "bowler_order",
    )


def bowling_figures_ordered(deliveries: DataFrame) -> DataFrame:
    """Bowling figures with each bowler's order, without a join back to the order.

    The first over is carried through the figures' aggregate; windows take
    it over the whole innings and dense-rank it. Equal to joining
    :func:`bowling_score` with :func:`bowler_order`.
    """
    agg = deliveries.groupBy("id", "meta_date", "team", "bowler").agg(
        F.count_distinct("over_no").alias("overs"),
        F.sum("total").alias("runs"),
        F.sum("wides").alias("wd"),
        F.sum("noballs").alias("nb"),
        F.count_if(F.col("wickets_kind").isin(*BOWLER_WICKET_KINDS)).alias("w"),
        F.min("over_no").alias("_first"),
    )
    first = F.min("_first").over(Window.partitionBy("id", "team", "bowler"))
    rank = F.dense_rank().over(Window.partitionBy("id", "team").orderBy("_first")).cast("int")
    return agg.withColumn("_first", first).select(
        "id", "meta_date", "team", "bowler", "overs", "runs", "wd", "nb", "w",
        F.when(F.col("bowler").isNotNull() & F.col("team").isNotNull(), rank).alias("bowler_order"),
    )


def bowling_card(ordered: DataFrame) -> DataFrame:
    """The bowling card rows as the page shows them: runs as text, missing wides and no-balls as '0'."""
    return ordered.select(
        "id", "team", "bowler_order", "bowler", "overs",
        F.col("runs").cast("string").alias("runs"),
        F.coalesce(F.col("wd"), F.lit(0)).cast("string").alias("wd"),
        F.coalesce(F.col("nb"), F.lit(0)).cast("string").alias("nb"),
        "w",
    )


def bowling_spells(deliveries: DataFrame) -> DataFrame:
    """The spells of each bowler in an innings: runs of overs that are at most two apart, as bowlers change ends.

    Deliveries are first added up by over. A pause of more than one over of the bowler's own begins a new spell.
    """
    overs = deliveries.groupBy("id", "team", "bowler", "over_no").agg(
        F.sum(F.coalesce("total", F.lit(0))).alias("runs"), F.count_if(F.col("wickets_kind").isin(*BOWLER_WICKET_KINDS)).alias("wickets")
    )
    in_order = Window.partitionBy("id", "team", "bowler").orderBy("over_no")
    begins = F.coalesce(F.col("over_no") - F.lag("over_no").over(in_order) > 2, F.lit(True)).cast("int")
    numbered = overs.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_order).cast("int"))
    return numbered.groupBy("id", "team", "bowler", "spell").agg(
        F.min("over_no").alias("first_over"), F.max("over_no").alias("last_over"), F.count("over_no").alias("overs"),
        F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"),
    )
