"""Batting analytics: figures, dismissals, batting order and the batting card.

Every function takes the flat delivery table (or relations derived from it)
and returns a lazy DataFrame. Groups are innings or batters, so every shuffle
is keyed by the match id and holds at most one match's rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strike_rate(runs: Column, balls: Column) -> Column:
    """100 x runs / balls, rounded half up to 2 decimals; 0 with no balls.

    Integer arithmetic keeps the rounding exact (no binary floating point).
    """
    hundredths = F.floor((runs * 20000 + balls) / (balls * 2))
    return F.when(balls == 0, F.lit(0).cast("decimal(10,2)")).otherwise(
        (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
    )


def batting_score(deliveries: DataFrame) -> DataFrame:
    """Figures of each striker in each innings.

    balls counts every row except wides (no-balls are faced); fours and sixes
    count rows with exactly 4 or 6 batter runs.
    """
    agg = deliveries.groupBy("id", "meta_date", "team", "batter").agg(
        F.sum("batter_runs").alias("runs"),
        (F.count(F.lit(1)) - F.count("wides")).alias("balls"),
        F.count_if(F.col("batter_runs") == 4).alias("fours"),
        F.count_if(F.col("batter_runs") == 6).alias("sixes"),
    )
    return agg.select(
        "id", "meta_date", "team", "batter", "runs", "balls", "fours", "sixes",
        strike_rate(F.col("runs"), F.col("balls")).alias("sr"),
    )


# Dismissal kinds written as the kind itself on the card.
KINDS_SHOWN_AS_IS = ["retired out", "retired not out", "retired hurt", "hit the ball twice", "obstructing the field"]


def dismissal_status(kind: Column, bowler: Column, fielders: Column) -> Column:
    """How a batter was out, in scorecard notation; NULL when a needed name is missing."""
    f0, f1 = F.get(fielders, 0), F.get(fielders, 1)
    n_fielders = F.array_size(fielders)
    return (
        F.when(kind == "caught", F.concat(F.lit("c "), f0, F.lit(" b "), bowler))
        .when(kind == "bowled", F.concat(F.lit("b "), bowler))
        .when(kind == "lbw", F.concat(F.lit("lbw "), bowler))
        .when(kind == "caught and bowled", F.concat(F.lit("c&b "), bowler))
        .when(kind == "hit wicket", F.concat(kind, F.lit(" b "), bowler))
        .when(kind.isin(*KINDS_SHOWN_AS_IS), kind)
        .when(kind == "stumped", F.concat(F.lit("st "), f0, F.lit(" b "), bowler))
        .when((kind == "run out") & (n_fielders > 1), F.concat(F.lit("run out ("), f0, F.lit(","), f1, F.lit(")")))
        .when((kind == "run out") & (n_fielders == 1), F.concat(F.lit("run out ("), f0, F.lit(")")))
        .otherwise(kind)
    )


def dismissals(deliveries: DataFrame) -> DataFrame:
    """One row per delivery with a wicket, with its scorecard status."""
    return deliveries.filter(F.col("wickets").isNotNull()).select(
        "id", "meta_date", "team", "wickets_kind", "wickets_player_out", "bowler",
        dismissal_status(F.col("wickets_kind"), F.col("bowler"), F.col("fielders")).alias("status"),
    )


def with_dismissals(batting: DataFrame, dismissed: DataFrame) -> DataFrame:
    """Any batting rows left-joined to dismissals on id and batter name, keeping their columns, plus status."""
    d = dismissed.select(F.col("id").alias("_id"), F.col("wickets_player_out").alias("_out"), "status")
    joined = batting.join(d, (batting["id"] == d["_id"]) & (batting["batter"] == d["_out"]), "left")
    return joined.drop("_id", "_out")


def batting_scorecard(batting: DataFrame, dismissed: DataFrame) -> DataFrame:
    """Batting rows left-joined to dismissals on id and batter name (team not compared)."""
    d = dismissed.select(F.col("id").alias("_id"), F.col("wickets_player_out").alias("_out"), "status")
    joined = batting.join(d, (batting["id"] == d["_id"]) & (batting["batter"] == d["_out"]), "left")
    return joined.select(
        batting["id"], "meta_date", "team", "batter", "runs", "balls", "fours", "sixes", "sr", "status",
    )


def batter_order(deliveries: DataFrame) -> DataFrame:
    """Batting position of each striker: dense rank of the first ball each faced.

    The first ball is the smallest (over, ball) position; rows that share a
    position (documents sharing an id) are told apart by name. One aggregate
    per batter, then a rank over the few batters of each innings.
    """
    from creasebook.operators.innings import position_key

    first = deliveries.groupBy("id", "team", "batter").agg(
        F.min(position_key(F.col("over_no"), F.col("ball"))).alias("first_ball")
    )
    w = Window.partitionBy("id", "team").orderBy("first_ball", "batter")
    return first.select("id", "team", "batter", F.dense_rank().over(w).cast("int").alias("batter_order"))


def batting_figures_ordered(deliveries: DataFrame) -> DataFrame:
    """Batting figures with each batter's position, without a join back to the order.

    The first ball each batter faced is carried through the figures'
    aggregate; two windows then take the batter's first ball over all rows of
    the innings (documents sharing an id can split a batter over creation
    dates) and dense-rank the batters by it, ties broken by name. Equal to
    joining :func:`batting_score` with :func:`batter_order`.
    """
    from creasebook.operators.innings import position_key

    agg = deliveries.groupBy("id", "meta_date", "team", "batter").agg(
        F.sum("batter_runs").alias("runs"),
        (F.count(F.lit(1)) - F.count("wides")).alias("balls"),
        F.count_if(F.col("batter_runs") == 4).alias("fours"),
        F.count_if(F.col("batter_runs") == 6).alias("sixes"),
        F.min(position_key(F.col("over_no"), F.col("ball"))).alias("_first"),
    )
    first = F.min("_first").over(Window.partitionBy("id", "team", "batter"))
    with_first = agg.withColumn("_first", first)
    rank = F.dense_rank().over(Window.partitionBy("id", "team").orderBy("_first", "batter")).cast("int")
    return with_first.select(
        "id", "meta_date", "team", "batter", "runs", "balls", "fours", "sixes",
        strike_rate(F.col("runs"), F.col("balls")).alias("sr"),
        F.when(F.col("batter").isNotNull() & F.col("team").isNotNull(), rank).alias("batter_order"),
    )


def batting_scorecard_ordered(scorecard: DataFrame, order: DataFrame) -> DataFrame:
    """Batting scorecard rows with each batter's position (NULL when none)."""
    return scorecard.join(order, ["id", "team", "batter"], "left").select(
        "id", "meta_date", "team", "batter", "runs", "balls", "fours", "sixes", "sr", "status", "batter_order",
    )


def batting_card(ordered: DataFrame) -> DataFrame:
    """The batting card rows as the page shows them: ``Not Out`` for no dismissal, runs as text."""
    return ordered.select(
        "id", "team", "batter_order", "batter",
        F.coalesce(F.col("status"), F.lit("Not Out")).alias("status"),
        F.col("runs").cast("string").alias("runs"),
        "balls", "fours", "sixes", "sr",
    )


def yet_to_bat(squad: DataFrame, ordered: DataFrame) -> DataFrame:
    """Squad members with no batting row, joined by ',' in squad order, then name."""
    batted = ordered.select("id", "team", F.col("batter").alias("player_name"))
    waiting = squad.join(batted, ["id", "team", "player_name"], "left_anti")
    listed = waiting.groupBy("id", "team").agg(
        F.sort_array(F.collect_list(F.struct("squad_pos", "player_name"))).alias("_l")
    )
    return listed.select("id", "team", F.array_join(F.transform("_l", lambda x: x["player_name"]), ",").alias("player_list"))
