"""Careers and identities: names resolved to person ids through each match's registry.

A name is looked up in the ``registry.people`` map of its own match document,
exactly as written, so namesakes with different ids stay apart. The person
register (``people``) only supplies the printed name and membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.operators.batting import strike_rate
from creasebook.operators.bowling import BOWLER_WICKET_KINDS


def _registry(players: DataFrame, shared: DataFrame) -> DataFrame:
    return players.join(shared, "id", "left_anti").select("id", F.col("registry")["people"].alias("people_map"))


def register(people: DataFrame) -> DataFrame:
    """One row per person id (repeated register rows are copies)."""
    return people.groupBy("person_id").agg(F.min("name").alias("name"))


def _with_person(rows: DataFrame, players: DataFrame, shared: DataFrame, name_col: str) -> DataFrame:
    reg = _registry(players, shared)
    joined = rows.join(reg, "id")
    return joined.withColumn("person_id", F.try_element_at("people_map", F.col(name_col))).filter(
        F.col("person_id").isNotNull()
    ).drop("people_map")


def career_batting(batting: DataFrame, players: DataFrame, people: DataFrame, shared: DataFrame) -> DataFrame:
    """Career batting per person: matches, innings, runs, balls, boundaries, best, fifties, hundreds, strike rate."""
    rows = _with_person(batting, players, shared, "batter")
    agg = rows.groupBy("person_id").agg(
        F.count_distinct("id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.max("runs").alias("highest"),
        F.count_if((F.col("runs") >= 50) & (F.col("runs") < 100)).alias("fifties"),
        F.count_if(F.col("runs") >= 100).alias("hundreds"),
    )
    return agg.join(register(people), "person_id", "left").select(
        "person_id", "name", "matches", "innings", "runs", "balls", "fours", "sixes", "highest", "fifties", "hundreds",
        strike_rate(F.coalesce(F.col("runs"), F.lit(0)), F.coalesce(F.col("balls"), F.lit(0))).alias("sr"),
    )


def career_bowling(bowling: DataFrame, players: DataFrame, people: DataFrame, shared: DataFrame) -> DataFrame:
    """Career bowling per person, with best figures (most wickets, then fewest runs)."""
    rows = _with_person(bowling, players, shared, "bowler")
    agg = rows.groupBy("person_id").agg(
        F.count_distinct("id").alias("matches"),
        F.sum("overs").alias("overs"),
        F.sum("runs").alias("runs"),
        F.sum("w").alias("wickets"),
        F.sum(F.coalesce(F.col("wd"), F.lit(0))).alias("wides"),
        F.sum(F.coalesce(F.col("nb"), F.lit(0))).alias("noballs"),
        F.max(F.struct(F.col("w"), (-F.col("runs")).alias("neg_runs"))).alias("_best"),
    )
    economy = F.when(F.col("overs") == 0, F.lit(None)).otherwise(F.col("runs") / F.col("overs"))
    return agg.join(register(people), "person_id", "left").select(
        "person_id", "name", "matches", "overs", "runs", "wickets", "wides", "noballs",
        economy.cast("double").alias("economy"),
        F.col("_best.w").alias("best_wickets"),
        (-F.col("_best.neg_runs")).alias("best_runs"),
    )


def match_names(squad: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every name used in each match (squads and deliveries), with whether it is in a squad."""
    from_squads = squad.select("id", F.col("player_name").alias("name"), F.lit(True).alias("in_squad"))
    from_play = deliveries.select(
        "id", F.explode(F.array("batter", "non_striker", "bowler")).alias("name"), F.lit(False).alias("in_squad")
    )
    names = from_squads.unionByName(from_play).filter(F.col("name").isNotNull())
    return names.groupBy("id", "name").agg(F.max("in_squad").alias("in_squad"))


def person_resolution(squad: DataFrame, deliveries: DataFrame, players: DataFrame, people: DataFrame, shared: DataFrame) -> DataFrame:
    """Each (match, name) resolved through the match registry and checked against the register."""
    names = match_names(squad, deliveries).join(shared, "id", "left_anti")
    resolved = names.join(_registry(players, shared), "id", "left").withColumn(
        "person_id", F.try_element_at("people_map", F.col("name"))
    )
    known = register(people).select("person_id", F.lit(True).alias("_known"))
    return resolved.join(known, "person_id", "left").select(
        "id", "name", "person_id", "in_squad", F.coalesce(F.col("_known"), F.lit(False)).alias("in_register")
    )


def batting_positions(batting: DataFrame, players: DataFrame, people: DataFrame, shared: DataFrame) -> DataFrame:
    """Career batting per person and position; `batting` holds the figures with each batter's order."""
    rows = _with_person(batting, players, shared, "batter")
    agg = rows.groupBy("person_id", F.col("batter_order").alias("position")).agg(
        F.count_distinct("id").alias("matches"), F.count(F.lit(1)).alias("innings"),
        *(F.sum(c).alias(c) for c in ("runs", "balls", "fours", "sixes")), F.max("runs").alias("highest"),
    )
    return agg.join(register(people), "person_id", "left").select(
        "person_id", "position", "name", "matches", "innings", "runs", "balls", "fours", "sixes", "highest",
        strike_rate(F.coalesce("runs", F.lit(0)), F.coalesce("balls", F.lit(0))).alias("sr"),
    )


def matchups(deliveries: DataFrame, players: DataFrame, people: DataFrame, shared: DataFrame) -> DataFrame:
    """Record of every batter against every bowler, added up over all their matches."""
    pairs = deliveries.groupBy("id", "batter", "bowler").agg(
        F.count_if(F.isnull("wides")).alias("balls"), F.sum(F.coalesce("batter_runs", F.lit(0))).alias("runs"),
        F.count_if(F.col("batter_runs") == 4).alias("fours"), F.count_if(F.col("batter_runs") == 6).alias("sixes"),
        F.count_if((F.col("wickets_player_out") == F.col("batter")) & F.col("wickets_kind").isin(*BOWLER_WICKET_KINDS)).alias("outs"),
    )
    rows = _with_person(pairs, players, shared, "batter").withColumnRenamed("person_id", "batter_id")
    rows = _with_person(rows, players, shared, "bowler").withColumnRenamed("person_id", "bowler_id")
    sums = [F.sum(c).alias(c) for c in ("balls", "runs", "fours", "sixes", "outs")]
    totals = rows.groupBy("batter_id", "bowler_id").agg(F.count_distinct("id").alias("matches"), *sums)
    for side in ("batter", "bowler"):
        totals = totals.join(register(people).toDF(f"{side}_id", f"{side}_name"), f"{side}_id", "left")
    return totals.select(
        "batter_id", "bowler_id", "batter_name", "bowler_name", "matches", "balls", "runs", "fours", "sixes", "outs",
        strike_rate(F.col("runs"), F.col("balls")).alias("sr"),
    )
