"""Data-quality checks over the stage and the fact table.

These expose the archive's dirt instead of hiding it: ids that merge several
documents, the same document landed under two names, runs that do not add up,
and names that differ from the squad lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.operators.bowling import bowling_score


def match_id_collisions(docs: DataFrame) -> DataFrame:
    """Ids that more than one current document yields."""
    return docs.groupBy("id").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("path").alias("paths")
    ).filter(F.col("documents") > 1)


def duplicate_documents(canon_docs: DataFrame) -> DataFrame:
    """Pairs of documents from different paths that are the same JSON value.

    ``canon_docs`` holds ``path, doc_no, id, fingerprint`` where the fingerprint
    is a canonical form of the whole document. Documents are grouped by
    fingerprint, so only true duplicates meet; the pairs come from a self-join
    on that exact key, never from comparing every document with every other.
    """
    a = canon_docs.select(
        F.col("path").alias("path_a"), F.col("doc_no").alias("doc_a"), F.col("id").alias("id_a"), F.col("fingerprint").alias("fp")
    )
    b = canon_docs.select(
        F.col("path").alias("path_b"), F.col("doc_no").alias("doc_b"), F.col("id").alias("id_b"), F.col("fingerprint").alias("fp")
    )
    pairs = a.join(b, "fp").filter(F.col("path_a") < F.col("path_b"))
    return pairs.select("path_a", "doc_a", "path_b", "doc_b", "id_a", "id_b")


def delivery_integrity_violations(deliveries: DataFrame) -> DataFrame:
    """Positions whose runs do not add up, or that hold more than one row."""
    keys = ["id", "team", "over_no", "ball"]
    bad_sum = F.coalesce(F.col("batter_runs") + F.col("extras") != F.col("total"), F.lit(True))
    per_pos = deliveries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad_sum).alias("bad_sums")
    )
    checks = per_pos.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit("runs_sum").alias("rule"), F.col("bad_sums").alias("n")),
            F.struct(F.lit("duplicate_position").alias("rule"), F.when(F.col("rows") > 1, F.col("rows")).otherwise(0).alias("n")),
        )).alias("c"),
    )
    return checks.select(*keys, "c.rule", "c.n").filter(F.col("n") > 0)


def innings_reconciliation(deliveries: DataFrame) -> DataFrame:
    """Per innings: total, batter runs plus extras, and bowlers' runs, which should agree."""
    inn = deliveries.groupBy("id", "team").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("total_runs"),
        (F.coalesce(F.sum("batter_runs"), F.lit(0)) + F.coalesce(F.sum("extras"), F.lit(0))).alias("bat_plus_extras"),
        F.count_if(F.col("wides").isNull() & F.col("noballs").isNull()).alias("legal_balls"),
    )
    bowl = bowling_score(deliveries).groupBy("id", "team").agg(F.coalesce(F.sum("runs"), F.lit(0)).alias("bowler_runs"))
    r = inn.join(bowl, ["id", "team"], "left").withColumn("bowler_runs", F.coalesce(F.col("bowler_runs"), F.lit(0)))
    return r.select(
        "id", "team", F.col("total_runs").cast("long"), F.col("bat_plus_extras").cast("long"),
        F.col("bowler_runs").cast("long"), "legal_balls",
        ((F.col("total_runs") == F.col("bat_plus_extras")) & (F.col("total_runs") == F.col("bowler_runs"))).alias("balanced"),
    )


def squad_name_mismatches(deliveries: DataFrame, squad: DataFrame) -> DataFrame:
    """Names in the deliveries that equal no squad member of the same match."""
    used = deliveries.select(
        "id",
        F.explode(F.array(
            F.struct(F.col("batter").alias("name"), F.lit("batter").alias("role")),
            F.struct(F.col("non_striker").alias("name"), F.lit("non_striker").alias("role")),
            F.struct(F.col("bowler").alias("name"), F.lit("bowler").alias("role")),
        )).alias("u"),
    ).select("id", "u.name", "u.role").filter(F.col("name").isNotNull())
    counted = used.groupBy("id", "name", "role").agg(F.count(F.lit(1)).alias("n"))
    members = squad.select("id", F.col("player_name").alias("name")).distinct()
    return counted.join(members, ["id", "name"], "left_anti")
