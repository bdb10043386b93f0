"""Dashboard pages served from the written tables instead of the stage.

After a rebuild, a page needs one match: the selection is resolved on the
small per-match tables, and the delivery table is read with two filters that
reach the Parquet scan: the year partition (the selection's year is the
match's creation year by definition) and the id, which row-group statistics
skip on because the table is sorted by id within each file. Nothing is
parsed from JSON again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook import schema
from creasebook.functions.ids import iso_year
from creasebook.operators import matches as mat
from creasebook.operators import normalize as norm
from creasebook.plans.stored import read_stored


def resolve_selection(staged: DataFrame, year: int, event_name: str, team1: str, team2: str) -> DataFrame:
    """The id a selection opens, as a one-row (or empty) relation."""
    picked = staged.filter(
        (iso_year(F.col("meta_date")) == F.lit(year)) & (F.col("event.name") == F.lit(event_name))
        & (F.col("team1") == F.lit(team1)) & (F.col("team2") == F.lit(team2))
    )
    return picked.agg(F.min("id").alias("id")).filter(F.col("id").isNotNull())


def scorecard_page_from_tables(
    spark: SparkSession, root: str, year: int | None, event_name: str | None, team1: str, team2: str
) -> DataFrame:
    """The scorecard rows of the match a selection opens, read from the stored archive under `root`."""
    staged, facts, players = read_stored(spark, root, "staged_info", "deliveries", "match_players")
    found = [] if event_name is None or year is None else resolve_selection(staged, year, event_name, team1, team2).collect()
    picked = F.col("id") == F.lit(found[0]["id"]) if found else F.lit(False)
    facts = facts.filter(F.col("year") == F.lit(year)) if found else facts
    return mat.match_scorecard(
        facts.filter(picked).select(*schema.DELIVERY_COLUMNS), staged.filter(picked), norm.squads(players.filter(picked))
    )


def stored_scorecard_pages(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """The pages of all selections in `requests`, read from the stored archive under `root`.

    One row per selection and innings: the selection, its number of distinct requests, and the page's columns. Requests
    are counted by selection first, so a popular page costs no more than any other. Only the matches that were selected
    are read: their years prune the partitions of the deliveries while the query runs. Selections without an event or
    a match have no rows, nor do matches whose id several documents share.
    """
    staged, facts, players = read_stored(spark, root, "staged_info", "deliveries", "match_players")
    selection = ["year", "event_name", "team1", "team2"]
    counts = requests.dropDuplicates(["request_id"]).groupBy(*selection).agg(F.count(F.lit(1)).alias("requests"))
    opened = counts.join(mat.find_match(staged).withColumnRenamed("name", "event_name"), selection)
    opened = opened.join(mat.shared_ids(staged), "id", "left_anti").select(*selection, "requests", "id")

    wanted = opened.select("id", "year").distinct()
    page = mat.match_scorecard(
        facts.join(wanted, ["year", "id"], "left_semi").select(*schema.DELIVERY_COLUMNS),
        staged.join(wanted, "id", "left_semi"),
        norm.squads(players.join(wanted, "id", "left_semi")),
    )
    return opened.join(page, "id").select(*selection, "requests", *page.columns)
