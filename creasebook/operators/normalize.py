"""Normalisation: match documents to match, squad and delivery relations.

All functions take a documents DataFrame (one row per document, from
:func:`creasebook.sources.stage.documents`) and return lazy DataFrames. They
are projections and unnests only: no shuffle happens here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.schema import DELIVERY_COLUMNS, WICKETS


def raw_matches(raw_docs: DataFrame) -> DataFrame:
    """The raw match relation: ``id, info, innings, meta`` with sections as JSON text."""
    return raw_docs.select("id", "info", "innings", "meta")


def raw_info(raw_docs: DataFrame) -> DataFrame:
    """Per document: id, creation date as written, and the info section as JSON text."""
    return raw_docs.select("id", F.col("meta.created").alias("match_date"), "info")


def raw_innings(raw_docs: DataFrame) -> DataFrame:
    """Per document: id, creation date as written, and the whole innings array as JSON text."""
    return raw_docs.select("id", F.col("meta.created").alias("match_date"), "innings")


def staged_info(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The info section lifted into columns; ``teams[0]`` and ``teams[1]`` split out.

    ``keep`` names extra input columns to carry along (such as the source path).
    """
    i = F.col("info")
    return docs.select(
        *keep,
        "id",
        F.col("meta.created").alias("meta_date"),
        i["balls_per_over"].alias("balls_per_over"),
        i["city"].alias("city"),
        i["dates"].alias("dates"),
        i["event"].alias("event"),
        i["gender"].alias("gender"),
        i["match_type"].alias("match_type"),
        i["match_type_number"].alias("match_type_number"),
        i["officials"].alias("officials"),
        i["outcome"].alias("outcome"),
        i["overs"].alias("overs"),
        i["player_of_match"].alias("player_of_match"),
        i["players"].alias("players"),
        i["registry"].alias("registry"),
        i["season"].alias("season"),
        i["team_type"].alias("team_type"),
        F.get(i["teams"], 0).alias("team1"),
        F.get(i["teams"], 1).alias("team2"),
        i["toss"].alias("toss"),
        i["venue"].alias("venue"),
    )


def match_events(staged: DataFrame) -> DataFrame:
    """Tournament details of each match; a match without an event keeps its row."""
    e = F.col("event")
    return staged.select(
        "id", "meta_date",
        e["name"].alias("name"), e["stage"].alias("stage"),
        e["match_number"].alias("match_number"), e["group"].alias("event_group"),
    )


def match_officials(staged: DataFrame) -> DataFrame:
    """Umpires as a list; the first reserve umpire, TV umpire and match referee."""
    o = F.col("officials")
    return staged.select(
        "id", "meta_date",
        F.get(o["reserve_umpires"], 0).alias("reserve_umpires"),
        F.get(o["tv_umpires"], 0).alias("tv_umpires"),
        o["umpires"].alias("umpires"),
        F.get(o["match_referees"], 0).alias("match_referees"),
    )


def match_outcomes(staged: DataFrame) -> DataFrame:
    """Outcome of each match; the margin stays a map keyed ``runs`` or ``wickets``."""
    o = F.col("outcome")
    return staged.select(
        "id", "meta_date",
        o["method"].alias("method"), o["result"].alias("result"), o["by"].alias("margin"),
        o["bowl_out"].alias("bowl_out"), o["eliminator"].alias("eliminator"), o["winner"].alias("winner"),
    )


def match_players(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Squads and person registry, still nested."""
    return staged.select(*keep, "id", "meta_date", "players", "registry")


def match_toss(staged: DataFrame) -> DataFrame:
    """Toss decision and winner."""
    return staged.select("id", "meta_date", F.col("toss.decision").alias("decision"), F.col("toss.winner").alias("winner"))


MATCH_INFO_COLUMNS = [
    "id", "meta_date", "balls_per_over", "city", "dates", "gender", "match_type", "match_type_number",
    "overs", "player_of_match", "season", "team_type", "team1", "team2", "venue",
]


def match_info(staged: DataFrame) -> DataFrame:
    """The match dimension: scalar info fields and the two teams."""
    return staged.select(*MATCH_INFO_COLUMNS)


def squads(players: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per squad member: team (the map key), name and 0-based list position."""
    by_team = players.select(*keep, "id", "meta_date", F.explode("players").alias("team", "names"))
    return by_team.select(
        *keep, "id", "meta_date", "team",
        F.posexplode("names").alias("squad_pos", "player_name"),
    ).select(*keep, "id", "meta_date", "team", "player_name", F.col("squad_pos").cast("int").alias("squad_pos"))


def deliveries(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The flat delivery fact table: one row per delivery of the first two innings.

    ``ball`` is the 0-based position in the over's array (illegal deliveries
    counted). Kind, player out and fielders come from the first wicket only.
    Innings after the second (super overs) are dropped. The three unnests are
    generators in one stage; the innings array is read once.
    """
    innings = docs.select(
        *keep, "id", F.col("meta.created").alias("meta_date"),
        F.posexplode(F.slice("innings", 1, 2)).alias("innings_no", "inn"),
    )
    overs = innings.select(
        *keep, "id", "meta_date", F.col("inn.team").alias("team"), "innings_no",
        F.explode("inn.overs").alias("ov"),
    )
    balls = overs.select(
        *keep, "id", "meta_date", "team", "innings_no", F.col("ov.over").alias("over_no"),
        F.posexplode("ov.deliveries").alias("ball", "d"),
    )
    first_wicket = F.get(F.from_json(F.col("d.wickets"), WICKETS), 0)
    flat = balls.select(
        *keep, "id", "meta_date", "team",
        F.col("innings_no").cast("int").alias("innings_no"),
        "over_no",
        F.col("ball").cast("int").alias("ball"),
        F.col("d.batter").alias("batter"),
        F.col("d.bowler").alias("bowler"),
        F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("batter_runs"),
        F.col("d.runs.extras").alias("extras"),
        F.col("d.runs.total").alias("total"),
        F.col("d.wickets").alias("wickets"),
        first_wicket.alias("_w"),
        F.col("d.extras.legbyes").alias("legbyes"),
        F.col("d.extras.noballs").alias("noballs"),
        F.col("d.extras.wides").alias("wides"),
    )
    return flat.select(
        *keep,
        *DELIVERY_COLUMNS[:13],
        F.col("_w.kind").alias("wickets_kind"),
        F.col("_w.player_out").alias("wickets_player_out"),
        "legbyes", "noballs", "wides",
        F.transform(F.col("_w.fielders"), lambda f: f["name"]).alias("fielders"),
    )
