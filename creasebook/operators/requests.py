"""Scorecard page requests: which match each logged request opens, and what it shows.

The request log is large and skewed (one selection can hold a tenth of all
requests), while the selectable matches are one row per selection. Requests
are de-duplicated on their id, then joined to the selections with a salted
join, so the hot selection is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook import schema
from creasebook.functions.ids import match_id
from creasebook.functions.ranking import top_k_with_ties
from creasebook.functions.skew import salted_left_join
from creasebook.operators import innings as inn
from creasebook.operators import normalize as norm
from creasebook.sources import stage as stg


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (repeated log rows are copies)."""
    return requests.dropDuplicates(["request_id"])


def resolve_requests(requests: DataFrame, selections: DataFrame) -> DataFrame:
    """Each distinct request with the match id its selection opens (NULL for none), and ``requested_at``.

    ``selections`` is the find-match relation: one row per (year, name, team1,
    team2) with its id. A NULL event name never matches (equi-join semantics).
    """
    reqs = distinct_requests(requests).select(
        "request_id", "requested_at", "year", "event_name", "team1", "team2"
    )
    sel = selections.select("year", F.col("name").alias("event_name"), "team1", "team2", "id")
    joined = salted_left_join(reqs, sel, ["year", "event_name", "team1", "team2"], salt_of=["request_id"])
    return joined.select(
        "request_id", "requested_at", "year", "event_name", "team1", "team2", "id",
        F.col("id").isNotNull().alias("found"),
    )


def serve_requests(resolved: DataFrame, headlines: DataFrame) -> DataFrame:
    """Each resolved request with its match's headline lines (NULL when unresolved or absent).

    ``headlines`` holds one row per id: ``result_by, toss_line, first_score,
    second_score``. The join is salted by request, since the hot selection
    makes its match id hot too.
    """
    h = headlines.select("id", "result_by", "toss_line", "first_score", "second_score")
    served = salted_left_join(resolved.select("request_id", "requested_at", "id"), h, ["id"], salt_of=["request_id"])
    return served.select("request_id", "requested_at", "id", "result_by", "toss_line", "first_score", "second_score")


def popular_scorecards(resolved: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested scorecards of each day, ties at the boundary kept.

    Counting is a partial aggregate per (day, id), so the hot match reduces
    map-side before the shuffle; days are then ranked with the salted top-k.
    """
    hits = resolved.filter(F.col("id").isNotNull()).select(F.to_date("requested_at").alias("day"), "id", "request_id")
    # Resolved requests are already one row per request id, so a plain count is the distinct count.
    cand = hits.groupBy("day", "id").agg(F.count(F.lit(1)).alias("requests"))
    return top_k_with_ties(cand, ["day"], [F.col("requests").desc()], k, salt_of=["id"]).select(
        "day", "id", "requests", "rank"
    )


def file_versions(stage: DataFrame, ids: DataFrame) -> DataFrame:
    """The readable versions of each match in `ids`, oldest first: id, versions of (landed_at, lines).

    `lines` are the score lines of that version alone. A match has as many versions as its file had corrections, so
    they fit one row.
    """
    arrivals = stage.withColumn("id", match_id(F.col("path"))).join(ids, "id", "left_semi").drop("id")
    arrivals = stg.distinct_arrivals(arrivals).where(stg.unreadable_reason(F.col("body")).isNull())
    docs = stg.readable_documents(arrivals, f"meta {schema.META}, innings {schema.INNINGS}")
    version = F.struct("path", "landed_at")
    balls = norm.deliveries(docs.withColumn("id", version))
    lines = inn.score_line(inn.innings_score(balls)).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("team", "score"))).alias("lines"))
    versions = arrivals.select(version.alias("id")).join(lines, "id", "left")
    return versions.groupBy(match_id(F.col("id.path")).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("id.landed_at", "lines"))).alias("versions")
    )


def requests_before_correction(resolved: DataFrame, versions: DataFrame) -> DataFrame:
    """Which version of the match file each request saw, and whether the score was corrected since.

    `resolved` holds requests with the id they open, `versions` one row per id. Each request meets its match's row
    once and looks the versions up in it; a popular match is spread over many tasks.
    """
    joined = salted_left_join(resolved, versions, ["id"], salt_of=["request_id"]).where("versions is not null")
    seen = F.filter("versions", lambda v: v["landed_at"] <= F.col("requested_at"))
    last, newest = F.try_element_at("seen", F.lit(-1)), F.element_at("versions", -1)
    return joined.withColumn("seen", seen).select(
        "request_id", "requested_at", "id",
        last["landed_at"].alias("seen_landed_at"), newest["landed_at"].alias("last_landed_at"),
        (F.size("versions") - F.size("seen")).cast("bigint").alias("later_versions"),
        F.when(F.size("seen") > 0, ~last["lines"].eqNullSafe(newest["lines"])).alias("score_changed"),
    )
