"""Archive-wide records and summaries: team results, leaders, awards, venues.

These reports span the whole archive rather than one page. Groups that can be
hot (a competition with a tenth of all matches) are ranked with the salted
top-k of :mod:`creasebook.functions.ranking`; counts use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions.ids import iso_date, iso_year
from creasebook.functions.ranking import top_k_with_ties


def _one_document_ids(df: DataFrame, shared: DataFrame) -> DataFrame:
    return df.join(shared, "id", "left_anti")


def team_results_by_year(info: DataFrame, outcomes: DataFrame, shared: DataFrame) -> DataFrame:
    """Played, won, lost, tied and no-result counts per team and creation year."""
    o = outcomes.select("id", "winner", "result")
    m = _one_document_ids(info.select("id", "meta_date", "team1", "team2"), shared).join(o, "id", "left")
    sides = m.select(
        "id", iso_year(F.col("meta_date")).alias("year"), "winner", "result",
        F.explode(F.array_distinct(F.filter(F.array("team1", "team2"), lambda t: t.isNotNull()))).alias("team"),
        F.array("team1", "team2").alias("_teams"),
    )
    other_won = (
        F.col("winner").isNotNull() & (F.col("winner") != F.col("team"))
        & F.array_contains(F.col("_teams"), F.col("winner"))
    )
    return sides.groupBy("team", "year").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner") == F.col("team")).alias("won"),
        F.count_if(other_won).alias("lost"),
        F.count_if(F.col("result") == "tie").alias("tied"),
        F.count_if(F.col("result") == "no result").alias("no_result"),
    )


def head_to_head(info: DataFrame, outcomes: DataFrame, shared: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, with the pair in string order."""
    m = _one_document_ids(info.select("id", "team1", "team2"), shared).filter(
        F.col("team1").isNotNull() & F.col("team2").isNotNull() & (F.col("team1") != F.col("team2"))
    )
    pairs = m.select(
        "id", F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b")
    ).join(outcomes.select("id", "winner", "result"), "id", "left")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("a_won"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("b_won"),
        F.count_if(F.col("result") == "tie").alias("tied"),
        F.count_if(F.col("result") == "no result").alias("no_result"),
    )


def toss_outcomes(toss: DataFrame, outcomes: DataFrame, shared: DataFrame) -> DataFrame:
    """How often the toss winner won the match, by toss decision."""
    t = _one_document_ids(toss, shared).filter(F.col("winner").isNotNull() & F.col("decision").isNotNull())
    o = outcomes.filter(F.col("winner").isNotNull()).select("id", F.col("winner").alias("match_winner"))
    m = t.select("id", "winner", "decision").join(o, "id")
    agg = m.groupBy("decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("match_winner")).alias("toss_winner_won"),
    )
    return agg.select("decision", "matches", "toss_winner_won", (F.col("toss_winner_won") / F.col("matches")).alias("share"))


def top_team_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """The highest innings totals; every innings tied at the boundary is kept."""
    t = totals.filter(F.col("runs").isNotNull()).select("id", "team", "runs", "wickets")
    return top_k_with_ties(t, [], [F.col("runs").desc()], k, salt_of=["id", "team"])


def with_event_year(df: DataFrame, events: DataFrame) -> DataFrame:
    """Attach each match's event name and creation year; matches without an event name are dropped."""
    # Documents sharing an id can repeat the same event row; each (id, name) counts once.
    ev = events.filter(F.col("name").isNotNull()).select("id", F.col("name").alias("event_name")).distinct()
    return df.join(ev, "id").withColumn("year", iso_year(F.col("meta_date")))


def best_bowling_figures(bowling: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """The best bowling figures of each event and year: most wickets, then fewest runs."""
    rows = with_event_year(bowling, events).select("event_name", "year", "id", "team", "bowler", "w", "runs")
    order = [F.col("w").desc(), F.col("runs").asc_nulls_last()]
    return top_k_with_ties(rows, ["event_name", "year"], order, k, salt_of=["id", "team", "bowler"]).select(
        "event_name", "year", "id", "team", "bowler", "w", "runs", "rank"
    )


def event_run_leaders(batting: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """Leading run scorers (team and name) of each event and year."""
    rows = with_event_year(batting, events)
    cand = rows.groupBy("event_name", "year", "team", "batter").agg(
        F.count_distinct("id").alias("matches"), F.sum("runs").alias("runs"), F.sum("balls").alias("balls")
    )
    return top_k_with_ties(cand, ["event_name", "year"], [F.col("runs").desc_nulls_last()], k, salt_of=["team", "batter"]).select(
        "event_name", "year", "team", "batter", "matches", "runs", "balls", "rank"
    )


def dismissal_kind_counts(dismissed: DataFrame) -> DataFrame:
    """Dismissals per creation year and kind."""
    return dismissed.groupBy(iso_year(F.col("meta_date")).alias("year"), "wickets_kind").agg(F.count(F.lit(1)).alias("n"))


def umpire_appearances(officials: DataFrame) -> DataFrame:
    """Matches officiated by each on-field umpire, with first and last creation date."""
    u = officials.select(
        "id", iso_date(F.col("meta_date")).alias("d"),
        F.explode(F.array_distinct(F.filter("umpires", lambda x: x.isNotNull()))).alias("umpire"),
    )
    return u.groupBy("umpire").agg(
        F.count_distinct("id").alias("matches"), F.min("d").alias("first_date"), F.max("d").alias("last_date")
    )


def player_of_match_awards(info: DataFrame) -> DataFrame:
    """Player-of-the-match awards per name and creation year (one per document)."""
    a = info.select(
        iso_year(F.col("meta_date")).alias("year"),
        F.explode(F.array_distinct(F.filter("player_of_match", lambda x: x.isNotNull()))).alias("name"),
    )
    return a.groupBy("name", "year").agg(F.count(F.lit(1)).alias("awards"))


def first_innings_totals(deliveries: DataFrame) -> DataFrame:
    """Total of the first innings of each id: ``id, meta_date, runs`` (NULL totals as 0)."""
    first = deliveries.filter(F.col("innings_no") == 0)
    return first.groupBy("id").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("runs"), F.min("meta_date").alias("meta_date")
    )


def venue_first_innings(deliveries: DataFrame, info: DataFrame, shared: DataFrame) -> DataFrame:
    """First-innings scoring per venue: innings, average, highest and lowest."""
    firsts = _one_document_ids(first_innings_totals(deliveries).select("id", "runs"), shared)
    v = firsts.join(info.select("id", "venue"), "id", "left")
    return v.groupBy("venue").agg(
        F.count(F.lit(1)).alias("innings"), F.avg("runs").alias("avg_runs"),
        F.max("runs").alias("max_runs"), F.min("runs").alias("min_runs"),
    )


def approx_distinct_batters_by_year(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct batters per creation year (HyperLogLog++), exact delivery counts."""
    return deliveries.groupBy(iso_year(F.col("meta_date")).alias("year")).agg(
        F.approx_count_distinct("batter", rsd).alias("batters"), F.count(F.lit(1)).alias("deliveries")
    )


def approx_innings_total_percentiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of first-innings totals per creation year."""
    firsts = deliveries.filter(F.col("innings_no") == 0).groupBy("id", "meta_date").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("runs")
    )
    per_id = firsts.groupBy("id").agg(F.sum("runs").alias("runs"), F.min("meta_date").alias("meta_date"))
    y = per_id.select(iso_year(F.col("meta_date")).alias("year"), "runs")
    q = y.groupBy("year").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("runs", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("year", "innings", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
