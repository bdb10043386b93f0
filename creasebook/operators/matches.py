"""Match-level analytics: result sentence, toss line, innings order, scorecards.

The dashboard's per-match lookups are computed here for every match at once;
a page is a filter on these relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions.ids import iso_year


def match_result(outcomes: DataFrame, keep=()) -> DataFrame:
    """The result sentence of each match; the first matching rule wins.

    ``type`` is the alphabetically first key of the margin. Any NULL part makes
    the sentence NULL; ``method`` is ignored and ``1 runs`` stays plural.
    """
    typed = outcomes.select(
        *keep, "id", "meta_date", "result", "eliminator", "bowl_out", "winner", "margin",
        F.array_min(F.map_keys("margin")).alias("type"),
    )
    n = F.try_element_at(F.col("margin"), F.col("type")).cast("string")
    result_by = (
        F.when(F.col("type") == "wickets", F.concat(F.col("winner"), F.lit(" Won by "), n, F.lit(" "), F.col("type")))
        .when(F.col("type") == "runs", F.concat(F.col("winner"), F.lit(" won by "), n, F.lit(" "), F.col("type")))
        .when(
            F.col("type").isNull() & F.col("eliminator").isNotNull(),
            F.concat(F.lit("match "), F.col("result"), F.lit(" and "), F.col("eliminator"), F.lit(" Eliminated from tournament")),
        )
        .when(
            F.col("type").isNull() & F.col("bowl_out").isNotNull(),
            F.concat(F.lit("match "), F.col("result"), F.lit(" and in bowl out "), F.col("bowl_out"), F.lit(" won")),
        )
        .otherwise(F.col("result"))
    )
    return typed.select(*keep, "id", "meta_date", "type", result_by.alias("result_by"))


def outcomes_without_margin(outcomes: DataFrame) -> DataFrame:
    """Outcomes with no margin: ties, no results and bare winners."""
    return outcomes.filter(F.col("margin").isNull())


def toss_line(toss: DataFrame) -> DataFrame:
    """``Toss: {winner},elected {decision} first``; NULL when either part is missing."""
    return toss.select(
        "id",
        F.concat(F.lit("Toss: "), F.col("winner"), F.lit(",elected "), F.col("decision"), F.lit(" first")).alias("toss_line"),
    )


def batting_teams(scorecard: DataFrame) -> DataFrame:
    """The teams that batted in each match."""
    return scorecard.select("id", "team").distinct()


def shared_ids(docs: DataFrame) -> DataFrame:
    """Ids that more than one document yields (their rows merge downstream)."""
    return docs.groupBy("id").agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") > 1).select("id")


def innings_order(teams: DataFrame, toss: DataFrame, deliveries: DataFrame, shared: DataFrame) -> DataFrame:
    """First or second innings of each batting team, from the toss.

    The toss winner bats first after choosing ``bat`` and second otherwise.
    Without a toss the order of the document decides. Ids shared by several
    documents are left out.
    """
    first_seen = deliveries.groupBy("id", "team").agg(F.min("innings_no").alias("innings_no"))
    t = toss.select("id", "winner", "decision")
    first_seen = first_seen.toDF("_id", "_team", "innings_no")
    joined = teams.join(shared, "id", "left_anti").join(t, "id", "left").join(first_seen, F.expr("id = _id AND team <=> _team"), "left")
    order = F.when(
        F.col("winner").isNotNull() & F.col("decision").isNotNull(),
        F.when((F.col("team") == F.col("winner")) == (F.col("decision") == "bat"), 1).otherwise(2),
    ).otherwise(F.col("innings_no") + 1)
    return joined.select("id", "team", order.cast("int").alias("innings_order"))


def event_years(events: DataFrame) -> DataFrame:
    """Distinct creation years, newest first; a NULL year comes last."""
    years = events.select(iso_year(F.col("meta_date")).alias("year")).distinct()
    return years.select(
        "year", F.row_number().over(_global_order(F.col("year").desc_nulls_last())).cast("int").alias("position")
    )


def _global_order(order):
    # Ranking distinct years needs one ordered partition; the input is one row
    # per year, so it is tiny by construction.
    from pyspark.sql import Window

    return Window.orderBy(order)


def event_names(events: DataFrame, year: int) -> DataFrame:
    """Distinct event names of one creation year, NULL included."""
    return events.filter(iso_year(F.col("meta_date")) == F.lit(year)).select("name").distinct()


def event_fixtures(info: DataFrame, events: DataFrame, name: str, year: int) -> DataFrame:
    """The fixtures of one event in one year: ``id, team1, team2``."""
    ids = events.filter((F.col("name") == F.lit(name)) & (iso_year(F.col("meta_date")) == F.lit(year))).select("id")
    return info.join(ids, "id", "left_semi").select("id", "team1", "team2")


def team_options(fixtures: DataFrame) -> DataFrame:
    """Distinct first teams and, independently, distinct second teams."""
    return fixtures.select(
        F.explode(F.array(
            F.struct(F.lit("team1").alias("side"), F.col("team1").alias("team")),
            F.struct(F.lit("team2").alias("side"), F.col("team2").alias("team")),
        )).alias("o")
    ).select("o.side", "o.team").distinct()


def selectable_matches(staged: DataFrame) -> DataFrame:
    """Every document's (year, event name, team1, team2), with its id.

    All four come from the same document, so documents sharing an id are not
    mixed with each other; no join is needed.
    """
    return staged.select(
        "id", iso_year(F.col("meta_date")).alias("year"), F.col("event.name").alias("name"), "team1", "team2"
    )


def find_match(staged: DataFrame) -> DataFrame:
    """The match the dashboard opens for each selectable (year, event, team pair): the lowest id.

    One aggregate with partial aggregation: a competition with many matches
    collapses map-side to one row per pair before the shuffle.
    """
    sel = selectable_matches(staged).dropna(subset=["year", "name", "team1", "team2"])
    return sel.groupBy("year", "name", "team1", "team2").agg(F.min("id").alias("id"))


def find_fixture(staged: DataFrame) -> DataFrame:
    """The lowest id for each year, event and fixture, over all fixtures that an event offers.

    Fixtures are looked up by id, so where documents share one, each event offers the fixtures of all of them.
    """
    sel = selectable_matches(staged)
    events = sel.select("id", "year", "name").dropna().distinct()
    fixtures = sel.select("id", "team1", "team2").dropna().distinct()
    return events.join(fixtures, "id").groupBy("year", "name", "team1", "team2").agg(F.min("id").alias("id"))


BATTING_ROW = ["batter_order", "batter", "status", "runs", "balls", "fours", "sixes", "sr"]
BOWLING_ROW = ["bowler_order", "bowler", "overs", "runs", "wd", "nb", "w"]


def _sorted_or_null(rows):
    return F.when(F.size(rows) > 0, F.sort_array(rows))


def match_scorecard(deliveries: DataFrame, staged: DataFrame, squad: DataFrame) -> DataFrame:
    """The whole scorecard page as one row per innings that batted.

    Built without a chain of joins: every per-innings piece (score and
    extras, batting card rows, bowling card rows, fall of wickets, yet to
    bat) is projected to one wide row shape and the pieces are unioned and
    gathered with a single aggregate keyed by innings; the match-level lines
    (result, toss, innings order) come from one aggregate of the staged rows
    keyed by match and one join on the id. Ids with several documents are
    dropped by that join. Cards are sorted arrays (a card has a few dozen
    rows at most); an innings without rows of a piece gets NULL for it.
    Every piece is keyed by a superset of (id, team), so deliveries already
    hash-partitioned by innings are shuffled once per piece at most.
    """
    from creasebook.operators import batting as bat
    from creasebook.operators import bowling as bowl
    from creasebook.operators import innings as inn

    lines = inn.innings_lines(deliveries)
    batting = bat.batting_card(bat.with_dismissals(bat.batting_figures_ordered(deliveries), bat.dismissals(deliveries)))
    bowling = bowl.bowling_card(bowl.bowling_figures_ordered(deliveries))
    fow = inn.fall_of_wickets(deliveries)
    waiting = bat.yet_to_bat(squad, batting.select("id", "team", "batter"))

    # A piece without card rows carries a NULL struct, which collect_list skips.
    bat_t = F.lit(None).cast(batting.select(F.struct(*BATTING_ROW)).schema[0].dataType)
    bowl_t = F.lit(None).cast(bowling.select(F.struct(*BOWLING_ROW)).schema[0].dataType)
    text = F.lit(None).cast("string")
    shape = ["id", "team", "innings_no", "score", "extras", "bat_row", "bowl_row", "yet_to_bat", "fall_of_wickets"]
    pieces = [
        lines.select("id", "team", "innings_no", "score", "extras", bat_t.alias("bat_row"), bowl_t.alias("bowl_row"),
                     text.alias("yet_to_bat"), text.alias("fall_of_wickets")),
        batting.select("id", "team", F.lit(None).cast("int").alias("innings_no"), text.alias("score"), text.alias("extras"),
                       F.struct(*BATTING_ROW).alias("bat_row"), bowl_t.alias("bowl_row"), text.alias("yet_to_bat"),
                       text.alias("fall_of_wickets")),
        bowling.select("id", "team", F.lit(None).cast("int").alias("innings_no"), text.alias("score"), text.alias("extras"),
                       bat_t.alias("bat_row"), F.struct(*BOWLING_ROW).alias("bowl_row"), text.alias("yet_to_bat"),
                       text.alias("fall_of_wickets")),
        fow.select("id", "team", F.lit(None).cast("int").alias("innings_no"), text.alias("score"), text.alias("extras"),
                   bat_t.alias("bat_row"), bowl_t.alias("bowl_row"), text.alias("yet_to_bat"),
                   F.col("result").alias("fall_of_wickets")),
        waiting.select("id", "team", F.lit(None).cast("int").alias("innings_no"), text.alias("score"), text.alias("extras"),
                       bat_t.alias("bat_row"), bowl_t.alias("bowl_row"), F.col("player_list").alias("yet_to_bat"),
                       text.alias("fall_of_wickets")),
    ]
    union = pieces[0]
    for piece in pieces[1:]:
        union = union.unionByName(piece.select(*shape))
    # Each text piece has at most one non-NULL value per innings; gathering it
    # with collect_list keeps the whole aggregate hash-based (a max of text
    # would need a sort-based aggregate).
    def only(c):
        return F.get(F.collect_list(c), 0).alias(c)

    per_innings = union.groupBy("id", "team").agg(
        F.min("innings_no").alias("innings_no"),
        only("score"),
        only("extras"),
        _sorted_or_null(F.collect_list("bat_row")).alias("batting"),
        _sorted_or_null(F.collect_list("bowl_row")).alias("bowling"),
        only("yet_to_bat"),
        only("fall_of_wickets"),
        F.max(F.col("innings_no").isNotNull()).alias("_batted"),
    ).filter(F.col("_batted"))

    per_match = match_lines(staged)
    joined = per_innings.join(per_match, "id")
    order = innings_order_of(F.col("team"), F.col("winner"), F.col("decision"), F.col("innings_no"))
    return joined.select(
        "id", "team", order.alias("innings_order"), "result_by", "toss_line", "score", "batting", "extras",
        "bowling", "yet_to_bat", "fall_of_wickets",
    )


def match_lines(staged: DataFrame) -> DataFrame:
    """Per id of exactly one document: result sentence, toss line, toss winner and decision, teams and venue."""
    outcomes = match_result(staged.select("id", "meta_date", F.col("outcome.result").alias("result"),
                                          F.col("outcome.eliminator").alias("eliminator"),
                                          F.col("outcome.bowl_out").alias("bowl_out"),
                                          F.col("outcome.winner").alias("winner"),
                                          F.col("outcome.by").alias("margin"),
                                          F.col("toss.winner").alias("toss_winner"),
                                          F.col("toss.decision").alias("decision"), "team1", "team2", "venue"),
                             keep=["toss_winner", "decision", "team1", "team2", "venue"])
    fields = ["result_by", "toss_line", "winner", "decision", "team1", "team2", "venue"]
    lines = outcomes.select(
        "id", "result_by",
        F.concat(F.lit("Toss: "), F.col("toss_winner"), F.lit(",elected "), F.col("decision"), F.lit(" first")).alias("toss_line"),
        F.col("toss_winner").alias("winner"), "decision", "team1", "team2", "venue",
    )
    one = lines.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("_docs"))
    single = one.filter(F.size("_docs") == 1).select("id", F.get("_docs", 0).alias("_d"))
    return single.select("id", *[f"_d.{c}" for c in fields])


def innings_order_of(team, winner, decision, innings_no):
    """1 or 2: the toss winner bats first after choosing 'bat'; without a toss, the document's order."""
    return F.when(
        winner.isNotNull() & decision.isNotNull(),
        F.when((team == winner) == (decision == "bat"), 1).otherwise(2),
    ).otherwise(innings_no + 1).cast("int")


def match_headlines(deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """One headline row per id of one document: teams, venue, result, toss line and both score lines.

    Only the innings lines are computed (no cards): one aggregate of the
    deliveries per innings, the match lines per id, and two joins on id.
    """
    from creasebook.operators import innings as inn

    per_match = match_lines(staged)
    lines = inn.innings_lines(deliveries).join(per_match.select("id", "winner", "decision"), "id")
    ordered = lines.select(
        "id", "score", innings_order_of(F.col("team"), F.col("winner"), F.col("decision"), F.col("innings_no")).alias("o")
    )
    scores = ordered.groupBy("id").agg(
        F.max(F.when(F.col("o") == 1, F.col("score"))).alias("first_score"),
        F.max(F.when(F.col("o") == 2, F.col("score"))).alias("second_score"),
    )
    return per_match.join(scores, "id", "left").select(
        "id", "team1", "team2", "venue", "result_by", "toss_line", "first_score", "second_score"
    )
