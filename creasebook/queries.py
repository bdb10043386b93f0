"""Runnable queries over a table folder: each takes ``(spark, root)``.

``root`` is a folder holding ``match_files.parquet`` (and, for the request and
career reports, ``scorecard_requests.parquet`` and ``people.parquet``). Every
function returns a lazy DataFrame over the whole archive; optional keyword
parameters narrow it the way the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook import schema
from creasebook.archive import INFO_DOCUMENT, Archive
from creasebook.operators import batting as bat
from creasebook.operators import bowling as bowl
from creasebook.operators import chases as chs
from creasebook.operators import identity as idn
from creasebook.operators import innings as inn
from creasebook.operators import matches as mat
from creasebook.operators import normalize as norm
from creasebook.operators import arrivals as arr
from creasebook.operators import people as ppl
from creasebook.operators import quality as qa
from creasebook.operators import records as rec
from creasebook.operators import requests as rq
from creasebook.plans import build, pages, refresh, stored
from creasebook.sources import stage as stg

# ---- raw sections -------------------------------------------------------


def raw_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each current document split into id, info, innings and meta sections."""
    return norm.raw_matches(Archive(spark, root).raw_docs)


def raw_info(spark: SparkSession, root: str) -> DataFrame:
    """Per document: id, creation date as written, info section as JSON text."""
    return norm.raw_info(Archive(spark, root).raw_docs)


def raw_innings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: id, creation date as written, whole innings array as JSON text."""
    return norm.raw_innings(Archive(spark, root).raw_docs)


# ---- match dimensions ---------------------------------------------------


def staged_info(spark: SparkSession, root: str) -> DataFrame:
    """The info section of each document lifted into typed columns."""
    return Archive(spark, root).staged


def match_events(spark: SparkSession, root: str) -> DataFrame:
    """Tournament details of each match."""
    return Archive(spark, root).events


def match_officials(spark: SparkSession, root: str) -> DataFrame:
    """Officials of each match."""
    return Archive(spark, root).officials


def match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each match."""
    return Archive(spark, root).outcomes


def match_players(spark: SparkSession, root: str) -> DataFrame:
    """Squads and person registry of each match, still nested."""
    return Archive(spark, root).players


def match_toss(spark: SparkSession, root: str) -> DataFrame:
    """Toss of each match."""
    return Archive(spark, root).toss


def match_info(spark: SparkSession, root: str) -> DataFrame:
    """The match dimension."""
    return Archive(spark, root).info


def squads(spark: SparkSession, root: str) -> DataFrame:
    """One row per squad member of each match."""
    return Archive(spark, root).squads


def match_result(spark: SparkSession, root: str) -> DataFrame:
    """The result sentence of each match."""
    return mat.match_result(Archive(spark, root).outcomes)


def outcomes_without_margin(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes that have no margin."""
    return mat.outcomes_without_margin(Archive(spark, root).outcomes)


def toss_line(spark: SparkSession, root: str) -> DataFrame:
    """The toss sentence of each match."""
    return mat.toss_line(Archive(spark, root).toss)


# ---- deliveries and figures ---------------------------------------------


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The flat delivery fact table."""
    return Archive(spark, root).deliveries


def match_lookup(spark: SparkSession, root: str, id=None, team: str | None = None) -> DataFrame:
    """The delivery rows of one match, or of one innings of it.

    The id is compared as text (a number is taken as its decimal text). The
    restriction reaches the stage scan, so only that match's files are
    parsed. Without an id, the match opened by the most requested scorecard
    page is shown (the dashboard's landing page).
    """
    if id is None:
        id = _most_requested_match(Archive(spark, root))
    rows = Archive(spark, root, match=str(id)).deliveries
    if team is not None:
        rows = rows.filter(F.col("team") == F.lit(team))
    return rows


def deliveries_per_over(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rows per over of each innings."""
    return inn.deliveries_per_over(Archive(spark, root).deliveries)


def wicket_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dismissal kinds."""
    return inn.wicket_kinds(Archive(spark, root).deliveries)


def innings_totals(spark: SparkSession, root: str) -> DataFrame:
    """Runs, wickets and last over of each innings."""
    return inn.innings_totals(Archive(spark, root).deliveries)


def innings_overs_started(spark: SparkSession, root: str) -> DataFrame:
    """Runs, wickets and overs started of each innings."""
    return inn.innings_overs_started(Archive(spark, root).deliveries)


def batting_score(spark: SparkSession, root: str) -> DataFrame:
    """Batting figures per batter and innings."""
    return bat.batting_score(Archive(spark, root).deliveries)


def bowling_score(spark: SparkSession, root: str) -> DataFrame:
    """Bowling figures per bowler and innings."""
    return bowl.bowling_score(Archive(spark, root).deliveries)


def dismissals(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery with a wicket, in scorecard notation."""
    return bat.dismissals(Archive(spark, root).deliveries)


def batting_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Batting figures with how each batter was out."""
    return _figures(spark, root, shared=False).batting_scorecard


def _figures(spark: SparkSession, root: str, shared: bool = True):
    """Figures over one archive; ``shared`` materialises the parsed relations once for many branches."""
    a = Archive(spark, root, materialized=shared)
    return a.figures(a.shared_deliveries)


def batter_order(spark: SparkSession, root: str) -> DataFrame:
    """Batting position of each batter."""
    return bat.batter_order(Archive(spark, root).deliveries)


def batting_scorecard_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Batting scorecard rows with batting positions."""
    return _figures(spark, root).batting_scorecard_ordered


def bowler_order(spark: SparkSession, root: str) -> DataFrame:
    """Order in which bowlers came on."""
    return bowl.bowler_order(Archive(spark, root).deliveries)


def bowling_score_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Bowling figures with bowling order."""
    return _figures(spark, root, shared=False).bowling_score_ordered


def overs_status(spark: SparkSession, root: str) -> DataFrame:
    """How far each innings got."""
    return inn.overs_status(Archive(spark, root).deliveries)


def innings_score(spark: SparkSession, root: str) -> DataFrame:
    """Score and wickets of each innings as text, with over status."""
    return inn.innings_score(Archive(spark, root).deliveries)


def fall_of_wickets(spark: SparkSession, root: str) -> DataFrame:
    """The fall-of-wickets line of each innings."""
    return inn.fall_of_wickets(Archive(spark, root).deliveries)


def yet_to_bat(spark: SparkSession, root: str) -> DataFrame:
    """Squad members who did not bat."""
    return _figures(spark, root).yet_to_bat


def extras_summary(spark: SparkSession, root: str) -> DataFrame:
    """The extras line of each innings."""
    return inn.extras_summary(Archive(spark, root).deliveries)


def score_line(spark: SparkSession, root: str) -> DataFrame:
    """The score line of each innings."""
    return inn.score_line(inn.innings_score(Archive(spark, root).deliveries))


def batting_card(spark: SparkSession, root: str) -> DataFrame:
    """The batting card rows of each innings."""
    return _figures(spark, root).batting_card


def bowling_card(spark: SparkSession, root: str) -> DataFrame:
    """The bowling card rows of each innings."""
    return _figures(spark, root, shared=False).bowling_card


def batting_teams(spark: SparkSession, root: str) -> DataFrame:
    """The teams that batted in each match."""
    return mat.batting_teams(Archive(spark, root).deliveries.select("id", "team"))


def innings_order(spark: SparkSession, root: str) -> DataFrame:
    """First and second innings of each match, from the toss."""
    return _figures(spark, root).innings_order


def match_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The whole scorecard page, one row per innings."""
    return _figures(spark, root).match_scorecard


# ---- dashboard selection ------------------------------------------------


def _most_requested(a: Archive):
    """The most requested (year, event, team1, team2) page with an event chosen."""
    reqs = a.requests.dropDuplicates(["request_id"]).filter(F.col("event_name").isNotNull())
    top = (
        reqs.groupBy("year", "event_name", "team1", "team2").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.desc("year"), "event_name", "team1", "team2").limit(1).collect()
    )
    return top[0] if top else None


def _most_requested_match(a: Archive):
    sel = _most_requested(a)
    if sel is not None:
        fm = mat.find_match(a.staged).filter(
            (F.col("year") == sel["year"]) & (F.col("name") == sel["event_name"])
            & (F.col("team1") == sel["team1"]) & (F.col("team2") == sel["team2"])
        ).select("id").collect()
        if fm:
            return fm[0]["id"]
    return a.info.agg(F.min("id")).collect()[0][0]


def event_years(spark: SparkSession, root: str) -> DataFrame:
    """The creation years a user can pick, newest first."""
    return mat.event_years(Archive(spark, root).events)


def event_names(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Event names of a year; by default the year of the most requested page."""
    a = Archive(spark, root)
    if year is None:
        sel = _most_requested(a)
        year = sel["year"] if sel is not None else None
    return mat.event_names(a.events, year)


def event_fixtures(spark: SparkSession, root: str, name: str | None = None, year: int | None = None) -> DataFrame:
    """Fixtures of an event in a year; by default those of the most requested page."""
    a = Archive(spark, root)
    if name is None or year is None:
        sel = _most_requested(a)
        name, year = (sel["event_name"], sel["year"]) if sel is not None else (None, None)
    return mat.event_fixtures(a.info, a.events, name, year)


def team_options(spark: SparkSession, root: str, name: str | None = None, year: int | None = None) -> DataFrame:
    """Team choices for an event and year; by default those of the most requested page."""
    return mat.team_options(event_fixtures(spark, root, name, year))


def find_match(spark: SparkSession, root: str) -> DataFrame:
    """The match the dashboard opens for every selectable (year, event, pair)."""
    return mat.find_fixture(Archive(spark, root).staged)


# ---- the stage and its arrivals -------------------------------------------


def file_match_id(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stage path with the match id derived from it."""
    from creasebook.functions.ids import match_id

    paths = Archive(spark, root).stage.select("path").distinct()
    return paths.select("path", match_id(F.col("path")).alias("id"))


def load_match_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the raw match table from the current files and return its rows."""
    return build.load_match_archive(Archive(spark, root), out)


def quarantine_bad_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the listing of unreadable arrivals (table ``quarantine``) and return it."""
    listing = arr.quarantine_bad_files(Archive(spark, root).stage)
    target = build.namespace_root(spark, out)
    return spark.read.parquet(build.write_table(listing, target, "quarantine"))


def current_stage_files(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each path's newest arrival up to ``as_of`` with size, readability, documents and revision."""
    return arr.current_stage_files(Archive(spark, root).stage, as_of)


def infer_stage_schema(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Top-level keys and JSON types of the documents of current files under ``prefix``."""
    a = Archive(spark, root)
    files = a.current.filter(F.col("path").startswith(F.lit(prefix))).select("path", "body")
    return arr.infer_stage_schema(stg.document_values(files, "string"))


def match_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ids that more than one current readable document yields."""
    a = Archive(spark, root)
    docs = stg.document_values(a.current.select("path", "body"), "string")
    return qa.match_id_collisions(docs.select("id", "path"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current documents under different paths that are the same JSON value."""
    a = Archive(spark, root)
    docs = stg.document_values(a.current.select("path", "body"), "variant")
    return qa.duplicate_documents(arr.duplicate_fingerprints(docs))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions, revisions and content changes of every path that landed more than once."""
    return arr.revision_history(Archive(spark, root).stage)


def late_arrivals(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Current documents whose file landed more than ``days`` after the match was played."""
    a = Archive(spark, root)
    docs = stg.documents(a.current.select("path", "landed_at", "body"), INFO_DOCUMENT, strict=False)
    return arr.late_arrivals(docs, days)


def revision_score_changes(spark: SparkSession, root: str) -> DataFrame:
    """Innings whose runs or wickets changed between a path's last two readable versions."""
    return arr.revision_score_changes(Archive(spark, root).stage)


# ---- builds ---------------------------------------------------------------


def build_match_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the seven per-match tables; returns their row counts."""
    return build.build_match_tables(Archive(spark, root), out)


def build_deliveries_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the delivery table partitioned by year; returns rows written per year."""
    return build.build_deliveries_table(Archive(spark, root), out)


def build_figures_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the batting, bowling and dismissal tables; returns their row counts."""
    return build.build_figures_tables(Archive(spark, root), out)


def rebuild_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace every table and view of the archive; returns one row per relation."""
    return build.rebuild_archive(Archive(spark, root), out)


def reopen_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the archive, then open it in another session, which reads every table and view by name."""
    target = build.namespace_root(spark, out) + "/archive"
    stored.store_archive(Archive(spark, root).raw_docs, target)
    found = stored.relation_sizes(spark.newSession(), target)
    return spark.createDataFrame(found.collect(), found.schema)


def stored_scorecard_pages(spark: SparkSession, root: str, built_at=None, out: str | None = None) -> DataFrame:
    """Every page that users selected, from an archive stored as of `built_at` (None: now)."""
    target = build.namespace_root(spark, out) + "/pages"
    a = Archive(spark, root)
    files = stg.current_files(a.stage, as_of=built_at, readable_only=True)
    stored.store_archive(stg.readable_documents(files.select("path", "body"), schema.RAW_DOCUMENT), target)
    return pages.stored_scorecard_pages(spark, a.requests, target)


def compact_archive(spark: SparkSession, root: str, times: list | None = None, out: str | None = None) -> DataFrame:
    """Refresh the archive's tables at each of `times` (None: no limit), then merge what the refreshes left.

    By default the tables are refreshed at the start of each year from 2018 to 2026, then up to the newest arrival.
    """
    times = times or [*(f"{year}-01-01" for year in range(2018, 2027)), None]
    return refresh.compact_archive(spark, Archive(spark, root).stage, times, build.namespace_root(spark, out) + "/compacted")


def scorecard_with_date(a: Archive) -> DataFrame:
    """The scorecard relation with each match's creation date."""
    sc = _figures_of(a).match_scorecard
    dates = a.info.join(a.shared, "id", "left_anti").select("id", "meta_date")
    return sc.join(dates, "id", "left")


def _figures_of(a: Archive):
    return a.figures(a.shared_deliveries)


def export_scorecards(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every innings' scorecard page partitioned by year; returns the rows read back."""
    target = folder or build.namespace_root(spark) + "/scorecards"
    return build.export_scorecards(scorecard_with_date(Archive(spark, root, materialized=True)), target)


def incremental_refresh(spark: SparkSession, root: str, t0=None, t1=None, out: str | None = None) -> DataFrame:
    """Build the delivery, match and squad tables as of ``t0`` and bring them up to ``t1``.

    By default ``t1`` is the newest arrival and ``t0`` the time by which nine
    in ten arrivals had landed, so the refresh applies the last tenth.
    """
    return refresh.incremental_refresh(spark, root, t0, t1, out)


# ---- page requests --------------------------------------------------------


def _selection_default(a: Archive, year, event_name, team1, team2):
    if year is None and event_name is None and team1 is None and team2 is None:
        sel = _most_requested(a)
        if sel is not None:
            return sel["year"], sel["event_name"], sel["team1"], sel["team2"]
    return year, event_name, team1, team2


def scorecard_page(
    spark: SparkSession, root: str, year: int | None = None, event_name: str | None = None,
    team1: str | None = None, team2: str | None = None,
) -> DataFrame:
    """The scorecard rows of the match one selection opens; by default the most requested one.

    The selection is resolved to an id first (one small aggregate), then only
    that match's files are read for the page.
    """
    a = Archive(spark, root)
    year, event_name, team1, team2 = _selection_default(a, year, event_name, team1, team2)
    found = []
    if event_name is not None and year is not None:
        found = mat.find_match(a.staged).filter(
            (F.col("year") == F.lit(year)) & (F.col("name") == F.lit(event_name))
            & (F.col("team1") == F.lit(team1)) & (F.col("team2") == F.lit(team2))
        ).select("id").collect()
    page = Archive(spark, root, match=found[0]["id"] if found else None, materialized=bool(found))
    card = _figures_of(page).match_scorecard
    return card if found else card.limit(0)


def resolve_scorecard_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct logged request with the match it opens, or NULL."""
    a = Archive(spark, root)
    return rq.resolve_requests(a.requests, mat.find_match(a.staged)).drop("requested_at")


def _headlines(a: Archive) -> DataFrame:
    return mat.match_headlines(a.deliveries, a.staged)


def serve_scorecard_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request with its match and the page's headline lines."""
    a = Archive(spark, root, materialized=True)
    resolved = rq.resolve_requests(a.requests, mat.find_match(a.staged))
    return rq.serve_requests(resolved, _headlines(a))


def popular_scorecards(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The most requested scorecards of each day."""
    a = Archive(spark, root)
    return rq.popular_scorecards(rq.resolve_requests(a.requests, mat.find_match(a.staged)), k)


def sql_over_views(spark: SparkSession, root: str, text: str | None = None, args: dict | None = None) -> DataFrame:
    """Publish the archive's relations as temporary views and answer SQL over them.

    Without ``text``, returns the first-innings score lines of every match
    with at least ``:min_innings`` rows on its page, as an example.
    """
    from creasebook.plans import views

    views.publish(Archive(spark, root, materialized=True))
    if text is None:
        text = (
            "SELECT s.id, s.team, s.score, r.result_by FROM match_scorecard s "
            "LEFT JOIN match_result r ON r.id = s.id WHERE s.innings_order = :innings"
        )
        args = {"innings": 1} if args is None else args
    return spark.sql(text, args=args or None)


# ---- checks ---------------------------------------------------------------


def delivery_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Delivery positions whose runs do not add up or that hold more than one row."""
    return qa.delivery_integrity_violations(Archive(spark, root).deliveries)


def innings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per innings: total, batter runs plus extras and bowlers' runs, and whether they agree."""
    return qa.innings_reconciliation(Archive(spark, root).deliveries)


def squad_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Names in the deliveries that equal no squad member of the match."""
    a = Archive(spark, root)
    return qa.squad_name_mismatches(a.deliveries, a.squads)


# ---- records and reports --------------------------------------------------


def team_results_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Played, won, lost, tied and no-result counts per team and year."""
    a = Archive(spark, root, materialized=True)
    return rec.team_results_by_year(a.info, a.outcomes, a.shared)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record of every pair of teams that met."""
    a = Archive(spark, root, materialized=True)
    return rec.head_to_head(a.info, a.outcomes, a.shared)


def toss_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often the toss winner won, by decision."""
    a = Archive(spark, root, materialized=True)
    return rec.toss_outcomes(a.toss, a.outcomes, a.shared)


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """One headline row per match."""
    return _headlines(Archive(spark, root, materialized=True))


def career_batting(spark: SparkSession, root: str) -> DataFrame:
    """Career batting figures per person id."""
    a = Archive(spark, root, materialized=True)
    return ppl.career_batting(bat.batting_score(a.deliveries), a.players, a.people, a.shared)


def career_bowling(spark: SparkSession, root: str) -> DataFrame:
    """Career bowling figures per person id, with best figures."""
    a = Archive(spark, root, materialized=True)
    return ppl.career_bowling(bowl.bowling_score(a.deliveries), a.players, a.people, a.shared)


def person_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every name of each match resolved through its registry and checked against the register."""
    a = Archive(spark, root, materialized=True)
    return ppl.person_resolution(a.squads, a.deliveries, a.players, a.people, a.shared)


def top_team_totals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The highest innings totals, ties at the boundary kept."""
    return rec.top_team_totals(inn.innings_totals(Archive(spark, root).deliveries), k)


def best_bowling_figures(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The best bowling figures of each event and year."""
    a = Archive(spark, root)
    return rec.best_bowling_figures(bowl.bowling_score(a.deliveries), a.events, k)


def event_run_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Leading run scorers of each event and year."""
    a = Archive(spark, root)
    return rec.event_run_leaders(bat.batting_score(a.deliveries), a.events, k)


def over_progression(spark: SparkSession, root: str) -> DataFrame:
    """Runs and wickets per over, with the running score."""
    return inn.over_progression(Archive(spark, root).deliveries)


def powerplay_scores(spark: SparkSession, root: str) -> DataFrame:
    """Runs, wickets and legal balls in the first six overs of each innings."""
    return inn.powerplay_scores(Archive(spark, root).deliveries)


def partnerships(spark: SparkSession, root: str) -> DataFrame:
    """Runs and balls of each partnership; ids shared by several documents are left out."""
    a = Archive(spark, root, materialized=True)
    return inn.partnerships(a.deliveries.join(a.shared, "id", "left_anti"))


def dismissal_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dismissals per year and kind."""
    return rec.dismissal_kind_counts(bat.dismissals(Archive(spark, root).deliveries))


def umpire_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Matches officiated by each on-field umpire."""
    return rec.umpire_appearances(Archive(spark, root).officials)


def player_of_match_awards(spark: SparkSession, root: str) -> DataFrame:
    """Player-of-the-match awards per name and year."""
    return rec.player_of_match_awards(Archive(spark, root).info)


def venue_first_innings(spark: SparkSession, root: str) -> DataFrame:
    """First-innings scoring per venue."""
    a = Archive(spark, root, materialized=True)
    return rec.venue_first_innings(a.deliveries, a.info, a.shared)


def approx_distinct_batters_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct batters and exact deliveries per year."""
    return rec.approx_distinct_batters_by_year(Archive(spark, root).deliveries)


def approx_innings_total_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of first-innings totals per year."""
    return rec.approx_innings_total_percentiles(Archive(spark, root).deliveries)


def bowling_spells(spark: SparkSession, root: str) -> DataFrame:
    """The spells of each bowler in an innings; ids shared by several documents are left out."""
    a = Archive(spark, root)
    return bowl.bowling_spells(a.deliveries.join(a.shared, "id", "left_anti"))


def _chases(a: Archive) -> DataFrame:
    targets = stg.documents(a.current.select("path", "body"), chs.TARGETS)
    return chs.chases(targets, a.deliveries, a.staged, a.shared)


def chase_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often targets were chased at each venue and year, and which targets."""
    return chs.chase_outcomes(_chases(Archive(spark, root)))


def win_probability(spark: SparkSession, root: str) -> DataFrame:
    """How likely each chase was to succeed before every ball, learned from other matches."""
    a = Archive(spark, root, materialized=True)
    return chs.win_probability(build.materialize(chs.positions(_chases(a), a.deliveries)))


def deduplicate_matches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Find documents of the same match, and write the raw match table (`distinct_matches`) with one of each."""
    files = Archive(spark, root).current.select("path", "landed_at", "body")
    raw = build.materialize(stg.documents(files, schema.RAW_DOCUMENT, strict=False))
    listing = build.materialize(idn.deduplicate_matches(raw.withColumn("info", F.from_json("info", schema.INFO))))
    kept = raw.join(listing.where("kept").select("path", "doc_no"), ["path", "doc_no"], "left_semi")
    build.write_table(kept.select("path", "doc_no", "id", "meta", "info", "innings"), build.namespace_root(spark, out), "distinct_matches")
    return listing


def requests_before_correction(spark: SparkSession, root: str) -> DataFrame:
    """Which version of the match file each page request saw, and whether the score has been corrected since."""
    a = Archive(spark, root)
    resolved = rq.resolve_requests(a.requests, mat.find_match(a.staged)).where("found").select("request_id", "requested_at", "id")
    resolved = build.materialize(resolved.join(a.shared, "id", "left_anti"))
    return rq.requests_before_correction(resolved, rq.file_versions(a.stage, resolved.select("id").distinct()))


def batting_positions_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Career batting of each person by the position in which they came in."""
    a = Archive(spark, root)
    order = bat.batter_order(a.deliveries).select(*(F.col(c).alias(f"_{c}") for c in ("id", "team", "batter")), "batter_order")
    batting = bat.batting_score(a.deliveries).join(order, F.expr("id = _id AND team <=> _team AND batter = _batter"))
    return ppl.batting_positions(batting, a.players, a.people, a.shared)


def batter_bowler_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Career record of every batter against every bowler they faced."""
    a = Archive(spark, root)
    return ppl.matchups(a.deliveries, a.players, a.people, a.shared)
