"""Publish the archive's relations to SQL as temporary views.

Each view is a lazy DataFrame, so a SQL query over views is planned as one
Catalyst plan: filters on ``id`` or ``team`` push down through the views to
the stage scan, and only the columns a query uses are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creasebook.operators import innings as inn
from creasebook.operators import matches as mat


def relations(archive) -> dict[str, DataFrame]:
    """Every published relation of an archive, by name."""
    f = archive.figures(archive.shared_deliveries)
    return {
        "staged_info": archive.staged,
        "match_events": archive.events,
        "match_officials": archive.officials,
        "match_outcomes": archive.outcomes,
        "match_players": archive.players,
        "match_toss": archive.toss,
        "match_info": archive.info,
        "squads": archive.squads,
        "deliveries": archive.deliveries,
        "match_result": mat.match_result(archive.outcomes),
        "toss_line": mat.toss_line(archive.toss),
        "batting_score": f.batting_score,
        "bowling_score": f.bowling_score,
        "dismissals": f.dismissals,
        "batting_scorecard": f.batting_scorecard,
        "batter_order": f.batter_order,
        "batting_scorecard_ordered": f.batting_scorecard_ordered,
        "bowler_order": f.bowler_order,
        "bowling_score_ordered": f.bowling_score_ordered,
        "overs_status": inn.overs_status(f.deliveries),
        "innings_score": f.innings_score,
        "innings_totals": inn.innings_totals(f.deliveries),
        "fall_of_wickets": f.fall_of_wickets,
        "yet_to_bat": f.yet_to_bat,
        "extras_summary": f.extras_summary,
        "score_line": f.score_line,
        "batting_card": f.batting_card,
        "bowling_card": f.bowling_card,
        "innings_order": f.innings_order,
        "match_scorecard": f.match_scorecard,
    }


def publish(archive) -> list[str]:
    """Register every relation as a temporary view; returns the view names."""
    rels = relations(archive)
    for name, df in rels.items():
        df.createOrReplaceTempView(name)
    return list(rels)
