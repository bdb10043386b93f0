"""The invented golden match, from JSON body to scorecard page, value by value."""

from __future__ import annotations

from decimal import Decimal

import pytest

from creasebook import queries as q
from tests.conftest import rows, write_stage
from tests.golden import golden_files


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_stage(spark, str(tmp_path_factory.mktemp("golden")), golden_files())


def test_deliveries_shape(spark, root):
    d = rows(q.deliveries(spark, root), "team", "over_no", "ball")
    assert len(d) == 16
    first = [r for r in d if r["team"] == "Reds" and r["over_no"] == 0 and r["ball"] == 1][0]
    assert first["wides"] == 1 and first["legbyes"] is None and first["noballs"] is None
    assert first["innings_no"] == 0 and first["meta_date"] == "2024-06-02"
    ro = [r for r in d if r["wickets_kind"] == "run out" and r["wickets_player_out"] == "R1"][0]
    assert ro["fielders"] == ["B1", "B2", "B3"]
    hw = [r for r in d if r["wickets_kind"] == "hit wicket"][0]
    assert hw["fielders"] is None
    assert q.deliveries(spark, root).columns == [
        "id", "meta_date", "team", "innings_no", "over_no", "ball", "batter", "bowler", "non_striker",
        "batter_runs", "extras", "total", "wickets", "wickets_kind", "wickets_player_out", "legbyes",
        "noballs", "wides", "fielders",
    ]


def test_batting_card(spark, root):
    got = rows(q.batting_card(spark, root), "team", "batter_order")
    want = [
        ("Blues", 1, "B1", "Not Out", "19", 4, 1, 2, "475.00"),
        ("Blues", 2, "B2", "Not Out", "0", 0, 0, 0, "0.00"),
        ("Reds", 1, "R1", "run out (B1,B2)", "5", 3, 1, 0, "166.67"),
        ("Reds", 2, "R2", "c B1 b B3", "8", 3, 0, 1, "266.67"),
        ("Reds", 3, "R3", "hit wicket b B4", "0", 2, 0, 0, "0.00"),
        ("Reds", 4, "R4", "Not Out", "1", 2, 0, 0, "50.00"),
    ]
    assert [
        (r["team"], r["batter_order"], r["batter"], r["status"], r["runs"], r["balls"], r["fours"], r["sixes"], r["sr"])
        for r in got
    ] == [w[:8] + (Decimal(w[8]),) for w in want]


def test_bowling_figures(spark, root):
    got = rows(q.bowling_score_ordered(spark, root), "team", "bowler_order")
    assert [(r["team"], r["bowler_order"], r["bowler"], r["overs"], r["runs"], r["wd"], r["nb"], r["w"]) for r in got] == [
        ("Blues", 1, "R6", 1, 20, 1, None, 0),
        ("Reds", 1, "B3", 1, 18, 1, 1, 1),
        ("Reds", 2, "B4", 1, 1, None, None, 0),
    ]
    card = rows(q.bowling_card(spark, root), "team", "bowler_order")
    assert [(r["wd"], r["nb"]) for r in card] == [("1", "0"), ("1", "1"), ("0", "0")]


def test_innings_lines(spark, root):
    score = {r["team"]: r["score"] for r in rows(q.score_line(spark, root))}
    assert score == {"Reds": "19-4(1.3)", "Blues": "20-0(0.5)"}
    extras = {r["team"]: r["extras"] for r in rows(q.extras_summary(spark, root))}
    assert extras == {"Reds": "3 ( 1 LB,1 NB,1 WD)", "Blues": "1 ( 0 LB,0 NB,1 WD)"}
    fow = {r["team"]: r["result"] for r in rows(q.fall_of_wickets(spark, root))}
    assert fow == {"Reds": "15-1 (R2,0.5),18-2 (R3,1.0),19-3 (R1,1.1),19-4 (R5,1.2)"}
    ytb = {r["team"]: r["player_list"] for r in rows(q.yet_to_bat(spark, root))}
    assert ytb == {"Reds": "R5,R6", "Blues": "B3,B4"}


def test_match_lines(spark, root):
    assert [r["result_by"] for r in rows(q.match_result(spark, root))] == ["Blues Won by 3 wickets"]
    assert [r["toss_line"] for r in rows(q.toss_line(spark, root))] == ["Toss: Blues,elected field first"]
    order = {r["team"]: r["innings_order"] for r in rows(q.innings_order(spark, root))}
    assert order == {"Reds": 1, "Blues": 2}


def test_scorecard_page(spark, root):
    page = rows(q.match_scorecard(spark, root), "innings_order")
    assert [(p["team"], p["innings_order"], p["score"]) for p in page] == [("Reds", 1, "19-4(1.3)"), ("Blues", 2, "20-0(0.5)")]
    reds = page[0]
    assert reds["result_by"] == "Blues Won by 3 wickets"
    assert reds["toss_line"] == "Toss: Blues,elected field first"
    assert [b["batter"] for b in reds["batting"]] == ["R1", "R2", "R3", "R4"]
    assert [b["bowler"] for b in reds["bowling"]] == ["B3", "B4"]
    assert reds["yet_to_bat"] == "R5,R6"
    assert page[1]["fall_of_wickets"] is None


def test_match_dimensions(spark, root):
    staged = rows(q.staged_info(spark, root))[0]
    assert staged["team1"] == "Blues" and staged["team2"] == "Reds"
    assert staged["season"] == "2024" and staged["match_type_number"] == "77"
    assert staged["event"]["match_number"] == "3"
    officials = rows(q.match_officials(spark, root))[0]
    assert officials["tv_umpires"] is None and officials["umpires"] == ["U One", "U Two"]
    assert officials["match_referees"] == "M Ref" and officials["reserve_umpires"] is None
    sq = rows(q.squads(spark, root), "team", "squad_pos")
    assert [(r["team"], r["player_name"], r["squad_pos"]) for r in sq][:2] == [("Blues", "B1", 0), ("Blues", "B2", 1)]
    assert len(sq) == 10
