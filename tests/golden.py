"""A small invented match, with every expected figure worked out by hand.

All names, teams and numbers are made up for the tests. Reds bat first
(Blues won the toss and chose to field); Blues win by 3 wickets.
"""

from __future__ import annotations


def delivery(batter, non_striker, bowler, batter_runs, total, extras=None, wicket=None):
    d = {
        "batter": batter, "bowler": bowler, "non_striker": non_striker,
        "runs": {"batter": batter_runs, "extras": total - batter_runs, "total": total},
    }
    if extras:
        d["extras"] = extras
    if wicket:
        kind, out, fielders = wicket
        w = {"player_out": out, "kind": kind}
        if fielders is not None:
            w["fielders"] = [{"name": f} for f in fielders]
        d["wickets"] = [w]
    return d


REDS = [
    [  # over 0
        delivery("R1", "R2", "B3", 4, 4),
        delivery("R1", "R2", "B3", 0, 1, {"wides": 1}),
        delivery("R1", "R2", "B3", 1, 1),
        delivery("R2", "R1", "B3", 6, 6),
        delivery("R2", "R1", "B3", 2, 3, {"noballs": 1}),
        delivery("R2", "R1", "B3", 0, 0, wicket=("caught", "R2", ["B1"])),
        delivery("R3", "R1", "B3", 0, 1, {"legbyes": 1}),
        delivery("R1", "R3", "B3", 0, 2, {"byes": 2}),
    ],
    [  # over 1
        delivery("R3", "R1", "B4", 0, 0, wicket=("hit wicket", "R3", None)),
        delivery("R4", "R1", "B4", 1, 1, wicket=("run out", "R1", ["B1", "B2", "B3"])),
        delivery("R4", "R5", "B4", 0, 0, wicket=("run out", "R5", None)),
    ],
]

BLUES = [
    [
        delivery("B1", "B2", "R6", 6, 6),
        delivery("B1", "B2", "R6", 6, 6),
        delivery("B1", "B2", "R6", 4, 4),
        delivery("B1", "B2", "R6", 3, 3),
        delivery("B2", "B1", "R6", 0, 1, {"wides": 1}),
    ],
]


def innings(team, overs):
    return {"team": team, "overs": [{"over": i, "deliveries": ds} for i, ds in enumerate(overs)]}


def golden_document():
    return {
        "meta": {"data_version": "1.1.0", "created": "2024-06-02", "revision": 1},
        "info": {
            "balls_per_over": 6,
            "city": "Harbourtown",
            "dates": ["2024-06-01"],
            "event": {"name": "Kings' Trophy", "match_number": 3, "stage": "Final"},
            "gender": "male",
            "match_type": "T20",
            "match_type_number": 77,
            "officials": {"umpires": ["U One", "U Two"], "tv_umpires": [], "match_referees": ["M Ref"]},
            "outcome": {"winner": "Blues", "by": {"wickets": 3}},
            "overs": 20,
            "player_of_match": ["B1"],
            "players": {"Reds": ["R1", "R2", "R3", "R4", "R5", "R6"], "Blues": ["B1", "B2", "B3", "B4"]},
            "registry": {"people": {"R1": "0000000a", "B1": "0000000b"}},
            "season": 2024,
            "team_type": "club",
            "teams": ["Blues", "Reds"],
            "toss": {"decision": "field", "winner": "Blues"},
            "venue": "The Green",
        },
        "innings": [innings("Reds", REDS), innings("Blues", BLUES)],
    }


GOLDEN_ID = "9000001"
GOLDEN_FILE = (f"{GOLDEN_ID}.json", "2024-06-03 10:00:00", None)


def golden_files():
    return [(f"{GOLDEN_ID}.json", "2024-06-03 10:00:00", golden_document())]
