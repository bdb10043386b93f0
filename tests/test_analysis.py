"""Ratings, chases, spells, duplicates and corrections against plain computations."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from creasebook import queries as q
from creasebook.plans.build import materialize
from creasebook.sources import stage as stg
from tests.conftest import write_stage


@pytest.fixture(scope="module")
def archive(data_dir):
    return os.path.join(data_dir, "sf0.01")


def a_match(teams, winner=None, overs=((), ()), day="2020-01-01", result=None, revision=1, **info):
    """A made-up match: for each innings, (over number, runs of each ball, bowler) tuples."""
    innings = [
        {"team": team, "overs": [
            {"over": n, "deliveries": [{"batter": "x", "bowler": bowler, "runs": {"batter": r, "extras": 0, "total": r}} for r in runs]}
            for n, runs, bowler in side
        ]} for team, side in zip(teams, overs, strict=True)
    ]
    outcome = ({"winner": winner} if winner else {}) | ({"result": result} if result else {})
    return {
        "meta": {"created": day, "revision": revision},
        "info": {"teams": list(teams), "dates": [day], "venue": "V", "gender": "female", "outcome": outcome} | info, "innings": innings,
    }


def test_spells_part_at_pauses(spark, scratch, archive):
    overs = [(n, [1, 2], "b") for n in (0, 2, 4, 15, 17)] + [(1, [0], "c")]
    folder = write_stage(spark, scratch, [("1.json", "2020-01-01", a_match("AB", "A", (overs, ())))])
    got = sorted(tuple(r)[2:] for r in q.bowling_spells(spark, folder).collect())
    assert got == [("b", 1, 0, 4, 3, 9, 0), ("b", 2, 15, 17, 2, 6, 0), ("c", 1, 1, 1, 1, 0, 0)]

    key = ["id", "team", "bowler"]
    spells = q.bowling_spells(spark, archive).groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("overs", "runs", "wickets")))
    shared = q.match_id_collisions(spark, archive).select("id")
    whole = q.bowling_score(spark, archive).join(shared, "id", "left_anti").select(*key, "overs", "runs", F.col("w").alias("wickets"))
    assert spells.count() > 0 and spells.exceptAll(whole).isEmpty() and whole.exceptAll(spells).isEmpty()


def test_chases_are_counted(spark, scratch):
    first, second = [(0, [4, 2], "b")], [(0, [6], "b")]
    files = [
        ("1.json", "2020-01-01", a_match("AB", "B", (first, second))), ("2.json", "2020-01-01", a_match("AB", "A", (first, second))),
        ("3.json", "2020-01-01", a_match("AB", None, (first, second), result="tie")),
        ("4.json", "2020-01-01", a_match("AB", None, (first, second), result="no result")), ("5.json", "2020-01-01", a_match("AA", "A", (first, second))),
    ]
    files[1][2]["innings"][1]["target"] = {"runs": 30, "overs": 5}
    got = q.chase_outcomes(spark, write_stage(spark, scratch, files)).collect()
    assert [tuple(r) for r in got] == [("V", 2020, 3, 1, 1, 1, pytest.approx(1 / 3), pytest.approx(44 / 3), 7, 30)]


def test_win_probability_beats_the_share_and_ignores_its_own_match(spark, archive, scratch):
    scores = q.win_probability(spark, archive).cache()
    won = F.col("won").cast("double")
    row = scores.agg(F.avg((F.col("win_probability") - won) ** 2).alias("error"), F.avg(won).alias("share")).first()
    assert row["error"] <= 0.7 * row["share"] * (1 - row["share"])

    # The result of one match is turned round; every other part of the archive stays.
    match = scores.agg(F.min("id")).first()[0]
    (first, second), = q.staged_info(spark, archive).where(F.col("id") == match).select("team1", "team2").collect()
    log = stg.read_stage(spark, archive)
    body = log.where(F.col("path") == f"{match}.json").orderBy(F.desc("landed_at")).first()["body"]
    document = json.loads(body)
    outcome = document["info"]["outcome"]
    outcome["winner"] = second if outcome["winner"] == first else first
    changed = F.when(F.col("path") == f"{match}.json", F.lit(json.dumps(document))).otherwise(F.col("body"))
    log.withColumn("body", changed).write.parquet(f"{scratch}/match_files.parquet")
    again = q.win_probability(spark, scratch).where(F.col("id") == match).collect()
    before = {(r["over_no"], r["ball"]): r for r in scores.where(F.col("id") == match).collect()}
    assert len(again) == len(before) > 0
    for r in again:
        assert r["won"] != before[r["over_no"], r["ball"]]["won"]
        assert r["win_probability"] == pytest.approx(before[r["over_no"], r["ball"]]["win_probability"], abs=1e-9)


def test_one_document_of_each_match_is_kept(spark, scratch):
    one = a_match("AB", "A")
    files = [
        ("1.json", "2020-01-01", one), ("1 (1).json", "2020-01-02", one), ("2.json", "2020-01-03", a_match("BA", "A")),
        ("3.json", "2019-01-01", a_match("AB", "A", revision=2)), ("4.json", "2020-01-01", a_match("AB", "A", event={"match_number": 2})),
        ("5.json", "2020-01-01", a_match("AB", "A", venue=None)), ("6.json", "2020-01-01", [a_match("AB", "A", venue=None)] * 2),
    ]
    got = {(r["path"], r["doc_no"]): (r["copies"], r["kept_path"], r["kept"]) for r in
           q.deduplicate_matches(spark, write_stage(spark, scratch, files), out=f"{scratch}/out").collect()}
    same = ("1.json", "1 (1).json", "2.json", "3.json")
    assert {k: v for k, v in got.items() if k[0] in same} == {(p, 0): (4, "3.json", p == "3.json") for p in same}
    assert all(v == (1, k[0], True) for k, v in got.items() if k[0] not in same) and len(got) == 8
    assert spark.read.parquet(f"{scratch}/out/distinct_matches").count() == 5


def test_requests_see_the_version_of_their_time(spark, archive):
    got = {r["request_id"]: r for r in q.requests_before_correction(spark, archive).collect()}
    single = q.resolve_scorecard_requests(spark, archive).where("found").join(q.match_id_collisions(spark, archive).select("id"), "id", "left_anti")
    assert sorted(got) == sorted(r["request_id"] for r in single.collect())
    landed = defaultdict(set)
    log = stg.read_stage(spark, archive).where(stg.unreadable_reason(F.col("body")).isNull())
    for r in log.select("path", "landed_at").collect():
        landed[r["path"].replace(".json", "")].add(r["landed_at"])
    for r in got.values():
        seen = [t for t in landed[r["id"]] if t <= r["requested_at"]]
        assert r["seen_landed_at"] == max(seen, default=None) and r["last_landed_at"] == max(landed[r["id"]])
        assert r["later_versions"] == len(landed[r["id"]]) - len(seen)
        assert (r["score_changed"] is None) == (not seen)


def test_a_correction_of_the_score_shows(spark, scratch):
    def match(runs, bowler="b"):
        return a_match("AB", "A", ([(0, [runs], bowler)], ()), event={"name": "E"})

    files = [("1.json", "2020-01-01", match(1)), ("1.json", "2020-02-01", match(1, "c")), ("1.json", "2020-03-01", match(2)), ("1.json", "2020-04-01", match(2, "d"))]
    requests = [(k, datetime(2020, month, 15), 2020, "E", "A", "B") for k, month in enumerate((1, 2, 3, 4))] + [(9, datetime(2019, 1, 1), 2020, "E", "A", "B")]
    got = q.requests_before_correction(spark, write_stage(spark, scratch, files, requests * 2)).collect()
    assert {r["request_id"]: (r["later_versions"], r["score_changed"]) for r in got} == {
        0: (3, True), 1: (2, True), 2: (1, False), 3: (0, False), 9: (4, None)
    }


def test_positions_and_matchups_add_up_to_careers(spark, archive):
    sums = ["runs", "balls", "fours", "sixes"]

    def totals(df, person):
        return {tuple(r) for r in df.groupBy(person).agg(*(F.sum(c).alias(c) for c in sums)).collect()}

    careers = totals(q.career_batting(spark, archive), "person_id")
    assert totals(q.batting_positions_by_person(spark, archive), "person_id") == careers
    assert totals(q.batter_bowler_matchups(spark, archive), "batter_id") == careers
