"""The arrival log: current files, ids, unreadable uploads, arrays of documents and re-deliveries.

All bodies, paths and names here are made up for the tests, including the
deliberately truncated uploads.
"""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from creasebook import queries as q
from creasebook.sources.files import read_matches
from tests.conftest import rows, write_stage


def doc(created, team_a="A", team_b="B", revision=1, runs=(1, 4), extra_key=None):
    d = {
        "meta": {"created": created, "revision": revision, "data_version": "1.1.0"},
        "info": {"teams": [team_a, team_b], "dates": ["2020-01-01"], "season": 2020,
                 "players": {team_a: ["a1", "a2"], team_b: ["b1"]},
                 "event": {"name": "Cup", "match_number": 5}},
        "innings": [{"team": team_a, "overs": [{"over": 0, "deliveries": [
            {"batter": "a1", "bowler": "b1", "non_striker": "a2",
             "runs": {"batter": r, "extras": 0, "total": r}} for r in runs]}]}],
    }
    if extra_key:
        d[extra_key] = True
    return d


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    files = [
        ("1.json", "2020-01-05 10:00:00", doc("2020-01-05")),
        ("1.json", "2020-01-05 10:00:00", doc("2020-01-05")),  # the same log row twice
        ("1.json", "2020-03-01 10:00:00", doc("2020-01-05", revision=2, runs=(6, 6))),
        ("2.json", "2020-02-01 10:00:00", ""),
        ("2.json", "2020-02-02 10:00:00", json.dumps(doc("2020-02-01"), indent=2)),
        ("archive/3 (1).json", "2020-02-03 10:00:00", [doc("2020-02-03"), doc("2020-02-04", "C", "D")]),
        ("4+x.JSON", "2020-02-05 10:00:00", doc("2020-02-05")),
        ("5.json", "2020-02-06 10:00:00", '{"meta": {"created": "2020-'),
        ("5.json", "2020-02-07 10:00:00", "[1, 2]"),
        ("5.json", "2020-02-08 10:00:00", doc("2020-02-08")),
        ("6.json", "2020-02-09 10:00:00", doc("2020-02-09")),
        ("6.json", "2020-02-10 10:00:00", "42"),
    ]
    return write_stage(spark, str(tmp_path_factory.mktemp("stage")), files)


@pytest.fixture(scope="module")
def readable_root(spark, tmp_path_factory):
    files = [
        ("1.json", "2020-01-05 10:00:00", doc("2020-01-05")),
        ("1.json", "2020-03-01 10:00:00", doc("2020-01-05", revision=2, runs=(6, 6))),
        ("archive/3 (1).json", "2020-02-03 10:00:00", [doc("2020-02-03"), doc("2020-02-04", "C", "D")]),
        ("4+x.JSON", "2020-02-05 10:00:00", doc("2020-02-05", extra_key="flag")),
        ("7.json", "2020-02-05 10:00:00", doc("2020-02-05", extra_key="flag")),
    ]
    return write_stage(spark, str(tmp_path_factory.mktemp("readable")), files)


def test_file_match_id(spark, root):
    ids = {r["path"]: r["id"] for r in rows(q.file_match_id(spark, root))}
    assert ids["archive/3 (1).json"] == "archive/3 (1)"
    assert ids["4+x.JSON"] == "4+x.JSON"
    assert ids["1.json"] == "1"


def test_quarantine(spark, root):
    got = {(r["path"], str(r["landed_at"])[:10]): (r["reason"], r["superseded"], r["is_current"])
           for r in rows(q.quarantine_bad_files(spark, root))}
    assert got == {
        ("2.json", "2020-02-01"): ("empty", True, False),
        ("5.json", "2020-02-06"): ("not_json", True, False),
        ("5.json", "2020-02-07"): ("bad_shape", True, False),
        ("6.json", "2020-02-10"): ("bad_shape", False, True),
    }


def test_current_stage_files(spark, root):
    got = {r["path"]: r for r in rows(q.current_stage_files(spark, root))}
    assert got["1.json"]["arrivals"] == 2 and got["1.json"]["revision"] == 2
    assert got["archive/3 (1).json"]["documents"] == 2
    assert got["6.json"]["readable"] is False and got["6.json"]["documents"] is None
    assert got["2.json"]["size_bytes"] == len(json.dumps(doc("2020-02-01"), indent=2).encode())
    early = {r["path"]: r for r in rows(q.current_stage_files(spark, root, as_of="2020-02-09 12:00:00"))}
    assert early["6.json"]["readable"] is True and early["1.json"]["revision"] == 1


def test_unreadable_current_file_fails(spark, root):
    with pytest.raises((PySparkException, Py4JJavaError)):
        q.deliveries(spark, root).collect()


def test_documents_of_arrays_share_an_id(spark, readable_root):
    raw = rows(q.raw_matches(spark, readable_root), "id")
    assert [r["id"] for r in raw].count("archive/3 (1)") == 2
    info = json.loads([r for r in raw if r["id"] == "1"][0]["info"])
    assert info["season"] == 2020 and info["teams"] == ["A", "B"]
    d = rows(q.deliveries(spark, readable_root), "id")
    assert sum(r["total"] for r in d if r["id"] == "1") == 12


def test_collisions_and_duplicates(spark, readable_root):
    col = rows(q.match_id_collisions(spark, readable_root))
    assert [(r["id"], r["documents"], r["paths"]) for r in col] == [("archive/3 (1)", 2, 1)]
    dup = rows(q.duplicate_documents(spark, readable_root))
    assert [(r["path_a"], r["path_b"], r["id_a"], r["id_b"]) for r in dup] == [("4+x.JSON", "7.json", "4+x.JSON", "7")]


def test_revision_history_and_score_changes(spark, root):
    hist = {r["path"]: r for r in rows(q.revision_history(spark, root))}
    assert set(hist) == {"1.json", "2.json", "5.json", "6.json"}
    assert (hist["1.json"]["first_revision"], hist["1.json"]["last_revision"], hist["1.json"]["changed"]) == (1, 2, True)
    assert hist["5.json"]["readable_arrivals"] == 1 and hist["5.json"]["changed"] is False
    changes = rows(q.revision_score_changes(spark, root))
    assert [(r["path"], r["team"], r["old_runs"], r["new_runs"]) for r in changes] == [("1.json", "A", 5, 12)]


def test_infer_stage_schema(spark, readable_root):
    got = {r["column_name"]: (r["type"], r["nullable"]) for r in rows(q.infer_stage_schema(spark, readable_root))}
    assert got == {"meta": ("object", False), "info": ("object", False), "innings": ("array", False),
                   "flag": ("boolean", True)}
    only = rows(q.infer_stage_schema(spark, readable_root, prefix="archive/"))
    assert {r["column_name"] for r in only} == {"meta", "info", "innings"}


def test_late_arrivals(spark, readable_root):
    late = rows(q.late_arrivals(spark, readable_root, days=30), "path")
    assert [(r["path"], r["lag_days"]) for r in late] == [
        ("1.json", 60), ("4+x.JSON", 35), ("7.json", 35), ("archive/3 (1).json", 33), ("archive/3 (1).json", 33)
    ]


@pytest.mark.parametrize("body", ['{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', '[{"a":1}],"x":1', '{"a":1}]} junk', '{"a":1} junk'])
def test_text_that_only_resembles_json_is_unreadable(spark, body):
    # Made-up bodies, deliberately broken.
    from creasebook.sources import stage as stg

    reasons = spark.createDataFrame([(body,), ('{"a": 1}',), ("[]",)], "body string").select(stg.unreadable_reason("body"))
    assert [r[0] for r in reasons.collect()] == ["not_json", None, None]


def test_innings_without_deliveries_count_as_missing(spark):
    from creasebook.operators.arrivals import innings_totals_in_body

    ball = {"runs": {"total": 4}}
    body = [{"innings": [{"team": "A", "overs": [{"deliveries": [ball]}, {}]}, {"team": "B", "overs": []}]}, {"meta": {}}]
    found = spark.createDataFrame([(json.dumps(body),)], "body string").select(innings_totals_in_body("body")).first()[0]
    assert [(i["team"], i["runs"], i["wickets"]) for i in found] == [("A", 4, 0)]


@pytest.mark.parametrize("body", ["", '{"meta": {}} junk', '{"meta": {}},{"meta": {}}', "{'meta': {}}", '{"a":1}],"end":0} junk', "[1]"])
def test_folder_with_a_bad_file_fails(spark, tmp_path, body):
    # Made-up files, one of them damaged.
    (tmp_path / "good.json").write_text('[{"meta": {}}, {}]')
    assert read_matches(spark, str(tmp_path)).count() == 2
    (tmp_path / "bad.json").write_text(body)
    with pytest.raises(Exception, match="unreadable match file: bad.json"):
        read_matches(spark, str(tmp_path)).collect()


def test_fixtures_of_a_shared_id(spark, tmp_path):
    # Two made-up matches in one file share its id; a team without a name bats in a third.
    def match(event, *teams):
        return {"meta": {"created": "2020-01-01"}, "info": {"event": {"name": event}, "teams": teams}}

    unnamed = {"innings": [{"overs": [{"over": 0, "deliveries": [{"batter": "a"}]}]}]}
    folder = write_stage(spark, str(tmp_path), [("1.json", "2020-01-01", [match("X", "A", "B"), match("Y", "C", "D")]), ("2.json", "2020-01-01", unnamed)])
    found = {(r["name"], r["team1"]) for r in q.find_match(spark, folder).collect()}
    assert found == {("X", "A"), ("X", "C"), ("Y", "A"), ("Y", "C")}
    assert [tuple(r) for r in q.innings_order(spark, folder).collect()] == [("2", None, 1)]


def test_match_dimensions_are_found_without_shuffling_file_text(spark, scratch):
    """A superseded unreadable arrival does no harm, and no exchange carries a body."""
    info = {"meta": {"created": "2020-01-01"}, "info": {"teams": ["A", "B"], "toss": {"winner": "A", "decision": "bat"}}}
    files = [("x/1.json", "2020-01-01T00:00:00", "{broken"), ("x/1.json", "2020-01-02T00:00:00", info)]
    folder = write_stage(spark, scratch, files)
    toss = q.match_toss(spark, folder)
    assert toss.count() == 1
    plan = toss._jdf.queryExecution().executedPlan().toString()
    assert "max_by(_read" in plan and "max_by(body" not in plan
    bad = write_stage(spark, f"{scratch}/bad", [*files, ("x/1.json", "2020-01-03T00:00:00", "{broken")])
    with pytest.raises((Py4JJavaError, PySparkException), match="unreadable match file"):
        q.match_toss(spark, bad).collect()


def test_text_of_readable_files_is_checked_once(spark):
    """Files found readable are parsed without the checksum that the check needs, and give the same documents."""
    from creasebook.plans.refresh import tables_from_files
    from creasebook.sources import stage as stg

    # Made-up bodies.
    bodies = ['{"meta": {"created": "2020-01-01"}}', '[{"meta": {}}, {}]', "[]", '{"meta": 1}']
    files = spark.createDataFrame([(f"{i}.json", body) for i, body in enumerate(bodies)], "path string, body string")
    got, expected = stg.readable_documents(files, "meta struct<created:string>"), stg.documents(files, "meta struct<created:string>")
    assert rows(got, "path", "doc_no") == rows(expected, "path", "doc_no")
    for table in tables_from_files(files).values():
        assert "md5(" not in table._jdf.queryExecution().executedPlan().toString()
