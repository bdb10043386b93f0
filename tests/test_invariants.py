"""Invariants: results do not depend on the number of shuffle partitions, and the figures reconcile."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from creasebook import queries as q


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def bag(df):
    return Counter(str(r) for r in df.collect())


@pytest.mark.parametrize("name", ["batting_card", "fall_of_wickets", "yet_to_bat", "match_scorecard", "partnerships"])
def test_results_do_not_depend_on_partitioning(spark, root, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = bag(getattr(q, name)(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = bag(getattr(q, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one


def test_bowlers_runs_reconcile_with_innings_totals(spark, root):
    rows = q.innings_reconciliation(spark, root).collect()
    assert rows and all(r["total_runs"] == r["bowler_runs"] for r in rows)
    totals = {(r["id"], r["team"]): r["runs"] for r in q.innings_totals(spark, root).collect()}
    assert {(r["id"], r["team"]): r["total_runs"] for r in rows} == {k: v or 0 for k, v in totals.items()}


def test_partnerships_add_up_to_the_innings(spark, root):
    stands = Counter()
    for r in q.partnerships(spark, root).collect():
        stands[(r["id"], r["team"])] += r["runs"]
    totals = {(r["id"], r["team"]): r["runs"] or 0 for r in q.innings_totals(spark, root).collect()}
    assert stands == Counter({k: v for k, v in totals.items() if k in stands})


def test_batters_and_yet_to_bat_cover_the_squad(spark, root):
    batted = {(r["id"], r["team"], r["batter"]) for r in q.batting_card(spark, root).collect()}
    waiting = {}
    for r in q.yet_to_bat(spark, root).collect():
        waiting[(r["id"], r["team"])] = set(r["player_list"].split(","))
    for r in q.squads(spark, root).collect():
        key = (r["id"], r["team"], r["player_name"])
        assert key in batted or r["player_name"] in waiting.get((r["id"], r["team"]), set())
