"""Reports without reference SQL, checked against brute-force computations over the exact relations."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from creasebook import queries as q
from creasebook.archive import Archive


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def deliveries(spark, root):
    return [r.asDict() for r in q.deliveries(spark, root).collect()]


def year_of(meta_date):
    try:
        return int(meta_date[:4]) if meta_date and len(meta_date) == 10 else None
    except ValueError:
        return None


def test_approx_distinct_batters_within_five_percent(spark, root, deliveries):
    exact = defaultdict(set)
    rows = Counter()
    for d in deliveries:
        y = year_of(d["meta_date"])
        rows[y] += 1
        if d["batter"] is not None:
            exact[y].add(d["batter"])
    got = {r["year"]: r for r in q.approx_distinct_batters_by_year(spark, root).collect()}
    assert set(got) == set(rows)
    for y, r in got.items():
        assert r["deliveries"] == rows[y]
        assert abs(r["batters"] - len(exact[y])) <= 0.05 * len(exact[y])


def test_approx_percentiles_within_rank_bounds(spark, root, deliveries):
    firsts = defaultdict(int)
    dates = {}
    for d in deliveries:
        if d["innings_no"] == 0:
            firsts[d["id"]] += d["total"] or 0
            dates.setdefault(d["id"], d["meta_date"])
    by_year = defaultdict(list)
    for i, runs in firsts.items():
        by_year[year_of(dates[i])].append(runs)
    got = {r["year"]: r for r in q.approx_innings_total_percentiles(spark, root).collect()}
    assert set(got) == set(by_year)
    for y, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[y]["innings"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.floor((qv - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qv + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[y][col] <= values[hi - 1]


def test_popular_scorecards_match_a_brute_force_count(spark, root):
    resolved = {r["request_id"]: r["id"] for r in q.resolve_scorecard_requests(spark, root).collect()}
    stamps = {}
    for r in Archive(spark, root).requests.collect():
        stamps[r["request_id"]] = r["requested_at"].date()
    counts = Counter((stamps[rid], mid) for rid, mid in resolved.items() if mid is not None)
    per_day = defaultdict(list)
    for (day, mid), n in counts.items():
        per_day[day].append((mid, n))
    want = set()
    for day, cands in per_day.items():
        for mid, n in cands:
            rank = 1 + sum(1 for _, m in cands if m > n)
            if rank <= 3:
                want.add((day, mid, n, rank))
    got = {(r["day"], r["id"], r["requests"], r["rank"]) for r in q.popular_scorecards(spark, root).collect()}
    assert got == want


def test_serve_requests_agree_with_resolution_and_headlines(spark, root):
    resolved = {r["request_id"]: r["id"] for r in q.resolve_scorecard_requests(spark, root).collect()}
    heads = {r["id"]: r for r in q.match_summary(spark, root).collect()}
    served = q.serve_scorecard_requests(spark, root).collect()
    assert len(served) == len(resolved)
    for r in served:
        assert r["id"] == resolved[r["request_id"]]
        h = heads.get(r["id"])
        want = (h["result_by"], h["toss_line"], h["first_score"], h["second_score"]) if h else (None,) * 4
        assert (r["result_by"], r["toss_line"], r["first_score"], r["second_score"]) == want


def test_person_resolution_covers_every_name(spark, root, deliveries):
    got = {(r["id"], r["name"]): r for r in q.person_resolution(spark, root).collect()}
    squads = {(r["id"], r["player_name"]) for r in q.squads(spark, root).collect()}
    names = set(squads)
    for d in deliveries:
        for c in ("batter", "non_striker", "bowler"):
            if d[c] is not None:
                names.add((d["id"], d[c]))
    assert set(got) == names
    register = {r["person_id"] for r in Archive(spark, root).people.collect()}
    for key, r in got.items():
        assert r["in_squad"] == (key in squads)
        assert r["in_register"] == (r["person_id"] in register)


def test_scorecard_page_is_the_pages_of_the_resolved_match(spark, root):
    selections = {(m["year"], m["name"], m["team1"], m["team2"]): m["id"] for m in q.find_match(spark, root).collect()}
    pages = defaultdict(list)
    for p in q.match_scorecard(spark, root).collect():
        pages[p["id"]].append(str(p))
    (year, name, t1, t2), mid = sorted(selections.items())[0]
    got = sorted(map(str, q.scorecard_page(spark, root, year, name, t1, t2).collect()))
    assert got == sorted(pages[mid]) and got
    reversed_id = selections.get((year, name, t2, t1))
    got_rev = sorted(map(str, q.scorecard_page(spark, root, year, name, t2, t1).collect()))
    assert got_rev == (sorted(pages[reversed_id]) if reversed_id else [])
    assert q.scorecard_page(spark, root, year, None, t1, t2).count() == 0
