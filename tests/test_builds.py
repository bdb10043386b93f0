"""Written tables, refreshes and the streaming ingest give the same rows as the queries."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creasebook import queries as q
from creasebook import schema
from creasebook.operators import normalize as norm
from creasebook.plans import refresh, stored
from creasebook.plans.build import materialize
from creasebook.sources import files as match_folder
from creasebook.sources import stage as stg
from creasebook.streaming import ingest
from tests.conftest import write_stage


def bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(str(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def newest_readable_deliveries(spark, root, t=None):
    files = stg.current_files(stg.read_stage(spark, root), as_of=t, readable_only=True)
    return norm.deliveries(stg.documents(files.select("path", "body"), schema.TYPED_DOCUMENT, strict=False))


def test_build_match_tables(spark, small, scratch):
    manifest = {r["table_name"]: r["row_count"] for r in q.build_match_tables(spark, small, out=scratch).collect()}
    assert manifest["squads"] == q.squads(spark, small).count()
    assert manifest["match_info"] == q.match_info(spark, small).count()
    again = {r["table_name"]: r["row_count"] for r in q.build_match_tables(spark, small, out=scratch).collect()}
    assert again == manifest
    assert bag(spark.read.parquet(f"{scratch}/match_events")) == bag(q.match_events(spark, small))


def test_build_deliveries_table(spark, small, scratch):
    per_year = q.build_deliveries_table(spark, small, out=scratch).collect()
    assert sum(r["row_count"] for r in per_year) == q.deliveries(spark, small).count()
    written = spark.read.parquet(f"{scratch}/deliveries")
    assert bag(written.drop("year")) == bag(q.deliveries(spark, small))


def test_rebuild_archive_twice(spark, small, scratch):
    first = {r["relation"]: (r["kind"], r["row_count"]) for r in q.rebuild_archive(spark, small, out=scratch).collect()}
    assert len(first) == 26 and sum(k == "table" for k, _ in first.values()) == 14
    assert first["fall_of_wickets"] == ("view", q.fall_of_wickets(spark, small).count())
    second = {r["relation"]: (r["kind"], r["row_count"]) for r in q.rebuild_archive(spark, small, out=scratch).collect()}
    assert second == first


def test_export_scorecards(spark, small, scratch):
    folder = os.path.join(scratch, "pages")
    got = q.export_scorecards(spark, small, folder=folder)
    assert got.count() == q.match_scorecard(spark, small).count()
    assert "year" in got.columns and os.path.isdir(folder)


def test_incremental_refresh_equals_full_build(spark, small, scratch):
    stage = stg.read_stage(spark, small)
    t0, t1 = refresh.default_window(stage)
    first = bag(q.incremental_refresh(spark, small, t0=t0, t1=t1, out=scratch))
    assert first == bag(newest_readable_deliveries(spark, small, t1))
    root = f"{scratch}/refresh"
    refresh.apply_window(spark, stage, t0, t1, root)
    assert bag(refresh.read_refreshed(spark, root, "deliveries")) == first
    info = refresh.read_refreshed(spark, root, "match_info")
    files = stg.current_files(stage, as_of=t1, readable_only=True).select("path", "body")
    expected = norm.match_info(norm.staged_info(stg.documents(files, schema.TYPED_DOCUMENT, strict=False)))
    assert bag(info) == bag(expected)


def test_reopened_archive_holds_every_relation(spark, small, scratch):
    q.rebuild_archive(spark, small, out=scratch)
    later = spark.newSession()
    kinds = stored.open_archive(later, scratch)
    assert sorted(Counter(kinds.values()).items()) == [("table", 14), ("view", 12)]
    for name in kinds:
        found, expected = later.table(name.upper()), getattr(q, name)(spark, small)
        assert found.columns == expected.columns, name
        assert bag(found) == bag(expected), name


def test_stopped_rebuild_leaves_the_stored_archive(spark, small, scratch, monkeypatch):
    q.rebuild_archive(spark, small, out=scratch)
    before = bag(stored.relation_sizes(spark, scratch))
    monkeypatch.setattr(stored.bowl, "bowling_score", lambda facts: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        q.rebuild_archive(spark, small, out=scratch)
    assert bag(stored.relation_sizes(spark, scratch)) == before


@pytest.mark.parametrize("repeated", [True, False])
def test_stopped_refresh_or_rebuild_loses_nothing(spark, small, scratch, monkeypatch, repeated):
    stage = stg.read_stage(spark, small)
    t0, t1 = refresh.default_window(stage)
    q.incremental_refresh(spark, small, t0=t0, t1=t1, out=scratch)
    root = f"{scratch}/refresh"
    before = {name: bag(refresh.read_refreshed(spark, root, name)) for name in ("deliveries", "match_info", "squads")}
    tables = refresh.tables_from_files

    def stopped(files):
        found = tables(files)
        return found | {"squads": found["squads"].withColumn("stop", F.raise_error(F.lit("stopped")).cast("string"))}

    monkeypatch.setattr(refresh, "tables_from_files", stopped)
    with pytest.raises(Exception, match="stopped"):
        refresh.apply_window(spark, stage, t0, t1, root) if repeated else refresh.build_as_of(spark, stage, t0, root)
    monkeypatch.setattr(refresh, "tables_from_files", tables)
    assert {name: bag(refresh.read_refreshed(spark, root, name)) for name in before} == before
    refresh.merge_refreshes(spark, root)
    assert {name: bag(refresh.read_refreshed(spark, root, name)) for name in before} == before


def test_replaced_rows_are_counted_without_the_stage_of_each_time(spark, scratch, monkeypatch):
    calls, whole = [], refresh.stage_as_of
    monkeypatch.setattr(refresh, "stage_as_of", lambda *args: calls.append(args) or whole(*args))
    folder = write_stage(spark, scratch, [("1.json", "2020-01-01", "{}"), ("1.json", "2020-03-01", "{}")])
    q.compact_archive(spark, folder, ["2020-02-01", "2020-04-01", None], out=f"{scratch}/out")
    assert len(calls) == 1


def test_compacted_archive_counts_replaced_rows(spark, scratch):
    # A made-up match lands, is corrected to two balls, and a second one joins it.
    ball = {"batter": "a", "bowler": "b", "runs": {"batter": 1, "extras": 0, "total": 1}}

    def match(balls):
        return {"info": {"teams": ["A", "B"], "players": {"A": ["a"]}}, "innings": [{"team": "A", "overs": [{"over": 0, "deliveries": [ball] * balls}]}]}

    folder = write_stage(spark, scratch, [
        ("1.json", "2020-01-01", match(1)), ("1.json", "2021-01-01", match(2)), ("1.json", "2021-06-01", "{broken"), ("2.json", "2021-02-01", match(3)),
    ])
    got = q.compact_archive(spark, folder, ["2020-06-01", "2021-01-15", None], out=f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == [("deliveries", 5, 1), ("match_info", 2, 1), ("squads", 2, 1)]


def test_stored_pages_equal_the_pages_of_the_stage(spark, small, scratch):
    got = q.stored_scorecard_pages(spark, small, out=scratch)
    resolved = q.resolve_scorecard_requests(spark, small).filter("found")
    counts = resolved.groupBy("year", "event_name", "team1", "team2", "id").agg(F.count("*").alias("requests"))
    expected = counts.join(q.match_scorecard(spark, small), "id").select(got.columns)
    assert got.count() > 0 and bag(got) == bag(expected)


def land(spark, root, landing, lo=None, hi=None):
    log = stg.read_stage(spark, root)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("landed_at") > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("landed_at") <= F.lit(hi))
    log.filter(cond).coalesce(1).write.mode("append").parquet(landing)


def test_stream_restart_gives_the_batch_result(spark, small, scratch):
    stage = stg.read_stage(spark, small)
    mid, _ = refresh.default_window(stage)
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    land(spark, small, landing, hi=mid)
    ingest.run_until_caught_up(spark, landing, state, ckpt)
    land(spark, small, landing, lo=mid)
    land(spark, small, landing, lo=mid)  # the same arrivals land again: no further effect
    ingest.run_until_caught_up(spark, landing, state, ckpt)
    expected = newest_readable_deliveries(spark, small)
    assert bag(ingest.delivery_table(spark, state)) == bag(expected)
    live = ingest.innings_table(spark, state)
    from creasebook.operators import innings as inn

    want = inn.innings_score(expected).join(inn.innings_totals(expected).select("id", "team", "runs", "wickets"), ["id", "team"])
    assert bag(live.select("id", "team", "runs", "wickets", "sc_wicket", "over_status")) == bag(
        want.select("id", "team", "runs", "wickets", "sc_wicket", "over_status")
    )


def test_stream_keeps_no_copy_of_file_texts(spark, small, scratch, monkeypatch):
    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    land(spark, small, landing)
    kept = []
    monkeypatch.setattr(ingest, "materialize", lambda df: kept.append(df.columns) or materialize(df))
    ingest.run_until_caught_up(spark, landing, state, ckpt)
    assert kept and not any("body" in columns for columns in kept)


@pytest.mark.parametrize("innings", [True, False])
def test_stream_stopped_during_a_write_loses_nothing(spark, small, scratch, monkeypatch, innings):
    # A made-up match lands after the others; the job stops while it writes that batch.
    from creasebook.plans import generations

    landing, state, ckpt = (os.path.join(scratch, n) for n in ("landing", "state", "ckpt"))
    land(spark, small, landing)
    ingest.run_until_caught_up(spark, landing, state, ckpt)
    before = bag(ingest.delivery_table(spark, state))
    ball = '{"batter": "a", "bowler": "b", "runs": {"batter": 1, "extras": 0, "total": 1}}'
    body = '{"innings": [{"team": "A", "overs": [{"over": 0, "deliveries": [%s]}]}]}' % ball if innings else "{}"
    late = spark.sql(f"SELECT 'late.json' AS path, timestamp'2030-01-01' AS landed_at, '{body}' AS body")
    late.write.mode("append").parquet(landing)
    write = generations.write_generation

    def stopped(files, tables, root, rebuild=False):
        tables["deliveries"].write.parquet(f"{root}/deliveries/generation=1")
        raise RuntimeError("stopped")

    monkeypatch.setattr(generations, "write_generation", stopped)
    with pytest.raises(Exception, match="stopped"):
        ingest.run_until_caught_up(spark, landing, state, ckpt)
    assert bag(ingest.delivery_table(spark, state)) == before
    monkeypatch.setattr(generations, "write_generation", write)
    ingest.run_until_caught_up(spark, landing, state, ckpt)
    assert ingest.delivery_table(spark, state).count() == sum(before.values()) + innings


def test_read_matches_folder(spark, scratch):
    # Made-up files: a pretty-printed object, an array of two, and names with a space, a plus and a sub-folder.
    os.makedirs(os.path.join(scratch, "m", "sub"))
    with open(os.path.join(scratch, "m", "a b+c.json"), "w") as fh:
        fh.write('{\n  "meta": {"created": "2020-01-01", "revision": 3},\n  "info": {"season": 2020}\n}')
    with open(os.path.join(scratch, "m", "sub", "7.json"), "w") as fh:
        fh.write('[{"meta": {"created": "x"}, "innings": []}, {"info": {"k": "v"}}]')
    got = sorted((r["file_path"], r["meta"]["created"] if r["meta"] else "") for r in
                 match_folder.read_matches(spark, os.path.join(scratch, "m")).collect())
    assert got == [("a b+c.json", "2020-01-01"), ("sub/7.json", ""), ("sub/7.json", "x")]


def test_page_from_rebuilt_tables_equals_page_from_stage(spark, small, scratch):
    from creasebook.plans import pages

    q.rebuild_archive(spark, small, out=scratch)
    selections = sorted((m["year"], m["name"], m["team1"], m["team2"]) for m in q.find_match(spark, small).collect())
    for year, name, t1, t2 in selections[:3]:
        from_tables = pages.scorecard_page_from_tables(spark, scratch, year, name, t1, t2)
        assert bag(from_tables) == bag(q.scorecard_page(spark, small, year, name, t1, t2))
        assert from_tables.count() > 0
    assert pages.scorecard_page_from_tables(spark, scratch, 1900, "none", "a", "b").count() == 0
