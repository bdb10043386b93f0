"""The arrival log itself: bad uploads, snapshots, re-deliveries and late files.

These reports read the stage table ``match_files`` directly. Bodies are large,
so every report reduces each arrival to a few compact columns (readability,
revision, a fingerprint of its parsed value, per-innings totals) inside the
scan, before any shuffle; only those columns travel between tasks. Identical
repeated log rows reduce to identical compact rows and are merged by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.functions.ids import iso_date, match_id
from creasebook.sources import stage as stg

_KINDS = [
    ("OBJECT", "object"), ("ARRAY", "array"), ("STRING", "text"), ("BOOLEAN", "boolean"), ("VOID", "null"),
]


def body_fingerprint(body: Column) -> Column:
    """SHA-256 of the body's canonical JSON (keys sorted, white space dropped); NULL if not JSON.

    Parsed as a variant, so ``1`` and ``"1"`` differ and key order does not matter.
    """
    return F.sha2(F.to_json(F.try_parse_json(body)), 256)


def first_revision(body: Column) -> Column:
    """``meta.revision`` of the body's first document, as an integer; NULL if absent or not readable."""
    parsed = stg.parse_documents(body, "meta struct<revision:bigint>")
    return F.get(parsed["d"], 0)["meta"]["revision"]


def document_count(body: Column) -> Column:
    """1 for an object, the element count for an array."""
    return F.size(stg.parse_documents(body, "_count_probe string")["d"]).cast("int")


def arrivals_summary(stage: DataFrame) -> DataFrame:
    """One compact row per log row: ``path, landed_at, reason, readable``."""
    reason = stg.unreadable_reason(F.col("body"))
    return stage.select("path", "landed_at", reason.alias("reason")).withColumn("readable", F.col("reason").isNull())


def quarantine_bad_files(stage: DataFrame) -> DataFrame:
    """Every distinct unreadable arrival, whether a later readable one replaced it, and whether it is current.

    The readability of each row is decided in the scan. Repeated log rows are
    merged by an aggregate on (path, landed_at) whose partial step runs
    before the shuffle, so even a group of copies holding a large share of
    the log reduces to one row per task; the per-path window then sees one
    compact row per arrival. The newest arrival of each path is another
    partial aggregate, joined back to the unreadable arrivals only (a join,
    unlike a window, can be split by adaptive execution if one path has a
    great many versions).
    """
    distinct = arrivals_summary(stage).groupBy("path", "landed_at").agg(
        F.min("reason").alias("reason"), F.max("readable").alias("readable")
    )
    newest = distinct.groupBy("path").agg(
        F.max("landed_at").alias("_newest"),
        F.max(F.when(F.col("readable"), F.col("landed_at"))).alias("_newest_readable"),
    )
    flagged = distinct.filter(~F.col("readable")).join(newest, "path")
    return flagged.select(
        "path", "landed_at", "reason",
        F.coalesce(F.col("_newest_readable") > F.col("landed_at"), F.lit(False)).alias("superseded"),
        (F.col("landed_at") == F.col("_newest")).alias("is_current"),
    )


def current_stage_files(stage: DataFrame, as_of=None) -> DataFrame:
    """Each path's newest arrival up to ``as_of``: size, readability, document count and revision."""
    current = stg.current_files(stage, as_of)
    readable = stg.unreadable_reason(F.col("body")).isNull()
    return current.select(
        "path", match_id(F.col("path")).alias("id"), "landed_at",
        F.col("arrivals").cast("long").alias("arrivals"),
        F.octet_length("body").cast("long").alias("size_bytes"),
        readable.alias("readable"),
        F.when(readable, document_count(F.col("body"))).alias("documents"),
        F.when(readable, first_revision(F.col("body"))).alias("revision"),
    )


def revision_history(stage: DataFrame) -> DataFrame:
    """Paths that landed at two or more distinct times: versions, revisions and whether content changed."""
    rows = stage.select(
        "path", "landed_at",
        stg.unreadable_reason(F.col("body")).isNull().alias("readable"),
        first_revision(F.col("body")).alias("revision"),
        body_fingerprint(F.col("body")).alias("fp"),
    )
    readable_at = F.when(F.col("readable"), F.col("landed_at"))
    per_path = rows.groupBy("path").agg(
        F.count_distinct("landed_at").alias("arrivals"),
        F.count_distinct(readable_at).alias("readable_arrivals"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min_by(F.struct("revision"), readable_at).alias("_first"),
        F.max_by(F.struct("revision"), readable_at).alias("_last"),
        F.count_distinct(F.when(F.col("readable"), F.col("fp"))).alias("_versions"),
    )
    return per_path.filter(F.col("arrivals") >= 2).select(
        "path", "arrivals", "readable_arrivals", "first_landed", "last_landed",
        F.col("_first.revision").alias("first_revision"),
        F.col("_last.revision").alias("last_revision"),
        (F.col("_versions") > 1).alias("changed"),
    )


def late_arrivals(docs: DataFrame, days: int = 30) -> DataFrame:
    """Documents whose file landed more than ``days`` after the first match date.

    ``docs`` holds documents of the readable current files with ``path, doc_no,
    id, landed_at, meta, info``.
    """
    played = iso_date(F.get(F.col("info.dates"), 0))
    lagged = docs.select(
        "path", "doc_no", "id", played.alias("played"), F.col("meta.created").alias("created"), "landed_at",
        F.datediff(F.to_date("landed_at"), played).alias("lag_days"),
    )
    return lagged.filter(F.col("played").isNotNull() & (F.col("lag_days") > F.lit(days)))


def innings_totals_in_body(body: Column) -> Column:
    """Per-innings totals of a body's documents, computed inside the row.

    An array of ``struct<doc_no, innings_no, team, runs, wickets>`` over the
    first two innings of each document: runs is the sum of ``total`` (NULL when
    every total is NULL), wickets the deliveries with a wicket.
    """
    parsed = stg.parse_documents(body, "innings array<struct<team:string,overs:array<struct<deliveries:"
                                       "array<struct<runs:struct<total:int>,wickets:string>>>>>>")

    def balls_of(inn):
        return F.flatten(F.transform(F.coalesce(inn["overs"], F.array()), lambda o: F.coalesce(o["deliveries"], F.array())))

    def innings_row(inn, i, doc_no):
        balls = balls_of(inn)
        totals = F.filter(F.transform(balls, lambda d: d["runs"]["total"].cast("long")), lambda t: t.isNotNull())
        runs = F.when(F.size(totals) > 0, F.aggregate(totals, F.lit(0).cast("long"), lambda a, t: a + t))
        wickets = F.size(F.filter(balls, lambda d: d["wickets"].isNotNull())).cast("long")
        return F.struct(doc_no.alias("doc_no"), i.alias("innings_no"), inn["team"].alias("team"),
                        runs.alias("runs"), wickets.alias("wickets"))

    per_doc = F.transform(
        parsed["d"],
        lambda doc, doc_no: F.transform(
            F.slice(F.coalesce(doc["innings"], F.array()), 1, 2),
            lambda inn, i: F.when(F.size(balls_of(inn)) > 0, innings_row(inn, i, doc_no)),
        ),
    )
    return F.filter(F.flatten(per_doc), lambda row: row.isNotNull())


def revision_score_changes(stage: DataFrame) -> DataFrame:
    """Innings whose runs or wickets changed between a path's last two readable versions.

    Each arrival's innings totals are computed in the scan; only those compact
    rows are shuffled, then the last two readable versions of each path are
    compared with a full outer join on (path, team).
    """
    rows = stage.select(
        "path", "landed_at",
        stg.unreadable_reason(F.col("body")).isNull().alias("readable"),
        innings_totals_in_body(F.col("body")).alias("innings"),
    ).filter("readable")
    versions = rows.groupBy("path", "landed_at").agg(F.first("innings").alias("innings"))
    w = Window.partitionBy("path").orderBy(F.col("landed_at").desc())
    ranked = versions.select("path", "innings", F.row_number().over(w).alias("v"), F.count(F.lit(1)).over(Window.partitionBy("path")).alias("n"))
    last_two = ranked.filter((F.col("n") >= 2) & (F.col("v") <= 2))
    teams = last_two.select("path", "v", F.explode("innings").alias("i")).groupBy("path", "v", F.col("i.team").alias("team")).agg(
        F.sum("i.runs").alias("runs"), F.sum("i.wickets").alias("wickets")
    )
    new = teams.filter(F.col("v") == 1).select("path", "team", F.col("runs").alias("new_runs"), F.col("wickets").alias("new_wickets"))
    old = teams.filter(F.col("v") == 2).select("path", "team", F.col("runs").alias("old_runs"), F.col("wickets").alias("old_wickets"))
    paths = last_two.select("path").distinct()
    both = old.join(new, ["path", "team"], "full")
    changed = ~F.col("old_runs").eqNullSafe(F.col("new_runs")) | ~F.col("old_wickets").eqNullSafe(F.col("new_wickets"))
    return both.join(paths, "path", "left_semi").filter(changed).select(
        "path", "team", "old_runs", "new_runs", "old_wickets", "new_wickets"
    )


def duplicate_fingerprints(docs: DataFrame) -> DataFrame:
    """``path, doc_no, id, fingerprint`` for documents given as variants in column ``doc``."""
    return docs.select("path", "doc_no", "id", F.sha2(F.to_json("doc"), 256).alias("fingerprint"))


def _json_kind(schema_text: Column) -> Column:
    kind = F.lit("number")
    for prefix, name in reversed(_KINDS):
        kind = F.when(schema_text.startswith(prefix), F.lit(name)).otherwise(kind)
    return kind


def infer_stage_schema(docs: DataFrame) -> DataFrame:
    """Top-level keys of the documents, each with its JSON type and nullability.

    ``docs`` holds one row per document with the document as JSON text in
    ``doc``. Each key's kinds are aggregated map-side; nested keys are not
    reported.
    """
    # One row by construction (a global count), so it is broadcast to the keys.
    n_docs = docs.agg(F.count(F.lit(1)).alias("_docs")).withColumn("_one", F.lit(1))
    entries = docs.select(F.explode(F.from_json("doc", "map<string,variant>")).alias("column_name", "v"))
    kinds = entries.select("column_name", _json_kind(F.schema_of_variant("v")).alias("kind"))
    per_key = kinds.groupBy("column_name").agg(
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("_kinds"),
        F.count_if(F.col("kind") != "null").alias("_present"),
    ).withColumn("_one", F.lit(1))
    typed = per_key.join(F.broadcast(n_docs), "_one")
    return typed.select(
        "column_name",
        F.when(F.size("_kinds") == 0, F.lit("null")).when(F.size("_kinds") == 1, F.get("_kinds", 0)).otherwise(F.lit("variant")).alias("type"),
        (F.col("_present") < F.col("_docs")).alias("nullable"),
    )
