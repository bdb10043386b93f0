"""Which documents describe the same match, and which of them to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_matches(docs: DataFrame) -> DataFrame:
    """One row per document: its copies, whether it is kept, and which document is kept for its match.

    `docs` holds path, doc_no, id, landed_at, and the meta and info sections. Documents match when they agree in day,
    venue, gender, both teams in any order, and the match numbers; a missing number equals a missing one. A document
    that lacks any of the others is a match of its own. The highest revision is kept, then the latest to land, then
    the lowest path, then the first of its file. Copies are counted and ranked in partial aggregates, so a match that
    landed very often is no burden to any task.
    """
    i = F.col("info")
    day, teams = F.get(i["dates"], 0), F.sort_array(F.array(F.get(i["teams"], 0), F.get(i["teams"], 1)))
    known = day.isNotNull() & i["venue"].isNotNull() & i["gender"].isNotNull() & ~F.exists(teams, lambda t: t.isNull())
    same = F.struct(day, i["venue"], i["gender"], teams, i["event"]["match_number"], i["match_type_number"])
    alone = F.struct("path", "doc_no")
    revision = F.col("meta.revision")
    rows = docs.select(
        "path", "doc_no", "id",
        F.when(known, F.to_json(same)).otherwise(F.concat(F.lit("alone "), F.to_json(alone))).alias("match"),
        F.struct(revision.isNull(), -revision, -F.unix_micros("landed_at"), F.col("path").alias("path"), F.col("doc_no").alias("doc_no")).alias("rank"),
    )
    best = rows.groupBy("match").agg(F.count(F.lit(1)).alias("copies"), F.min("rank").alias("best"))
    kept = (F.col("path") == F.col("best.path")) & (F.col("doc_no") == F.col("best.doc_no"))
    return rows.join(best, "match").select(
        "path", "doc_no", "id", "copies", kept.alias("kept"), F.col("best.path").alias("kept_path"), F.col("best.doc_no").alias("kept_doc_no")
    )
