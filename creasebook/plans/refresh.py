"""Incremental refresh: bring stage-built tables from one time up to a later one.

The refreshed tables (deliveries, match_info, squads) are stored by generations. A refresh reads only the
arrivals landed in ``(t0, t1]`` (a filter that reaches the Parquet scan), takes each such path's newest
readable version, and adds its rows as a new generation. Rows stored before are neither read nor written.
Applying the same window twice gives the same tables.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creasebook import schema
from creasebook.operators import normalize as norm
from creasebook.plans import generations
from creasebook.plans.build import ensure_namespace, materialize, namespace_root
from creasebook.sources import stage as stg

_KEEP = ["path"]


def stage_as_of(stage: DataFrame, t) -> DataFrame:
    """Each path's newest readable arrival with ``landed_at <= t``; paths with none are absent."""
    return stg.current_files(stage, as_of=t, readable_only=True)


def tables_from_files(files: DataFrame) -> dict[str, DataFrame]:
    """The three tables over readable files (``path, body``), each row with its path.

    The match details that two of the tables share are read once and kept.
    """
    files = files.select("path", "body")
    docs = stg.readable_documents(files, f"meta {schema.META}, innings {schema.INNINGS}")
    staged = materialize(norm.staged_info(stg.readable_documents(files, f"meta {schema.META}, info {schema.INFO}"), keep=_KEEP))
    return {
        "deliveries": norm.deliveries(docs, keep=_KEEP),
        "match_info": staged.select(*_KEEP, *norm.MATCH_INFO_COLUMNS),
        "squads": norm.squads(norm.match_players(staged, keep=_KEEP), keep=_KEEP),
    }


def build_as_of(spark: SparkSession, stage: DataFrame, t0, root: str) -> None:
    """Write the three tables from the stage as of ``t0``, replacing what was in force."""
    files = materialize(stage_as_of(stage, t0).select("path", "landed_at", "body"))
    generations.write_generation(files, tables_from_files(files), root, rebuild=True)


def apply_window(spark: SparkSession, stage: DataFrame, t0, t1, root: str) -> None:
    """Apply the arrivals landed in ``(t0, t1]`` to the tables under ``root``.

    A changed path is one with a readable arrival in the window; its rows are
    replaced by those of its newest such arrival (unreadable arrivals are
    skipped, so they leave the earlier version in force).
    """
    in_window = (F.col("landed_at") > F.lit(t0).cast("timestamp")) & (F.col("landed_at") <= F.lit(t1).cast("timestamp"))
    changed = materialize(stg.current_files(stage.filter(in_window), readable_only=True).select("path", "landed_at", "body"))
    generations.write_generation(changed, tables_from_files(changed), root)


def default_window(stage: DataFrame):
    """``(t0, t1)``: the time by which nine in ten arrivals had landed, and the newest arrival."""
    row = stage.agg(F.percentile_approx("landed_at", 0.9).alias("t0"), F.max("landed_at").alias("t1")).collect()[0]
    return row["t0"], row["t1"]


def incremental_refresh(spark: SparkSession, root: str, t0=None, t1=None, out: str | None = None) -> DataFrame:
    """Build the tables as of ``t0`` under ``out``, apply ``(t0, t1]``, and return the deliveries."""
    stage = stg.read_stage(spark, root)
    if t0 is None or t1 is None:
        d0, d1 = default_window(stage)
        t0 = d0 if t0 is None else t0
        t1 = d1 if t1 is None else t1
    target = namespace_root(spark, out) + "/refresh"
    ensure_namespace(spark, namespace_root(spark, out))
    build_as_of(spark, stage, t0, target)
    apply_window(spark, stage, t0, t1, target)
    return read_refreshed(spark, target, "deliveries")


def _columns(spark: SparkSession) -> dict[str, StructType]:
    """The columns of each refreshed table."""
    empty = tables_from_files(spark.createDataFrame([], "path string, body string"))
    return {name: df.drop("path").schema for name, df in empty.items()}


def read_refreshed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A refreshed table without its storage columns."""
    shape = _columns(spark)[name]
    return generations.read_in_force(spark, root, name, shape.toDDL()).select(shape.names)


def merge_refreshes(spark: SparkSession, root: str) -> None:
    """Merge what all refreshes so far left in the tables."""
    generations.compact(spark, root, {name: shape.toDDL() for name, shape in _columns(spark).items()})


def compact_archive(spark: SparkSession, stage: DataFrame, times: list, root: str) -> DataFrame:
    """Build the tables as of the first of `times`, refresh them to each later one (None: no limit), and merge them.

    Returns relation, row_count and replaced_rows, the rows of all file versions that were in force at one of the times
    but are not at the last.
    """
    last = F.lit("9999-12-31").cast("timestamp")
    ends = [last if t is None else F.lit(t).cast("timestamp") for t in times]
    build_as_of(spark, stage, ends[0], root)
    for t0, t1 in pairwise(ends):
        apply_window(spark, stage, t0, t1, root)
    merge_refreshes(spark, root)

    # Which versions were ever in force follows from their times alone, so bodies are checked once, whatever the number of times.
    readable = stage.where(stg.unreadable_reason(F.col("body")).isNull())
    in_force = [F.max(F.when(F.col("landed_at") <= t, F.col("landed_at"))) for t in ends]
    versions = readable.groupBy("path").agg(F.array_distinct(F.array(*in_force)).alias("ever"), in_force[-1].alias("last"))
    versions = versions.select("path", F.explode("ever").alias("landed_at"), "last").where("landed_at != last").drop("last")
    replaced = stg.distinct_arrivals(stage.join(materialize(versions), ["path", "landed_at"], "left_semi"))
    replaced = tables_from_files(materialize(replaced.select(F.concat_ws("/", "path", "landed_at").alias("path"), "body")))
    rows = [(name, read_refreshed(spark, root, name).count(), df.count()) for name, df in replaced.items()]
    return spark.createDataFrame(rows, "relation string, row_count bigint, replaced_rows bigint")
