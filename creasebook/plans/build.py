"""Jobs that write the archive's tables: full rebuilds, partial builds and exports.

Tables are Parquet folders under one namespace folder. Every job first reads
and checks the whole stage and materialises what it will write as a reliable
checkpoint (in the session's checkpoint folder), so an unreadable current
file fails the job before any table is touched; only then are the tables
replaced, each with Spark's overwrite. The checkpoint also cuts the lineage:
the bodies are parsed once however many tables are derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.functions.ids import iso_year

NAMESPACE = "creasebook"


def namespace_root(spark: SparkSession, out: str | None = None) -> str:
    """The namespace folder: ``out`` when given, else a folder of the session's warehouse."""
    if out:
        return out.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/{NAMESPACE}.db"


def ensure_namespace(spark: SparkSession, root: str) -> None:
    """Create the catalog database for the namespace folder if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {NAMESPACE} LOCATION '{root}'")


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Use the cluster's checkpoint folder; only when none is set, one inside the namespace."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{root}/_checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` to the end and keep its rows in a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession, namespace_root(df.sparkSession))
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Replace table ``name`` under ``root`` with the rows of ``df``; returns its folder.

    A partitioned write is first rebalanced on the partition columns: adaptive
    execution then splits a large partition value over several tasks instead
    of writing it from one, and small tasks are merged, so files stay sized.
    ``sort_by`` orders rows within each file, so Parquet's row-group
    statistics let a lookup by those columns skip most of a file.
    """
    path = f"{root}/{name}"
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        writer_df = writer_df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}")


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written table, from the Parquet footers."""
    return spark.read.parquet(path).count()


def manifest(spark: SparkSession, counts: list[tuple], columns: str) -> DataFrame:
    """A small result relation listing what was written (one row per table)."""
    return spark.createDataFrame(counts, columns)


# ---- jobs -----------------------------------------------------------------


def load_match_archive(archive, out: str | None = None) -> DataFrame:
    """Write the raw match table (one row per current document) and return its rows."""
    spark = archive.spark
    root = namespace_root(spark, out)
    ensure_namespace(spark, root)
    raw = materialize(archive.raw_docs.select("path", "doc_no", "id", "meta", "info", "innings"))
    path = write_table(raw, root, "raw_match_archive")
    return spark.read.parquet(path)


MATCH_TABLES = ["match_events", "match_officials", "match_outcomes", "match_players", "match_toss", "match_info", "squads"]


def match_tables(staged: DataFrame) -> dict[str, DataFrame]:
    from creasebook.operators import normalize as norm

    players = norm.match_players(staged)
    return {
        "match_events": norm.match_events(staged),
        "match_officials": norm.match_officials(staged),
        "match_outcomes": norm.match_outcomes(staged),
        "match_players": players,
        "match_toss": norm.match_toss(staged),
        "match_info": norm.match_info(staged),
        "squads": norm.squads(players),
    }


def build_match_tables(archive, out: str | None = None) -> DataFrame:
    """Write the seven per-match tables from one checked parse; returns ``table_name, row_count``."""
    spark = archive.spark
    root = namespace_root(spark, out)
    ensure_namespace(spark, root)
    staged = materialize(archive.staged)
    counts = []
    for name, df in match_tables(staged).items():
        counts.append((name, row_count(spark, write_table(df, root, name))))
    return manifest(spark, counts, "table_name string, row_count bigint")


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", iso_year(F.col("meta_date")))


def build_deliveries_table(archive, out: str | None = None) -> DataFrame:
    """Write the delivery fact table partitioned by creation year; returns rows per year written."""
    spark = archive.spark
    root = namespace_root(spark, out)
    ensure_namespace(spark, root)
    facts = materialize(with_year(archive.deliveries))
    path = write_table(facts, root, "deliveries", ["year"], sort_by=["id", "team"])
    written = spark.read.parquet(path)
    return written.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("row_count"))


FIGURE_TABLES = ["batting_score", "bowling_score", "dismissals"]


def build_figures_tables(archive, out: str | None = None) -> DataFrame:
    """Write batting, bowling and dismissal tables from one checked delivery relation."""
    from creasebook.operators import batting as bat
    from creasebook.operators import bowling as bowl

    spark = archive.spark
    root = namespace_root(spark, out)
    ensure_namespace(spark, root)
    facts = materialize(archive.deliveries)
    tables = {
        "batting_score": bat.batting_score(facts),
        "bowling_score": bowl.bowling_score(facts),
        "dismissals": bat.dismissals(facts),
    }
    counts = [(name, row_count(spark, write_table(df, root, name))) for name, df in tables.items()]
    return manifest(spark, counts, "table_name string, row_count bigint")


def rebuild_archive(archive, out: str | None = None) -> DataFrame:
    """Store all tables and views anew and open them in this session; returns ``relation, kind, row_count``.

    The raw documents are checked and checkpointed once; the typed sections are parsed from the checkpointed JSON
    text, not from the bodies again.
    """
    from creasebook.plans import stored

    root = namespace_root(archive.spark, out)
    ensure_namespace(archive.spark, root)
    stored.store_archive(archive.raw_docs, root)
    return stored.relation_sizes(archive.spark, root)


def export_scorecards(scorecard: DataFrame, folder: str) -> DataFrame:
    """Write every innings' scorecard page, partitioned by creation year, and read it back.

    ``scorecard`` is the match_scorecard relation with a ``meta_date`` column
    to derive the year from.
    """
    pages = materialize(with_year(scorecard).drop("meta_date").withColumn("year", F.col("year").cast("int")))
    writer = pages.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("year").parquet(folder)
    return pages.sparkSession.read.schema(pages.schema).parquet(folder)
