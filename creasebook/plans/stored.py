"""The stored archive: 14 tables and 12 views that outlive the session that built them.

Every build writes its tables to a folder of its own. Its entry in the archive's catalog is written last, as one
file: the relations' names, where each table lies, and the SQL of each view. The newest entry is in force. A build
that stops part-way is thus never seen, readers keep the build they opened, and a session that knows only the
archive's folder can read every relation by name.
"""

from __future__ import annotations

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook import schema
from creasebook.operators import batting as bat
from creasebook.operators import bowling as bowl
from creasebook.operators import normalize as norm
from creasebook.plans.archive_views import VIEWS
from creasebook.plans.build import match_tables, materialize, with_year, write_table

CATALOG = "build long, position int, relation string, kind string, definition string"


def store_archive(raw_docs: DataFrame, root: str) -> None:
    """Write all tables from raw documents (id, meta, info, innings) and put the new build in force."""
    spark = raw_docs.sparkSession
    build, folder = time.time_ns(), f"builds/{uuid4()}"
    raw = materialize(raw_docs)
    typed = raw.select(
        "id", "meta", F.from_json("info", schema.INFO).alias("info"), F.from_json("innings", schema.INNINGS).alias("innings")
    )

    def write(name: str, df: DataFrame, *layout) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{root}/{folder}", name, *layout))

    tables = {
        "raw_matches": write("raw_matches", norm.raw_matches(raw)),
        "raw_info": write("raw_info", norm.raw_info(raw)),
        "raw_innings": write("raw_innings", norm.raw_innings(raw)),
        "staged_info": write("staged_info", norm.staged_info(typed)),
        "deliveries": write("deliveries", with_year(norm.deliveries(typed)), ["year"], ["id", "team"]),
    }
    dimensions = match_tables(tables["staged_info"])
    tables |= {name: write(name, df) for name, df in dimensions.items() if name not in VIEWS}
    facts = tables["deliveries"]
    tables["batting_score"] = write("batting_score", bat.batting_score(facts))
    tables["bowling_score"] = write("bowling_score", bowl.bowling_score(facts))
    tables["dismissals"] = write("dismissals", bat.dismissals(facts))

    entries = [(name, "table", f"{folder}/{name}") for name in tables] + [(name, "view", sql) for name, sql in VIEWS.items()]
    rows = [(build, position, *entry) for position, entry in enumerate(entries)]
    spark.createDataFrame(rows, CATALOG).coalesce(1).write.mode("append").parquet(f"{root}/catalog")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The relations in force, in the order in which they build on each other."""
    entries = spark.read.schema(CATALOG).parquet(f"{root}/catalog")
    newest = entries.agg(F.max("build").alias("build"))
    return entries.join(F.broadcast(newest), "build").orderBy("position")


def read_stored(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Tables of the build in force, all of the same build."""
    places = {r["relation"]: r["definition"] for r in catalog(spark, root).where("kind = 'table'").collect()}
    return [_table(spark, root, name, places[name]) for name in names]


def _table(spark: SparkSession, root: str, name: str, place: str) -> DataFrame:
    table = spark.read.parquet(f"{root}/{place}")
    return table.withColumn("year", F.col("year").cast("int")) if name == "deliveries" else table


def open_archive(spark: SparkSession, root: str) -> dict[str, str]:
    """Make every stored relation readable by name in this session; returns their kinds, 'table' or 'view'."""
    entries = catalog(spark, root).collect()
    for entry in entries:
        name = entry["relation"]
        if entry["kind"] == "table":
            table = _table(spark, root, name, entry["definition"])
            (table.select(*schema.DELIVERY_COLUMNS) if name == "deliveries" else table).createOrReplaceTempView(name)
        else:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {entry['definition']}")
    return {entry["relation"]: entry["kind"] for entry in entries}


def relation_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Open the archive and count the rows of every relation by name: relation, kind, row_count."""
    kinds = open_archive(spark, root)
    rows = [(name, kind, spark.table(name).count()) for name, kind in kinds.items()]
    return spark.createDataFrame(rows, "relation string, kind string, row_count bigint")
