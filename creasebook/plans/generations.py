"""Tables that grow by generations, so that no write touches rows already stored.

Each generation holds the rows of the files it brought, in a new folder of its own in every table. Its entry in
``versions`` is written last and puts those rows in force: of each path, the rows of its newest version count. A
write that stops part-way therefore changes nothing, and neither does one that is done again. A refresh writes as
much as has changed, however large the tables are.

A rebuild starts a new epoch, and only the newest epoch counts. So the tables of the old epoch stay in force until
the first generation of the new one is complete. :func:`compact` uses this to merge what many refreshes left.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "path string, landed_at timestamp"
_STORED = f"{VERSIONS}, epoch long, generation long"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(f"{root}/versions")


def _epoch(spark: SparkSession, root: str) -> int:
    """The epoch in force; 0 before the first write."""
    # The folder is made by an empty append, which adds no rows.
    spark.createDataFrame([], _STORED).write.mode("append").partitionBy("epoch", "generation").parquet(f"{root}/versions")
    return _versions(spark, root).agg(F.max("epoch")).first()[0] or 0


def write_generation(files: DataFrame, tables: dict[str, DataFrame], root: str, rebuild: bool = False) -> None:
    """Store the rows of ``files`` (one row per path) and put them in force; with ``rebuild``, them alone.

    The tables' rows carry their ``path``.
    """
    epoch, generation = _epoch(files.sparkSession, root) + rebuild, time.time_ns()
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}/generation={generation}")
    files.select("path", "landed_at").write.parquet(f"{root}/versions/epoch={epoch}/generation={generation}")


def _in_force(spark: SparkSession, root: str) -> DataFrame:
    """Each path's newest version in the newest epoch: path, landed_at, generation."""
    versions = _versions(spark, root)
    versions = versions.join(F.broadcast(versions.agg(F.max("epoch").alias("epoch"))), "epoch")
    return versions.groupBy("path").agg(F.max(F.struct("landed_at", "generation")).alias("v")).select("path", "v.*")


def _rows_in_force(spark: SparkSession, root: str, name: str, ddl: str) -> DataFrame:
    rows = spark.read.schema(f"{ddl}, path string, generation long").parquet(f"{root}/{name}")
    return rows.join(_in_force(spark, root), ["path", "generation"], "left_semi").drop("generation")


def read_in_force(spark: SparkSession, root: str, name: str, ddl: str) -> DataFrame:
    """The rows in force of table ``name``, whose columns are ``ddl`` and ``path``."""
    return _rows_in_force(spark, root, name, ddl).drop("path")


def compact(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    """Merge the rows in force of all ``tables`` (names and columns) into one generation, which then stands alone.

    Rows are spread so that files come out in Spark's advised size, so their number follows the table's size. Readers
    find the same rows before, during and after the merge.
    """
    merged = {name: _rows_in_force(spark, root, name, ddl).hint("rebalance") for name, ddl in tables.items()}
    write_generation(_in_force(spark, root).hint("rebalance"), merged, root, rebuild=True)
