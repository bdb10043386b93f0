"""A folder of JSON match files, one per match (or an array of matches), in sub-folders if need be.

Files are read whole and pass the same strict check as the arrival log, so anything but one JSON document or an
array of documents fails the read instead of becoming NULLs or no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook import schema
from creasebook.sources.stage import documents


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as the file system names it (scheme included, no trailing slash)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def relative_path(file_path, root: str):
    """A scanned file's path relative to ``root``, decoded from the URI form Spark reports.

    ``+`` is escaped before decoding so it stays a plus sign; spaces and other
    escapes come back as written.
    """
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, len(root) + 2, 1 << 30)


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document under ``folder``: ``file_path, meta, info, innings``.

    ``meta`` is read with its declared types; ``info`` and ``innings`` are kept
    as JSON text. ``file_path`` is relative to ``folder``.
    """
    root = qualified(spark, folder)
    path = relative_path(F.col("file"), root).alias("path")
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    # Listings write local paths with three slashes, scans with one.
    names = [(f.replace("file:///", "file:/", 1),) for f in files.inputFiles()]
    listed = spark.createDataFrame(names, "file string").select(path)
    # Readers pass over files of no length; the binary reader tells which files are left without reading them.
    filled = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    filled = filled.select(F.col("_metadata.file_path").alias("file")).select(path)
    empty = listed.join(filled, "path", "left_anti").select("path", F.lit("").alias("body"))
    files = files.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")).select(path, "body").unionByName(empty)
    docs = documents(files, schema.RAW_DOCUMENT)
    return docs.select(F.col("path").alias("file_path"), "meta", "info", "innings")


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The schema Spark infers for the files under ``folder``: ``column_name, type, nullable``."""
    inferred = spark.read.option("multiLine", True).option("recursiveFileLookup", True).json(folder).schema
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in inferred.fields]
    return spark.createDataFrame(rows, "column_name string, type string, nullable boolean")
