"""Intermediate results on storage that all executors share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder. A session without one, as on a single machine, gets a new local folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp())
    return context.getCheckpointDir()


def kept(df: DataFrame) -> DataFrame:
    """`df`, computed once and written to the shared folder, so that a lost executor costs no more than a new read.

    The files stay until the folder is emptied, as what is derived from them may be read at any time.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
