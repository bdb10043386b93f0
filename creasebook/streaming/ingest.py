"""Structured Streaming ingest of the arrival log.

Arrivals (``path, landed_at, body``) are read as a file stream from a landing
folder, oldest files first. Each micro-batch is applied with ``foreachBatch``:

1. Every arrival is classified in the scan; unreadable ones are written to a
   quarantine table (partitioned by batch id, so a replayed batch rewrites
   its own rows instead of adding more).
2. The deliveries of each path's newest readable arrival are added as the
   batch's own generation. No batch touches the rows of another, and a
   generation counts only once it is complete, so a stop at any point loses
   and doubles nothing: the replayed batch has the same id and writes its
   generation again.

File texts are neither stored nor shuffled on the way: a batch is read once to judge
its arrivals, and once more to parse those that count.

Of each path the newest version is in force, so repeated copies change nothing
and a late stale arrival cannot roll a path back. Live innings lines are summed
from the deliveries in force when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook import schema
from creasebook.operators import innings as inn
from creasebook.operators import normalize as norm
from creasebook.plans import generations
from creasebook.plans.build import ensure_checkpoint_dir, materialize
from creasebook.sources import stage as stg

ARRIVAL_SCHEMA = "path string, landed_at timestamp, body string"
INNINGS_COLUMNS = ["id", "team", "runs", "wickets", "sc_wicket", "over_status"]


def _delivery_rows(files: DataFrame) -> DataFrame:
    docs = stg.readable_documents(files.select("path", "body"), f"meta {schema.META}, innings {schema.INNINGS}")
    return norm.deliveries(docs, keep=["path"])


def innings_rows(deliveries: DataFrame) -> DataFrame:
    """Live innings lines: runs, wickets, score text and over status per (id, team)."""
    agg = deliveries.groupBy("id", "team").agg(
        F.sum("total").alias("runs"),
        F.count("wickets").alias("wickets"),
        F.max(inn.position_key(F.col("over_no"), F.col("ball"))).alias("_last_key"),
    ).withColumn("_last", inn.position_of(F.col("_last_key")))
    return agg.select(
        "id", "team", "runs", "wickets",
        F.concat(F.col("runs").cast("string"), F.lit("-"), F.col("wickets").cast("string")).alias("sc_wicket"),
        inn.over_status(F.col("_last")).alias("over_status"),
    )


class ArrivalApplier:
    """The ``foreachBatch`` function that applies one micro-batch of arrivals to the state tables."""

    def __init__(self, state_root: str):
        self.root = state_root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession, self.root)
        # A batch is a scan of fixed files, so its rows have the same numbers each time it is read.
        arrivals = batch.select("path", "landed_at", "body", F.monotonically_increasing_id().alias("row"))
        judged = materialize(arrivals.select(
            "path", "landed_at", "row", stg.unreadable_reason(F.col("body")).alias("reason")
        ))
        bad = judged.filter(F.col("reason").isNotNull()).select("path", "landed_at", "reason").distinct()
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")
        newest = judged.filter(F.col("reason").isNull()).groupBy("path").agg(F.max(F.struct("landed_at", "row")).alias("v"))
        newest = newest.select("path", "v.*")
        chosen = F.broadcast(newest.filter(F.col("landed_at").isNotNull()).select("row"))
        files = arrivals.join(chosen, "row", "left_semi")
        generations.write_generation(newest, {"deliveries": _delivery_rows(files)}, self.root)


def start_ingest(
    spark: SparkSession, landing: str, state_root: str, checkpoint: str, files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the ingest stream over ``landing``; returns the ``StreamingQuery``.

    ``checkpoint`` keeps the stream's progress; restarting with the same
    folder resumes after the last committed batch.
    """
    stream = (
        spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    )
    writer = stream.writeStream.foreachBatch(ArrivalApplier(state_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                        files_per_batch: int = 1) -> None:
    """Process every file in ``landing`` not yet processed, then stop."""
    q = start_ingest(spark, landing, state_root, checkpoint, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def delivery_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The streamed delivery table, in the columns of the deliveries query."""
    shape = _delivery_rows(spark.createDataFrame([], ARRIVAL_SCHEMA)).drop("path").schema
    rows = generations.read_in_force(spark, state_root.rstrip("/"), "deliveries", shape.toDDL())
    return rows.select(*schema.DELIVERY_COLUMNS)


def innings_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Live innings lines of the streamed deliveries."""
    return innings_rows(delivery_table(spark, state_root)).select(*INNINGS_COLUMNS)
