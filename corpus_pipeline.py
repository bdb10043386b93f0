"""Turns raw documents into packed training sequences.

Each stage takes what the one before it kept. Its result is written to the shared folder and read from
there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.llm.decontaminate import drop_contaminated
from creasebook.llm.near_duplicates import drop_near_duplicates
from creasebook.llm.pack import pack_documents
from creasebook.llm.queries import held_out, tokenizer_file
from creasebook.llm.secret_scan import redact_secrets
from creasebook.llm.shared import shared_folder
from creasebook.llm.toxicity import drop_toxic, learn_toxicity


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones does not find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    return drop_toxic(docs, learn_toxicity(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their length set anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
