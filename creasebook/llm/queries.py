"""One runnable query for each corpus operator: (spark, root) -> DataFrame.

`root` is a folder that holds the corpus tables, such as documents.parquet, as Spark can read them.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.llm import chat, decontaminate, language_model, near_duplicates, ngram_join, pack, quality, secret_scan, token_alignment, token_store, toxicity
from creasebook.llm.shared import shared_folder

TOKENIZER = "word_bpe_49k.json"
#: A byte-level tokenizer and a piece tokenizer, whose tokens are aligned.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(tokenizer: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in the training sequences."""
    return pack.pack_documents(_table(spark, root, "documents"), tokenizer_file(tokenizer))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts and a digest of those in plain sight, and the places of all."""
    plain = F.filter("found", lambda s: s["depth"] == 0)

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan_secrets(_table(spark, root, "documents")).select(
        "doc_id",
        *map(count, secret_scan.KINDS),
        F.sha2(places(plain), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept back to judge classifiers: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """Learned from the labelled documents that are not held out."""
    labels = _table(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.learn_toxicity(_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, and whether that makes it toxic."""
    scores = toxicity.score_toxicity(_table(spark, root, "documents"), toxicity_model(spark, root))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each document: not if it is short or repeats itself, else if its quality is likelier good."""
    judged = quality.judge_quality(_table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation, once from the view of each participant."""
    return chat.render_perspectives(_table(spark, root, "conversations"))


def fluency_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language_model.score_fluency(_table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str, out: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to `out`, else to a new folder among the shared ones, and read them back."""
    folder = out or f"{shared_folder(spark)}/tokens-{uuid4()}"
    token_store.write_tokens(_table(spark, root, "documents"), folder, tokenizer_file(tokenizer), end_id=1)
    return token_store.read_tokens(spark, folder)


def aligned_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document. Their files lie in `folder`, else in TOKENIZER_DIR."""
    tokenizers = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS)
    aligned = token_alignment.align_tokens(_table(spark, root, "documents"), *tokenizers)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word sequences."""
    return ngram_join.join_similar(_table(spark, root, "documents"))
