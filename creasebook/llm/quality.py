"""Judges documents by rules that may each be wrong.

Every rule votes for or against a document, or abstains. Expectation-maximisation finds how often each
rule is right from where the rules agree, with no labels, and gives each document the probability of
being good. It works on counts of equal vote patterns, of which there are at most 3 to the power of the
number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.llm.shared import kept
from creasebook.llm.words import WHITESPACE, Texts, mix, ngrams, pieces, words

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")

#: A rule votes against a document if the first measure reaches this share of the second, for it up to half of
#: that, and else abstains.
FAULTS = {
    "symbols": ("n_symbols", "n_words", 0.3),
    "same_lines": ("n_dup_lines", "n_lines", 0.5),
    "same_words": ("n_repeat_words", "n_words", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.4),
}
#: Of good documents that a rule votes on, it finds this share good at the least.
TRUST = 0.99
#: Mean characters in a word, and words in a text: within the inner bounds for it, outside the outer ones against it.
WORD_CHARS = (2, 3, 12, 16)
LEAST_WORDS = (20, 50)


def measure(texts: Texts) -> list[np.ndarray]:
    """The measures of each text, in the order of MEASURES."""
    data, offsets = texts.data, texts.offsets

    def per_text(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, offsets))

    found, lines = words(texts, WHITESPACE), words(texts, b"\n")
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
    line_owner = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.bounds))
    worded = np.searchsorted(found.starts, lines.starts) < np.searchsorted(found.starts, lines.ends)
    starts = lines.starts[worded]
    again = pd.Series(mix(lines.hashes + mix(line_owner.astype(np.uint64))))[worded].duplicated().to_numpy()
    triples = ngrams(found.hashes, 3)
    inside = owner[2:] == owner[: len(triples)]
    repeated = np.zeros(len(found.hashes), np.bool_)
    if len(triples):
        keys = pd.Series(mix(triples + mix(owner[: len(triples)].astype(np.uint64))))
        twice = np.flatnonzero(inside)[keys[inside].duplicated(keep=False).to_numpy()]
        for k in range(3):
            repeated[twice + k] = True
    table = np.zeros(256, np.uint8)
    table[128:192] = 1  # continuation bytes are no characters of their own
    table[list(WHITESPACE)] = 1
    table[list(SYMBOLS)] = 2
    table[65:91] = 3
    kinds = table[data]
    return [
        np.diff(found.bounds),
        per_text(np.flatnonzero(kinds != 1)),
        per_text(np.flatnonzero(kinds == 2)),
        per_text(starts),
        per_text(starts[again]),
        per_text(found.starts[repeated]),
        per_text(np.flatnonzero(kinds == 3)),
    ]


def measures(docs: DataFrame) -> DataFrame:
    """Measures of each document (doc_id, text), one row for each row. A null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                columns = [pa.array(x, pa.int64()) for x in measure(texts)]
                ids = batch.column(0).slice(texts.first, len(texts.offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *MEASURES])

    schema = ", ".join(f"{name} long" for name in ("doc_id", *MEASURES))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def votes() -> list[Column]:
    """The rules: each gives 1 for a good document, 0 for a bad one, null to abstain."""
    rules = []
    for part, whole, most in FAULTS.values():
        share = F.col(part) / F.greatest(whole, F.lit(1))
        rules.append(F.when(share >= most, 0).when(share <= most / 2, 1))
    mean, (least, low, high, most) = F.col("word_chars") / F.greatest("n_words", F.lit(1)), WORD_CHARS
    rules.append(F.when(mean.between(low, high), 1).when((mean < least) | (mean > most), 0))
    return [*rules, F.when(F.col("n_words") >= LEAST_WORDS[1], 1).when(F.col("n_words") < LEAST_WORDS[0], 0)]


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a document with each pattern of votes (1, 0 or nan) is good.

    Starts from documents without a vote against them being good. Each rule has one rate of being right
    about good documents, which is never below TRUST, and one about bad ones, which may be low, as most
    faults are of one kind.
    """
    good, bad = patterns == 1, patterns == 0
    chance = np.where(bad.any(1), 0.2, 0.95)
    for _ in range(200):
        rates = []
        for weights, right in ((counts * chance, good), (counts * (1 - chance), bad)):
            rates.append((weights @ right + 1) / (weights @ (good | bad) + 2))
        on_good, on_bad = np.clip(rates[0], TRUST, 0.999), np.clip(rates[1], 0.01, 0.99)
        share = (counts @ chance + 1) / (counts.sum() + 2)
        odds = np.log(share / (1 - share)) + good @ np.log(on_good / (1 - on_bad)) + bad @ np.log((1 - on_good) / on_bad)
        new = 1 / (1 + np.exp(-odds))
        if np.abs(new - chance).max(initial=0) < 1e-9:
            break
        chance = new
    return chance


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and quality of every document (doc_id, text): doc_id, the measures, quality from 0 to 1.

    Returns one row for each row of `docs`, repeated rows too. Null and empty texts have no words; a null
    doc_id stays null; other columns are ignored.
    """
    judged = kept(measures(docs).withColumn("votes", F.array(*votes())))
    table = judged.groupBy("votes").count().toPandas()
    patterns = np.array([[np.nan if v is None else v for v in x] for x in table["votes"]], float)
    chances = estimate(patterns.reshape(len(table), len(votes())), table["count"].to_numpy())
    key = F.array_join("votes", "", "-")
    known = {"".join("-" if v is None else str(v) for v in x): p for x, p in zip(table["votes"], chances.tolist(), strict=True)}
    quality = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))[key] if known else F.lit(None)
    return judged.select("doc_id", *MEASURES, quality.cast("double").alias("quality"))
