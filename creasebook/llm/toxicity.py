"""Scores documents for toxicity with one Kneser-Ney language model for each class.

Both models count in how many different contexts a word or word pair stands, as Kneser-Ney smoothing
does, so that copies of a document add nothing. A rare pair backs off to the word, and a rare word to how
it begins. What is still too rare to tell the classes apart takes its probability from counts that the
models share, and so speaks for neither. A document is as toxic
as its worst passage: the score is the log-likelihood ratio per word there, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.llm.shared import kept
from creasebook.llm.words import PUNCTUATION, Texts, Words, beginnings, mix, pieces, words

#: Text of each class to learn from, which bounds the model that each task holds. Of more, a sample of about
#: this size is taken by a hash of their ids.
SAMPLE_BYTES = 24 << 20
#: Words in a passage.
PASSAGE = 3
#: Contexts below which an expression is rare.
RARE = 10
DISCOUNT = 0.75
#: Bytes that a word's beginning has.
BEGINNING = 5


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pair(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + keys)


def _before(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What stands before each word: the key of its predecessor, 0 at the start of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), keys])[: len(keys)]
    before[bounds[:-1][bounds[:-1] < len(keys)]] = 0
    return before


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.bool_)
    at = np.searchsorted(table, keys).clip(max=len(table) - 1)
    return at, table[at] == keys


class Text(NamedTuple):
    """The words of some texts, and how each begins."""

    words: Words
    beginnings: np.ndarray


def _read(texts: Texts) -> Text:
    found = words(texts, PUNCTUATION)
    return Text(found, beginnings(texts, found, BEGINNING))


def _expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word of (text, toxic, judged), with keys of the word pair and triple that end in it."""
    for batch in batches:
        for texts in pieces(batch.column(0)):
            text = _read(texts)
            found = text.words
            before = _before(found.hashes, found.bounds)
            pair = _pair(before, found.hashes)
            triple = _pair(_before(before, found.bounds), pair)
            rows = pa.array(texts.first + np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds)))
            keys = [pa.array(x.view(np.int64)) for x in (triple, pair, before, found.hashes, text.beginnings)]
            columns = [batch.column(1).take(rows), batch.column(2).take(rows), *keys]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "judged", "triple", "pair", "before", "word", "start"])


class Counts:
    """How often each key occurs in either class. Only frequent keys are held; the totals cover all."""

    def __init__(self, rows: DataFrame, often: str = "ordinary + toxic") -> None:
        """Gather `rows`: a key, `ordinary`, `toxic` and what else belongs to the key. `often` says how frequent a key is."""
        sums = rows.agg(F.count("*"), F.sum("ordinary"), F.sum("toxic")).first()
        self.distinct, self.totals = sums[0], np.array([sums[1] or 0, sums[2] or 0])
        table = rows.where(F.expr(often) >= RARE).toArrow()
        columns = {name: table[name].to_numpy() for name in table.column_names}
        self.counts = np.stack([columns.pop("ordinary"), columns.pop("toxic")])
        self.keys, *self.others = (x.view(np.uint64) for x in columns.values())
        order = np.argsort(self.keys)
        self.keys, self.counts, self.others = self.keys[order], self.counts[:, order], [x[order] for x in self.others]

    def probabilities(self) -> np.ndarray:
        """Discounted probability of each key in either class; what is freed goes by joint counts."""
        shared = DISCOUNT * self.distinct * self.counts.sum(0) / max(1, self.totals.sum()) ** 2
        return np.maximum(self.counts - DISCOUNT, 0) / np.maximum(self.totals, 1)[:, None] + shared


def _ratio(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities[1] / probabilities[0]).astype(np.float32)


class Ratios:
    """How much likelier each expression is in toxic than in ordinary text, as a logarithm."""

    def __init__(self, expressions: DataFrame) -> None:
        """Learn from distinct expressions of both classes. Spark counts them; only frequent ones are gathered."""
        either = [F.count_if(~F.col("toxic")).alias("ordinary"), F.count_if("toxic").alias("toxic")]
        rows = kept(expressions.groupBy("pair", "before", "word", "start").agg(*either))
        contexts = [F.count_if(F.col(c) > 0).alias(c) for c in ("ordinary", "toxic")]
        uses = F.sum(F.col("ordinary") + F.col("toxic")).alias("uses")
        singles = Counts(kept(rows.groupBy("word").agg(*contexts, uses)), "uses")
        starts = Counts(kept(rows.groupBy("start").agg(*contexts)))
        histories = Counts(kept(rows.groupBy("before").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))))
        pairs = Counts(rows.drop("start"))
        single = singles.probabilities()
        # A frequent pair is made of words that are used as often, so both are among those gathered.
        before, word = pairs.others
        totals = histories.counts[:, _look_up(histories.keys, before)[0]]
        lower = single[:, _look_up(singles.keys, word)[0]]
        freed = DISCOUNT * pairs.distinct / max(1, pairs.totals.sum())
        self.pairs = pairs.keys
        self.of_pairs = _ratio(np.maximum(pairs.counts - DISCOUNT, 0) / np.maximum(totals, 1) + freed * lower)
        self.starts, self.of_starts = starts.keys, _ratio(starts.probabilities())
        often = singles.counts.sum(0) >= RARE
        self.words, self.of_words = singles.keys[often], _ratio(single[:, often])

    def passages(self, text: Text) -> np.ndarray:
        """For each text, the ratio per word of its most toxic passage, and the logarithm of its length."""
        found, values = text.words, np.zeros(len(text.beginnings))
        pairs = _pair(_before(found.hashes, found.bounds), found.hashes)
        for keys, table, ratios in (
            (text.beginnings, self.starts, self.of_starts),
            (found.hashes, self.words, self.of_words),
            (pairs, self.pairs, self.of_pairs),
        ):
            at, known = _look_up(table, keys)
            values[known] = ratios[at[known]]
        sums = np.concatenate([[0], np.cumsum(values)])
        out = np.zeros((len(found.bounds) - 1, 2))
        sizes = np.diff(found.bounds)
        for k in np.flatnonzero(sizes).tolist():
            a, b, n = found.bounds[k], found.bounds[k + 1], min(PASSAGE, int(sizes[k]))
            out[k] = (sums[a + n : b + 1] - sums[a : b + 1 - n]).max() / n, np.log(sizes[k])
        return out


def _fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    ridge, beta = 1e-2 * np.eye(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - ridge @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge, slope)
        beta += step / max(1, np.abs(step).max() / 5)
    return beta


class Model(NamedTuple):
    """Ratios of expressions, and the weights that turn those of a text into a probability.

    Without ratios there was nothing to tell toxic text by, and no text is called toxic.
    """

    ratios: Ratios | None
    weights: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        if self.ratios is None:
            return np.zeros(len(texts.offsets) - 1)
        features = self.ratios.passages(_read(texts))
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


def _features(ratios: Ratios, texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What the ratios say of each text (text, toxic), and whether it is toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, 2)), *(ratios.passages(_read(x)) for x in pieces(batch.column(0)))])
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), batch.column(1)], ["ratio", "length", "toxic"])

    table = texts.select("text", "toxic").mapInArrow(run, "ratio double, length double, toxic boolean").toArrow()
    ratio, length, toxic = (column.to_numpy() for column in table.columns)
    return np.column_stack([ratio, length]), toxic.astype(np.int64)


def _scores(model: Model, column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(texts) for texts in pieces(column))])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from documents (doc_id, text) with labels (doc_id, toxic: 0 or 1).

    Rows with a null id or text or with another label are ignored. Without examples of both kinds, every text
    scores 0. The sample is drawn from the labels before they meet the texts, so that only its texts are read
    further. The ratios that set the weights come from three quarters of the texts and judge the other quarter.
    """
    docs = docs.select("doc_id", F.lower(F.col("text").cast("string")).alias("text")).where("text is not null")
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    sizes = docs.select("doc_id", (F.octet_length("text") + 1).alias("size")).join(labels, "doc_id")
    size = dict(sizes.groupBy("toxic").agg(F.sum("size")).collect())
    if len(size) < 2:
        return Model(None, np.zeros(3))
    shares = np.array([min(1.0, SAMPLE_BYTES / size[label]) for label in (0, 1)])
    share = F.when(F.col("toxic") == 1, float(shares[1])).otherwise(float(shares[0]))
    sample = kept(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    judged = (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("judged")
    sample = kept(docs.join(sample, "doc_id").select("text", (F.col("toxic") == 1).alias("toxic"), judged))
    keys = ["toxic", "triple", "pair", "before", "word", "start"]
    found = sample.mapInArrow(_expressions, f"toxic boolean, judged boolean, {' long, '.join(keys[1:])} long")
    found = kept(found.select("toxic", "judged", *keys[1:]).groupBy(*keys).agg(F.bool_and("judged").alias("judged")))
    features, toxic = _features(Ratios(found.where("NOT judged")), sample.where("judged"))
    return Model(Ratios(found), _fit(features, toxic, 1 / shares[toxic]))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Toxicity of every document (doc_id, text): doc_id, score from 0 to 1. Only the text counts.

    Returns one row for each row of `docs`, repeated rows too. Null and empty texts get the score that the
    model gives to no words; a null doc_id stays null; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")))
    return texts.mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """`docs` without the documents that score `limit` or more. All other rows and all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.num_columns - 1
            yield batch.select(range(k)).filter(pa.array(_scores(model, batch.column(k)) < limit))

    return docs.select("*", F.lower(F.col("text").cast("string"))).mapInArrow(run, docs.schema)
