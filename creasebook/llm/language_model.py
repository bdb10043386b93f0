"""Scores documents by how well the rest of the corpus predicts their words (stupid backoff).

A word after another scores the share of the former word's uses that the latter follows. If no other
document has the pair, it scores BACKOFF times the word's share of all words.

Words and pairs are counted over all documents. The most frequent ones are few by nature, so each task holds their
counts and scores them where it reads them; the others are joined to their counts, and what they score is summed
by document. So that no join waits for another, every word first scores as if it backed off, and a pair that is
known adds the difference.

Counting and joining go in several steps, so that the shuffle files of one can be deleted before the next writes its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.llm.shared import kept
from creasebook.llm.words import PUNCTUATION, Words, mix, pieces, words

BACKOFF = 0.4
#: A word or pair is common if it makes up at least this share of all words. So there are at most 2**21 common words, and as many pairs.
COMMON = 2.0**-21
#: Steps in which n-grams are counted, and in which documents are scored.
COUNT_STEPS, SCORE_STEPS = 2, 3
#: Words and pairs that a task adds up at once.
MOST = 1 << 21

_COUNTS = "before long, word long, uses long"
_GRAMS = "doc long, before long, word long, n int, n_before int, n_word int, score double"


class Common(NamedTuple):
    """Common words and pairs in order, their uses, and the number of all words."""

    grams: np.ndarray
    uses: np.ndarray
    total: int

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The uses of each, or 0 if it is not common."""
        if not len(self.grams):
            return np.zeros(len(grams), np.int64)
        at = np.searchsorted(self.grams, grams).clip(max=len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.uses[at], 0)


def _gram(before: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    """One key for a pair, or for a single word if `before` is 0."""
    return mix(mix(np.asarray(before, np.uint64)) + word)


def _places(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and which words follow another in their text."""
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    return owner, np.flatnonzero(owner[1:] == owner[:-1]) + 1


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where one of each key is, how often it occurs, and how often the key at each place does."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    times = np.diff(first, append=len(keys))
    all_times = np.empty(len(keys), np.int64)
    all_times[order] = np.repeat(times, times)
    return order[first], times, all_times


def _count(step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count those words and pairs of texts that belong to a step. `before` is 0 for a single word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for texts in (texts for batch in batches for texts in pieces(batch.column(0))):
            found = words(texts, PUNCTUATION)
            after = _places(found)[1]
            before = np.concatenate([np.zeros(len(found.hashes), np.uint64), found.hashes[after - 1]])
            grams = np.stack([before, np.concatenate([found.hashes, found.hashes[after]])])
            grams = np.concatenate([grams, [_gram(*grams)]])
            yield grams[:, grams[2] % np.uint64(COUNT_STEPS) == step]

    def added(grams: list[np.ndarray]) -> pa.RecordBatch:
        before, word, gram = np.concatenate(grams, axis=1)
        first, uses, _ = _distinct(gram)
        columns = [before[first].view(np.int64), word[first].view(np.int64), uses]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["before", "word", "uses"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for grams in read(batches):
            waiting.append(grams)
            if sum(x.shape[1] for x in waiting) >= MOST:
                yield added(waiting)
                waiting = []
        if waiting:
            yield added(waiting)

    return run


def _score(common: Common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct words and pairs of each document (doc, text) that are not common, with their counts in it.

    One more row of each document has the number of its words, and what the common ones score.
    """

    def backed_off(uses: np.ndarray, own: np.ndarray) -> np.ndarray:
        return np.log(BACKOFF * np.maximum(uses - own, 0.5) / common.total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                found = words(texts, PUNCTUATION)
                owner, after = _places(found)
                # Inverted, as words of one letter have the hashes of small numbers.
                salt = mix(~np.arange(len(texts.offsets) - 1, dtype=np.uint64))
                first, count, own = _distinct(mix(found.hashes + salt[owner]))
                all_uses = common.find(_gram(0, found.hashes))
                uses = all_uses[first]
                backed = np.where(uses > 0, count * backed_off(uses, count), 0)

                pair = _gram(found.hashes[after - 1], found.hashes[after])
                chosen, times, _ = _distinct(mix(pair + salt[owner[after]]))
                at, pair = after[chosen], pair[chosen]
                together = common.find(pair)
                known = np.flatnonzero(together > times)
                word, n = at[known], times[known]
                share = (together[known] - n) / (all_uses[word - 1] - own[word - 1])
                gain = n * (np.log(share) - backed_off(all_uses[word], own[word]))

                size = len(texts.offsets) - 1
                score = np.bincount(owner[first], backed, size) + np.bincount(owner[word], gain, size)
                alone, place = first[uses == 0], at[together == 0]
                row = np.concatenate([np.arange(size), owner[alone], owner[place]])
                docs = batch.column(0).take(pa.array(row + texts.first))
                none, zero = np.zeros(size, np.uint64), np.zeros(len(alone), np.uint64)
                longs = [
                    np.concatenate([docs[:size].to_numpy().view(np.uint64), zero, found.hashes[place - 1]]),
                    np.concatenate([none, found.hashes[alone], found.hashes[place]]),
                ]
                ints = [
                    np.concatenate([np.diff(found.bounds), own[alone], times[together == 0]]),
                    np.concatenate([none, zero, own[place - 1]]),
                    np.concatenate([none, own[alone], own[place]]),
                ]
                columns = [docs, *(pa.array(c.view(np.int64)) for c in longs), *(pa.array(c.astype(np.int32)) for c in ints)]
                columns.append(pa.array(np.resize(score.astype(np.float64), len(row)), mask=np.arange(len(row)) >= size))
                yield pa.RecordBatch.from_arrays(columns, ["doc", "before", "word", "n", "n_before", "n_word", "score"])

    return run


def _written(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder, once the shuffle files of earlier steps are let go.

    Spark deletes those when the garbage collector of its driver finds them unused, which else may be long after.
    What has just ended may still be in use for a moment, so the collector runs before each step and after it.
    """
    collect = df.sparkSession.sparkContext._jvm.System.gc
    collect()
    df = kept(df)
    collect()
    return df


def _summed_uses(texts: DataFrame) -> DataFrame:
    """Uses of all words (before, word, uses), and of the pairs that are used more than once."""
    steps = []
    for step in range(COUNT_STEPS):
        uses = texts.mapInArrow(_count(step), _COUNTS).groupBy("before", "word").agg(F.sum("uses").alias("uses"))
        steps.append(_written(uses.where("before = 0 OR uses > 1")))
    return reduce(DataFrame.unionByName, steps)


def _common(uses: DataFrame, least: float, total: int) -> Common:
    found = uses.where(F.col("uses") >= least).toArrow()
    before, word, uses = (found[name].to_numpy() for name in ("before", "word", "uses"))
    grams = _gram(before.view(np.uint64), word.view(np.uint64))
    order = np.argsort(grams)
    return Common(grams[order], uses[order], total)


def _rare(uses: DataFrame, least: float) -> DataFrame:
    """Uses of the words and pairs that are not common, and of the words of such pairs."""
    single = uses.where("before = 0")
    former = single.select(F.col("word").alias("before"), F.col("uses").alias("uses_before"))
    latter = single.select("word", F.col("uses").alias("uses_word"))
    rare = uses.where(F.col("uses") < least)
    pairs = rare.where("before != 0").join(former, "before").join(latter, "word")
    return pairs.unionByName(rare.where("before = 0"), allowMissingColumns=True)


def score_fluency(docs: DataFrame) -> DataFrame:
    """Score every document (doc_id, text) by the others: doc_id, n_words, score.

    The score is the mean natural logarithm per word, so never above 0. A word that no other document has
    counts as half a use. Words are compared in lower case and without punctuation. Returns one row for
    each row of `docs`, repeated rows too, which know each other. Null and empty texts have no words and
    score 0; a null doc_id stays null; other columns are ignored.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text")
    docs = docs.select(F.col("doc_id").cast("long"), text).withColumn("doc", F.xxhash64("doc_id", "text"))
    uses = _summed_uses(docs.select("text"))
    total = uses.where("before = 0").agg(F.sum("uses")).first()[0] or 1
    least = max(2, COMMON * total)
    common = _common(uses, least, total)
    gram = F.xxhash64("before", "word").alias("gram")
    rare = _written(_rare(uses, least).select(gram, (F.col("before") == 0).alias("single"), "uses", "uses_before", "uses_word"))

    def backed_off(uses: str) -> Column:
        return F.log(BACKOFF * F.greatest(F.col(uses) - F.col("n_word"), F.lit(0.5)) / total)

    others = F.col("uses") - F.col("n")
    known = F.log(others / (F.col("uses_before") - F.col("n_before"))) - backed_off("uses_word")
    score = F.coalesce("score", F.col("n") * F.when(F.col("single"), backed_off("uses")).when(others > 0, known))
    steps = []
    for step in range(SCORE_STEPS):
        grams = docs.where(F.pmod("doc", F.lit(SCORE_STEPS)) == step).select("doc", "text").mapInArrow(_score(common), _GRAMS)
        scored = grams.select("doc", gram, "n", "n_before", "n_word", "score").join(rare.hint("shuffle_hash"), "gram", "left")
        # Repeated rows of a document add up, so its number of words is divided by how many there are.
        n_words = F.sum(F.when(F.col("score").isNotNull(), F.col("n")))
        mean = F.sum(score) / F.greatest(n_words, F.lit(1))
        steps.append(_written(scored.groupBy("doc").agg((n_words / F.count("score")).cast("long").alias("n_words"), mean.alias("score"))))
    return docs.select("doc_id", "doc").join(reduce(DataFrame.unionByName, steps), "doc").select("doc_id", "n_words", "score")
