"""Finds near-duplicate documents with Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it occurred before, so
that no two are equal. One sketch takes the few shingles that a random order puts first and keeps them
in the order of the text. Texts that agree in a sketch are candidates; an alignment of their shingles
decides. Links join texts into classes.

Whatever size a group has, no task holds it. Exact copies count as one text. Each text of a bucket is
compared with one leader, the text that shares the most sketches with others: in a group of edited
copies that is the original or comes close to it. Texts not joined to their leader's class go into
another round with a leader of their own.

A text may still resemble a member of a class but not its leader. So the texts of buckets in which several classes are
left are put in order by their other sketches, which brings similar texts next to each other, and neighbours of
different classes are compared. Each order costs one comparison for each text and bucket at most, so the work grows with
the texts, not with the pairs of a group.

Where a bucket still holds several classes, all its pairs of different classes are looked at, so that no link between
candidates is missed. Parity sketches of the texts give a least number of differences, which rules out nearly all pairs
that are not similar before they leave the join.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.llm.components import components
from creasebook.llm.parity import least_differences, parity_sketch
from creasebook.llm.shared import kept
from creasebook.llm.words import PUNCTUATION, mix, ngrams, pieces, words

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 20
#: Shingles in each sketch. Texts with a similarity of 0.8 agree in half of all sketches, and miss all 20 once in a million.
SAMPLED = 3

#: Rounds of leaders. Each costs one comparison for each text and bucket at most.
ROUNDS = 2
#: Orders in which texts that leaders left over are compared with their neighbours.
ORDERS = 3
#: Neighbours that agree in fewer sketches wait for the last comparison. Texts with a similarity of 0.8 agree in 10 on average.
AGREEING = 6

_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def labelled_shingles(hashes: np.ndarray) -> np.ndarray:
    """Hash every shingle of a text together with its occurrence number. Short texts are one shingle."""
    shingles = ngrams(hashes, min(SHINGLE, max(1, len(hashes))))
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if len(again):
        count = np.zeros(len(shingles), np.int64)
        count[again] = 1
        run = np.cumsum(count)
        run -= np.maximum.accumulate(np.where(count == 0, run, 0))
        shingles[order] = mix(ranked + run.astype(np.uint64))
    return shingles


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One key for each random order: the first shingles by that order, hashed in the order of the text."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    ranks = (shingles[None, :] ^ _SEEDS[:, None]) * np.uint64(0xBF58476D1CE4E5B9)
    ranks ^= ranks >> np.uint64(32)
    ranks *= np.uint64(0x94D049BB133111EB)
    if len(shingles) > SAMPLED:
        chosen = np.sort(np.argpartition(ranks, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
    else:
        chosen = np.broadcast_to(np.arange(len(shingles)), ranks.shape)
    keys = _SEEDS.copy()
    for k in range(chosen.shape[1]):
        keys = mix(keys + shingles[chosen[:, k]])
    return keys


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the labelled shingles of two texts that an alignment pairs up, of all that they have.

    The alignment is banded: more than a ninth of all shingles off the diagonal rules out a similarity
    of 0.8. As no shingle repeats, it is the longest rising run of places where shingles of `a` lie in `b`.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(common) < SIMILARITY * (total - len(common)):
        return len(common) / (total - len(common))
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]
    places = in_b[np.abs(in_a - in_b) <= total * (1 - SIMILARITY) / (1 + SIMILARITY)]
    if not np.all(places[1:] > places[:-1]):
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        places = ends
    return len(places) / (total - len(places))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in pieces(batch.column(1)):
            found = words(texts, PUNCTUATION)
            keys = [sketch(labelled_shingles(found.hashes[a:b])) for a, b in pairwise(found.bounds)]
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            rows = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(keys)), rows], ["text_id", "keys"])


def _shingled(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in pieces(column):
        found = words(texts, PUNCTUATION)
        yield from (labelled_shingles(found.hashes[a:b]) for a, b in pairwise(found.bounds))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = zip(_shingled(batch.column(2)), _shingled(batch.column(3)), strict=True)
        similar = pa.array([similarity(a, b) >= SIMILARITY for a, b in both], pa.bool_())
        yield batch.select([0, 1]).filter(similar)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of consecutive rows (place, key, text_id, class_id) of one bucket and different classes."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
        before, after = table.slice(0, len(table) - 1), table.slice(1)
        apart = pc.and_(pc.equal(before["place"], after["place"]), pc.equal(before["key"], after["key"]))
        apart = pc.and_(apart, pc.not_equal(before["class_id"], after["class_id"]))
        pairs = pa.table({"text_id": after["text_id"].filter(apart), "leader": before["text_id"].filter(apart)})
        yield from pairs.combine_chunks().to_batches()
        last = batch.slice(len(batch) - 1)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles and parity sketch of each text (text_id, text)."""
    for batch in batches:
        shingles = list(_shingled(batch.column(1)))
        odd = [parity_sketch(s).view(np.int64) for s in shingles]
        columns = [batch.column(0), pa.array([len(s) for s in shingles], pa.int32()), pa.array(odd, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["text_id", "size", "odd"])


def _mixed(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (key, text_id, shared) of buckets that hold several classes, with class_id, and class `main` of the bucket's leader."""
    rows = rows.join(classes, "text_id", "left")
    rows = kept(rows.withColumn("class_id", F.coalesce("class_id", "text_id")))
    main = F.max(F.struct("shared", "text_id", "class_id"))["class_id"].alias("main")
    mixed = rows.groupBy("key").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b"), main).where("a != b")
    return rows.join(mixed.select("key", "main"), "key").drop("shared")


def _last_links(rows: DataFrame, contents: DataFrame, classes: DataFrame) -> DataFrame:
    """All links between texts of different classes in the same bucket (key, text_id, shared): text_id, leader."""
    rows = kept(_mixed(rows, classes))
    wanted = contents.join(rows.select("text_id").distinct(), "text_id", "left_semi")
    rows = rows.join(kept(wanted.mapInArrow(_measured, "text_id binary, size int, odd array<long>")), "text_id")
    # Of two texts in different classes, one at least is not in the main class.
    once = (F.col("b.class_id") == F.col("b.main")) | (F.col("a.text_id") < F.col("b.text_id"))
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.class_id") != F.col("b.class_id")) & once
    near = least_differences("a.odd", "b.odd") * (1 + SIMILARITY) <= (F.col("a.size") + F.col("b.size")) * (1 - SIMILARITY) + 1e-6
    pairs = rows.where("class_id != main").alias("a").join(rows.alias("b"), apart & near)
    pairs = kept(pairs.select("a.text_id", F.col("b.text_id").alias("leader")).distinct())
    return kept(_with_texts(pairs, contents).mapInArrow(_verified, "text_id binary, leader binary"))


def _left_over_links(rows: DataFrame, keys: DataFrame, contents: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between neighbours of different classes in buckets (key, text_id, shared) that hold several: text_id, leader."""
    places = F.array(*(F.lit(k * SKETCHES // ORDERS) for k in range(ORDERS)))
    rows = _mixed(rows, classes).join(keys, "text_id").withColumn("place", F.explode(places))
    rows = rows.select("place", "key", F.slice(F.concat("keys", "keys"), F.col("place") + 1, 8).alias("next"), "text_id", "class_id")
    order = ["place", "key", "next", "text_id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("next")
    pairs = kept(rows.mapInArrow(_neighbours, "text_id binary, leader binary").distinct())

    others = keys.select(F.col("text_id").alias("leader"), F.col("keys").alias("others"))
    agreeing = F.size(F.array_intersect("keys", "others")) >= F.least(F.lit(AGREEING), F.size("keys"))
    pairs = kept(pairs.join(keys, "text_id").join(others, "leader").where(agreeing).select("text_id", "leader"))
    return kept(_with_texts(pairs, contents).mapInArrow(_verified, "text_id binary, leader binary"))


def _with_texts(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Pairs (text_id, leader) with both texts."""
    leading = contents.select(F.col("text_id").alias("leader"), F.col("text").alias("leading"))
    return pairs.join(contents, "text_id").join(leading, "leader").select("text_id", "leader", "text", "leading")


def _buckets(keys: DataFrame) -> DataFrame:
    """Texts (text_id, keys) that agree in a sketch: key, text_id, and `shared`, how many texts its keys bring together."""
    rows = keys.select("text_id", F.explode("keys").alias("key"))
    sizes = kept(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    rows = kept(rows.join(sizes, "key"))
    shared = kept(rows.groupBy("text_id").agg(F.sum("size").alias("shared")))
    return kept(rows.drop("size").join(shared, "text_id"))


def near_duplicate_links(texts: DataFrame) -> DataFrame:
    """Class of each text (text_id, text) that is similar to another one: text_id, class_id."""
    keys = kept(texts.mapInArrow(_sketches, "text_id binary, keys array<long>").dropDuplicates(["text_id"]))
    rows = left = _buckets(keys)
    wanted = left.select("text_id").distinct()
    contents = kept(texts.dropDuplicates(["text_id"]).join(wanted, "text_id", "left_semi"))
    links = []
    for _ in range(ROUNDS):
        leaders = kept(left.groupBy("key").agg(F.max(F.struct("shared", "text_id"))["text_id"].alias("leader")))
        pairs = left.join(leaders, "key").where("text_id != leader").select("text_id", "leader").distinct()
        links.append(kept(_with_texts(kept(pairs), contents).mapInArrow(_verified, "text_id binary, leader binary")))
        classes = components(reduce(DataFrame.union, links))
        left = left.drop("class_id").join(classes, "text_id", "left")
        left = left.withColumn("class_id", F.coalesce("class_id", "text_id"))
        led = leaders.join(classes, leaders["leader"] == classes["text_id"], "left")
        led = led.select("key", F.coalesce("class_id", "leader").alias("led"))
        left = kept(left.join(kept(led), "key").where("class_id != led").drop("led"))
    links.append(_left_over_links(rows, keys, contents, classes))
    links.append(_last_links(rows, contents, components(reduce(DataFrame.union, links))))
    return components(reduce(DataFrame.union, links))


def _identified(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as `doc`, with its doc_id, text and text_id; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long"), text.alias("text"))
    return rows.withColumn("text_id", F.unhex(F.md5("text")))


def _classes(rows: DataFrame) -> DataFrame:
    """One row for each distinct text: text_id, its class, and `first`, the least doc_id that has the text."""
    links = near_duplicate_links(rows.select("text_id", F.lower("text").alias("text")))
    firsts = rows.groupBy("text_id").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(links, "text_id", "left")
    return kept(firsts.select("text_id", "first", F.coalesce("class_id", "text_id").alias("class")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every document (doc_id, text): doc_id, class_id, the least doc_id of the class.

    Returns one row for each row of `docs`. Equal texts share a class, also empty ones; a null text
    counts as empty. Words are compared in lower case and without punctuation. Texts under five words
    are similar only if all their words agree. A null doc_id stays null; class_id is null only where
    the whole class has none. Other columns are ignored.
    """
    rows = _identified(docs)
    classes = _classes(rows)
    least = kept(classes.groupBy("class").agg(F.min("first").alias("class_id")))
    labels = kept(classes.join(least, "class").select("text_id", "class_id"))
    return rows.select("doc_id", "text_id").join(labels, "text_id").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each class, the one with the least doc_id. All its columns stay.

    Of rows that repeat both doc_id and text, one stays. A null doc_id comes last.
    """
    rows = _identified(docs).drop("text")
    least = F.min(F.struct(F.isnull("first"), "first", "text_id")).alias("least")
    chosen = _classes(_identified(docs)).groupBy("class").agg(least).select("least.text_id", "least.first")
    key = lambda name: F.coalesce(name, F.lit(-(1 << 63))).alias("doc_id")
    rows = rows.select("doc", "text_id", key("doc_id")).dropDuplicates(["text_id", "doc_id"])
    chosen = kept(chosen.select("text_id", key("first")))
    return rows.join(chosen, ["text_id", "doc_id"], "left_semi").select("doc.*")
