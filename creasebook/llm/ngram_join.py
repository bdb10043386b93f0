"""Joins documents whose sets of word n-grams are similar (Jaccard), by vertical partitioning.

All n-grams have one global order, the rarest first, which is cut into fragments. Each document's set falls into
segments, one for each fragment. The overlap of two sets is counted segment by segment and summed by pair, so no
task needs a whole set, and long documents are no special case.

Few sets are ever compared:

1. Most n-grams of most documents occur nowhere else. Of each set, the part that comes first by hash is matched with
   that of all others. A set that has a partner shares a known number of n-grams there; sets that don't are alone.
2. For the rest, all n-grams are counted. N-grams of one set only can't be shared, which rules out more.
3. Two similar sets share an n-gram among the rarest of each. For each such n-gram, all sets are compared with one
   leader, the set whose n-grams are the most common. In a group of edited copies that is the original or comes close
   to it, so about one comparison for each member joins the group.
4. Last, sets that share a rare n-gram but were not linked to the same leader are compared with each other, so that no
   link is missed. Of each set, the n-grams without a partner are known, and the others have a parity sketch. Both give
   a least number of differences, which rules out nearly all pairs that are not links before they leave the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.llm.components import components
from creasebook.llm.parity import least_differences, parity_sketch
from creasebook.llm.shared import kept
from creasebook.llm.words import Texts, ngrams, pieces, words

FRAGMENTS = 16
#: N-grams with more than this share of all rows are matched without a shuffle; at most 1 / COMMON can exist.
COMMON = 1e-5
SAMPLE = 0.01
#: Bits of the filter that picks the documents to read again. In a very large corpus it lets more of the others pass.
FILTER_BITS = 1 << 27

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct hashed n-grams of each text in order; a text with fewer words is one n-gram."""
    for texts in pieces(column):
        found = words(Texts(_LOWER[texts.data], texts.offsets, texts.first))
        for a, b in pairwise(found.bounds):
            grams = np.sort(ngrams(found.hashes[a:b], min(n, b - a)))
            yield grams[np.append(True, grams[1:] != grams[:-1])[: len(grams)]]


def _set_id(grams: np.ndarray) -> int:
    return int(np.add.reduce(grams).view(np.int64))


def _ragged(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)))


def _beginnings(n: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set id and size, and the part of its set to match first, once for equal sets of a batch."""
    for batch in batches:
        ids, sizes, firsts, seen = [], [], [], set()
        for grams in _ngram_sets(batch.column(1), n):
            ids.append(_set_id(grams))
            sizes.append(len(grams))
            length = len(grams) * (100 - percent) // 100 + 1 + len(grams) // 20 if ids[-1] not in seen else 0
            firsts.append(grams[:length])
            seen.add(ids[-1])
        columns = [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), _ragged(firsts)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "size", "first"])


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit for each hash that the keys (one column, `key`) have."""
    place = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    parts = parts.toArrow()
    marks = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _whole(n: int, marks, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of the texts (place, text) whose place is marked."""
    for batch in batches:
        place = batch.column(0).to_numpy()
        texts = batch.column(1).filter(pa.array((marks.value[place >> 3] >> (place & 7) & 1).astype(np.bool_)))
        grams = list(_ngram_sets(texts, n))
        yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, grams), pa.int64()), _ragged(grams)], ["set_id", "grams"])


def _shared(rows: DataFrame) -> DataFrame:
    """The rows (gram, set_id) whose n-gram other sets have too. Rows are shuffled once; very common n-grams not at all."""
    sample = rows.sample(SAMPLE, seed=1).groupBy("gram").agg(F.count("*").alias("n"), F.min("set_id").alias("a"), F.max("set_id").alias("b"))
    sample = kept(sample)
    least = max(20, COMMON * (sample.agg(F.sum("n")).first()[0] or 0))
    common = F.broadcast(sample.where(f"n > {least} AND a != b").select("gram"))
    same = Window.partitionBy("gram")
    rest = rows.join(common, "gram", "left_anti").select("gram", "set_id", F.min("set_id").over(same).alias("a"), F.max("set_id").over(same).alias("b"))
    return rest.where("a != b").select("gram", "set_id").union(rows.join(common, "gram", "left_semi").select("gram", "set_id"))


def _promising(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that share enough of their first n-grams to have a partner: set_id."""
    rows = sets.select("set_id", F.explode("first").alias("gram")).where("gram is not null")
    counts = _shared(rows).groupBy("set_id").agg(F.count("*").alias("n"))
    sizes = sets.where("size(first) > 0").select("set_id", "size").distinct()
    return counts.join(sizes, "set_id").where(f"n >= 1 + size * {percent} div 2000").select("set_id")


def _members(sets: DataFrame, percent: int) -> DataFrame:
    """Sets (set_id, grams) that may have a partner: set_id, size, weight, and the shared n-grams with their frequency, in order."""
    rows = sets.select("set_id", F.explode("grams").alias("gram")).where("gram is not null")
    rows = rows.withColumn("n", F.count("set_id").over(Window.partitionBy("gram")).cast("int")).where("n > 1")
    members = rows.groupBy("set_id").agg(F.collect_set(F.struct("n", "gram")).alias("grams"), F.sum("n").alias("weight"))
    members = members.join(sets.select("set_id", F.size("grams").alias("size")).distinct(), "set_id").where(F.size("grams") * 100 >= F.col("size") * percent)
    return members.select("set_id", "size", F.sort_array("grams").alias("grams"), (F.col("weight") / F.col("size")).alias("weight"))


def _places(n: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where n-grams stand in the global order: by frequency, then by hash."""
    return n + (grams / 2.0**64 + 0.5)


def _cut(cuts: list[float], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each set (set_id, grams), the n-grams of one fragment each."""
    for batch in batches:
        ids, fragments, segments = [], [], []
        flat, ends = batch.column(1).flatten(), np.cumsum([0, *batch.column(1).value_lengths().to_pylist()])
        grams = flat.field(1).to_numpy()
        places = np.searchsorted(cuts, _places(flat.field(0).to_numpy(), grams), "right")
        for set_id, a, b in zip(batch.column(0).to_pylist(), ends[:-1], ends[1:], strict=True):
            edges = np.append(np.flatnonzero(np.diff(places[a:b], prepend=-1)), b - a) + a
            segments += [grams[i:j].view(np.uint64) for i, j in pairwise(edges)]
            fragments += places[edges[:-1]].tolist()
            ids += [set_id] * (len(edges) - 1)
        columns = [pa.array(ids, pa.int64()), pa.array(fragments, pa.int32()), _ragged(segments)]
        yield pa.RecordBatch.from_arrays(columns, ["set_id", "fragment", "segment"])


def _segments(members: DataFrame) -> DataFrame:
    """The n-grams of each member by fragment: set_id, fragment, segment."""
    place = (F.col("g.n") + (F.col("g.gram") / F.lit(2.0**64) + 0.5)).alias("place")
    shares = [k / FRAGMENTS for k in range(1, FRAGMENTS)]
    cuts = members.select(F.explode("grams").alias("g")).select(place).agg(F.percentile_approx("place", shares, 1000)).first()[0]
    return members.select("set_id", "grams").mapInArrow(partial(_cut, cuts or []), "set_id long, fragment int, segment array<long>")


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set, which slots an odd number of its n-grams falls into."""
    for batch in batches:
        flat, ends = batch.column(3).flatten(), np.cumsum([0, *batch.column(3).value_lengths().to_pylist()])
        grams = flat.to_numpy()
        odd = [parity_sketch(grams[a:b]) for a, b in pairwise(ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], _ragged(odd)], ["set_id", "size", "alone", "sketch"])


def _differences(a: str, b: str) -> Column:
    """A least number of n-grams that only one of two members has."""
    return F.col(f"{a}.alone") + F.col(f"{b}.alone") + least_differences(f"{a}.sketch", f"{b}.sketch")


def _links(pairs: DataFrame, segments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (set_id, other) whose overlaps in all fragments add up to the similarity."""
    pairs = kept(pairs)
    others = segments.select(F.col("set_id").alias("other"), "fragment", F.col("segment").alias("matched"))
    others = others.join(pairs.select("other").distinct(), "other", "left_semi")
    partial_overlaps = pairs.join(segments, "set_id").join(others, ["other", "fragment"])
    overlaps = partial_overlaps.select("set_id", "other", F.size(F.array_intersect("segment", "matched")).alias("n"))
    overlaps = overlaps.groupBy("set_id", "other").agg(F.sum("n").alias("n"))
    other_sizes = sizes.select(F.col("set_id").alias("other"), F.col("size").alias("other_size"))
    both = overlaps.join(sizes, "set_id").join(other_sizes, "other")
    return kept(both.where(f"n * 100 >= (size + other_size - n) * {percent}").select("set_id", "other"))


def _classes(members: DataFrame, percent: int) -> DataFrame:
    """Connected components of the similar members: text_id, class_id. Members without a link have no row."""
    segments = kept(_segments(members))
    alone = (F.col("size") - F.size("grams")).alias("alone")
    sketches = members.select("set_id", "size", alone, F.col("grams.gram"))
    sketches = kept(sketches.mapInArrow(_sketched, "set_id long, size int, alone int, sketch array<long>"))
    sizes = sketches.select("set_id", "size")
    rarest = F.slice("grams", 1, F.greatest(F.lit(0), F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - alone))
    rows = kept(members.select("set_id", "weight", F.explode(rarest).alias("g")).select("g.gram", "set_id", "weight"))
    near = _differences("a", "b") * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)

    leaders = rows.groupBy("gram").agg(F.max(F.struct("weight", "set_id")).alias("leader"))
    pairs = rows.join(leaders, "gram").select("set_id", F.col("leader.set_id").alias("other"), F.col("leader.weight").alias("weight"))
    pairs = kept(pairs.where("set_id != other").distinct())
    a, b = sketches.alias("a"), sketches.alias("b")
    close = pairs.join(a, pairs["set_id"] == F.col("a.set_id")).join(b, F.col("other") == F.col("b.set_id")).where(near)
    links = _links(close.select("a.set_id", "other"), segments, sizes, percent)

    led = links.join(pairs, ["set_id", "other"]).groupBy("set_id").agg(F.max(F.struct("weight", "other"))["other"].alias("leader"))
    rows = rows.select("gram", "set_id").join(led, "set_id", "left").withColumn("leader", F.coalesce("leader", "set_id"))
    mixed = rows.groupBy("gram").agg(F.min("leader").alias("a"), F.max("leader").alias("b")).where("a != b").select("gram")
    rows = kept(rows.join(mixed, "gram", "left_semi").join(sketches, "set_id"))
    apart = (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.leader") != F.col("b.leader"))
    pairs = rows.alias("a").join(rows.alias("b"), (F.col("a.gram") == F.col("b.gram")) & apart & near)
    missed = _links(pairs.select("a.set_id", F.col("b.set_id").alias("other")).distinct(), segments, sizes, percent)
    return components(links.union(missed))


def join_similar(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Components of documents (doc_id, text) linked by similar sets of `n` words in a row: doc_id, n_shingles, component_id.

    Two documents are linked if the n-grams that both have are at least `percent` (50 or more) of those that either has.
    component_id is the least doc_id that links lead to, and n_shingles the size of the document's set. Words are what
    white space parts, with A to Z in lower case. A text with fewer than `n` words is one n-gram.

    Returns one row for each row of `docs`. Null and empty texts, and those without words, have no n-grams and keep
    their own doc_id. Equal texts are linked, also in repeated rows. A null doc_id stays null, and component_id is null
    only where all linked documents have none. Other columns are ignored. N-grams and sets are compared by 64-bit hashes.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sets = kept(rows.mapInArrow(partial(_beginnings, n, percent), "doc_id long, set_id long, size long, first array<long>"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key")
    wanted = sets.select("set_id", key).groupBy("set_id").agg(F.min("key").alias("key")).join(_promising(sets, percent), "set_id")
    marks = docs.sparkSession.sparkContext.broadcast(_marks(wanted))
    whole = rows.select(F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)).alias("place"), "text")
    whole = kept(whole.mapInArrow(partial(_whole, n, marks), "set_id long, grams array<long>"))
    classes = _classes(kept(_members(whole, percent)), percent).withColumnRenamed("text_id", "set_id")

    firsts = sets.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")).join(classes, "set_id", "left")
    firsts = kept(firsts.select("set_id", "first", F.coalesce("class_id", "set_id").alias("class_id")))
    firsts = firsts.join(firsts.groupBy("class_id").agg(F.min("first").alias("least")), "class_id").select("set_id", "least")
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    return sets.drop("first").join(kept(firsts), "set_id", "left").select("doc_id", F.col("size").alias("n_shingles"), component)
