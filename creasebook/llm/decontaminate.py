"""Finds passages of benchmark items in documents.

A document is read through windows as long as an item; one shorter than the item is a window itself. Each window's SimHash is looked up in an index
of the items' fingerprints, which are cut into eight blocks of eight bits: fingerprints within RADIUS
bits of each other are within two bits in some block, so none is missed. Weighted shingles then decide.

Only windows that hold a shingle of an item where the item has it are read, and short documents that hold
one anywhere, since no others can be similar. The items go to all tasks, at most ITEMS of them at once; more take more passes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.llm.words import PUNCTUATION, Texts, Words, ngrams, pieces, words

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of texts with a similarity of 0.8 differ in 10 of 64 bits on average, and in over 20 once in 5,000.
RADIUS = 20
ITEMS = 10_000

_BITS = np.array([bin(x).count("1") for x in range(256)], np.uint8)
_NEAR = _BITS[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // 8


class Items:
    """Fingerprints and shingles of benchmark items, by their length in words."""

    def __init__(self, ids: pa.Array, texts: pa.Array) -> None:
        self.ids, self.shingles, self.sizes = ids, [], []
        for part in pieces(texts):
            found = words(part, PUNCTUATION)
            for a, b in zip(found.bounds, found.bounds[1:], strict=False):
                self.sizes.append(int(b - a))
                self.shingles.append(ngrams(found.hashes[a:b], min(SHINGLE, max(1, int(b - a)))))
        places = defaultdict(list)
        for item, own in enumerate(self.shingles):
            for at, shingle in enumerate(own.tolist()):
                places[shingle].append((item, at))
        self.places = dict(places)
        #: A shingle that many items have in common, such as an instruction, counts less.
        self.weights = {s: 1 / len({item for item, _ in x}) for s, x in places.items()}
        self.known = np.array(sorted(places), np.uint64)
        self.lengths = sorted({min(SHINGLE, n) for n in self.sizes if n})
        self.by_size = {n: np.flatnonzero(np.array(self.sizes) == n) for n in set(self.sizes) if n}
        self.prints = {n: self.fingerprints(np.stack([self.shingles[k] for k in x])) for n, x in self.by_size.items()}
        self.all_prints = np.zeros((len(self.sizes), 8), np.uint8)
        for n, x in self.by_size.items():
            self.all_prints[x] = self.prints[n]

    def fingerprints(self, windows: np.ndarray) -> np.ndarray:
        """SimHash of each row of shingles, as eight bytes."""
        weights = np.ones(windows.shape)
        known = np.isin(windows, self.known)
        weights[known] = [self.weights[s] for s in windows[known].tolist()]
        bits = np.unpackbits(np.ascontiguousarray(windows).view(np.uint8).reshape(*windows.shape, 8), axis=2)
        return np.packbits(np.einsum("wsb,ws->wb", bits * 2.0 - 1, weights) > 0, axis=1)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weight of the shingles that a window and an item share, of the weight of all their shingles."""
        a, b = Counter(window.tolist()), Counter(self.shingles[item].tolist())
        weight = lambda x: sum(n * self.weights.get(s, 1.0) for s, n in x.items())
        return weight(a & b) / weight(a | b)

    def _windows(self, found: Words, k: int) -> tuple[np.ndarray, dict[int, set[int]], dict[tuple[int, int], set[int]]]:
        """Shingles of k words of all texts, and what can match an item.

        That is where windows of each size start, and texts (first word, end) with the longer items they may be.
        """
        shingles = ngrams(found.hashes, k)
        starts, short = defaultdict(set), defaultdict(set)
        hits = np.flatnonzero(np.isin(shingles, self.known))
        ends = found.bounds[np.searchsorted(found.bounds, hits, "right")]
        begins = found.bounds[np.searchsorted(found.bounds, hits, "right") - 1]
        for at, begin, end in zip(hits.tolist(), begins.tolist(), ends.tolist(), strict=True):
            if at + k > end:
                continue
            for item, place in self.places[int(shingles[at])]:
                size = self.sizes[item]
                if min(SHINGLE, size) != k:
                    continue
                if size <= end - begin:
                    starts[size].add(min(max(at - place, begin), end - size))
                else:
                    short[begin, end].add(item)
        return shingles, starts, short

    def find(self, texts: Texts) -> dict[tuple[int, int], float]:
        """The items in each text: the best similarity for each pair of text and item."""
        found, best = words(texts, PUNCTUATION), {}

        def compare(begin: int, window: np.ndarray, own: np.ndarray, item: int, other: np.ndarray) -> None:
            """Keep the similarity of a window and an item whose fingerprints are near each other."""
            if _BITS[own ^ other].sum() <= RADIUS:
                similarity = self.similarity(window, item)
                pair = int(np.searchsorted(found.bounds, begin, "right")) - 1 + texts.first, item
                if similarity >= max(SIMILARITY, best.get(pair, 0)):
                    best[pair] = similarity

        for k in self.lengths:
            shingles, starts, short = self._windows(found, k)
            for (begin, end), items in short.items():
                window = shingles[begin : end - k + 1]
                own = self.fingerprints(window[None])[0]
                items = np.array(sorted(items))
                for item in items[_BITS[self.all_prints[items] ^ own].sum(axis=1) <= RADIUS].tolist():
                    compare(begin, window, own, item, self.all_prints[item])
            for size, at in starts.items():
                for some in np.array_split(np.array(sorted(at)), -(-len(at) // 1000)):
                    windows = shingles[some[:, None] + np.arange(size - k + 1)]
                    prints, items = self.fingerprints(windows), self.prints[size]
                    near = np.zeros((len(some), len(items)), np.bool_)
                    for block in range(8):
                        near |= _NEAR[prints[:, block, None], items[None, :, block]]
                    for w, i in np.argwhere(near).tolist():
                        compare(int(some[w]), windows[w], prints[w], int(self.by_size[size][i]), items[i])
        return best


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    items = benchmark.select("item_id", F.lower(F.col("text").cast("string")).alias("text")).where("text != ''")
    passes = -(-items.count() // ITEMS)
    for k in range(passes):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow().combine_chunks()
        if len(table):
            yield Items(table["item_id"].combine_chunks(), table["text"].combine_chunks())


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) in documents (doc_id, text): doc_id, item_id, similarity.

    Returns a row for each row of `docs` and item of which some passage, or the whole of a shorter document,
    has five-word shingles with a similarity of 0.8 or more; repeated rows of either table give repeated
    rows. Words are compared in lower case and without punctuation; an item under five words is one shingle.
    Null and empty texts match nothing, null ids stay null, and other columns are ignored.
    """
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()

    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = {pair: s for texts in pieces(batch.column(1)) for pair, s in items.find(texts).items()}
                rows = pa.array([row for row, _ in best], pa.int64())
                found = pa.array([item for _, item in best], pa.int64())
                columns = [batch.column(0).take(rows), items.ids.take(found), pa.array(best.values(), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity"])

        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")))
    schema = f"doc_id long, item_id {id_type}, similarity double"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        out = out.union(texts.mapInArrow(search(items), schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item. All other rows and all columns stay."""

    def clean(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                k = batch.num_columns - 1
                keep = np.ones(len(batch), np.bool_)
                for texts in pieces(batch.column(k)):
                    keep[[row for row, _ in items.find(texts)]] = False
                yield batch.select(range(k)).filter(pa.array(keep))

        return run

    for items in _blocks(benchmark):
        docs = docs.select("*", F.lower(F.col("text").cast("string"))).mapInArrow(clean(items), docs.schema)
    return docs
