"""Token ids of a corpus in binary files, with access by document key.

Documents are stored in ascending order of doc_id, cut into shards. `<shard>.ids` holds the raw ids, two
bytes each if the vocabulary allows, four if not, little-endian. `<shard>.npz` tells where each document
ends and holds the index: a minimal perfect hash of the shard's keys, with a fingerprint and the first
document of each key. A look-up tests a few bits and reads one place, however many keys there are.
`shards.json` lists the shards in order. It is written last, so a store that has it is complete.
"""

from __future__ import annotations

import io
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.llm.tokens import encoder
from creasebook.llm.words import mix, pieces

SHARD_ROWS = 20_000
#: Bits for each key in a level of the index. At 2, about 60 % of the keys find a place of their own in each level.
SPREAD = 2


class KeyIndex:
    """A minimal perfect hash: each of n keys has a slot of its own from 0 to n - 1.

    A level is a row of bits. Keys that no other key meets there set their bit; the others go on to the next
    level. A key's slot is the number of bits set before its own. Keys never stored are told by fingerprints.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, prints: np.ndarray) -> None:
        self.bits, self.sizes, self.prints = bits, sizes, prints
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys.view(np.uint64) + seed) % np.uint64(size)).view(np.int64)

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (mix(~keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index distinct 64-bit keys."""
        left, levels = keys, []
        while len(left):
            size = -(-len(left) * SPREAD // 8) * 8
            at = cls._place(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone))
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint8)
        index = cls(bits, np.array([8 * len(x) for x in levels], np.int64), np.zeros(len(keys), np.uint32))
        index.prints[index._slots(keys)] = cls._print(keys)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = self._place(keys[left], level, size) + start
            byte, bit = self.bits[at >> 3], at & 7
            found = (byte >> (7 - bit)) & 1 == 1
            at, byte, bit = at[found], byte[found].astype(np.int64), bit[found]
            slots[left[found]] = self.before[at >> 3] + np.bitwise_count(byte >> (8 - bit))
            left, start = left[~found], start + size
        return slots

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for one that was never stored (but for one such key in four billion)."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == self._print(keys[known])
        return np.where(known, slots, -1)


class Shard:
    """One shard of a store, for reading."""

    def __init__(self, folder: str, name: str) -> None:
        self.files, self.path = fs.FileSystem.from_uri(f"{folder}/{name}")
        with self.files.open_input_file(f"{self.path}.npz") as file:
            self.tables = dict(np.load(io.BytesIO(file.read())))
        self.index = KeyIndex(*(self.tables[x] for x in ("bits", "sizes", "prints")))

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document of each key and the one after its last; 0 and 0 for unknown keys."""
        slots = self.index.look_up(keys)
        return tuple(np.where(slots >= 0, self.tables[x][slots], 0) if len(slots) else slots for x in ("first", "last"))

    def ids(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of documents first to last - 1, one document at a time."""
        ends, kind = self.tables["ends"], self.tables["kind"].dtype
        with self.files.open_input_file(f"{self.path}.ids") as file:
            file.seek(int(ends[first]) * kind.itemsize)
            for k in range(first, last):
                yield np.frombuffer(file.read(int(ends[k + 1] - ends[k]) * kind.itemsize), kind)


def _write(files: fs.FileSystem, path: str, kind: np.dtype, keys: list, ids: list[bytes], nulls: int) -> int:
    """Write a shard. A task that runs again writes the same bytes."""
    ends = np.concatenate([[0], np.cumsum([len(x) // kind.itemsize for x in ids])]).astype(np.int64)
    own = np.array(keys[nulls:], np.int64)
    distinct, first, counts = np.unique(own, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    slots = index.look_up(distinct)
    tables = {name: np.zeros(len(distinct), np.int64) for name in ("keys", "first", "last")}
    for name, values in (("keys", distinct), ("first", first + nulls), ("last", first + nulls + counts)):
        tables[name][slots] = values
    packed = io.BytesIO()
    np.savez(packed, bits=index.bits, sizes=index.sizes, prints=index.prints, ends=ends, kind=np.zeros(0, kind), nulls=nulls, **tables)
    with files.open_output_stream(f"{path}.ids") as file:
        for x in ids:
            file.write(x)
    with files.open_output_stream(f"{path}.npz") as file:
        file.write(packed.getvalue())
    return int(ends[-1])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode documents (doc_id, text) and store them in the new folder `folder`, given as a URI.

    Each document ends with `end_id`; null and empty texts hold nothing else. Documents with a null doc_id
    come first. Rows that share a doc_id follow each other. A doc_id with many rows is dealt to several
    shards, each of which has it in its index. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), F.col("text").cast("string"))
    shards = max(1, -(-docs.count() // SHARD_ROWS))
    cuts = [k / shards for k in range(1, shards)]
    bounds = np.array(docs.agg(F.percentile_approx("key", cuts, 100 * shards)).first()[0] if cuts else [], np.int64)
    kind = np.dtype("<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = 0
        for batch in batches:
            for texts in pieces(batch.column(1)):
                ids, bounds_of = encoder(tokenizer).encode(texts)
                ids = ids.astype(kind)
                rows = [ids[a:b].tobytes() + end for a, b in zip(bounds_of, bounds_of[1:], strict=False)]
                keys = batch.column(0).slice(texts.first, len(rows))
                low, high = (np.searchsorted(bounds, keys.to_numpy(), side) for side in ("left", "right"))
                shard = low + (np.arange(dealt, dealt + len(rows)) % (high - low + 1))
                dealt += len(rows)
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), keys, pa.array(rows)], ["shard", "key", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        shard, keys, ids = None, [], []

        def finish() -> pa.RecordBatch:
            nulls = keys.count(-(1 << 63))
            total = _write(files, f"{path}/{shard:08d}", kind, keys, ids, nulls)
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "tokens": [total]})

        for batch in batches:
            for at, key, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != shard:
                    if ids:
                        yield finish()
                    shard, keys, ids = at, [], []
                keys.append(key)
                ids.append(row)
        if ids:
            yield finish()

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    encoded = docs.mapInArrow(encode, "shard int, key long, ids binary").repartition(shards, "shard")
    written = encoded.sortWithinPartitions("shard", "key").mapInArrow(write, "shard int, tokens long").collect()
    start, listed = 0, []
    for shard, tokens in sorted(written):
        listed.append({"name": f"{shard:08d}", "start": start})
        start += tokens
    with files.open_output_stream(f"{path}/shards.json") as file:
        file.write(json.dumps(listed).encode())


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Each shard's documents are found by key through its index. The checksum is over the ids as unsigned
    32-bit little-endian numbers.
    """
    files, path = fs.FileSystem.from_uri(folder)
    with files.open_input_file(f"{path}/shards.json") as file:
        listed = [(x["name"], x["start"]) for x in json.loads(file.read())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = Shard(folder, name)
                ends, nulls = shard.tables["ends"], int(shard.tables["nulls"])
                keys = np.sort(shard.tables["keys"])
                first, last = shard.documents(keys)
                doc_ids = pa.array([None] * nulls + np.repeat(keys, last - first).tolist(), pa.int64())
                sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in shard.ids(0, len(ends) - 1)]
                columns = [doc_ids, pa.array(ends[:-1] + start), pa.array(np.diff(ends)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.createDataFrame(listed, "name string, start long").repartition(max(1, len(listed)))
    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
