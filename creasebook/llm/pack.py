"""Packs documents into training sequences of several permitted lengths.

Each task packs the documents it reads, a window at a time, so nothing is shuffled. Within a window,
pieces are placed longest first into the open bin that they fill best. When none has room, a new bin
opens at the permitted length that promises the least cost per token, judged by how well the pieces
still to come would fill it. At the end each bin shrinks to the shortest permitted length that holds
its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.llm.tokens import encoder
from creasebook.llm.words import pieces

LENGTHS = (1024, 2048, 4096, 8192)
#: Pieces packed together; more would hardly fill bins better.
WINDOW = 50_000
#: Sequence length at which attention costs as much as all the rest of a training step.
ATTENTION_PARITY = 32_768

SCHEMA = (
    "doc_id long, part int, part_start long, n_tokens int, bin_id long, bin_start int, capacity int"
)


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: linear in its length, plus attention."""
    return length * (1 + length / ATTENTION_PARITY)


def _promised_cost(capacity: int, left: list[int], present: int) -> float:
    """Cost per token of a bin of `capacity` filled with the longest pieces that still fit."""
    room, used = capacity, {}
    while fits := present & ((1 << (room + 1)) - 1):
        length = fits.bit_length() - 1
        take = min(room // length, left[length] - used.get(length, 0))
        used[length] = take
        room -= take * length
        present &= ~(1 << length)
    return sequence_cost(capacity) / (capacity - room) if room < capacity else float("inf")


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of 1 to max(lengths) tokens. Returns each piece's bin, its start there, and the bins' lengths."""
    lengths = sorted(lengths)
    left = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()
    present = sum(1 << int(s) for s in np.unique(sizes))  # lengths of pieces not placed yet
    by_room: dict[int, list[int]] = {}
    rooms = 0  # the rooms that open bins have, as bits
    bins, starts, used, opened = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int32), [], []
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: _promised_cost(c, left, present))
            at = len(used)
            used.append(0)
            opened.append(room)
        bins[k], starts[k] = at, used[at]
        used[at] += size
        left[size] -= 1
        if not left[size]:
            present &= ~(1 << size)
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    return bins, starts, np.array(lengths, np.int32)[np.searchsorted(lengths, used)]


def _parts(totals: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents longer than `longest`: each part's document, number and size."""
    n = -(-totals // longest)
    doc = np.repeat(np.arange(len(totals)), n)
    part = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    return doc, part, np.minimum(longest, totals[doc] - part * longest)


def pack_documents(docs: DataFrame, tokenizer: str, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place every document of `docs` (doc_id, text) in a training sequence.

    A document takes its token ids and one end id. Null and empty texts take the end id alone. One
    longer than the longest permitted length is cut into parts, which may lie in different bins. Rows
    that repeat are packed each time; a null doc_id stays null; other columns are ignored. Returns one
    row for each part: `part_start` counts tokens in the document, `bin_start` in the bin.
    """
    longest = max(lengths)

    def packed(ids: list, totals: list[np.ndarray], first_bin: int) -> tuple[pa.RecordBatch, int]:
        doc, part, sizes = _parts(np.concatenate(totals), longest)
        bins, starts, capacity = best_fit(sizes, lengths)
        columns = [
            pa.concat_arrays(ids).take(pa.array(doc)),
            pa.array(part, pa.int32()),
            pa.array(part * longest, pa.int64()),
            pa.array(sizes, pa.int32()),
            pa.array(bins + first_bin, pa.int64()),
            pa.array(starts, pa.int32()),
            pa.array(capacity[bins], pa.int32()),
        ]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays(columns, names), first_bin + len(capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        next_bin = TaskContext.get().partitionId() << 40
        ids, totals, waiting = [], [], 0
        for batch in batches:
            for texts in pieces(batch.column(1)):
                sizes = encode.lengths(texts) + 1
                ids.append(batch.column(0).slice(texts.first, len(sizes)))
                totals.append(sizes)
                waiting += int((-(-sizes // longest)).sum())
                if waiting >= WINDOW:
                    done, next_bin = packed(ids, totals, next_bin)
                    yield done
                    ids, totals, waiting = [], [], 0
        if totals:
            yield packed(ids, totals, next_bin)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
