"""Aligns the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into byte ranges. Tokens that overlap belong together, directly or through others,
and each such group ends where a token of either kind ends. To find the groups, every token points to the
farthest token that overlaps it. Then all pointers are doubled at once, again and again: each takes over where
its target points. They come to rest at the last token of the group, which labels all of it.

Neither tokenizer joins what is left of a space that follows a visible ASCII character with what is right of
it, so both texts and groups part there. Each such chunk is aligned once by a worker, however often it occurs.

How often two tokens are linked in the whole corpus is counted first and then read back by every document.
Workers get these counts in portions of a fixed size, one after the other, so that vocabularies of any size fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creasebook.llm.shared import kept
from creasebook.llm.tokens import byte_letters
from creasebook.llm.words import Texts, hash_ranges, pieces

#: Chunks that a worker remembers before it starts anew; about 100 bytes each.
REMEMBERED = 1_000_000
#: Chunks aligned at once. Encodings and lists of ids take far more room than what is kept of them.
ENCODED = 2_000
#: Remembered chunks whose links are counted or looked up at once.
BLOCK = 50_000
#: Pairs of tokens whose counts a worker holds at once; 17 bytes each.
PORTION = 4_000_000

_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = f"doc_id long, text string, groups string, {', '.join(f'{m} long' for m in _MEASURES)}, n_best long, count_sum long"
_NOTHING = pa.scalar("", pa.large_string())


def groups_by_pointer_jumping(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Label the tokens of two cuts of the same bytes, given where each token ends: first those of `a`, then of `b`.

    Tokens of one group get the same label, the number of the group's last token of `b`.
    """
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends))
    target = np.concatenate([len(a_ends) + over_a, np.where(a_ends[over_b] > b_ends, over_b, len(a_ends) + own)])
    while not np.array_equal(farther := target[target], target):
        target = farther
    return target - len(a_ends)


class Aligner:
    """Aligns chunks of text and remembers them. Chunks are known by their slots."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str) -> None:
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(map(letters.get, e)) if all(c in letters for c in e) else e.encode() for e in entries]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_lengths, self.b_lengths = (np.array([*map(len, side)], np.int64) for side in (self.a_bytes, self.b_bytes))
        self.space = self.b.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the chunks in order, and the slot of each
        self.places = np.zeros(0, np.int32)
        self.groups = pa.array([], pa.large_string())
        self.sizes = np.zeros((0, len(_MEASURES)), np.int32)
        self.links = np.zeros(0, np.int64)

    def blocks(self, first: int = 0) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """The chunks from slot `first` on, BLOCK at a time: their slots, how many links each has, and these links."""
        at = int(self.sizes[:first, 3].sum())
        for k in range(first, len(self.sizes), BLOCK):
            sizes = self.sizes[k : k + BLOCK, 3]
            yield slice(k, k + BLOCK), sizes, self.links[at : at + sizes.sum()]
            at += int(sizes.sum())

    def slots(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all chunks, and where those of each text begin (one more than texts)."""
        data = texts.data
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts.offsets), np.int64)
        before = np.concatenate([[33], data[:-1]])
        cut = (data == 32) & (before > 32) & (before < 127)
        cut[texts.offsets[texts.offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        order, distinct = pd.factorize(hash_ranges(data, starts, ends))
        at = np.searchsorted(self.known, distinct)
        slots = np.append(self.places, 0)[at].astype(np.int64)
        new = np.flatnonzero(np.append(self.known, 0)[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[order[::-1]] = np.arange(len(order))[::-1]
            whole = data.tobytes()
            new = new[np.argsort(distinct[new])]
            slots[new] = np.arange(len(new)) + len(self.groups)
            at = np.searchsorted(self.known, distinct[new])
            self.known, self.places = np.insert(self.known, at, distinct[new]), np.insert(self.places, at, slots[new])
            chunks = [whole[i:j] for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            groups, links, sizes = zip(*(self._align(chunks[k : k + ENCODED]) for k in range(0, len(chunks), ENCODED)), strict=True)
            self.groups = pa.concat_arrays([self.groups, *groups])
            self.links, self.sizes = np.concatenate([self.links, *links]), np.vstack([self.sizes, *sizes])
        return slots[order], np.searchsorted(starts, texts.offsets)

    def _align(self, chunks: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The groups of each chunk as text, the links of all, and the measures of each."""
        texts = [c.decode() for c in chunks]
        a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)  # it adds the space again, but not to an empty text
        b = [ids if t != " " else [self.space] for ids, t in zip(b, texts, strict=True)]
        for side, known in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join([known[i] for i in chain.from_iterable(side)]) != b"".join(chunks):
                for k in [k for k, chunk in enumerate(chunks) if b"".join([known[i] for i in side[k]]) != chunk]:
                    a[k] = b[k] = []
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
        a_first, b_first = (np.cumsum([0, *map(len, side)]) for side in (a, b))

        labels = groups_by_pointer_jumping(a_ends, b_ends)
        last = np.flatnonzero(labels[len(a_ids) :] == np.arange(len(b_ids)))
        groups = np.searchsorted(last, labels)
        order = np.argsort(groups, kind="stable")  # a group's tokens of a, then those of b
        groups, from_b = groups[order], order >= len(a_ids)
        closing = np.where(from_b, np.append(groups[1:] != groups[:-1], True) * 2, np.append(from_b[1:], True) * 1)
        marks = pa.DictionaryArray.from_arrays(pa.array(closing[: len(order)]), [",", "|", ";"]).cast(pa.large_string())
        ids = pa.array(np.concatenate([a_ids, b_ids])[order]).cast(pa.large_string())
        written = pa.LargeListArray.from_arrays(a_first + b_first, pc.binary_join_element_wise(ids, marks, _NOTHING))
        groups_text = pc.binary_join(written, _NOTHING)

        ends = np.zeros(a_ends[-1] + 1 if len(a_ends) else 0, np.bool_)
        ends[a_ends] = ends[b_ends] = True
        ends = np.flatnonzero(ends)  # between two ends, one token of each side lies over the other
        over_b = np.searchsorted(b_ends, ends)
        links = a_ids[np.searchsorted(a_ends, ends)] * len(self.b_bytes) + b_ids[over_b]
        firsts = (a_first, b_first, np.searchsorted(last, b_first), np.searchsorted(over_b, b_first))
        return groups_text, links, np.stack([np.diff(x) for x in firsts], axis=1).astype(np.int32)


@cache
def aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def _linked(tokenizers: tuple[str, str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of a batch link each pair of tokens."""
    one = aligner(*tokenizers)
    for batch in batches:
        uses = np.zeros(0, np.int64)
        for texts in pieces(batch.column(1)):
            if len(one.known) > REMEMBERED:
                yield from _linked_by(one, uses)
                one.forget()
                uses = uses[:0]
            slots, firsts = one.slots(texts)
            usable = np.repeat(_usable(one, slots, firsts), np.diff(firsts))
            found = np.bincount(slots[usable], minlength=len(one.groups))
            found[: len(uses)] += uses
            uses = found
        yield from _linked_by(one, uses)


def _linked_by(one: Aligner, uses: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often chunks link each pair of tokens, given how often each remembered chunk is used."""
    if len(uses):
        pairs = counts = np.zeros(0, np.int64)
        for slots, sizes, links in one.blocks():
            times = np.repeat(uses[slots], sizes)
            pairs, inverse = np.unique(np.concatenate([pairs, links[times > 0]]), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([counts, times[times > 0]]), len(pairs)).astype(np.int64)
        a, b = np.divmod(pairs, len(one.b_bytes))
        yield pa.RecordBatch.from_arrays([pa.array(b), pa.array(a), pa.array(counts)], ["b", "a", "n"])


def _usable(one: Aligner, slots: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether both tokenizers give back all bytes of each text, and it is not empty."""
    lost = np.concatenate([[0], np.cumsum(one.sizes[slots, 0] == 0)])[firsts]
    return np.diff(lost) == 0


def _aligned(tokenizers: tuple[str, str], counted, last: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align texts, and add to their sums what the counts in `counted` say of their links. Texts are passed on until the last."""
    one = aligner(*tokenizers)
    pairs, counts, best = counted.value
    sums = np.zeros((0, 2), np.int64)  # for each slot: links whose count is the highest, and all counts
    for batch in batches:
        for texts in pieces(batch.column(1)):
            if len(one.known) > REMEMBERED:
                one.forget()
                sums = sums[:0]
            slots, firsts = one.slots(texts)
            new = [sums]
            for _, sizes, links in one.blocks(len(sums)):
                at = np.searchsorted(pairs, links).clip(max=max(0, len(pairs) - 1))
                hit = pairs[at] == links if len(pairs) else np.zeros(len(links), np.bool_)
                found = np.stack([best[at] & hit, counts[at] * hit], axis=1) if len(pairs) else np.zeros((len(links), 2))
                found = np.vstack([np.zeros((1, 2), np.int64), np.cumsum(found, axis=0, dtype=np.int64)])
                new.append(np.diff(found[np.append(0, np.cumsum(sizes))], axis=0))
            sums = np.vstack(new)

            usable = _usable(one, slots, firsts)
            every = np.hstack([one.sizes[slots], sums[slots]])
            every = np.diff(np.vstack([np.zeros((1, 6), np.int64), np.cumsum(every, axis=0)])[firsts], axis=0) * usable[:, None]
            groups = pc.binary_join(pa.LargeListArray.from_arrays(firsts, one.groups.take(pa.array(slots))), _NOTHING)
            groups = pc.if_else(pa.array(usable), pc.utf8_rtrim(groups, ";"), _NOTHING).cast(pa.string())
            rows = batch.slice(texts.first, len(groups))
            every[:, 4] += rows.column(2).to_numpy()
            every[:, 5] += rows.column(3).to_numpy()
            texts_left = pa.nulls(len(rows), pa.string()) if last else rows.column(1)
            columns = [rows.column(0), texts_left, groups, *map(pa.array, np.ascontiguousarray(every.T))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "groups", *_MEASURES, "n_best", "count_sum"])


def _ranges(links: DataFrame) -> list[tuple[int, int]]:
    """Ranges of `b` that have about PORTION pairs each."""
    sizes = links.groupBy("b").count().orderBy("b").toArrow()
    b, parts = sizes["b"].to_numpy(), np.cumsum(sizes["count"].to_numpy()) // PORTION
    return [(int(b[parts == part][0]), int(b[parts == part][-1])) for part in np.unique(parts)] or [(0, 0)]


def _counts(links: DataFrame, b_range: tuple[int, int], n_pieces: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs (b, a, n) of a range of `b` in order, their counts, and whether no other pair of that `b` has more."""
    rows = links.where(F.col("b").between(*b_range)).toArrow()
    b, a, counts = (rows[c].to_numpy() for c in ("b", "a", "n"))
    highest = np.zeros(n_pieces, np.int64)
    np.maximum.at(highest, b, counts)
    order = np.argsort(pairs := a * n_pieces + b)
    return pairs[order], counts[order], (counts == highest[b])[order]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align the tokens of every document (doc_id, text) by a byte-level tokenizer (a) and a piece tokenizer (b).

    Both encode a space and the text, without special tokens. Returns doc_id; groups, as `a1,a2|b1;a3|b2,b3`, the
    ids of each group in order; n_a, n_b, n_groups; n_links, the pairs of tokens that overlap; count_sum, over the
    links, how often the whole corpus links the two ids; and n_best, the links for which no other id of `a` is linked
    with that id of `b` more often.

    Returns one row for each row of `docs`, repeated rows too, which all count. Null and empty texts, and those whose
    bytes a tokenizer does not give back, have no tokens: empty groups and zeros. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizers = (byte_tokenizer, piece_tokenizer)
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    links = rows.mapInArrow(partial(_linked, tokenizers), "b long, a long, n long")
    links = kept(links.groupBy("b", "a").agg(F.sum("n").alias("n")))
    n_pieces = SentencePieceProcessor(model_file=piece_tokenizer).get_piece_size()
    rows = rows.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    ranges = _ranges(links)
    for k, b_range in enumerate(ranges):
        counts = spark.sparkContext.broadcast(_counts(links, b_range, n_pieces))
        last = k == len(ranges) - 1
        aligned = rows.mapInArrow(partial(_aligned, tokenizers, counts, last), _ALIGNED)
        rows = aligned if last else kept(aligned).select("doc_id", "text", "n_best", "count_sum")
    return rows.select("doc_id", "groups", *_MEASURES, "n_best", "count_sum")
