"""Token ids of whole texts, encoded inside tasks with a tokenizer file.

A tokenizer that drops white space and never looks across it gives a text the ids of its
white-space-separated chunks, one after the other. Most chunks recur, so each worker encodes a chunk
once and then copies its ids. Other tokenizers encode text by text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from creasebook.llm.words import Texts, Words, words

#: Chunks that a worker remembers before it starts anew; about 150 bytes each.
REMEMBERED = 1_000_000

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Chunks whose pieces are plain to see: Latin-1 letters (whose lower case is one letter), then ASCII
#: punctuation without the apostrophe.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies print each byte: printable ones as they are, the rest from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Encoder:
    """Encodes texts to ids, without the tokenizer's special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's core is all there is
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            said = json.load(file)
        pre = (said.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        normal = (said.get("normalizer") or {}).get("normalizers") or []
        self.by_chunk = (
            [x["type"] for x in normal] == ["NFC", "Replace", "Lowercase"]
            and pre[0].get("pattern") == {"Regex": _PATTERN}
            and (pre[0].get("behavior"), pre[0].get("invert")) == ("Removed", True)
        )
        self.letters = byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.tails: dict[str, list[int]] = {"": []}
        self.ids = array("I")
        self.ends = array("q", [0])

    def _chunk(self, chunk: str) -> list[int]:
        if not (plain := _PLAIN.fullmatch(chunk)):
            return self.tokenizer.encode(chunk, add_special_tokens=False).ids
        letters, tail = plain.groups()
        if tail not in self.tails:
            self.tails[tail] = [t.id for t in self.tokenizer.model.tokenize(tail)]
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(letters)] + self.tails[tail]

    def _slots(self, texts: Texts, found: Words) -> np.ndarray:
        """Where the ids of each chunk are kept. Encodes the chunks that are not known yet."""
        if len(self.known) > REMEMBERED:
            self._forget()
        order, distinct = pd.factorize(found.hashes)
        distinct = distinct.tolist()
        slots = np.fromiter((self.known.get(h, -1) for h in distinct), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[order[::-1]] = np.arange(len(order))[::-1]
            data = texts.data.tobytes()
            for k, a, b in zip(new.tolist(), found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True):
                slots[k] = self.known[distinct[k]] = len(self.ends) - 1
                self.ids.extend(self._chunk(data[a:b].decode()))
                self.ends.append(len(self.ids))
        return slots[order]

    def lengths(self, texts: Texts) -> np.ndarray:
        """The number of ids of each text."""
        if not self.by_chunk:
            return np.diff(self.encode(texts)[1])
        found = words(texts)
        slots = self._slots(texts, found)
        sizes = np.diff(np.frombuffer(self.ends, np.int64))[slots]
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[found.bounds])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `texts` in one array, and where each text's ids begin (one more than texts)."""
        if not self.by_chunk:
            whole = [bytes(texts.data[a:b]).decode() for a, b in pairwise(texts.offsets)]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
            return np.array([i for x in ids for i in x], np.uint32), np.cumsum([0, *map(len, ids)])
        found = words(texts)
        slots = self._slots(texts, found)
        ends = np.array(self.ends)
        begins, sizes = ends[slots], ends[slots + 1] - ends[slots]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begins - totals[:-1], sizes) + np.arange(totals[-1])
        return np.array(self.ids, np.uint32)[at], totals[found.bounds]


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and worker process."""
    return Encoder(path)
