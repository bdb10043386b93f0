"""Finds credentials in documents, also inside encoded layers.

Each text is scanned as it stands. Then a worklist unwraps its layers: URL escapes, Unicode escapes,
base64 and gzip or zlib data, one in the other, until no layer gives new text. Layers already seen in
the same place are skipped, so encodings that lead back to themselves end. What is found in a layer is
reported at the place in the original text that it was decoded from. Encoded data that a text repeats
is unwrapped once and reported at each of its places.

Layers need not be clean: base64 may follow other characters of its alphabet, as in a path, bytes may be
no valid text, and compressed data may be cut short. Whatever can be decoded is scanned. Compressed data is
read in overlapping windows, so that a small text that unpacks to a very large one is scanned to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Unpacked bytes scanned at once, and how many of them the next window repeats. A secret or an encoded layer
#: within unpacked data is whole in one window if it is no longer than that.
WINDOW = 16 << 20
OVERLAP = 4 << 20
#: Compressed bytes unpacked at once. Of broken data, what the last of them hold is lost.
STEP = 256

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Escaped escapes, such as %2541, are taken together.
_URL_ESCAPES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
#: In forms, a plus stands for a space.
_FORM_ESCAPES = re.compile(r"(?:\+|%(?:25)*[0-9A-Fa-f]{2})+")
_UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
#: How gzip and zlib data begin.
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: The shortest secret, `token=` with 8 characters, has 14, which are 19 in base64.
SHORTEST = 19
_BASE64 = re.compile(rf"([A-Za-z0-9+/_-]{{{SHORTEST},}})={{0,2}}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: Lines of base64 characters alone, from the end of the line before them to the beginning of the one after them.
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)+={0,2}")

SCHEMA = "doc_id long, found array<struct<kind: string, start: int, end: int, depth: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    depth: int  # 0 in the text itself, else the number of layers unwrapped


class Layer(NamedTuple):
    """Decoded text. Its stretches begin at `at`; each is either copied from `start` on or decoded from start to end."""

    text: str
    at: list[int]
    source: list[tuple[int, int, bool]]
    depth: int

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The range of the original text that characters start to end come from."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        a, _, copied = self.source[first]
        begin = a + (start - self.at[first]) * copied
        b, until, copied = self.source[last]
        return begin, b + end - self.at[last] if copied else until


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 8:
            yield "assign", *m.span()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _url(escapes: str) -> str:
    return bytes.fromhex(re.sub(r"%(?:25)*(?=[0-9A-Fa-f]{2})", "", escapes)).decode(errors="replace")


def _form(escapes: str) -> str:
    return _url(escapes.replace("+", "%20"))


def _unicode(escapes: str) -> str:
    units = re.findall(r"[ux]([0-9A-Fa-f]+)", escapes)
    return b"".join(int(x, 16).to_bytes(2, "big") for x in units).decode("utf-16-be", "replace")


def _escapes(text: str) -> Iterator[tuple[re.Pattern, Callable[[str], str]]]:
    """The kinds of escapes in a text: what finds them, and what decodes them."""
    if "%" in text and _URL_ESCAPES.search(text):
        yield _URL_ESCAPES, _url
        if "+" in text:
            yield _FORM_ESCAPES, _form
    if "\\" in text and _UNICODE_ESCAPES.search(text):
        yield _UNICODE_ESCAPES, _unicode


def _unescaped(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Layer:
    """The layer with all escapes that `pattern` finds decoded."""
    parts, at, source, length, done = [], [], [], 0, 0

    def copy(start: int, end: int) -> None:
        """Keep a stretch, cut where the layer's own stretches begin."""
        nonlocal length
        while start < end:
            k = bisect_right(layer.at, start) - 1
            to = min(end, layer.at[k + 1]) if k + 1 < len(layer.at) else end
            at.append(length)
            source.append((*layer.origin(start, to), layer.source[k][2]))
            parts.append(layer.text[start:to])
            length += to - start
            start = to

    for m in pattern.finditer(layer.text):
        plain = decode(m.group())
        copy(done, m.start())
        at.append(length)
        source.append((*layer.origin(*m.span()), False))
        parts.append(plain)
        length += len(plain)
        done = m.end()
    copy(done, len(layer.text))
    return Layer("".join(parts), at, source, layer.depth + 1)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What the compressed data in `data` hold, in parts: all members, and broken ones up to the break."""
    at = 0
    while begin := _COMPRESSED.search(data, at):
        if begin.start() > at:
            yield b"\n"
        at, stream = begin.start(), zlib.decompressobj(47)
        try:
            while at < len(data) and not stream.eof:
                packed = data[at : at + STEP]
                at += len(packed)
                while packed and not stream.eof:
                    yield stream.decompress(packed, OVERLAP)
                    packed = stream.unconsumed_tail
            yield stream.flush()
            at -= len(stream.unused_data)
        except zlib.error:
            at = begin.start() + 1


def _windows(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Join parts to windows, each of which begins with the end of the one before."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part)
        if size >= WINDOW:
            yield (window := b"".join(waiting))
            waiting, size = [window[-OVERLAP:]], OVERLAP
    yield b"".join(waiting)


def _wrapped(text: str) -> Iterator[tuple[str, int, int]]:
    """Base64 that is wrapped: lines of one length, and the shorter line that ends it.

    The first line may have something else before it, and so any length. As ordinary words may stand
    where the first and the last line would, the lines are also joined without them.
    """
    for block in _LINES.finditer(text):
        if block.end() - block.start() <= SHORTEST:
            continue
        lines = [m.span() for m in _LINE.finditer(text, *block.span())]
        widths = [end - start for start, end in lines]
        first = 0
        for after in range(1, len(lines) + 1):
            if after < len(lines) and widths[after] == widths[first]:
                continue
            ends = [after, after + 1] if after < len(lines) and widths[after] < widths[first] else [after]
            for a in (0, 1) if first < 2 else (first,):
                for b in ends:
                    if b - a > 1 and sum(widths[a:b]) >= SHORTEST:
                        end = block.end() if b == len(lines) else lines[b - 1][1]
                        yield "".join(text[i:j] for i, j in lines[a:b]), lines[a][0], end
            first = after


def _chunks(text: str) -> Iterator[tuple[str, int, int]]:
    """What may be base64 in a text, and where it is: single lines, and wrapped ones joined."""
    for m in _BASE64.finditer(text):
        yield m.group(1), *m.span()
    if "\n" in text:
        yield from _wrapped(text)


def _payloads(chunk: str) -> Iterator[bytes]:
    """What a base64 chunk may hold. Up to three characters before it may belong to no group of four."""
    chunk = chunk.replace("-", "+").replace("_", "/")
    for shift in range(4):
        part = chunk[shift : len(chunk) - ((len(chunk) - shift) % 4 == 1)]
        yield base64.b64decode(part + "=" * (-len(part) % 4))


def _hidden(chunk: str) -> dict[str, int]:
    """The kinds of secrets in all layers of a base64 chunk, each with the number of layers around it."""
    found: dict[str, int] = {}
    work, seen = [(_payloads(chunk), 1)], set()
    while work:
        layers, depth = work[-1]
        if (data := next(layers, None)) is None:
            work.pop()
            continue
        if (digest := hashlib.blake2b(data, digest_size=16).digest()) in seen:
            continue
        seen.add(digest)
        text = data.decode(errors="replace")
        for kind, _, _ in _matches(text):
            found[kind] = min(depth, found.get(kind, depth))
        work.append((_inner_layers(text), depth + 1))
        if _COMPRESSED.search(data):
            work.append((_windows(_unpacked(data)), depth))
    return found


def _inner_layers(text: str) -> Iterator[bytes]:
    """Everything that is encoded in a text, decoded once."""
    for pattern, decode in _escapes(text):
        yield pattern.sub(lambda m, decode=decode: decode(m.group()), text).encode()
    for chunk, _, _ in _chunks(text):
        yield from _payloads(chunk)


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by start, then kind. Those of the text itself have depth 0 and always stay."""
    spans: dict[tuple[str, int, int], Span] = {}
    hidden: dict[str, dict[str, int]] = {}
    work, seen = [Layer(text, [0], [(0, len(text), True)], 0)], {text}
    while work:
        layer = work.pop()
        found = [(*m, layer.depth) for m in _matches(layer.text)]
        for chunk, start, end in _chunks(layer.text):
            if chunk not in hidden:
                hidden[chunk] = _hidden(chunk)
            found += [(kind, start, end, layer.depth + depth) for kind, depth in hidden[chunk].items()]
        for kind, start, end, depth in found:
            place = (kind, *layer.origin(start, end))
            spans.setdefault(place, Span(*place, depth))
        for pattern, decode in _escapes(layer.text):
            new = _unescaped(layer, pattern, decode)
            if new.text not in seen:
                seen.add(new.text)
                work.append(new)
    return sorted(spans.values(), key=lambda s: (s.start, KINDS.index(s.kind), s.end, s.depth))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document (doc_id, text), in code points of its whole text, `end` exclusive.

    Returns one row for each row of `docs`, repeated rows too. Null and empty texts have no secrets; a
    null doc_id stays null; other columns are ignored.
    """
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "depth": pa.int32()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_secrets(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def _redacted(text: str | None, mark: str) -> str | None:
    if not text:
        return text
    parts, done = [], 0
    for span in find_secrets(text):
        if span.start >= done:
            parts += [text[done : span.start], mark]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """`docs` with each secret in `text` replaced by `mark`. All rows, other columns and null texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            text = pa.array([_redacted(x.as_py(), mark) for x in batch.column(k)], batch.schema.field(k).type)
            yield batch.set_column(k, batch.schema.field(k), text)

    return docs.mapInArrow(run, docs.schema)
