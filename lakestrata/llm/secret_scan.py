"""Find secrets in texts, also where they are wrapped in encodings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. A
worklist then unwraps what the text holds encoded: stretches with percent or backslash escapes,
base64, and compressed data inside base64. Each unwrapped layer is scanned by the same patterns
and put on the list itself, until nothing is left to unwrap. A layer that was seen before at the
same place is skipped, so data that unpack to themselves end. Every find is mapped back through
its layers to the stretch of the original text that hides it.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakestrata.llm.common import by_batch

KINDS = ("assign", "access", "hex")
Span = tuple[int, int, str]

_NAMES = (b"passw", b"secret", b"token", b"api")
_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
#: Runs that may be base64, in either of its alphabets; a long hexadecimal string lies in one too.
_PACKED = re.compile(rb"[A-Za-z0-9+/_-]{16,}")
#: A percent or backslash escape; one that was itself escaped, however often, is undone in one step.
_ESCAPE = re.compile(rb"%(?:25)*([0-9A-Fa-f]{2})|\\(?:x5[Cc]|u005[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_VISIBLE = re.compile(rb"[!-~]*")
_CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f]")

#: Bytes that the compressed layers of one text may unpack to; what would exceed it is counted, not read.
UNPACKED_BYTES = 16 << 20


class Layer(NamedTuple):
    """Data found in a text, and where in the text each byte begins and the one before it ends."""

    data: bytes
    begin: np.ndarray | None = None  # None: the layer is the text itself
    end: np.ndarray | None = None

    def place(self, a: int, b: int) -> tuple[int, int]:
        return (a, b) if self.begin is None else (int(self.begin[a]), int(self.end[b]))

    def inner(self, data: bytes, begin: np.ndarray, end: np.ndarray) -> Layer:
        """A layer unwrapped from this one, by the places of its bytes here."""
        return Layer(data, begin, end) if self.begin is None else Layer(data, self.begin[begin], self.end[end])


def pattern_spans(data: bytes, packed: list[tuple[int, int]]) -> Iterator[Span]:
    """Matches of the patterns in UTF-8 text, as bytes; ``packed`` are the matches of _PACKED."""
    low = data.lower()
    if any(name in low for name in _NAMES):
        yield from ((m.start(), m.end(), "assign") for m in _ASSIGN.finditer(data) if len(m[1]) >= 12)
    if b"AKIA" in data:
        yield from ((m.start(), m.end(), "access") for m in _ACCESS.finditer(data) if len(m[0]) >= 18)
    for a, b in packed:
        yield from ((m.start(), m.end(), "hex") for m in _HEX.finditer(data, a, b))


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """Each stretch of visible characters that holds escapes, with these decoded."""
    data, done = layer.data, 0
    found = _ESCAPE.search(data) if b"%" in data or b"\\" in data else None
    while found:
        start = found.start()
        while start > done and 33 <= data[start - 1] <= 126:
            start -= 1
        done = _VISIBLE.match(data, found.start()).end()
        out, at, last = bytearray(), [], start
        for m in _ESCAPE.finditer(data, start, done):
            point = int(m[m.lastindex], 16)
            plain = bytes([point]) if m.lastindex == 1 else chr(point).encode("utf-8", "replace")
            at += [*range(last, m.start()), *[m.start()] * len(plain)]
            out += data[last:m.start()] + plain
            last = m.end()
        at = np.array([*at, *range(last, done + 1)])
        yield layer.inner(bytes(out + data[last:done]), at, at)
        found = _ESCAPE.search(data, done)


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0


def _decoded(data: bytes) -> bytes:
    whole = data[:len(data) - (len(data) % 4 == 1)]
    return base64.urlsafe_b64decode(whole.replace(b"+", b"-").replace(b"/", b"_") + b"=" * (-len(whole) % 4))


def _is_text(data: bytes) -> bool:
    try:
        return not _CONTROL.search(data) and bool(data.decode())
    except UnicodeDecodeError:
        return False


def _from_base64(layer: Layer, packed: list[tuple[int, int]]) -> Iterator[Layer]:
    """The runs that hold text or compressed data in base64."""
    for a, b in packed:
        plain = _decoded(layer.data[a:b])
        if _is_compressed(plain) or _is_text(plain):
            at = np.arange(len(plain) + 1) * 4
            yield layer.inner(plain, a + at // 3, np.minimum(b, a - (-at // 3)))


def scan(text: str) -> tuple[list[Span], list[Span], int]:
    """Spans of the patterns in ``text``, all spans, and how many compressed layers didn't fit.

    Spans are in code points, ends exclusive, ordered by start and kind. A find in a layer adds a
    span unless one of the same kind covers its place already.
    """
    data = text.encode("utf-8", "replace")
    work, seen, base, added = [Layer(data)], set(), [], set()
    room, unread = UNPACKED_BYTES, 0
    while work:
        layer = work.pop()
        whole = layer.place(0, len(layer.data))
        if (layer.data, whole) in seen:
            continue
        seen.add((layer.data, whole))
        if layer.data is not data and _is_compressed(layer.data):
            reader = zlib.decompressobj(47)
            try:
                plain = reader.decompress(layer.data, room + 1)
            except zlib.error:
                continue
            if len(plain) > room:
                unread += 1
            elif _is_compressed(plain) or _is_text(plain):
                room -= len(plain)
                work.append(Layer(plain, *(np.broadcast_to(np.int64(at), len(plain) + 1) for at in whole)))
            continue
        packed = [m.span() for m in _PACKED.finditer(layer.data)]
        spans = pattern_spans(layer.data, packed)
        if layer.data is data:
            base = list(spans)
        else:
            added |= {(*layer.place(a, b), kind) for a, b, kind in spans}
        work += _unescaped(layer)
        work += _from_base64(layer, packed)
    more = [s for s in sorted(added) if not any(o[0] <= s[0] and s[1] <= o[1] and o[2] == s[2] for o in base)]
    if not text.isascii():
        begins = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        point = lambda at: int(begins[at]) - 1 if at < len(data) else len(text)
        base, more = ([(point(a), point(b), kind) for a, b, kind in spans] for spans in (base, more))
    order = lambda spans: sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return order(base), order(base + more), unread


def find(docs: DataFrame) -> DataFrame:
    """Secrets in every document (doc_id, text); null is empty, and repeated rows count each.

    Returns doc_id, base (spans of the patterns in the text itself), spans (these and the ones
    found in unwrapped layers), both arrays of (start, end, kind) in code points, and unread,
    the number of compressed layers left out because they unpack to more than 16 MB.
    """
    kind = "array<struct<start:long,end:long,kind:string>>"
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        base, spans, unread = zip(*(scan(t.as_py() or "") for t in batch.column(1)))
        named = lambda rows: pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in rows], arrow)
        return pa.RecordBatch.from_arrays([batch.column(0), named(base), named(spans), pa.array(unread, pa.int64())],
                                          ["doc_id", "base", "spans", "unread"])

    own = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(docs.select("doc_id", "text"), run, f"doc_id {own}, base {kind}, spans {kind}, unread long")
