"""Find stretches of words that repeat with a period, and cut each down to its first period.

Think of a text as a matrix that has a mark where word ``i`` equals word ``i - q``. A stretch of
period ``q`` is then a line of marks on diagonal ``q``. The search goes from word to word: an
earlier occurrence lengthens the line of its diagonal by one, and a line that ends long enough
is reported at once.

Frequent words would mark nearly every diagonal. So an occurrence counts only with the words
that follow it, as many as the longest period searched for. Inside a stretch the last such
occurrence lies exactly one smallest period back, so a single diagonal per word is kept and
multiples of a period never appear. Periods below 16 are searched with 16 words, then those
below 32 with 32, and so on; each step looks only at words whose shorter stretch occurred twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakestrata.llm.common import by_batch
from lakestrata.llm.words import Words, mix, words

#: A stretch has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
_SHORTEST = 16
_R = np.uint64(0x9E3779B97F4A7C15)
Run = tuple[int, int, int]


def _lines(at: np.ndarray, lag: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start, length, period) of the lines that marks (word, diagonal), ordered by word, form."""
    if len(at):
        first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0)))
        last = np.append(first[1:], len(at)) - 1
        start, period = at[first] - lag[first], lag[first]
        length = at[last] + size - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        yield start[long], length[long], period[long]


def group_runs(group: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (word of the group), length and period of every stretch, by start and period."""
    text = np.repeat(np.arange(len(group.text) - 1), np.diff(group.text))
    size, hashed, found = 1, group.hashes, []
    while size < _SHORTEST and len(hashed) > size:
        hashed, size = mix(hashed[:-size] * _R + hashed[size:]), 2 * size
    low, near = 1, np.arange(max(0, len(text) - size + 1))
    while len(near):
        near = near[text[near] == text[near + size - 1]]
        order = np.argsort(hashed[near], kind="stable")
        now = near[order]
        again = (hashed[now[1:]] == hashed[now[:-1]]) & (text[now[1:]] == text[now[:-1]])
        at, lag = now[1:][again], np.diff(now)[again]
        fits = (lag >= low) & (lag < size)
        by_word = np.argsort(at[fits], kind="stable")
        found += _lines(at[fits][by_word], lag[fits][by_word], size)
        twice = np.zeros(len(now), bool)
        twice[1:] |= again
        twice[:-1] |= again
        near, low = np.sort(now[twice]), size
        if len(hashed) <= size:
            break
        hashed, size = mix(hashed[:-size] * _R + hashed[size:]), 2 * size
        near = near[near < len(hashed)]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(text: bytes, runs: list[Run]) -> bytes:
    """The words of ``text`` outside the repeats of its runs, with one space between them."""
    parts = text.split()
    if runs:
        change = np.zeros(len(parts) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        parts = [parts[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(parts)


def text_runs(column: pa.Array) -> Iterator[tuple[list[Run], bytes]]:
    """The runs of each text and the text without repeats."""
    for group in words(column):
        starts, lengths, periods = group_runs(group)
        cuts = np.searchsorted(starts, group.text)
        data = group.data.tobytes()
        for k in range(group.last - group.first):
            own = slice(cuts[k], cuts[k + 1])
            runs = list(zip((starts[own] - group.text[k]).tolist(), lengths[own].tolist(), periods[own].tolist()))
            yield runs, _collapsed(data[group.text_at[k]:group.text_at[k + 1]], runs)


def find(docs: DataFrame) -> DataFrame:
    """The periodic stretches of every document (doc_id, text).

    A word is a run of characters other than ASCII blanks; words are numbered from 0. A stretch
    has the smallest period that its words keep, is at least 24 words and three periods long,
    and no neighbouring word continues it. Returns one row per row of ``docs``: doc_id, runs
    (array of start, length and period, by start and period) and collapsed, the text without
    the words that repeat an earlier period of a stretch. Null and empty texts have no runs and
    collapse to an empty text; repeated rows are judged each by themselves.
    """
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, texts = zip(*text_runs(batch.column(1)))
        named = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(named, kind), pa.array(texts, pa.large_binary()).cast(pa.large_string())],
            ["doc_id", "runs", "collapsed"])

    own = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(docs.select("doc_id", "text"), run,
                    f"doc_id {own}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
