"""Quality rules on texts and lines, with line frequencies counted across documents.

A line that many documents of one host carry is boilerplate. It is removed, and a document
that loses most of its words is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import by_batch, if_small, kept_table
from lakestrata.llm.words import BLANK, Words, hashes, mix, windows, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
STEP = np.uint64(0xD6E8FEB86659FD93)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring places ``at``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[at])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _lines(group: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every line with a word: its text, number of words, hash as written and normal hash.
    The last array holds, for every text, its first line.

    The normal hash covers the words and their order, whatever blanks stand between them.
    """
    new = np.zeros(len(group.data) + 1, bool)
    new[group.text_at] = True
    new[np.flatnonzero(group.data == 10) + 1] = True
    begin = np.flatnonzero(new)
    first = np.searchsorted(group.at, begin)
    full = np.flatnonzero(np.diff(first))
    first, count, start, end = first[full], np.diff(first)[full], begin[full], begin[full + 1]
    written = hashes(group.data, start, end - (group.data[end - 1] == 10))
    place = np.arange(len(group.hashes)) - np.repeat(first, count)
    normal = np.add.reduceat(mix(group.hashes + place.astype(np.uint64) * STEP), first) if len(first) else written
    text = np.searchsorted(group.text, first, "right") - 1
    return text, count, written, mix(normal), np.searchsorted(text, np.arange(len(group.text)))


def _duplicates(text: np.ndarray, lines: np.ndarray, n: int) -> np.ndarray:
    """For each text, the lines that equal an earlier one of the same text."""
    order = np.lexsort((lines, text))
    again = (lines[order][1:] == lines[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order[1:]][again], minlength=n)


def _repeat_words(group: Words) -> np.ndarray:
    """For each text, the words that lie in a window of three words found more than once."""
    triples, owner = windows(group, 3)
    covered = np.zeros(len(group.hashes) + 3, np.int64)
    if len(triples):
        ahead = np.searchsorted(owner, owner)  # windows of earlier texts
        place = np.arange(len(owner)) - ahead + group.text[owner]
        hit = place[_repeated(triples ^ mix(owner.astype(np.uint64)))]
        for i in range(3):
            covered[hit + i] = 1
    return _per_text(covered[:len(group.hashes)], group.text)


def _contents(lines: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text, a hash of all its lines in their order."""
    place = np.arange(len(lines)) - np.repeat(at[:-1], np.diff(at))
    return _per_text(mix(lines + (place.astype(np.uint64) + np.uint64(1)) * STEP).view(np.int64), at)


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every text and its lines: doc_id, host, ``COUNTS``, content (a hash of the whole
    text) and the parallel arrays lines and line_words. Null texts have no words."""
    def run(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for group in words(batch.column(2)):
            n = group.last - group.first
            text, count, written, normal, at = _lines(group)
            visible = ~BLANK[group.data] & (group.data & 0xC0 != 0x80)  # first bytes of characters
            counts = [np.diff(group.text), _per_text(visible, group.text_at),
                      _per_text(SYMBOLS[group.data], group.text_at), _duplicates(text, written, n),
                      _repeat_words(group), _contents(normal, at)]
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x.astype(np.int64)))
                     for x in (normal.view(np.int64), count)]
            own = slice(group.first, group.last)
            out.append(pa.RecordBatch.from_arrays(
                [batch.column(i)[own] for i in (0, 1)] + [pa.array(c.astype(np.int64)) for c in counts] + lists,
                ["doc_id", "host", *COUNTS, "content", "lines", "line_words"]))
        return pa.Table.from_batches(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    host = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # null is a host too
    return by_batch(docs.select("doc_id", host.alias("host"), "text"), run, ", ".join(
        [f"doc_id {kind}", "host string", *[f"{c} long" for c in (*COUNTS, "content")],
         *[f"{c} array<long>" for c in ("lines", "line_words")]]))


def judge(docs: DataFrame, least: int = 20, share: float = 0.002, remains: float = 0.3) -> DataFrame:
    """Apply the quality rules to every document (doc_id, source, text).

    ``base_failed``: fewer than 50 words, or over half of the words in three-word windows that
    repeat within the text. Further, a line is boilerplate when over ``least`` documents and
    over ``share`` of all documents of its source carry it; documents with the same words in
    the same lines count once. A document is rejected when fewer than
    ``remains`` of its words are left without boilerplate. Returns doc_id, ``COUNTS``,
    base_failed, kept and boilerplate_words.
    """
    rows = kept_table(measure(docs).withColumn("_row", F.monotonically_increasing_id()))
    lines = rows.select("_row", "host", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("x")).select(
        "_row", "host", "content", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
    limits = kept_table(rows.groupBy("host").agg(F.greatest(F.lit(least), F.count(F.lit(1)) * share).alias("limit")))
    common = (lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > least).join(if_small(limits), "host").where("n > limit").select("host", "line"))
    removed = (lines.join(if_small(kept_table(common)), ["host", "line"]).groupBy("_row")
               .agg(F.sum("words").alias("boilerplate_words")))
    lost = F.coalesce("boilerplate_words", F.lit(0))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.join(removed, "_row", "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("n_words") - lost >= remains * F.col("n_words"))).alias("kept"), lost.alias("boilerplate_words"))
