"""Token ids of whole texts, from the public tokenizer files of the ``tokenizers`` library.

A byte-pair tokenizer first splits a text by a pattern and then encodes each part by itself. These
patterns always split before a single blank that has visible characters on both sides, and between
letters and common punctuation. Corpora repeat their words, and even more the parts of these. So
Arrow finds the distinct words between such blanks in a group of texts and cuts them into parts,
the library encodes the parts that a Python worker has not met yet, many in one call, and NumPy
puts the ids of the texts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lakestrata.llm.common import free_memory

#: New parts are encoded together with this sign between them; a word that holds it isn't cut.
BETWEEN = "~"
#: New parts that one call encodes; the library needs some 100 bytes for each of their tokens.
TOGETHER = 20_000
#: A worker that has met more distinct parts than the first number, or ends a task, goes on with the
#: second number of them: those that most groups of texts had.
REMEMBERED, KEPT = 500_000, 200_000
#: Characters that every version of Unicode in use has as letters, in lower case too, and ASCII
#: punctuation. Apostrophes are left out, as some patterns keep them with the letters that follow.
LETTERS = ("A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0391-\u03a1\u03a3-\u03a9\u03ac-\u03ce\u0400-\u0481"
           "\u05d0-\u05ea\u0621-\u063a\u0641-\u064a\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3")
PUNCTUATION = r"!-&(-/:-@\[-`{-}"
#: Texts are encoded in groups of about so many characters.
GROUP = 2_000_000


def gathered(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + size]`` one after the other."""
    before = np.cumsum(size) - size
    return values[np.repeat(start - before, size) + np.arange(size.sum())]


def cut(words: pa.Array) -> pa.Array:
    """The parts of each word: letters, punctuation and what follows white space are set apart.

    No part ends with white space, as patterns treat that differently before other characters.
    """
    for before, after in ((LETTERS, PUNCTUATION), (PUNCTUATION, LETTERS)):
        words = pc.replace_substring_regex(words, f"([{before}])([{after}\\t\\n\\r])", f"\\1{BETWEEN}\\2")
    return pc.split_pattern(words, BETWEEN)


class WordIds:
    """The ids of parts of words: one array, and where each part's ids begin in it."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.between = self._ids([f" {BETWEEN}"])[0][0]
        self.place: dict[str, int] = {}
        self.ids, self.start = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        self.groups = np.zeros(0, np.int32)  # how many groups of texts had each part

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, parts: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.place.update(zip(parts, range(len(self.place), len(self.place) + len(parts))))
        self.start = np.append(self.start, len(self.ids) + ends)
        self.ids = np.append(self.ids, ids)
        self.groups = np.append(self.groups, np.zeros(len(parts), np.int32))

    def learn(self, parts: list[str]) -> None:
        """Add new parts, none of which is empty, holds BETWEEN or ends with white space."""
        joined, single = [], []  # punctuation at the start of a part would stick to the sign
        for part in parts:
            (joined if part[0].isspace() or part[0].isalpha() else single).append(part)
        for at in range(0, len(joined), TOGETHER):
            some = joined[at:at + TOGETHER]
            ids = self._ids([f" {BETWEEN}" + f" {BETWEEN}".join(some)])[0]
            sign = ids == self.between
            ends = np.append(np.flatnonzero(sign)[1:], len(ids)) - np.arange(1, len(some) + 1)
            self._add(some, ids[~sign], ends)
        if single:
            ids = self._ids(single)
            self._add(single, np.concatenate(ids), np.cumsum([len(x) for x in ids]))

    def forget(self, above: int = REMEMBERED, kept: int = KEPT) -> None:
        """Keep the parts that most groups had if there are more than ``above``."""
        if len(self.place) <= above:
            return
        best = np.sort(np.argsort(-self.groups, kind="stable")[:kept])
        names, size = list(self.place), np.diff(self.start)[best]
        self.place = {names[i]: n for n, i in enumerate(best.tolist())}
        self.ids, self.groups = gathered(self.ids, self.start[best], size), self.groups[best]
        self.start = np.append(0, np.cumsum(size))

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that follow a blank, one after the other, and where each word's begin."""
        parts = cut(pc.binary_join_element_wise(pa.scalar("", words.type), words, pa.scalar(" ", words.type)))
        found = parts.flatten().dictionary_encode()
        listed = found.dictionary.to_numpy(zero_copy_only=False)
        known = np.fromiter(map(self.place.get, listed, repeat(-1)), np.int64, len(listed))
        new = np.flatnonzero(known < 0)
        if len(new):
            names = listed[new].tolist()
            self.learn(names)
            known[new] = np.fromiter(map(self.place.__getitem__, names), np.int64, len(names))
        self.groups[known] += 1
        place = known[found.indices.to_numpy()]
        size = self.start[place + 1] - self.start[place]
        return gathered(self.ids, self.start[place], size), np.append(0, np.cumsum(size))[parts.offsets.to_numpy()]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of whole texts; equal to what the library returns for them."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        found = split.flatten().dictionary_encode()
        listed = found.dictionary
        word, begin = found.indices.to_numpy(), split.offsets.to_numpy()
        trimmed = pc.and_(pc.equal(pc.utf8_trim_whitespace(listed), listed), pc.not_equal(listed, ""))
        plain = pc.and_not(trimmed, pc.match_substring(listed, BETWEEN))
        ids, start = self._of_words(pc.if_else(plain, listed, "a"))
        plain = plain.to_numpy(zero_copy_only=False)

        # A text's first word follows no blank. Texts with other words than plain ones are encoded whole.
        rest = np.ones(len(word), bool)
        rest[begin[:-1]] = False
        odd = np.add.reduceat(rest & ~plain[word], begin[:-1]) > 0
        first = listed.take(pa.array(word[begin[:-1]])).to_pylist()
        alone = self._ids([t if o else w for t, o, w in zip(texts, odd.tolist(), first)])
        size = np.where(rest & ~np.repeat(odd, np.diff(begin)), np.diff(start)[word], 0)
        ids, at = gathered(ids, start[word], size), np.append(0, np.cumsum(size))[begin]
        self.forget()
        for first, a, b in zip(alone, at[:-1].tolist(), at[1:].tolist()):
            yield np.append(first, ids[a:b])


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


class SharedTokenizer:
    """A tokenizer file read once on the driver and sent to the workers."""

    def __init__(self, spark: SparkSession, path: str):
        self.definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: Iterator[str | None], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text followed by ``end_id``; null is empty."""
        known, end = word_ids(self.definition.value), np.array([end_id], "<u4")
        for group in _groups(texts):
            for ids in known.encode(group):
                yield np.append(ids, end)
        known.forget(KEPT)
        free_memory()


def _groups(texts: Iterator[str | None]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group
