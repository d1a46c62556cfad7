"""Tokens against the library itself, files by round trip, and packing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from lakestrata.llm import packing, token_blocks
from lakestrata.llm.tokens import WordIds, SharedTokenizer
from tests.llm.rows import ODD, documents, prose


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(file):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        parts = WordIds(f.read())
    r = random.Random(3)
    signs = [*"aéİ=,'s \n.<1²_œΣ日-T\t#", "̸", " ", "  ", "ll", "<|endoftext|>", "~", "\x1c", "\x85", "\u2003", "a", "b", " "]
    texts = [t for t in ODD if t] + [prose(1, 500)] + ["".join(r.choices(signs, k=r.randint(1, 30))) for _ in range(3000)]
    for group in (texts[::2], texts, [""], texts[5:6]):
        for text, ids in zip(group, parts.encode(group), strict=True):
            assert ids.tolist() == parts.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_stands_beside_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        parts = WordIds(f.read())
    texts = ["a harbour, lantern.", "a lantern, harbour. lantern", "a (lantern), x.'s\n\nlantern,\nharbour; \u00fcber,\u00fcber."]
    known = []
    for text in texts:
        assert [x.tolist() for x in parts.encode([text])] == [parts.tokenizer.encode(text, add_special_tokens=False).ids]
        known.append(len(parts.place))
    assert known[0] == known[1]


def test_frequent_parts_are_remembered():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        parts = WordIds(f.read())
    for text in ("a one two three four", "a four five", "a four five six"):
        list(parts.encode([text]))
    parts.forget(3, 3)
    assert set(parts.place) == {" a", " four", " five"}
    assert [x.tolist() for x in parts.encode(["a five six four"])] == [
        parts.tokenizer.encode("a five six four", add_special_tokens=False).ids]


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32])
def test_blocks_round_trip(top):
    r = np.random.default_rng(2)
    for n in (0, 1, 255, 256, 257, 300_000):
        ids = (r.random(n) ** 6 * top).astype(np.uint32)
        blocks = token_blocks.pack(ids)
        assert (token_blocks.unpack(blocks, 0, n) == ids).all()
        if n > 2000:
            assert (token_blocks.unpack(blocks, 1000, 1777) == ids[1000:1777]).all()


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = [*ODD, prose(5, 4000), *[prose(i, i) for i in range(60)]]
    words = SharedTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_blocks.write(documents(spark, texts).repartition(5), words, 2, str(tmp_path / "ids"), segment_ids=500)
    rows = sorted(token_blocks.read(spark, str(tmp_path / "ids"), with_ids=True).collect())
    at = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = np.array(next(words.encode(iter([text]), 2)))
        assert tuple(row) == (i, at, len(ids), zlib.crc32(ids), ids.tolist())
        at += len(ids)


def test_pieces_fill_sequences(spark):
    texts = [*ODD, *ODD, prose(5, 900), *[prose(i, i) for i in range(60)]]
    words = SharedTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packing.pack(packing.token_pieces(documents(spark, texts), words, 1, 256, with_ids=True), 256)
    rows = packed.collect()
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for i, text in enumerate(texts):
        own = sorted((r.piece, r.start, r.ids) for r in rows if r.doc_id == i)
        assert [x for _, _, ids in own for x in ids] == next(words.encode(iter([text]), 1)).tolist()
    assert all(whole[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, whole.values())) == sum(r.length for r in rows) and max(map(len, whole.values())) <= 256
    assert len(whole) <= 1 + -(-sum(r.length for r in rows) // 256)


def test_local_search_empties_sequences():
    lengths = [6, 4, 5, 5, 3, 3, 2, 2]
    poor = [[0, 4], [1, 2], [3, 5], [6, 7]]
    better = packing.improve([list(s) for s in poor], lengths, 10)
    assert len(better) == 3 and sorted(i for s in better for i in s) == list(range(8))
    assert all(sum(lengths[i] for i in s) <= 10 for s in better)
