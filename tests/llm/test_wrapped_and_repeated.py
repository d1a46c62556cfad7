"""Secrets, periodic word runs and the conversation trie, each against a brute-force version.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import defaultdict
from urllib.parse import quote

import pytest

from lakestrata.llm import prefix_trie, secret_scan, word_runs
from lakestrata.llm.queries import collapse_repeats, describe_trie
from tests.llm.rows import ODD, documents

SECRET = "password = hunter2hunter2"  # made up
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[0], ("assign", "access", "hex").index(s[2])))


def test_secrets_in_the_text_equal_plain_patterns():
    r = random.Random(3)
    bits = ["password", "API_KEY", "apikey", "ToKeN", "ſecret", "secret", "AKIA", "AKIAAKIA", "0123456789abcdef", "ABCD1234", "f00",
            "=", ":", '"', "'", " ", "é", "\n", "日", "-", "hunter2hunter2", "/", "%41", "\\u0041"]
    for _ in range(3000):
        text = "".join(r.choices(bits, k=r.randint(0, 14)))
        assert secret_scan.scan(text)[0] == plain_secrets(text), text


def b64(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode().rstrip("=")


@pytest.mark.parametrize("wrapped", [
    b64(SECRET), b64(b64(SECRET)), quote(SECRET, safe=""), quote(quote(SECRET, safe=""), safe=""),
    "".join(f"\\u{ord(c):04x}" for c in SECRET), b64(gzip.compress(SECRET.encode())),
    b64(zlib.compress(zlib.compress(SECRET.encode()))), b64(quote(b64(zlib.compress(b64(SECRET).encode())), safe=""))])
def test_wrapped_secrets_map_back_to_the_text(wrapped):
    text = f"é ü {wrapped} é"
    base, spans, unread = secret_scan.scan(text)
    assert not any(k == "assign" and text[a:b] == wrapped for a, b, k in base) and unread == 0
    begin, end, _ = next(s for s in spans if s[2] == "assign")
    assert 4 <= begin < end <= 4 + len(wrapped) and end - begin > len(wrapped) / 2


def test_secret_layers_end():
    assert secret_scan.scan(b64(zlib.compress(bytes(secret_scan.UNPACKED_BYTES + 1))))[1:] == ([], 1)
    assert secret_scan.scan("%" + "25" * 50_000 + "41")[1] == [(1, 100_003, "hex")]
    same = f"{b64(SECRET)} {b64(SECRET)}"
    assert len(secret_scan.scan(same)[1]) == 2


def test_secrets_of_a_table(spark):
    rows = secret_scan.find(documents(spark, [*ODD, SECRET, SECRET])).collect()
    assert [len(r["spans"]) for r in sorted(rows)] == [len(plain_secrets(t or "")) for t in ODD] + [1, 1]
    assert secret_scan.find(documents(spark, [])).count() == 0


def plain_runs(w: list[str]) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(w) // 3 + 1):
        i = q
        while i < len(w):
            j = i
            while j < len(w) and w[j] == w[j - q]:
                j += 1
            start, length = i - q, j - i + q
            shorter = any(all(w[k] == w[k - d] for k in range(start + d, j)) for d in range(1, q))
            if j > i and length >= max(24, 3 * q) and not shorter:
                out.append((start, length, q))
            i = j + 1 if j == i else j
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping_texts(n: int) -> list[str]:
    r, out = random.Random(5), []
    for _ in range(n):
        w: list[str] = []
        while len(w) < r.randint(0, 250):
            few = r.choice(["ab", "abcdefghij"])
            part = r.choices(few, k=r.randint(1, 45))
            w += (part * r.randint(1, 6))[:r.randint(1, 200)]
        out.append(r.choice([" ", "\n", " \t "]).join(w))
    return out


def test_word_runs_equal_brute_force(spark):
    texts = [*ODD, *looping_texts(300), "a " * 5000]
    rows = sorted(word_runs.find(documents(spark, texts)).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        w = [x for x in re.split("[\x20\x09-\x0D]+", text or "") if x]
        runs = plain_runs(w) if len(w) < 5000 else [(0, 5000, 1)]
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row["collapsed"] == " ".join(x for i, x in enumerate(w) if i not in dropped)
    assert word_runs.find(documents(spark, [])).count() == 0


def test_strongest_run_is_reported(spark):
    text = " ".join(["x"] + ["a", "b"] * 15 + ["y"] + ["c"] * 30 + ["z"] + ["d"] * 30)
    row = collapse_repeats(documents(spark, [text, "no run"])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 32, 30, 1, 30_000) and tuple(row[1])[1:6] == (0, None, None, None, None)


def plain_trie(rows: list[tuple], others: list[int]) -> list[tuple]:
    talks = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text in rows:
        talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(t)) for c, t in talks.items()}
    members = defaultdict(list)
    for c, t in sorted(turns.items()):
        for depth in range(len(t) + 1):
            members[t[:depth]].append(c)
    out = []
    for top, convs in members.items():
        below = [p for p in members if p[:len(top)] == top]
        children = {p[:len(top) + 1] for p in below if len(p) > len(top)}
        leaves = sum(not any(o[:len(p)] == p and len(o) > len(p) for o in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(turns[c]) == len(top))
        out.append((convs[0], len(top), members[top[:-1]][0] if top else None, len(convs), len(children), leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_trie_equals_brute_force(spark, partitions):
    r, rows = random.Random(7), []
    for conv in range(120):
        same = conv % 3 == 0  # a third of the conversations are one and the same
        for turn in range(4 if same else r.randint(1, 6)):
            text = "hello é" if same else r.choice(["a", "bb", None, "", "hello é"])
            rows.append((conv, None if turn == 0 else turn, "user" if same else r.choice(["user", None]), text, "x"))
    rows += [(500, t, "user", "on and on", "x") for t in range(80)] + [(501, t, "user", "on and on", "x") for t in range(70)]
    others = [3, 900, 901]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = describe_trie(table, spark.createDataFrame([(c,) for c in others], "conv_id long")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_trie([x[:4] for x in rows], others)))


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build(none).nodes.count() == 0
    only = describe_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == plain_trie([], [4, 2])
