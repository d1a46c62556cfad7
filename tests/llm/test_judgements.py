"""Verdicts, languages, personal data, mixing and sharding on small made-up corpora."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from lakestrata.llm import language_id, line_frequency, mixture, personal_data, shards, url_rules
from tests.llm.rows import ODD, documents, prose


def test_quality_counts_and_boilerplate(spark):
    notice = "all rights to this page are kept by nobody in particular so copy it as you like " * 5
    texts = [*ODD, "a b c\na  b c\na b c\n#x $é", *[f"{prose(i, 15)}\n{notice}\n{prose(i + 500, 12)}" for i in range(60)],
             *[f"{prose(i, 300)}\n{notice}" for i in range(900, 930)]]
    rows = {r.doc_id: r for r in line_frequency.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
        lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        assert tuple(rows[i])[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                       sum(lines.values()) - len(lines), len(covered))
    assert all(rows[i].boilerplate_words == 85 for i in range(len(ODD) + 1, len(texts)))
    assert all(rows[i].kept for i in range(len(texts) - 30, len(texts)))


def test_lines_that_stand_together_are_boilerplate(spark):
    """Thirty pages share ten lines; forty copies of one document are no boilerplate."""
    shared = "\n".join(prose(3000 + k, 12) for k in range(10))
    pages = [f"{shared}\n" + "\n".join(prose(4000 + 3 * i + k, 8) for k in range(3)) for i in range(30)]
    copied = "\n".join(prose(5000 + k, 20) for k in range(6))
    rows = {r.doc_id: r for r in line_frequency.judge(documents(spark, pages + [copied] * 40)).collect()}
    assert all(rows[i].boilerplate_words == 120 and not rows[i].kept for i in range(30))
    assert all(rows[i].boilerplate_words == 0 and rows[i].kept for i in range(30, 70))


def test_languages_are_told_apart(spark):
    make = lambda seed, parts: " ".join("".join(random.Random(seed * 999 + k).choices(parts, k=3)) for k in range(80))
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}
    model = language_id.train({k: [make(i, p) for i in range(40)] for k, p in parts.items()})
    texts = [*ODD, "12 34!", "𝐀𝐁", *[make(100 + i, p) for i in range(10) for p in parts.values()], "qxz wvy " * 200]
    rows = {r.doc_id: r for r in language_id.identify(documents(spark, texts), model).collect()}
    n = len(ODD) + 2
    assert [rows[n + i].lang_pred for i in range(20)] == ["aa", "bb"] * 10
    assert not any(rows[n + i].rejected for i in range(20)) and rows[len(texts) - 1].rejected
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[i] or ""))) for i, r in rows.items())
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_wrong_labels_do_not_switch_rejection_off():
    make = lambda seed, parts: " ".join("".join(random.Random(seed * 999 + k).choices(parts, k=3)) for k in range(80))
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}
    texts = {k: [make(i, p) for i in range(200)] for k, p in parts.items()}
    foreign = [make(i, ["qx", "zw", "vy"]) for i in range(4)]
    texts["bb"][:4] = [*foreign[:3], foreign[3] * 100]  # labelled wrongly on purpose
    model = language_id.train(texts)

    def rejected(text):
        found = language_id.cross_entropy(model, language_id.letters(text))
        best = found.argmin()
        return (found[best] - model.usual[best]) * language_id.EVIDENCE**0.5 > np.max(model.limit)

    assert all(rejected(make(i, ["qx", "zw", "vy"])) for i in range(50, 60))
    assert not any(rejected(make(i, p)) for i in range(500, 510) for p in parts.values())


def test_spans_are_found_at_every_offset(monkeypatch):
    """With a model that marks all but blanks, only the choice of windows can lose a span."""
    def decode(model, x):
        full = x > 1
        first = full & ~np.vstack([np.zeros((1, x.shape[1]), bool), full[:-1]])
        return np.where(full, 2 - first, 0), full.astype(float)

    monkeypatch.setattr(personal_data, "decode", decode)
    for span in ("a@bcdefghijklmn", "abcdefghijklm@n", "4" * 20, "a" * 15 + "@" + "b" * 16):  # made up
        for offset in range(42, 180):
            text = (" " * 40 + "7").ljust(offset) + span + " " * 70
            assert personal_data.model_spans(None, [text]) == [[(offset, offset + len(span), "email")]]


def test_model_adds_spans_and_keeps_those_of_the_patterns(spark):
    r = random.Random(4)  # all addresses and numbers are random
    digits = lambda n: "".join(r.choices("0123456789", k=n))
    forms = [lambda: f"{prose(r.random(), 1)}@mail.example.com", lambda: digits(16), lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
             lambda: ".".join(str(r.randint(0, 255)) for _ in range(4))]
    make = lambda i: f"{prose(i, 30)} {r.choice(forms)()} {prose(i + 1, 30)}"
    model = personal_data.train([make(i) for i in range(600)], steps=200)
    texts = [*ODD, "a@b a.b@c.d-e.f@g.h 1.2.3.4.5 300.1.1.1", *[make(5000 + i) for i in range(200)]]
    rows = {x.doc_id: x for x in personal_data.find(documents(spark, texts), model).collect()}
    assert [tuple(s) for s in rows[len(ODD)].base] == [(4, 15, "email"), (20, 27, "ip")]
    gold = found = both = 0
    for i, text in enumerate(texts):
        spans = {tuple(s) for s in rows[i].spans}
        assert {tuple(s) for s in rows[i].base} == set(personal_data.pattern_spans(text or "")) <= spans
        expected = set(personal_data.training_spans(text or ""))
        gold, found, both = gold + len(expected), found + len(spans), both + len(spans & expected)
    assert both >= 0.9 * gold and both >= 0.9 * found


def test_url_rules(spark):
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.NET/x": ("a.net", "/x", "net/", "block"),
            "http://a.net": ("a.net", "", None, "allow"), "x://b.example.net/en/1?q#f": ("b.example.net", "/en/1", "example.net/en/", "allow"),
            "x://badexample.com/de/": ("badexample.com", "/de/", None, "allow"), "x://e.org/fr/#": ("e.org", "/fr/", "org/fr/", "allow"),
            "x://my-casino.org/en": ("my-casino.org", "/en", None, "block"), "x://casinos.org/": ("casinos.org", "/", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: tuple(r)[1:] for r in url_rules.judge(pages).collect()} == dict(enumerate(urls.values()))


def test_mix_meets_its_targets(spark):
    texts, sources = [prose(i, 5 + i % 9) for i in range(900)] + ODD, ["a", "a", "a", "b", None, "a"]
    rows = mixture.mix(documents(spark, texts, sources)).collect()
    total, by_source = sum(r.size for r in rows), {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    assert len(rows) == len(texts) and abs(sum(x[0].target for x in by_source.values()) - total) < 1e-6
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(r.taken <= 3 * r.size for r in own) and own[0].target <= 3 * own[0].source_size
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix(documents(spark, texts, sources)).collect()))
    assert mixture.mix(documents(spark, texts).limit(0)).isEmpty()


def test_one_more_shard_takes_rows_only_into_itself(spark):
    texts = [*ODD, *map(str, range(3000))]
    for n in (1, 7, 40, 41):
        rows = shards.assign(documents(spark, texts), n).collect()
        slots = {}
        for r in rows:
            assert r.grown_shard in (r.shard, n) and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
            slots.setdefault(r.shard, []).append(r.slot)
        assert len(slots) == n and all(sorted(s) == list(range(len(s))) for s in slots.values())
