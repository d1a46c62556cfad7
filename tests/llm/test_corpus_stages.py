"""Stages that take over whole documents, and what they do with odd corpora.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest

from lakestrata.llm import fingerprints, language_id, mixture, near_copies, packing, personal_data, shards
from tests.llm.rows import ODD, documents, prose


def texts(df) -> Counter:
    return Counter(r.text for r in df.collect())


def test_texts_that_share_an_id_are_judged_apart(spark):
    long = prose(1, 200)
    near = long + " " + prose(2, 5)
    rows = [(None, long), (None, near), (None, prose(3, 50)), (1, prose(4, 50)), (1, prose(5, 50)), (1, prose(5, 50)), (1, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hash string")
    assert sum(texts(fingerprints.without_copies(docs)).values()) == 6
    left = texts(near_copies.without_near_copies(docs))
    assert sum(left.values()) == 5 and (long in left) != (near in left) and None in left
    assert near_copies.without_near_copies(docs).columns == docs.columns


def test_corpus_without_labels_keeps_its_texts(spark):
    docs = documents(spark, [prose(1, 50), "\U00010400\U00010401 letters", "123", None])
    for labelled in (docs, docs.drop("lang"), docs.limit(0)):
        found = language_id.identify(docs, language_id.fit(labelled)).orderBy("doc_id").collect()
        assert [(r.lang_pred, r.rejected) for r in found] == [("und", False), ("und", False), ("und", True), ("und", True)]
    assert texts(corpus_pipeline.known_languages(spark, docs, "")) == Counter([prose(1, 50), "\U00010400\U00010401 letters"])


def test_rare_letters_count(spark):
    assert len(language_id.letters("a\U00010400b")) == 4 and len(language_id.letters("a\U0001F600b")) == 4
    assert language_id.letters("a\U00010400b")[2] != 0 and language_id.letters("a\U0001F600b")[2] == 0


@pytest.mark.parametrize("weights", [(5, 2, 1), (1,)])
def test_mixed_documents_meet_targets_to_the_word(spark, weights):
    r = random.Random(4)
    docs = documents(spark, [*ODD, *(prose(i, r.randint(1, 90)) for i in range(200))], ["a", "b", None, "c", "a", "a"])
    plan = {r.source: r.target for r in mixture.mix(docs, weights).collect()}
    taken: Counter = Counter()
    for row in mixture.mixed_documents(docs, weights=weights).collect():
        taken[row.source] += len([w for w in (row.text or "").replace("\t", " ").replace("\n", " ").split(" ") if w])
    assert all(abs(taken[s] - t) <= 0.5 for s, t in plan.items())


def test_packing_search(spark):
    r = random.Random(9)
    for low, high, n in [(1, 10, 500), (1000, 4000, 20_000), (1, 4096, 5000), (1, 1, 5000)]:
        lengths = [r.randint(low, high) for _ in range(n)]
        start = packing.in_order(lengths, 4096)
        before = len(start)
        found = packing.improve(start, lengths, 4096)
        assert sorted(i for s in found for i in s) == list(range(n)) and len(found) <= before
        assert all(sum(lengths[i] for i in s) <= 4096 for s in found)
    # 6+3, 7+2, 8+1 leave a place each; one exchange and a move empty the fourth sequence
    assert len(packing.improve([[0, 1], [2, 3], [4, 5], [6]], [6, 3, 7, 2, 8, 1, 3], 10)) == 3


@pytest.mark.parametrize("before", [40, 41, 47])
def test_a_further_shard_takes_rows_only_into_itself(spark, before):
    docs = documents(spark, ["x"] * 3000)
    old = {r.doc_id: (r.shard, r.grown_shard) for r in shards.assign(docs, before).collect()}
    new = {r.doc_id: r.shard for r in shards.assign(docs, before + 1).collect()}
    assert all(grown == new[i] and new[i] in (shard, before) for i, (shard, grown) in old.items())
    assert before in new.values()


def test_few_texts_reach_the_driver_to_train_on(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(personal_data, "train", seen.extend)
    personal_data.fit(documents(spark, [f"call {i}" for i in range(2000)] + ["none", None]), texts=100)
    assert len(seen) == 100 and len(set(seen)) == 100


def test_pipeline_of_an_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_packs_every_kind_of_text(spark, tmp_path):
    same = prose(7, 300)
    docs = documents(spark, [*ODD, same, same, same + " end", *(prose(i, 40) for i in range(30))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    rows = packed.collect()
    assert len({r.doc_id for r in rows} & {11, 12, 13}) == 1 and all(0 < r.length <= 4096 for r in rows)
