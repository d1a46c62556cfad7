"""Near-duplicate texts by ProbMinHash, banding and verification.

A text is the set of its five-word shingles. Every shingle sends a Poisson process of arrivals
to the places of a signature, at a rate that is its weight; each place keeps the earliest. Two
signatures then agree in a place with the probability Jaccard similarity of the weighted sets.
A process ends early, as soon as its next arrival would be later than all places of its text.

A text has two signatures. In the first all shingles weigh the same, so it estimates the plain
Jaccard similarity that links are verified by, however often a text repeats a passage. In the
second they weigh more the more often they occur; its bands give texts with the same emphasis
another chance to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import by_batch, free_memory, if_small, kept_table, only_named, row_name
from lakestrata.llm.words import Words, mix, windows, words
from lakestrata.operators.components import linked_components

SHINGLE = 5
#: Similar texts (0.8) share none of the first signature's 24 bands of 5 places once in 14,000 pairs.
PLACES, BAND = 120, 5
#: Pairs whose first signatures agree in fewer places are not verified: a similarity of 0.8
#: falls this low once in 50,000 pairs.
PROMISING = 0.65
#: Members of a bucket that are compared at once; larger buckets are cut into blocks.
BLOCK = 1500
ROWS_PER_TASK = 20_000
BLOCK_KEY = ["bucket", "low", "high"]


def shingles(group: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of the group: text, hash (ascending) and occurrences.

    A text of fewer than five words is a single shingle; one without words has none.
    """
    hashes, text = windows(group, SHINGLE)
    at, sizes = np.searchsorted(text, np.arange(group.last - group.first + 1)), np.diff(group.text)
    owner, found, times = [], [], []
    for k, n in enumerate(sizes):
        if 0 < n < SHINGLE:
            own = mix(np.bitwise_xor.reduce(mix(group.hashes[group.text[k]:group.text[k + 1]]
                                                + np.arange(n, dtype=np.uint64)), keepdims=True))
        else:
            own = hashes[at[k]:at[k + 1]]
        if len(own):
            distinct, count = np.unique(own, return_counts=True)
            owner.append(np.full(len(distinct), k))
            found.append(distinct)
            times.append(count)
    if not owner:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(owner), np.concatenate(found), np.concatenate(times)


def signatures(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """ProbMinHash signatures [n, places] of ``n`` weighted sets, given as parallel arrays."""
    earliest, holder = np.full(n * places, np.inf), np.zeros(n * places, np.uint64)
    time, number = np.zeros(len(elements)), 0
    while len(elements):
        draw = mix(elements + np.uint64((2 * number + 1) * 0xD1342543DE82EF95 & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weights
        place = text * places + ((mix(draw) >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        early = time < earliest[place]
        np.minimum.at(earliest, place[early], time[early])
        won = early & (time == earliest[place])
        holder[place[won]] = elements[won]
        live = time < earliest.reshape(n, places).max(axis=1)[text]
        text, elements, weights, time = text[live], elements[live], weights[live], time[live]
        number += 1
    return holder.reshape(n, places)


def _sequence_hashes(group: Words) -> list[np.ndarray]:
    """Two hashes of each text's words in their order; 0 for a text without words."""
    place = np.arange(len(group.hashes)) - np.repeat(group.text[:-1], np.diff(group.text))
    out = []
    for step in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        total = np.zeros(len(group.hashes) + 1, np.uint64)
        np.cumsum(mix(group.hashes + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(step)), out=total[1:])
        out.append((total[group.text[1:]] - total[group.text[:-1]]).view(np.int64))
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, the text's two hashes, its two signatures in a row (16 bits a place) and the keys
    of their bands."""
    def run(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for group in words(batch.column(1)):
            n = group.last - group.first
            text, elements, times = shingles(group)
            found = np.hstack([signatures(text, elements, np.ones(len(elements)), n),
                               signatures(text, mix(elements), 1 + np.log(times), n)])
            band = found.reshape(n, -1, BAND) + np.arange(2 * PLACES, dtype=np.uint64).reshape(-1, BAND)
            keys = mix(np.bitwise_xor.reduce(mix(band), axis=2)).view(np.int64)
            empty = np.diff(group.text) == 0
            bands = pa.array([None if e else k for e, k in zip(empty, keys)], pa.list_(pa.int64()))
            short = mix(found).astype("<u2")
            out.append(pa.RecordBatch.from_arrays(
                [batch.column(0)[group.first:group.last], *map(pa.array, _sequence_hashes(group)),
                 pa.array([row.tobytes() for row in short], pa.binary()), bands],
                ["doc_id", "print", "print2", "signature", "bands"]))
        return pa.Table.from_batches(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(docs.select("doc_id", "text"), run,
                    f"doc_id {kind}, print long, print2 long, signature binary, bands array<long>")


def shingle_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(node, shingles) of the texts that ``members`` (node, doc_id, print, print2) names."""
    def run(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for group in words(batch.column(0)):
            text, elements, _ = shingles(group)
            at = np.searchsorted(text, np.arange(group.last - group.first + 1))
            sets = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(elements.view(np.int64)))
            out.append(pa.RecordBatch.from_arrays([*map(pa.array, _sequence_hashes(group)), sets],
                                                  ["print", "print2", "shingles"]))
        return pa.Table.from_batches(out)

    ids = if_small(kept_table(members.select(F.col("doc_id").alias("_id")).distinct()))
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    sets = by_batch(texts.select("text"), run, "print long, print2 long, shingles array<long>")
    return (sets.join(members.select("node", "print", "print2"), ["print", "print2"])
            .select("node", "shingles").dropDuplicates(["node"]))


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sets of shingles have a Jaccard similarity of at least ``least``."""
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a"))
    common = F.size(F.array_intersect("left", "right"))
    return both.where(common >= least * (F.size("left") + F.size("right") - common)).select("a", "b")


def _promising(task: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of one task to compare: a row, and those after it in its block whose class differs
    and whose first signature is alike, the most alike first. A pair belongs to its first shared band."""
    sign = np.frombuffer(b"".join(task["signature"]), "<u2").reshape(len(task), 2 * PLACES)
    label, block, keys = task["label"].to_numpy(), task["block"].to_numpy(), task[BLOCK_KEY].to_numpy()
    cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]]))
    for begin, end in zip(cuts[:-1], cuts[1:]):
        band, across = int(task["band"][begin]), keys[begin, 1] != keys[begin, 2]
        for i in range(begin, end - 1):
            rest = np.arange(i + 1, end)
            rest = rest[(label[rest] != label[i]) & ((block[rest] != block[i]) | (not across))]
            same = sign[rest] == sign[i]
            share = same[:, :PLACES].mean(axis=1)
            earlier = same[:, :band * BAND].reshape(len(rest), band, BAND).all(axis=2).any(axis=1)
            good = ~earlier & (share >= PROMISING)
            if good.any():
                yield i, rest[good][np.argsort(-share[good], kind="stable")]


def _to_verify(task: pd.DataFrame) -> pd.DataFrame:
    """The rows that have anything to be compared with."""
    task = task.sort_values([*BLOCK_KEY, "node"], ignore_index=True)
    needed = np.zeros(len(task), bool)
    for i, rest in _promising(task):
        needed[i] = needed[rest] = True
    free_memory()
    return task[needed]


def _links(least: float):
    """Verified links between classes. Classes that a link has joined need no other."""
    def run(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values([*BLOCK_KEY, "node"], ignore_index=True)
        node, label, sets, joined, found = task["node"], task["label"].tolist(), task["shingles"], {}, []

        def top(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        for i, rest in _promising(task):
            for j in rest.tolist():
                a, b = top(label[i]), top(label[j])
                if a != b:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if common >= least * (len(sets[i]) + len(sets[j]) - common):
                        joined[max(a, b)] = min(a, b)
                        found.append((node[i], node[j]))
        free_memory()
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def across_classes(members: DataFrame, nodes: DataFrame, labels: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join classes whose texts meet in a bucket.

    Only buckets with several classes are read, in blocks of bounded size. Signatures tell
    which members need their shingles; each task then returns at most one link for every
    class that it joins to another.
    """
    now = kept_table(members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    mixed = kept_table(now.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"),
                                                 F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
                       .where("x <> y").select("bucket", "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = kept_table(now.join(if_small(mixed), "bucket")
                      .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).select("*", other)
                      .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                              "band", "node", "label", "block"))
    schema = "bucket long, low int, high int, band int, node long, label long, block int, signature binary"
    dealt = F.pmod(F.xxhash64(*BLOCK_KEY), F.lit(max(1, -(-rows.count() // ROWS_PER_TASK))))
    needed = kept_table(rows.join(nodes.select("node", "signature"), "node").select(*[c.split()[0] for c in schema.split(", ")])
                        .groupBy(dealt).applyInPandas(_to_verify, schema))
    dealt = F.pmod(F.xxhash64(*BLOCK_KEY), F.lit(max(1, -(-needed.count() // (ROWS_PER_TASK // 10)))))
    return needed.join(sets, "node").groupBy(dealt).applyInPandas(_links(least), "a long, b long")


def near_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document (doc_id, text) with its group of near copies.

    Texts with a Jaccard similarity of ``least`` or more over distinct five-word shingles are
    linked, and linked texts form a group, however long the chain. Texts with the same words
    are one node from the start. Each bucket's members are first compared with its first
    member; what this leaves in different classes is then compared in blocks, so no link is
    lost and copies are never expanded into pairs. The largest doc_id of a group stays.
    Texts without words are alone. Returns doc_id, keep_id, group_size and kept.
    """
    rows = kept_table(sketch(docs).withColumn("node", F.monotonically_increasing_id()))
    full = rows.where("bands IS NOT NULL")
    first = kept_table(full.groupBy("print", "print2").agg(F.min("node").alias("node")))
    nodes = rows.join(if_small(first.select("node")), "node", "left_semi")
    banded = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = kept_table(banded.groupBy("bucket").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("bucket", "hub"))
    members = kept_table(banded.join(if_small(shared), "bucket"))
    involved = kept_table(members.select("node").distinct())
    sets = kept_table(shingle_sets(docs, kept_table(nodes.join(if_small(involved), "node", "left_semi")
                                                    .select("node", "doc_id", "print", "print2"))))
    links = kept_table(similar(members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
                               .distinct(), sets, least))
    labels = _labels(links)
    more = kept_table(across_classes(members.drop("hub"), nodes, labels, sets, least))
    if not more.isEmpty():
        labels = _labels(links.unionByName(more))
    classes = kept_table(first.join(if_small(labels), "node", "left")
                         .select("print", "print2", F.coalesce("label", "node").alias("label")))
    told = kept_table(rows.select("doc_id", "print", "print2", "node", F.col("bands").isNull().alias("_empty"))
                      .join(if_small(classes), ["print", "print2"], "left")
                      .select("doc_id", "node", F.when(F.col("_empty"), F.col("node")).otherwise(F.col("label")).alias("label")))
    groups = kept_table(told.groupBy("label").agg(F.max(F.struct("doc_id", "node")).alias("top"),
                                                  F.count(F.lit(1)).alias("group_size")))
    return told.join(if_small(groups), "label").select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("node") == F.col("top.node")).alias("kept"))


def _labels(links: DataFrame) -> DataFrame:
    return linked_components(links, "a", "b").select("node", F.col("component").alias("label"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns, one for each group of near copies.

    Documents go by doc_id and text, so different texts that share an id are judged apart.
    """
    found = near_groups(docs.select(row_name().alias("doc_id"), "text"))
    return only_named(docs, found.groupBy("doc_id").agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
                      .where("_kept").drop("_kept"))
