"""Exact deduplication by composable polynomial fingerprints.

The fingerprint of a byte string b is the sum of b[i] * r**(n-1-i) modulo a prime, for two
primes. Two neighbouring chunks combine as f(ab) = f(a) * r**len(b) + f(b), so all chunks of
a long text are hashed side by side, as rows of one matrix, and folded afterwards.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import by_batch, if_small, kept_table, only_named, row_name
from lakestrata.llm.words import texts

CHUNK = 1 << 12
#: (prime, base) of the two halves of a fingerprint.
FIELDS = ((2147483647, 1103515245), (2147483629, 1664525813))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that are compared at a time when fingerprints agree.
COMPARED = 1 << 16


@lru_cache(maxsize=8)
def _powers(prime: int, base: int) -> np.ndarray:
    """base**(CHUNK-1) ... base**0 modulo prime."""
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % prime)
    return np.array(out[::-1], np.uint64)


def combine(left: int, right: int, right_length: int, prime: int, base: int) -> int:
    """Fingerprint of two byte strings in a row from the fingerprints of each."""
    return (left * pow(base, right_length, prime) + right) % prime


def fingerprint(data: np.ndarray, fields: tuple[tuple[int, int], ...] = FIELDS) -> int:
    """Fingerprint of a byte string, one 32-bit part for each field.

    Bytes count from 1, so leading zero bytes matter.
    """
    out, head = 0, len(data) % CHUNK
    for prime, base in fields:
        powers = _powers(prime, base)
        value = int((data[:head].astype(np.uint64) + np.uint64(1)) @ powers[CHUNK - head:]) % prime
        for at in range(head, len(data), CHUNK << 8):
            rows = data[at:at + (CHUNK << 8)].reshape(-1, CHUNK).astype(np.uint64) + np.uint64(1)
            for chunk in (rows @ powers).tolist():
                value = combine(value, chunk % prime, CHUNK, prime, base)
        out = out << 32 | value
    return out


def fingerprints(docs: DataFrame, fields: tuple[tuple[int, int], ...] = FIELDS) -> DataFrame:
    """(doc_id, print, text_sha256) of every text after lower-casing A-Z; null is empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at = texts(batch.column(1))
        prints, digests = [], []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            text = data[a:b].tobytes().lower()  # changes ASCII letters only
            prints.append(fingerprint(np.frombuffer(text, np.uint8), fields))
            digests.append(hashlib.sha256(text).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64)), pa.array(digests)],
            ["doc_id", "print", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(docs.select("doc_id", "text"), run, f"doc_id {kind}, print long, text_sha256 string")


def differing(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints that documents with different texts share.

    Texts whose fingerprints agree are compared chunk by chunk: within a fingerprint, the
    least and the greatest text of each chunk must be the same. These are partial
    aggregates, so of a group's many copies each task passes on one chunk.
    """
    shared = kept_table(prints.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print"))
    members = kept_table(prints.join(if_small(shared), "print").select(F.col("doc_id").alias("_id"), "print"))
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    chunks = (docs.select("doc_id", "text")
              .join(if_small(members.distinct()), F.col("doc_id").eqNullSafe(F.col("_id")))
              .select("print", text.alias("text"))
              .select("print", "text", F.explode(F.sequence(F.lit(0), F.floor(F.length("text") / COMPARED))).alias("chunk"))
              .select("print", "chunk", F.expr(f"substring(text, CAST(chunk * {COMPARED} + 1 AS INT), {COMPARED})").alias("part")))
    return (chunks.groupBy("print", "chunk").agg(F.min("part").alias("least"), F.max("part").alias("greatest"))
            .where("least <> greatest").select("print").distinct())


def exact_groups(docs: DataFrame, fields: tuple[tuple[int, int], ...] = FIELDS) -> DataFrame:
    """One row per document (doc_id, text) with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of each
    group the largest doc_id stays. Should different texts share a fingerprint, their
    digests tell them apart. Rows that repeat the doc_id that stays are all marked as kept.
    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    prints = kept_table(fingerprints(docs, fields))
    mixed = kept_table(differing(docs, prints)).withColumn("mixed", F.lit(True))
    told = kept_table(prints.join(if_small(mixed), "print", "left")
                      .select("doc_id", "print", "text_sha256", F.when(F.col("mixed"), F.col("text_sha256"))
                              .otherwise("").alias("apart")))
    groups = kept_table(told.groupBy("print", "apart").agg(F.max("doc_id").alias("keep_id"),
                                                           F.count(F.lit(1)).alias("group_size")))
    return told.join(groups, ["print", "apart"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns, one row for each group of equal texts.

    A document goes by its doc_id and a hash of its text, since ids may be null or repeated.
    """
    kept = exact_groups(docs.select(row_name().alias("doc_id"), "text")).where("kept")
    return only_named(docs, kept.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")))
