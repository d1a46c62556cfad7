"""The corpus operators with production parameters, each over a whole table of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import (fingerprints, language_id, line_frequency, mixture, near_copies, packing, personal_data,
                            prefix_trie, secret_scan, shards, token_blocks, url_rules, word_runs)
from lakestrata.llm.tokens import SharedTokenizer
from lakestrata.session import new_run_dir

SEQUENCE_LENGTH = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(spark: SparkSession, file: str) -> SharedTokenizer:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    return SharedTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], file))


def _span_report(found: DataFrame, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts of the kinds among the patterns' spans, their digest, and all spans as kind:start:end."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), (F.size("spans") - F.size("base")).cast("long").alias("n_added"), *more)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document, what the model adds to the patterns included."""
    docs = _table(spark, folder, "documents")
    return _span_report(personal_data.find(docs, personal_data.fit(docs)), personal_data.KINDS)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document, those inside encoded stretches included."""
    return _span_report(secret_scan.find(_table(spark, folder, "documents")), secret_scan.KINDS, F.col("unread"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict per document, boilerplate lines taken into account."""
    return line_frequency.judge(_table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by models learned from the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixture.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays."""
    return fingerprints.exact_groups(_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return url_rules.judge(_table(spark, folder, "pages"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    words = tokenizer(spark, "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), words, 1, SEQUENCE_LENGTH), SEQUENCE_LENGTH)


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal texts and the one that stays."""
    return near_copies.near_groups(_table(spark, folder, "documents"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files and describe each from what the files hold."""
    out = new_run_dir(spark, "token-ids")
    token_blocks.write(_table(spark, folder, "documents"), tokenizer(spark, "byte_bpe_50k.json"), 2, out)
    return token_blocks.read(spark, out)


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    found = shards.assign(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def describe_trie(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' prefix trie, with a digest of the conversations that end there."""
    trie = prefix_trie.build(turns, others)
    return (trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Periodic stretches per document: their number, the one with most periods, and digests of
    all stretches and of the text without their repeats."""
    rows = word_runs.find(docs).withColumn("best", F.expr(
        "get(array_sort(runs, (a, b) -> CASE WHEN a.length * b.period <> b.length * a.period "
        "THEN IF(a.length * b.period > b.length * a.period, -1, 1) WHEN a.start <> b.start "
        "THEN IF(a.start < b.start, -1, 1) ELSE CAST(SIGN(a.period - b.period) AS INT) END), 0)"))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                       F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
