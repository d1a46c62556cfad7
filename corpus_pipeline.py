"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept. Its result is written as Parquet and
read again, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import fingerprints, language_id, mixture, near_copies, packing
from lakestrata.llm.common import only_named, row_name
from lakestrata.llm.queries import SEQUENCE_LENGTH, held_out, tokenizer
from lakestrata.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or read like none of the languages; name the language
    of those that come without one."""
    found = language_id.identify(docs.select(row_name().alias("doc_id"), "text"), language_id.fit(docs.where(~held_out())))
    told = found.where("NOT rejected").groupBy("doc_id").agg(F.max("lang_pred").alias("_lang"), F.lit(1).alias("_rows"))
    return only_named(docs, told).withColumn("lang", F.coalesce("lang", F.nullif("_lang", F.lit("und")))).drop("_lang")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return fingerprints.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source's share of the mix; a document may be taken several times."""
    return mixture.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of the mix in a training sequence."""
    words = tokenizer(spark, "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, words, 1, SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder and return the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
