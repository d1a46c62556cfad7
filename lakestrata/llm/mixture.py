"""Mix sources to target weights.

Every document gets a hash-random place within its source. Running sums of the documents'
sizes along these places say which documents fit a source's budget. A source whose budget
exceeds its size repeats whole epochs before the last, partial one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.common import if_small, kept_table, row_name, running_sum, uniform

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): its share of all sizes by weight.

    A target stops at ``max_epochs`` times its source's size; the rest is shared again by
    weight among the others. The sources that stop are found in a few rounds, each one
    aggregation over the table of sources that returns one row.
    """
    cap, level = F.col("source_size") * max_epochs, 0.0
    while True:
        stopped = cap < F.col("weight") * F.lit(level)
        total, used, weight = sizes.agg(
            F.sum("source_size"), F.sum(F.when(stopped, cap).otherwise(0)),
            F.sum(F.when(stopped, 0).otherwise(F.col("weight")))).first()
        if not total or not weight or (total - used) / weight <= level:
            break
        level = (total - used) / weight
    return sizes.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``weight`` to a table with a row per source: the weights in turn, by source name
    in code-point order, null last."""
    place = running_place(sources)
    return place.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("_at") % len(weights) + 1).cast("int"))).drop("_at")


def running_place(sources: DataFrame) -> DataFrame:
    """Add ``_at``, the place from 0 of each row by source name; ranges of names are numbered apart."""
    ranged = kept_table(sources.repartitionByRange(F.col("source").asc_nulls_last())
                        .withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(F.col("source").asc_nulls_last())
    return (ranged.withColumn("_row", F.row_number().over(inside) - 1).join(F.broadcast(offsets), "_part")
            .withColumn("_at", F.col("_row") + F.col("_offset")).drop("_part", "_row", "_offset"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 11) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id, source and text; further columns are ignored. Sources weigh
    ``weights`` in turn and share the number of words of all documents. A source's documents are
    taken in a random order, over and over, until its target is met to the word: the document at
    the cut gives only its first words. None is taken more than ``max_epochs`` times. Returns
    doc_id, source, size, source_size, target, times (whole copies) and taken (words). Null is a
    source of its own; documents without words have size 0.
    The choice depends on the seed, the ids and the sizes alone, so reruns agree.
    """
    rows = kept_table(docs.select("doc_id", "source", word_count().alias("size")))
    sizes = kept_table(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = kept_table(targets(kept_table(cycled_weights(sizes, weights)), max_epochs))
    placed = running_sum(rows, ["source"], uniform(seed, "doc_id"), F.col("size"), "before")
    plan = plan.withColumnRenamed("source", "_source")
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.col("target") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.round(rest).cast("long") - F.col("before")))
    taken = F.least(epochs * F.col("size") + part, F.col("size") * max_epochs)
    return (placed.join(if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", taken.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.floor(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).alias("times"), "taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them.

    Of a document at a cut the last copy has only the words that are taken, with one blank
    between them. Rows that repeat doc_id and text are taken equally often.
    """
    chosen = kept_table(mix(docs.withColumn("doc_id", row_name()), **options).where("taken > 0").groupBy(F.col("doc_id").alias("_id"))
                        .agg(F.max("times").alias("_times"), F.max(F.col("taken") - F.col("times") * F.col("size")).alias("_part")))
    copies = F.explode(F.sequence(F.lit(1), (F.col("_times") + (F.col("_part") > 0).cast("long")).cast("int")))
    words = F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)), F.lit(1), F.col("_part").cast("int"))
    return (docs.withColumn("_name", row_name()).join(if_small(chosen), F.col("_name").eqNullSafe(F.col("_id")))
            .withColumn("_copy", copies)
            .withColumn("text", F.when(F.col("_copy") > F.col("_times"), F.array_join(words, " ")).otherwise(F.col("text")))
            .drop("_name", "_id", "_times", "_part", "_copy"))
