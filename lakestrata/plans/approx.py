"""Fast approximate answers, sampling and robust outlier scores over sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.time import utc_month
from lakestrata.plans.dimensions import vehicles
from lakestrata.sources.tables import read_source


def approx_distinct_buyers(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per dealership and month.

    A DataSketches HLL sketch per group (2^lg_k buckets, ~0.8% error at lg_k 14) keeps
    exact hash coupons while a group is small, so small counts come out exact, and the
    sketches are mergeable, e.g. months into quarters with ``hll_union_agg``.
    """
    s = read_source(spark, source_dir, "vendas").where(
        F.col("id_concessionarias").isNotNull() & F.col("id_clientes").isNotNull() & F.col("data_venda").isNotNull())
    return (s.groupBy("id_concessionarias", utc_month(F.col("data_venda")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_clientes", lg_k)).alias("buyers_estimate")))


def approx_price_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the amount paid per vehicle type (rank error ~1/accuracy)."""
    s = (read_source(spark, source_dir, "vendas").where(F.col("valor_pago").isNotNull())
         .join(vehicles(spark, source_dir), "id_veiculos", "left")
         .withColumn("tipo", F.lower(F.trim(F.col("tipo_raw")))))
    q = F.percentile_approx(F.col("valor_pago").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (s.groupBy("tipo").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("tipo", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of the rows, with their counts.

    One pass of Spark's frequent-items sketch (no shuffle of all keys) returns every value
    above half the share, a bounded list; then one filtered pass counts these exactly, so no
    hitter is missed and no count is off. Shares too small for the sketch are counted directly.
    """
    total, rows = df.count(), df.where(F.col(column).isNotNull())
    if share / 2 >= 1e-4:
        found = df.stat.freqItems([column], share / 2).first()[0]
        rows = rows.where(F.col(column).isin([c for c in found if c is not None]))
    return (rows.groupBy(column).agg(F.count(F.lit(1)).alias("sales_estimate"))
            .where(F.col("sales_estimate") >= F.lit(share * total)))


def approx_heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with at least one percent of all sales rows."""
    return heavy_hitters(read_source(spark, source_dir, "vendas"), "id_clientes")


def stratified_sample_vendas(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Each sale kept independently with probability ``fraction``; every dealership is
    sampled at that rate. A row's draw depends on the seed, its file and its place there, so
    the same seed over the same files gives the same sample however Spark splits them."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), 11) * F.lit(2.0**-53)
    return read_source(spark, source_dir, "vendas").where(draw < fraction)


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median per key (mean of the two middle values for an even count) of non-NULL values.

    Values are first counted per (key, value). A sketch gives bounds close around each key's
    median, and exact counts below, within and above them tell where the middle values are. Only
    that part is sorted, usually a hundredth of a key's values, so no task sorts a frequent key.
    An error of the sketch makes the part larger, never the median wrong. The few numbers kept per
    key go to every task, so rows are never sent to one place by their key.
    """
    bounds = values.groupBy(key).agg(F.percentile_approx(value, [0.495, 0.505], 2000).alias("_bounds"))
    hist = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    part = F.when(F.col(value) < F.col("_bounds")[0], 0).when(F.col(value) <= F.col("_bounds")[1], 1).otherwise(2)
    placed = hist.join(F.broadcast(bounds), key).select(key, value, "_n", part.alias("_part"))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    parts = Window.partitionBy(key).orderBy("_part")
    middle = (placed.groupBy(key, "_part").agg(F.sum("_n").alias("_rows"))
              .withColumn("_upto", F.sum("_rows").over(parts.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("_rows").over(Window.partitionBy(key)))
              .where((F.col("_upto") >= lo) & (F.col("_upto") - F.col("_rows") < hi)))
    so_far = Window.partitionBy(key, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = placed.join(F.broadcast(middle), [key, "_part"]).withColumn(
        "_cum", F.col("_upto") - F.col("_rows") + F.sum("_n").over(so_far))
    return cum.groupBy(key).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))) + F.min(F.when(F.col("_cum") >= hi, F.col(value))))
         / 2).alias("median"))


def payment_outliers(spark: SparkSession, source_dir: str, threshold: float = 5.0) -> DataFrame:
    """Sales whose amount is far from their model's median, by |x - median| / MAD."""
    s = read_source(spark, source_dir, "vendas").where(F.col("id_veiculos").isNotNull() & F.col("valor_pago").isNotNull())
    med = exact_medians(s, "id_veiculos", "valor_pago")
    dev = s.join(F.broadcast(med), "id_veiculos").withColumn("_dev", F.abs(F.col("valor_pago") - F.col("median")))
    mad = exact_medians(dev.select("id_veiculos", "_dev"), "id_veiculos", "_dev").withColumnRenamed("median", "mad")
    scored = dev.join(F.broadcast(mad), "id_veiculos").withColumn(
        "score", F.try_divide(F.col("_dev").cast("double"), F.when(F.col("mad") != 0, F.col("mad").cast("double"))))
    return scored.where(F.col("score") > threshold).select(
        "id_vendas", "id_veiculos", "valor_pago", F.col("median").cast("double").alias("median_paid"), "score")


PAYMENT_OUTLIERS_SQL = """
WITH s AS (SELECT * FROM vendas WHERE id_veiculos IS NOT NULL AND valor_pago IS NOT NULL),
m AS (SELECT id_veiculos, median(valor_pago::DOUBLE) AS med FROM s GROUP BY 1),
d AS (SELECT s.*, m.med, abs(s.valor_pago::DOUBLE - m.med) AS dev FROM s JOIN m USING (id_veiculos)),
a AS (SELECT id_veiculos, median(dev) AS mad FROM d GROUP BY 1),
x AS (SELECT d.*, CASE WHEN a.mad <> 0 THEN d.dev::DOUBLE / a.mad::DOUBLE END AS score FROM d JOIN a USING (id_veiculos))
SELECT id_vendas, id_veiculos, valor_pago, med::DOUBLE AS median_paid, score FROM x WHERE score > 5
"""
