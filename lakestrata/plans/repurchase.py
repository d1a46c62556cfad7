"""How likely is each customer to buy again? A classifier over their purchases so far."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.catalog import Lake
from lakestrata.functions.time import days_between
from lakestrata.sources.tables import read_source

CUT_OFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
FEATURES = ["purchases", "sales", "last_year", "last_quarter", "recency", "tenure", "gap", "overdue", "amount", "single"]


def customer_features(sales: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """One row per customer who bought before ``cut_off``: features from those purchases, and
    whether another one followed (``bought``).

    Counts are logarithms, so a fleet customer's thousands of sales stay comparable.
    """
    at = F.lit(cut_off)
    before = F.col("data_venda") < at
    age = days_between(at, F.col("data_venda"))
    count = lambda test: F.log1p(F.count(F.when(test, 1)))
    known = sales.where("id_clientes IS NOT NULL AND data_venda IS NOT NULL")
    # one row per sale: rows are repeated and revised in the source
    once = known.groupBy("id_clientes", "id_vendas", "data_venda").agg(F.max("valor_pago").alias("valor_pago"))
    rows = (once.groupBy("id_clientes").agg(
        F.bool_or(~before).alias("bought"), F.bool_or(before).alias("_known"),
        F.count(F.when(before, 1)).alias("_n"), F.min(F.when(before, age)).alias("_last"), F.max(F.when(before, age)).alias("_first"),
        count(before).alias("sales"), count(before & (age <= 365)).alias("last_year"), count(before & (age <= 91)).alias("last_quarter"),
        F.log1p(F.coalesce(F.avg(F.when(before & (F.col("valor_pago") > 0), F.col("valor_pago").cast("double"))), F.lit(0.0))).alias("amount"))
        .where("_known"))
    gap = (F.col("_first") - F.col("_last")) / F.greatest(F.col("_n") - 1, F.lit(1))
    return rows.select("id_clientes", "bought", F.sqrt("_n").alias("purchases"), "sales", "last_year", "last_quarter",
                       F.log1p("_last").alias("recency"), F.log1p("_first").alias("tenure"), F.log1p(gap).alias("gap"),
                       F.log1p(F.col("_last") / (gap + 30)).alias("overdue"), "amount", (F.col("_n") == 1).cast("double").alias("single"))


def fit_and_score(train: DataFrame, test: DataFrame, model_path: str) -> DataFrame:
    """``test`` with the ``probability`` of buying again, by a logistic regression fitted to
    ``train`` and saved at ``model_path``. If all of ``train`` did the same, so will everyone."""
    shares = train.agg(F.avg(F.col("bought").cast("double"))).first()[0]
    if shares in (None, 0.0, 1.0):
        return test.withColumn("probability", F.lit(shares or 0.0))
    label = F.col("bought").cast("double").alias("label")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
             LogisticRegression(regParam=0.001, maxIter=50, probabilityCol="chances")]
    model = Pipeline(stages=steps).fit(train.select("*", label))
    model.write().overwrite().save(model_path)
    return model.transform(test).withColumn("probability", vector_to_array("chances")[1])


def repurchase_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a purchase in 2025 for the customers whose id is a multiple of five, learned from the others."""
    lake = Lake.fresh(spark, "ml")
    rows = customer_features(read_source(spark, source_dir, "vendas"), CUT_OFF)
    path = f"{lake.root}/features"
    rows.write.parquet(path)
    rows, held_out = spark.read.parquet(path), F.col("id_clientes") % 5 == 0
    scored = fit_and_score(rows.where(~held_out), rows.where(held_out), f"{lake.root}/models/repurchase")
    return scored.select("id_clientes", "bought", "probability")
