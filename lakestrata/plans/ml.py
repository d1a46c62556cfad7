"""Price model: predict the amount paid for a sale from its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.catalog import Lake
from lakestrata.functions.time import utc_wall_clock, utc_year
from lakestrata.plans.dimensions import places, vehicles
from lakestrata.sources.tables import read_source


def price_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with a known amount and vehicle, with the sales-fact attributes as features."""
    s = read_source(spark, source_dir, "vendas").where(F.col("valor_pago").isNotNull() & F.col("id_veiculos").isNotNull())
    return (s.join(vehicles(spark, source_dir), "id_veiculos", "left")
            .join(places(spark, source_dir), "id_concessionarias", "left")
            .select("id_vendas", "id_veiculos", F.col("valor_pago").cast("double").alias("label"),
                    F.coalesce(F.col("valor_tabela").cast("double"), F.lit(0.0)).alias("list_price"),
                    F.coalesce(F.lower(F.trim("tipo_raw")), F.lit("?")).alias("tipo"),
                    F.coalesce("sigla", F.lit("?")).alias("sigla"),
                    F.coalesce(utc_year(F.col("data_venda")), F.lit(0)).cast("double").alias("year"),
                    F.coalesce(F.month(utc_wall_clock(F.col("data_venda"))), F.lit(0)).cast("double").alias("month")))


#: How many sales at the overall ratio each vehicle's own ratio is mixed with; one is chosen.
WEIGHTS = (2, 5, 10, 20, 50, 100)
FOLDS = 5


def train_and_score(train: DataFrame, test: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on ``train`` only and predict ``test``.

    The amount is the list price times the vehicle's mean ratio of paid to list price, drawn
    towards the overall ratio by a weight that cross-validation inside ``train`` chooses. A
    vehicle without list price gets its mean amount, or the overall mean. The fitted model is
    a small table, stored at ``model_path``.
    """
    ratio = F.try_divide("label", "list_price")
    overall = train.agg(F.avg("label").alias("mean"), F.avg(ratio).alias("ratio")).first()
    fold = F.pmod(F.xxhash64("id_vendas"), F.lit(FOLDS)).alias("fold")
    drawn = lambda total, n, w: (total + F.lit(w * (overall["ratio"] or 0.0))) / (n + F.lit(w))
    sums = [F.sum(ratio).alias("total"), F.count(ratio).alias("n")]
    whole = train.groupBy("id_veiculos").agg(*sums, F.avg("label").alias("vehicle_mean"))
    part = train.groupBy("id_veiculos", fold).agg(F.sum(ratio).alias("own_total"), F.count(ratio).alias("own_n"))
    others = part.join(whole, "id_veiculos").select(
        "id_veiculos", "fold", (F.col("total") - F.col("own_total")).alias("total"), (F.col("n") - F.col("own_n")).alias("n"))
    errors = (train.where("list_price > 0").withColumn("fold", fold).join(others, ["id_veiculos", "fold"])
              .agg(*[F.avg(F.abs(F.col("label") - F.col("list_price") * drawn(F.col("total"), F.col("n"), w))) for w in WEIGHTS])
              .first())
    weight = min(zip(errors, WEIGHTS))[1] if errors[0] is not None else WEIGHTS[0]
    model = whole.select("id_veiculos", "vehicle_mean", drawn(F.coalesce("total", F.lit(0.0)), F.col("n"), weight).alias("ratio"))
    if model_path:
        model.write.mode("overwrite").parquet(model_path)
        model = train.sparkSession.read.parquet(model_path)
    priced = F.when(F.col("list_price") > 0, F.col("list_price") * F.coalesce("ratio", F.lit(overall["ratio"])))
    return (test.join(model, "id_veiculos", "left")
            .withColumn("prediction", F.coalesce(priced, "vehicle_mean", F.lit(overall["mean"]))))


def price_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on sales whose id is not a multiple of five, score the others, save the model."""
    rows = price_features(spark, source_dir)
    held_out = F.col("id_vendas") % 5 == 0
    lake = Lake.fresh(spark, "ml")
    scored = train_and_score(rows.where(~held_out), rows.where(held_out), f"{lake.root}/models/price_by_vehicle")
    return scored.select("id_vendas", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
