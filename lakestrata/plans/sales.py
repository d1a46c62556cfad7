"""Sales-level jobs: repeats, current state, revisions, the sales fact and quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.catalog import Lake
from lakestrata.functions.time import hours_between, utc_date, utc_instant, utc_year
from lakestrata.operators.versions import latest_version, merge_latest, per_update
from lakestrata.plans.dimensions import (PLACES_SQL, VEICULOS_CURRENT_SQL, current_sql, places,
                                         vehicles)
from lakestrata.plans.reports import parent_ids
from lakestrata.sinks.merges import merge_keyed, read_keyed
from lakestrata.sinks.tables import write_table
from lakestrata.sources.tables import VENDAS_COLUMNS, read_source


def dedupe_vendas_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales without the exact repeats left by re-inserts (NULL equals NULL)."""
    return read_source(spark, source_dir, "vendas").dropDuplicates()


DEDUPE_VENDAS_SQL = "SELECT DISTINCT * FROM vendas"


def current_vendas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each sale by update time."""
    return latest_version(read_source(spark, source_dir, "vendas"), "id_vendas")


CURRENT_VENDAS_SQL = current_sql("vendas", VENDAS_COLUMNS)


def vendas_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every revision of a sale after its first version: old and new amount and seller."""
    rows = per_update(read_source(spark, source_dir, "vendas"), "id_vendas")
    w = Window.partitionBy("id_vendas").orderBy("data_atualizacao")
    prev = rows.select("id_vendas", "data_atualizacao", "valor_pago", "id_vendedores",
                       F.lag("valor_pago").over(w).alias("old_valor_pago"),
                       F.lag("id_vendedores").over(w).alias("old_id_vendedores"),
                       F.row_number().over(w).alias("_n"))
    return (prev.where(F.col("_n") > 1)
            .select("id_vendas", F.col("data_atualizacao").alias("changed_at"),
                    "old_valor_pago", F.col("valor_pago").alias("new_valor_pago"),
                    "old_id_vendedores", F.col("id_vendedores").alias("new_id_vendedores"),
                    (~F.col("old_valor_pago").eqNullSafe(F.col("valor_pago"))).alias("amount_changed"),
                    (~F.col("old_id_vendedores").eqNullSafe(F.col("id_vendedores"))).alias("seller_changed")))


VENDAS_CHANGE_LOG_SQL = f"""
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_vendas, data_atualizacao
        ORDER BY data_inclusao DESC, id_veiculos DESC NULLS LAST, id_concessionarias DESC NULLS LAST,
                 id_vendedores DESC NULLS LAST, id_clientes DESC NULLS LAST, valor_pago DESC NULLS LAST,
                 data_venda DESC NULLS LAST) AS rn FROM vendas) WHERE rn = 1),
l AS (
  SELECT id_vendas, data_atualizacao, valor_pago, id_vendedores,
         lag(valor_pago) OVER (PARTITION BY id_vendas ORDER BY data_atualizacao) AS old_valor_pago,
         lag(id_vendedores) OVER (PARTITION BY id_vendas ORDER BY data_atualizacao) AS old_id_vendedores,
         row_number() OVER (PARTITION BY id_vendas ORDER BY data_atualizacao) AS n
  FROM u)
SELECT id_vendas, data_atualizacao AS changed_at, old_valor_pago, valor_pago AS new_valor_pago,
       old_id_vendedores, id_vendedores AS new_id_vendedores,
       old_valor_pago IS DISTINCT FROM valor_pago AS amount_changed,
       old_id_vendedores IS DISTINCT FROM id_vendedores AS seller_changed
FROM l WHERE n > 1
"""

FATO_COLUMNS = ["id_vendas", "data_venda", "dia", "id_clientes", "id_vendedores", "valor_pago",
                "id_veiculos", "modelo", "tipo", "valor_tabela", "id_concessionarias",
                "concessionaria", "cidade", "sigla"]


def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with its vehicle model, type and list price, dealership, city and state."""
    sales = read_source(spark, source_dir, "vendas")
    return (sales.join(vehicles(spark, source_dir), "id_veiculos", "left")
            .join(places(spark, source_dir), "id_concessionarias", "left")
            .withColumn("dia", utc_date(F.col("data_venda")))
            .withColumn("tipo", F.lower(F.trim(F.col("tipo_raw"))))
            .select(*FATO_COLUMNS))


def fato_vendas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the sales fact as ``gold.fato_vendas``, partitioned by sale year."""
    lake = Lake.fresh(spark, "gold")
    name = lake.table("gold", "fato_vendas")
    fact = sales_fact(spark, source_dir).withColumn("ano", utc_year(F.col("data_venda")))
    write_table(fact, name, "overwrite", ["ano"])
    return spark.table(name).select(*FATO_COLUMNS)


FATO_VENDAS_SQL = f"""
SELECT v.id_vendas, v.data_venda, CAST(v.data_venda AS DATE) AS dia, v.id_clientes, v.id_vendedores,
       v.valor_pago, v.id_veiculos, m.nome AS modelo, lower(trim(m.tipo)) AS tipo, m.valor AS valor_tabela,
       v.id_concessionarias, p.concessionaria, p.cidade, p.sigla
FROM vendas v
LEFT JOIN {VEICULOS_CURRENT_SQL} m ON v.id_veiculos = m.id_veiculos
LEFT JOIN {PLACES_SQL} p ON v.id_concessionarias = p.id_concessionarias
"""

RULES = ["bad_amount", "late", "null_key", "unknown_customer", "unknown_dealership",
         "unknown_seller", "unknown_vehicle"]


def check_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the sorted list of quality rules it breaks."""
    sales = read_source(spark, source_dir, "vendas")
    for table, col in [("clientes", "id_clientes"), ("vendedores", "id_vendedores"),
                       ("veiculos", "id_veiculos"), ("concessionarias", "id_concessionarias")]:
        sales = sales.join(parent_ids(read_source(spark, source_dir, table), col, f"_{col}"), col, "left")
    late = hours_between(F.col("data_inclusao"), F.col("data_venda")) > 7 * 24
    rules = {
        "bad_amount": F.col("valor_pago").isNull() | (F.col("valor_pago") <= 0),
        "late": F.coalesce(late, F.lit(False)),
        "null_key": F.col("id_vendas").isNull() | F.col("id_clientes").isNull() | F.col("data_venda").isNull(),
        "unknown_customer": F.col("id_clientes").isNotNull() & F.col("_id_clientes").isNull(),
        "unknown_dealership": F.col("id_concessionarias").isNotNull() & F.col("_id_concessionarias").isNull(),
        "unknown_seller": F.col("_id_vendedores").isNull(),
        "unknown_vehicle": F.col("id_veiculos").isNotNull() & F.col("_id_veiculos").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in RULES]))
    return sales.select(*VENDAS_COLUMNS, failed.alias("failed"))


def vendas_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write passing sales to silver and failing ones, with their rules, to quarantine."""
    lake = Lake.fresh(spark, "silver")
    checked = check_sales(spark, source_dir).withColumn("passed", F.size("failed") == 0)
    staged = lake.staging()
    checked.write.parquet(staged)
    passed = spark.read.parquet(staged).where(F.col("passed"))
    failed = spark.read.parquet(staged).where(~F.col("passed"))
    write_table(passed.select(*VENDAS_COLUMNS), lake.table("silver", "vendas_validas"))
    write_table(failed.drop("passed"), lake.table("silver", "vendas_quarentena"))
    ok = lake.read("silver", "vendas_validas").select(
        "id_vendas", F.array().cast("array<string>").alias("failed"), F.lit(True).alias("passed"))
    bad = lake.read("silver", "vendas_quarentena").select("id_vendas", "failed", F.lit(False).alias("passed"))
    return ok.unionByName(bad)


VENDAS_QUALITY_SQL = """
WITH f AS (
  SELECT v.id_vendas, list_sort(list_filter([
    CASE WHEN v.valor_pago IS NULL OR v.valor_pago <= 0 THEN 'bad_amount' END,
    CASE WHEN epoch_us(v.data_inclusao) - epoch_us(v.data_venda) > 7 * 86400000000 THEN 'late' END,
    CASE WHEN v.id_vendas IS NULL OR v.id_clientes IS NULL OR v.data_venda IS NULL THEN 'null_key' END,
    CASE WHEN v.id_clientes IS NOT NULL AND v.id_clientes NOT IN (SELECT id_clientes FROM clientes WHERE id_clientes IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN v.id_concessionarias IS NOT NULL AND v.id_concessionarias NOT IN (SELECT id_concessionarias FROM concessionarias WHERE id_concessionarias IS NOT NULL) THEN 'unknown_dealership' END,
    CASE WHEN v.id_vendedores IS NULL OR v.id_vendedores NOT IN (SELECT id_vendedores FROM vendedores WHERE id_vendedores IS NOT NULL) THEN 'unknown_seller' END,
    CASE WHEN v.id_veiculos IS NOT NULL AND v.id_veiculos NOT IN (SELECT id_veiculos FROM veiculos WHERE id_veiculos IS NOT NULL) THEN 'unknown_vehicle' END
  ], lambda x: x IS NOT NULL)) AS failed
  FROM vendas v)
SELECT id_vendas, failed, len(failed) = 0 AS passed FROM f
"""


def seller_activity_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered seller: current name, last sale, sales in the final 180 days, active."""
    sellers = read_source(spark, source_dir, "vendedores").where(F.col("id_vendedores").isNotNull())
    named = latest_version(sellers, "id_vendedores").select("id_vendedores", "nome")
    start, end = utc_instant("2025-07-05 00:00:00"), utc_instant("2026-01-01 00:00:00")
    sales = (read_source(spark, source_dir, "vendas").where(F.col("id_vendedores").isNotNull())
             .groupBy("id_vendedores")
             .agg(F.max("data_venda").alias("last_sale"),
                  F.count(F.when((F.col("data_venda") >= start) & (F.col("data_venda") < end), 1))
                  .alias("recent_sales")))
    return (named.join(sales, "id_vendedores", "left")
            .select("id_vendedores", "nome", "last_sale",
                    F.coalesce("recent_sales", F.lit(0)).alias("recent_sales"),
                    (F.coalesce("recent_sales", F.lit(0)) > 0).alias("active")))


SELLER_ACTIVITY_SQL = f"""
SELECT s.id_vendedores, s.nome, a.last_sale, COALESCE(a.recent_sales, 0) AS recent_sales,
       COALESCE(a.recent_sales, 0) > 0 AS active
FROM {current_sql('vendedores', ['id_vendedores', 'nome', 'id_concessionarias'])} s
LEFT JOIN (SELECT id_vendedores, MAX(data_venda) AS last_sale,
                  COUNT(*) FILTER (WHERE data_venda >= TIMESTAMPTZ '2025-07-05 00:00:00+00'
                                     AND data_venda < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS recent_sales
           FROM vendas GROUP BY id_vendedores) a ON s.id_vendedores = a.id_vendedores
WHERE s.id_vendedores IS NOT NULL
"""


def upsert_sales(lake: Lake, batch: DataFrame, table: str = "vendas") -> DataFrame:
    """Merge a batch into the keyed table ``silver.<table>`` by sale id: winners under the
    current-version ordering replace stored rows, new ids are inserted, losers change nothing;
    the same batch merged twice gives the same table."""
    merge_keyed(lake, "silver", table, batch.select(*VENDAS_COLUMNS), "id_vendas",
                lambda rows, new: merge_latest(rows, new, "id_vendas"))
    return read_keyed(lake, "silver", table)
