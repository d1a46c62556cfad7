"""The silver and gold actions applied to the dealership tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.operators.actions import add_constant, filter_equals, keep_columns, select_columns
from lakestrata.operators.aggregates import group_aggregate
from lakestrata.operators.joins import join_tables
from lakestrata.sources.tables import read_source


def customers_of_dealership(spark: SparkSession, source_dir: str, dealership: str = "5") -> DataFrame:
    """Customers registered at one dealership (the filter action, value given as text)."""
    return filter_equals(read_source(spark, source_dir, "clientes"), "id_concessionarias", dealership)


FILTER_EQUALS_SQL = "SELECT * FROM clientes WHERE id_concessionarias = 5"


def sale_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The select action: customer, amount and sale id of every sale."""
    return select_columns(read_source(spark, source_dir, "vendas"), ["id_clientes", "valor_pago", "id_vendas"])


SELECT_COLUMNS_SQL = "SELECT id_clientes, valor_pago, id_vendas FROM vendas"


def seller_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold keep action: seller name and id, every missing name reported at once."""
    return keep_columns(read_source(spark, source_dir, "vendedores"), ["nome", "id_vendedores"])


KEEP_COLUMNS_SQL = "SELECT nome, id_vendedores FROM vendedores"


def sellers_with_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The add-column action: tag every seller row with the system it came from."""
    return add_constant(read_source(spark, source_dir, "vendedores"), "origem", "erp")


ADD_CONSTANT_SQL = "SELECT *, 'erp' AS origem FROM vendedores"


def sales_with_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join of sales with their dealership; clashing names get ``_b``."""
    return join_tables(read_source(spark, source_dir, "vendas"),
                       read_source(spark, source_dir, "concessionarias"), ["id_concessionarias"])


JOIN_INNER_SQL = """
SELECT v.*, c.concessionaria, c.id_cidades,
       c.data_inclusao AS data_inclusao_b, c.data_atualizacao AS data_atualizacao_b
FROM vendas v JOIN concessionarias c ON v.id_concessionarias = c.id_concessionarias
"""


def sales_sellers_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join of sales and sellers on the seller id, keys coalesced."""
    sales = read_source(spark, source_dir, "vendas").select("id_vendas", "id_vendedores", "valor_pago")
    sellers = read_source(spark, source_dir, "vendedores").select("id_vendedores", "nome")
    return join_tables(sales, sellers, ["id_vendedores"], "full")


JOIN_OUTER_SQL = """
SELECT v.id_vendas, COALESCE(v.id_vendedores, s.id_vendedores) AS id_vendedores, v.valor_pago, s.nome
FROM (SELECT id_vendas, id_vendedores, valor_pago FROM vendas) v
FULL JOIN (SELECT id_vendedores, nome FROM vendedores) s ON v.id_vendedores = s.id_vendedores
"""


def sales_by_seller_existence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose seller exists (semi) next to sales whose seller is missing (anti)."""
    sales = read_source(spark, source_dir, "vendas")
    sellers = read_source(spark, source_dir, "vendedores")
    semi = join_tables(sales, sellers, ["id_vendedores"], "left_semi")
    anti = join_tables(sales, sellers, ["id_vendedores"], "left_anti")
    return (semi.select(F.lit("semi").alias("kind"), "*")
            .unionByName(anti.select(F.lit("anti").alias("kind"), "*")))


JOIN_SEMI_ANTI_SQL = """
SELECT 'semi' AS kind, v.* FROM vendas v
WHERE EXISTS (SELECT 1 FROM vendedores s WHERE s.id_vendedores = v.id_vendedores)
UNION ALL
SELECT 'anti' AS kind, v.* FROM vendas v
WHERE NOT EXISTS (SELECT 1 FROM vendedores s WHERE s.id_vendedores = v.id_vendedores)
"""


def dealership_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aggregate action: amount sum and mean, sale count and sale time range per dealership."""
    return group_aggregate(read_source(spark, source_dir, "vendas"), ["id_concessionarias"],
                           [("valor_pago", "sum"), ("valor_pago", "avg"), ("id_vendas", "count"),
                            ("data_venda", "max"), ("data_venda", "min")])


GROUP_AGGREGATE_SQL = """
SELECT id_concessionarias, SUM(valor_pago) AS sum_valor_pago,
       CAST(SUM(valor_pago) AS DOUBLE) / NULLIF(COUNT(valor_pago), 0) AS avg_valor_pago,
       COUNT(id_vendas) AS count_id_vendas, MAX(data_venda) AS max_data_venda,
       MIN(data_venda) AS min_data_venda
FROM vendas GROUP BY id_concessionarias
"""


def seller_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: sales, exact distinct customers and distinct vehicle models."""
    return (read_source(spark, source_dir, "vendas").groupBy("id_vendedores")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.count_distinct("id_clientes").alias("n_customers"),
                 F.count_distinct("id_veiculos").alias("n_vehicles")))


COUNT_DISTINCT_SQL = """
SELECT id_vendedores, COUNT(*) AS n_sales, COUNT(DISTINCT id_clientes) AS n_customers,
       COUNT(DISTINCT id_veiculos) AS n_vehicles
FROM vendas GROUP BY id_vendedores
"""
