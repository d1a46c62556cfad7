"""Customer jobs: current state, history, tax ids, masking, entities and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.catalog import Lake
from lakestrata.functions import taxid
from lakestrata.functions.text import collapse_blanks, normalise_key, only_digits
from lakestrata.operators.asof import join_as_of
from lakestrata.operators.components import connected_components
from lakestrata.operators.versions import history, latest_version
from lakestrata.plans.dimensions import current_sql
from lakestrata.sinks.tables import write_table
from lakestrata.sources.tables import read_source

CLIENTES_COLUMNS = ["id_clientes", "cpf_cnpj", "cliente", "endereco", "id_concessionarias",
                    "data_inclusao", "data_atualizacao"]
TRACKED = ["cpf_cnpj", "cliente", "endereco", "id_concessionarias"]


def current_clientes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each customer by update time."""
    return latest_version(read_source(spark, source_dir, "clientes"), "id_clientes")


CURRENT_CLIENTES_SQL = current_sql("clientes", CLIENTES_COLUMNS)


def clientes_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the customers' version history with validity intervals."""
    lake = Lake.fresh(spark, "silver")
    name = lake.table("silver", "clientes_historico")
    write_table(history(read_source(spark, source_dir, "clientes"), "id_clientes", TRACKED), name)
    return spark.table(name)


CLIENTES_HISTORY_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_clientes, data_atualizacao
             ORDER BY data_inclusao DESC, cpf_cnpj DESC NULLS LAST, cliente DESC NULLS LAST,
                      endereco DESC NULLS LAST, id_concessionarias DESC NULLS LAST) AS rn FROM clientes) WHERE rn = 1),
l AS (SELECT *, row_number() OVER w AS n,
             (lag(cpf_cnpj) OVER w IS DISTINCT FROM cpf_cnpj OR lag(cliente) OVER w IS DISTINCT FROM cliente
              OR lag(endereco) OVER w IS DISTINCT FROM endereco
              OR lag(id_concessionarias) OVER w IS DISTINCT FROM id_concessionarias) AS changed
      FROM u WINDOW w AS (PARTITION BY id_clientes ORDER BY data_atualizacao)),
v AS (SELECT * FROM l WHERE n = 1 OR changed)
SELECT id_clientes, data_atualizacao AS valid_from, cpf_cnpj, cliente, endereco, id_concessionarias,
       lead(data_atualizacao) OVER (PARTITION BY id_clientes ORDER BY data_atualizacao) AS valid_to,
       lead(data_atualizacao) OVER (PARTITION BY id_clientes ORDER BY data_atualizacao) IS NULL AS is_current
FROM v
"""


def tax_id_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kind, format and check digits of every customer's tax id."""
    c = read_source(spark, source_dir, "clientes").select("id_clientes", "cpf_cnpj")
    return taxid.with_tax_checks(c)


def _check_sql(d: str, weights: tuple[list[int], list[int]]) -> str:
    parts = []
    for ws in weights:
        total = " + ".join(f"TRY_CAST(substr({d}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(ws))
        digit = f"TRY_CAST(substr({d}, {len(ws) + 1}, 1) AS INTEGER)"
        parts.append(f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END) = {digit}")
    return f"COALESCE(regexp_full_match({d}, '[0-9]+') AND {' AND '.join(parts)}, false)"


TAX_ID_VALIDATION_SQL = f"""
WITH t AS (SELECT id_clientes, cpf_cnpj, regexp_replace(cpf_cnpj, '^\\s+|\\s+$', '', 'g') AS tr FROM clientes),
d AS (SELECT *, regexp_replace(tr, '[./-]', '', 'g') AS digits FROM t)
SELECT id_clientes, cpf_cnpj, digits,
       CASE WHEN cpf_cnpj IS NULL THEN NULL WHEN length(digits) = 11 THEN 'cpf'
            WHEN length(digits) = 14 THEN 'cnpj' ELSE 'invalid' END AS kind,
       regexp_full_match(tr, '[0-9]+') OR regexp_full_match(tr, '{taxid.CPF_PATTERN[1:-1]}')
         OR regexp_full_match(tr, '{taxid.CNPJ_PATTERN[1:-1]}') AS well_formed,
       CASE WHEN cpf_cnpj IS NULL THEN NULL
            WHEN length(digits) = 11 THEN {_check_sql('digits', taxid.CPF_WEIGHTS)}
            WHEN length(digits) = 14 THEN {_check_sql('digits', taxid.CNPJ_WEIGHTS)}
            ELSE false END AS check_ok
FROM d
"""


def mask_customer_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers for analysts: tax id masked but its last two digits, names normalised."""
    c = read_source(spark, source_dir, "clientes")
    return c.select("id_clientes", taxid.mask(F.col("cpf_cnpj")).alias("cpf_cnpj_masked"),
                    F.upper(collapse_blanks(F.col("cliente"))).alias("nome_normalizado"), "id_concessionarias")


def entity_links(clientes: DataFrame) -> DataFrame:
    """(id_clientes, link key) pairs: a normalised tax id, or normalised name and address."""
    tax = only_digits(F.col("cpf_cnpj"))
    name, addr = normalise_key(F.col("cliente")), normalise_key(F.col("endereco"))
    by_tax = clientes.where(F.length(tax) > 0).select("id_clientes", F.concat(F.lit("t:"), tax).alias("key"))
    by_name = clientes.where(name.isNotNull() & addr.isNotNull()).select(
        "id_clientes", F.concat(F.lit("n:"), name, F.lit("\u0000"), addr).alias("key"))
    own = clientes.select("id_clientes", F.concat(F.lit("i:"), F.col("id_clientes").cast("string")).alias("key"))
    return by_tax.unionByName(by_name).unionByName(own)


def resolve_entities(clientes: DataFrame) -> DataFrame:
    """(id_clientes, entity_id, entity_size) for every distinct customer id."""
    comp = connected_components(entity_links(clientes.where(F.col("id_clientes").isNotNull())),
                                "id_clientes", "key").withColumnRenamed("component", "entity_id")
    sizes = comp.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    return comp.join(sizes, "entity_id").select("id_clientes", "entity_id", "entity_size")


def customer_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve_entities(read_source(spark, source_dir, "clientes"))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current profile per customer id with tax check, entity and lifetime purchases."""
    clientes = read_source(spark, source_dir, "clientes")
    cur = latest_version(clientes, "id_clientes")
    sales = (read_source(spark, source_dir, "vendas").where(F.col("id_clientes").isNotNull())
             .groupBy("id_clientes")
             .agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("id_vendas").alias("distinct_sales"),
                  F.sum("valor_pago").alias("total_paid"), F.min("data_venda").alias("first_purchase"),
                  F.max("data_venda").alias("last_purchase")))
    checked = taxid.with_tax_checks(cur, prefix="tax_")
    return (checked.join(resolve_entities(clientes), "id_clientes", "left").join(sales, "id_clientes", "left")
            .select("id_clientes", "cpf_cnpj", "cliente", "endereco", "id_concessionarias",
                    "tax_kind", "tax_check_ok",
                    "entity_id", "entity_size",
                    F.coalesce("sales", F.lit(0)).alias("sales"),
                    F.coalesce("distinct_sales", F.lit(0)).alias("distinct_sales"),
                    "total_paid", "first_purchase", "last_purchase"))


def encrypted_customers(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Customers with tax id and name encrypted under one key, each token checked by
    decrypting it back (``<column>_plain_ok``)."""
    from lakestrata.functions.crypto import decrypt, encrypt_columns, new_key

    key = key or new_key()
    c = read_source(spark, source_dir, "clientes")
    enc = encrypt_columns(c.withColumns({"_p_cpf": F.col("cpf_cnpj"), "_p_cli": F.col("cliente")}),
                          ["cpf_cnpj", "cliente"], key)
    ok = lambda tok, src: F.coalesce(decrypt(F.col(tok), key) == F.col(src),
                                     F.col(tok).isNull() & F.col(src).isNull())
    return enc.select(*CLIENTES_COLUMNS, ok("cpf_cnpj", "_p_cpf").alias("cpf_cnpj_plain_ok"),
                      ok("cliente", "_p_cli").alias("cliente_plain_ok"))


def sales_with_customer_at_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the customer's details as they were when it happened."""
    sales = read_source(spark, source_dir, "vendas").select("id_vendas", "id_clientes", "data_venda", "valor_pago")
    versions = history(read_source(spark, source_dir, "clientes"), "id_clientes", TRACKED).select(
        "id_clientes", "valid_from", "cpf_cnpj", F.col("cliente").alias("nome_cliente"), "endereco",
        F.col("id_concessionarias").alias("id_concessionarias_cliente"))
    return join_as_of(sales, versions, "id_clientes", "data_venda", "valid_from")


CUSTOMER_AT_SALE_TIME_SQL = f"""
SELECT v.id_vendas, v.id_clientes, v.data_venda, v.valor_pago, h.valid_from, h.cpf_cnpj, h.cliente AS nome_cliente,
       h.endereco, h.id_concessionarias AS id_concessionarias_cliente
FROM vendas v LEFT JOIN ({CLIENTES_HISTORY_SQL}) h
  ON v.id_clientes = h.id_clientes AND v.data_venda >= h.valid_from AND (h.valid_to IS NULL OR v.data_venda < h.valid_to)
"""
