"""The dealership's operational tables and how to read a snapshot of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIT = "data_inclusao TIMESTAMP, data_atualizacao TIMESTAMP"

# Column names, order and types of the seven operational tables.
SOURCE_SCHEMAS: dict[str, str] = {
    "estados": f"id_estados BIGINT, estado STRING, sigla STRING, {AUDIT}",
    "cidades": f"id_cidades BIGINT, cidade STRING, id_estados BIGINT, {AUDIT}",
    "veiculos": f"id_veiculos BIGINT, nome STRING, tipo STRING, valor DECIMAL(10,2), {AUDIT}",
    "concessionarias": f"id_concessionarias BIGINT, concessionaria STRING, id_cidades BIGINT, {AUDIT}",
    "vendedores": f"id_vendedores BIGINT, nome STRING, id_concessionarias BIGINT, {AUDIT}",
    "clientes": (
        "id_clientes BIGINT, cpf_cnpj STRING, cliente STRING, endereco STRING, "
        f"id_concessionarias BIGINT, {AUDIT}"
    ),
    "vendas": (
        "id_vendas BIGINT, id_veiculos BIGINT, id_concessionarias BIGINT, id_vendedores BIGINT, "
        f"id_clientes BIGINT, valor_pago DECIMAL(10,2), data_venda TIMESTAMP, {AUDIT}"
    ),
}

VENDAS_COLUMNS = [
    "id_vendas", "id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes",
    "valor_pago", "data_venda", "data_inclusao", "data_atualizacao",
]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a snapshot folder holding ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(source_dir, name))


def read_source_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The same table as a stream of its files.

    The last character of the path is written as a one-letter glob class, so the
    file stream source accepts the path whether it names a folder of part files or a
    single file.
    """
    path = table_path(source_dir, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(pattern)
