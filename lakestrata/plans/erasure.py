"""Erase customers from every layer of the lake, and keep their sales without a link to them."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata import paths
from lakestrata.catalog import Lake
from lakestrata.functions.crypto import decrypt
from lakestrata.plans.customers import resolve_entities
from lakestrata.plans.incremental import BATCH
from lakestrata.plans.mart import MART_TABLE
from lakestrata.sinks.merges import parts_with, read_keyed, rewrite
from lakestrata.sinks.raw import land_csv


#: Up to so many ids of erased customers (some 60 MB) are sent to every task, so that no table is shuffled.
SENT_IDS = 4_000_000


def holders_of(lake: Lake, requested: DataFrame, key: bytes) -> DataFrame:
    """All ids (id_clientes) of the holders that the requested customer ids belong to."""
    customers = lake.read("bronze", "clientes").withColumn("cpf_cnpj", decrypt(F.col("cpf_cnpj"), key))
    entities = resolve_entities(customers)
    wanted = entities.join(requested.select("id_clientes").distinct(), "id_clientes", "left_semi").select("entity_id").distinct()
    return entities.join(wanted, "entity_id", "left_semi").select("id_clientes")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, "id_clientes", "left_anti").select(*rows.columns)


def unlinked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with id_clientes NULL where it is one of ``ids``."""
    flagged = rows.join(ids.withColumn("_erased", F.lit(True)), "id_clientes", "left")
    return flagged.withColumn("id_clientes", F.when(F.col("_erased").isNull(), F.col("id_clientes"))).select(*rows.columns)


def erase_customers(lake: Lake, requested: DataFrame, key: bytes) -> None:
    """Erase the holders of the requested customer ids from a lake that nightly runs keep.

    A holder's registrations are found through shared tax ids, names and addresses in bronze.
    Sales lose their link first, then the mart and silver lose the customers, then the raw batches,
    and bronze last: until then a repeated request finds the same registrations again, so an
    interrupted erasure is completed by repeating it. Only partitions with rows of a holder are
    rewritten, and their old files are deleted. Raw batches are written anew from their bronze rows.
    """
    spark, folder = lake.spark, lake.staging()
    holders_of(lake, requested, key).write.parquet(folder)
    ids = spark.read.parquet(folder)
    many = ids.count() > SENT_IDS
    ids = ids if many else F.broadcast(ids)
    replace = partial(rewrite, lake, scattered=many)
    change = {"vendas": lambda rows: unlinked(rows, ids), "clientes": lambda rows: without(rows, ids)}

    sales = read_keyed(lake, "silver", "vendas").join(ids, "id_clientes", "left_semi")
    replace("silver", "vendas", change["vendas"], parts_with(lake, "silver", "vendas", sales, "id_vendas"))
    for layer, table in (("gold", MART_TABLE), ("silver", "clientes")):
        replace(layer, table, change["clientes"], parts_with(lake, layer, table, ids, "id_clientes"))
    for table in ("vendas", "clientes"):
        with_holder = lake.read("bronze", table).join(ids, "id_clientes", "left_semi").select(BATCH).distinct()
        batches = [r[0] for r in with_holder.collect()]
        for name in batches:
            _rewrite_raw(lake, table, name, change[table], key)
        replace("bronze", table, change[table], batches)
    paths.delete_tree(spark, folder)


def _rewrite_raw(lake: Lake, table: str, name: str, change, key: bytes) -> None:
    """Write a raw batch anew from its rows in bronze, which stay until it is complete."""
    raw = lake.raw_folder(table)
    if paths.exists(lake.spark, f"{raw}/{name}"):
        rows = change(lake.read("bronze", table).where(F.col(BATCH) == name).drop(BATCH))
        if table == "clientes":
            rows = rows.withColumn("cpf_cnpj", decrypt(F.col("cpf_cnpj"), key))
        when = dt.datetime.strptime(name, "%Y-%m-%dT%H-%M-%SZ").replace(tzinfo=dt.timezone.utc)
        land_csv(rows, raw, when, "overwrite")
