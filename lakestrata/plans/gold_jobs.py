"""Gold jobs described by text parameters alone, as a scheduler hands them over.

A job has the parameters of ``PARAMETERS``. Lists are comma-separated and trimmed; empty or missing
means unset. Its action is ``agregar`` (group and aggregate), ``join`` or ``query``, in any case.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakestrata.catalog import Lake, check_identifier
from lakestrata.operators.actions import run_sql
from lakestrata.operators.aggregates import FUNCTIONS, group_aggregate, parse_aggregations
from lakestrata.operators.joins import join_kind, join_tables
from lakestrata.plans.layers import publish_gold_table
from lakestrata.sinks.tables import write_table
from lakestrata.sources.tables import read_source

PARAMETERS = ("silver_table", "gold_table", "action", "group_by", "aggregations_input", "partition_by",
              "columns_to_keep", "join_table", "join_columns", "join_type", "query")
NEEDED = {
    "agregar": ("gold_table", "silver_table", "group_by", "aggregations_input"),
    "join": ("gold_table", "silver_table", "join_table", "join_columns"),
    "query": ("gold_table", "query"),
}


def _list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def checked(job: Mapping[str, str | None]) -> dict[str, str]:
    """The job's parameters, trimmed and all present; raises an error that names what is wrong."""
    unknown = sorted(set(job) - set(PARAMETERS))
    if unknown:
        raise ValueError(f"unknown parameters: {', '.join(unknown)}")
    job = {p: (job.get(p) or "").strip() for p in PARAMETERS}
    job["action"] = job["action"].lower()
    if job["action"] not in NEEDED:
        raise ValueError(f"unknown action {job['action']!r}; use one of {', '.join(NEEDED)}")
    missing = [p for p in NEEDED[job["action"]] if not job[p]]
    if missing:
        raise ValueError(f"{job['action']} needs {', '.join(missing)}")
    for name in filter(None, (job["gold_table"], job["silver_table"], job["join_table"])):
        check_identifier(name)
    wrong = [f for _, f in parse_aggregations(job["aggregations_input"]) if f.lower() not in FUNCTIONS]
    if wrong:
        raise ValueError(f"unknown aggregate functions: {', '.join(wrong)}")
    job["join_type"] = join_kind(job["join_type"] or "inner")
    return job


def job_result(lake: Lake, job: Mapping[str, str]) -> DataFrame:
    """The rows that a checked job publishes. Queries name tables as ``{gold.name}``."""
    if job["action"] == "query":
        named = re.sub(r"\{(\w+)\.(\w+)\}", lambda m: lake.table(m[1], m[2]), job["query"])
        return run_sql(lake.spark, named)
    rows = lake.read("silver", job["silver_table"])
    if job["action"] == "join":
        return join_tables(rows, lake.read("silver", job["join_table"]), _list(job["join_columns"]), job["join_type"])
    return group_aggregate(rows, _list(job["group_by"]), parse_aggregations(job["aggregations_input"]))


def run_gold_jobs(lake: Lake, jobs: Sequence[Mapping[str, str | None]]) -> list[DataFrame]:
    """Run jobs in order and return their gold tables; a later job may read an earlier one's.

    All parameters are checked before the first job writes. Each gold table is overwritten and
    keeps the columns that only its older version had, as NULL.
    """
    return [publish_gold_table(lake, job_result(lake, job), job["gold_table"], _list(job["columns_to_keep"]),
                               partition_by=_list(job["partition_by"]), keep_older=True)
            for job in [checked(job) for job in jobs]]


SALES_AND_LIST_PRICES = [
    {"silver_table": "vendas", "gold_table": "precos_de_tabela", "action": "join", "join_table": "veiculos",
     "join_columns": "id_veiculos", "columns_to_keep": "id_concessionarias, valor"},
    {"silver_table": "vendas", "gold_table": "vendas_por_concessionaria", "action": "agregar",
     "group_by": "id_concessionarias", "aggregations_input": "valor_pago:sum, id_vendas:count"},
    {"gold_table": "vendas_e_tabela", "action": "query", "query": """
        SELECT s.id_concessionarias, s.sum_valor_pago, s.count_id_vendas, p.sum_valor
        FROM {gold.vendas_por_concessionaria} s
        LEFT JOIN (SELECT id_concessionarias, SUM(valor) AS sum_valor FROM {gold.precos_de_tabela}
                   GROUP BY id_concessionarias) p ON s.id_concessionarias <=> p.id_concessionarias"""},
]


def gold_jobs_from_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dealership: amounts paid beside list prices, by three jobs of which the last reads the others'."""
    lake = Lake.fresh(spark, "gold")
    for table in ("vendas", "veiculos"):
        write_table(read_source(spark, source_dir, table), lake.table("silver", table))
    return run_gold_jobs(lake, SALES_AND_LIST_PRICES)[-1]


GOLD_JOBS_SQL = """
SELECT s.*, p.sum_valor FROM (
  SELECT id_concessionarias, SUM(valor_pago) AS sum_valor_pago, COUNT(id_vendas) AS count_id_vendas
  FROM vendas GROUP BY id_concessionarias) s
LEFT JOIN (SELECT v.id_concessionarias, SUM(m.valor) AS sum_valor FROM vendas v JOIN veiculos m USING (id_veiculos)
           GROUP BY v.id_concessionarias) p ON s.id_concessionarias IS NOT DISTINCT FROM p.id_concessionarias
"""
