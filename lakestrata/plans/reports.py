"""Data-quality reports over the source snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampType

from lakestrata.functions.time import hours_between, utc_month, utc_wall_clock
from lakestrata.sources.tables import SOURCE_SCHEMAS, read_source

# Foreign keys of the sales snowflake: child table, column, parent table, parent column.
RELATIONS = [
    ("vendas", "id_clientes", "clientes", "id_clientes"),
    ("vendas", "id_vendedores", "vendedores", "id_vendedores"),
    ("vendas", "id_veiculos", "veiculos", "id_veiculos"),
    ("vendas", "id_concessionarias", "concessionarias", "id_concessionarias"),
    ("clientes", "id_concessionarias", "concessionarias", "id_concessionarias"),
    ("vendedores", "id_concessionarias", "concessionarias", "id_concessionarias"),
    ("concessionarias", "id_cidades", "cidades", "id_cidades"),
    ("cidades", "id_estados", "estados", "id_estados"),
]


def parent_ids(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct non-NULL ids of a parent table with a marker column, for existence joins."""
    return df.select(F.col(column)).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per foreign key: child rows, NULL references, resolved ones and orphans.

    Each child table is scanned once: its foreign keys are flagged by left joins with
    the parents' distinct ids, then all counts come from one aggregation.
    """
    tables = {name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS}
    parts = []
    for child in dict.fromkeys(r[0] for r in RELATIONS):
        rels = [r for r in RELATIONS if r[0] == child]
        df = tables[child].select(*[F.col(r[1]) for r in rels])
        for i, (_, col, parent, pcol) in enumerate(rels):
            ids = parent_ids(tables[parent], pcol, f"_hit{i}").withColumnRenamed(pcol, col)
            df = df.join(ids, col, "left")
        measures = []
        for i, (_, col, _, _) in enumerate(rels):
            ref, hit = F.col(col), F.col(f"_hit{i}").isNotNull()
            measures += [F.count(F.lit(1)).alias(f"rows{i}"),
                         F.count(F.when(ref.isNull(), 1)).alias(f"null{i}"),
                         F.count(F.when(hit, 1)).alias(f"ok{i}"),
                         F.count(F.when(ref.isNotNull() & ~hit, 1)).alias(f"orph{i}"),
                         F.count_distinct(F.when(ref.isNotNull() & ~hit, ref)).alias(f"dist{i}")]
        agg = df.agg(*measures)
        for i, (_, col, _, _) in enumerate(rels):
            parts.append(agg.select(F.lit(f"{child}.{col}").alias("relation"),
                                    F.col(f"rows{i}").alias("child_rows"),
                                    F.col(f"null{i}").alias("null_refs"),
                                    F.col(f"ok{i}").alias("resolved"),
                                    F.col(f"orph{i}").alias("orphans"),
                                    F.col(f"dist{i}").alias("distinct_orphan_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS relation, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.{col} IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE x.{col} IN (SELECT {pcol} FROM {p})) AS resolved,
       COUNT(*) FILTER (WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)) AS orphans,
       COUNT(DISTINCT x.{col}) FILTER (WHERE x.{col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)) AS distinct_orphan_ids
FROM {c} x"""
    for c, col, p, pcol in RELATIONS)


def orphan_seller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dealership, the sales naming a seller missing from the seller table."""
    sales = read_source(spark, source_dir, "vendas")
    known = parent_ids(read_source(spark, source_dir, "vendedores"), "id_vendedores", "_known")
    flagged = sales.join(known, "id_vendedores", "left")
    orphan = F.col("id_vendedores").isNotNull() & F.col("_known").isNull()
    return (flagged.groupBy("id_concessionarias")
            .agg(F.count(F.when(orphan, 1)).alias("orphan_sales"),
                 F.sum(F.when(orphan, F.col("valor_pago"))).alias("orphan_amount"),
                 F.count_distinct(F.when(orphan, F.col("id_vendedores"))).alias("distinct_missing_sellers"),
                 F.count(F.lit(1)).alias("_all"))
            .where(F.col("orphan_sales") > 0)
            .select("id_concessionarias", "orphan_sales", "orphan_amount", "distinct_missing_sellers",
                    (F.col("orphan_sales") / F.col("_all")).alias("share")))


ORPHAN_SELLER_SALES_SQL = """
WITH f AS (
  SELECT v.*, v.id_vendedores IS NOT NULL
         AND v.id_vendedores NOT IN (SELECT id_vendedores FROM vendedores WHERE id_vendedores IS NOT NULL) AS orphan
  FROM vendas v)
SELECT id_concessionarias, COUNT(*) FILTER (WHERE orphan) AS orphan_sales,
       SUM(valor_pago) FILTER (WHERE orphan) AS orphan_amount,
       COUNT(DISTINCT id_vendedores) FILTER (WHERE orphan) AS distinct_missing_sellers,
       (COUNT(*) FILTER (WHERE orphan))::DOUBLE / COUNT(*) AS share
FROM f GROUP BY id_concessionarias HAVING COUNT(*) FILTER (WHERE orphan) > 0
"""


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: rows, distinct rows, exact repeats, ids and ids with versions."""
    parts = []
    for name in SOURCE_SCHEMAS:
        df = read_source(spark, source_dir, name)
        key = df.columns[0]
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = (distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows")))
        parts.append(per_id.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.col(key)).alias("ids"),
            F.count(F.when(F.col(key).isNotNull() & (F.col("_versions") >= 2), 1)).alias("multi_version_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                      "ids", "multi_version_ids")


def _duplicate_sql(name: str) -> str:
    key = SOURCE_SCHEMAS[name].split()[0]
    return f"""SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_repeats,
       (SELECT COUNT(DISTINCT {key}) FROM {name}) AS ids,
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) WHERE {key} IS NOT NULL
                             GROUP BY {key} HAVING COUNT(*) >= 2)) AS multi_version_ids"""


DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(_duplicate_sql(n) for n in SOURCE_SCHEMAS)


def profile_column(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """The profile of one column, from its distinct values and their counts."""
    kind, value = df.schema[column].dataType, F.col("value")
    counted = df.select(F.col(column).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    is_text = isinstance(kind, StringType)
    return counted.agg(
        total(F.col("n")).alias("rows"), total(F.when(value.isNull(), F.col("n"))).alias("nulls"),
        F.count(value).alias("distinct_values"), F.min(value).alias("lo"), F.max(value).alias("hi"),
        (F.max(F.length(value)) if is_text else F.lit(None)).cast("int").alias("max_length"),
        (total(F.when(value.rlike(r"^\s*$"), F.col("n"))) if is_text else F.lit(None).cast("bigint")).alias("blank_values")
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values",
             _text_of(kind, F.col("lo")).alias("min_value"), _text_of(kind, F.col("hi")).alias("max_value"),
             "max_length", "blank_values")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct values, typed min and max as text, longest
    string and blank strings. Each column is read and grouped by itself: counting the distinct
    values of all columns at once would copy every row, at full width, once per column."""
    return reduce(DataFrame.unionByName, [profile_column(df, table_name, c) for c in df.columns])


def _text_of(kind: DataType, value: Column) -> Column:
    if isinstance(kind, TimestampType):
        return F.date_format(utc_wall_clock(value), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the customer and sales tables."""
    return (profile_table(read_source(spark, source_dir, "clientes"), "clientes")
            .unionByName(profile_table(read_source(spark, source_dir, "vendas"), "vendas")))


def _profile_sql(name: str) -> str:
    parts = []
    for item in SOURCE_SCHEMAS[name].split(", "):
        col, kind = item.split()[0], item.split()[1]
        text = kind == "STRING"
        fmt = (lambda e: f"strftime({e}, '%Y-%m-%d %H:%M:%S.%f')") if kind == "TIMESTAMP" else (lambda e: f"CAST({e} AS VARCHAR)")
        parts.append(f"""SELECT '{name}' AS table_name, '{col}' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT({col}) AS nulls, COUNT(DISTINCT {col}) AS distinct_values,
       {fmt(f'MIN({col})')} AS min_value, {fmt(f'MAX({col})')} AS max_value,
       {f'MAX(length({col}))' if text else 'CAST(NULL AS INTEGER)'} AS max_length,
       {f"COUNT(*) FILTER (WHERE regexp_matches({col}, '^\\s*$'))" if text else 'CAST(NULL AS BIGINT)'} AS blank_values
FROM {name}""")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql("clientes") + "\nUNION ALL\n" + _profile_sql("vendas")


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month: sales, sales recorded over a day late, their share, worst delay."""
    sales = read_source(spark, source_dir, "vendas").where(F.col("data_venda").isNotNull())
    delay = hours_between(F.col("data_inclusao"), F.col("data_venda"))
    return (sales.groupBy(utc_month(F.col("data_venda")).alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count(F.when(delay > 24, 1)).alias("late_sales"),
                 F.max(delay).alias("max_delay_hours"))
            .select("month", "sales", "late_sales", (F.col("late_sales") / F.col("sales")).alias("late_share"),
                    "max_delay_hours"))


LATE_ARRIVAL_SQL = """
SELECT CAST(date_trunc('month', data_venda) AS DATE) AS month, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE epoch_us(data_inclusao) - epoch_us(data_venda) > 86400000000) AS late_sales,
       (COUNT(*) FILTER (WHERE epoch_us(data_inclusao) - epoch_us(data_venda) > 86400000000))::DOUBLE / COUNT(*) AS late_share,
       MAX((epoch_us(data_inclusao) - epoch_us(data_venda)) / 3600000000.0) AS max_delay_hours
FROM vendas WHERE data_venda IS NOT NULL GROUP BY 1
"""
