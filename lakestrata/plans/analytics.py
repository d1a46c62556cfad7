"""Revenue and customer analytics over sales, dealerships, vehicles and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.text import strip_accents
from lakestrata.functions.time import (MICROS_PER_DAY, days_between, hours_between, utc_date,
                                       utc_instant, utc_month, utc_year)
from lakestrata.operators.ranking import count_ahead
from lakestrata.plans.dimensions import PLACES_SQL, VEICULOS_CURRENT_SQL, sales_with_place, vehicles
from lakestrata.plans.reports import parent_ids
from lakestrata.session import ensure_checkpoint_dir
from lakestrata.sources.tables import read_source

VEHICLE_TYPES = ["suv", "seda", "hatch", "picape", "utilitario", "eletrico", "esportivo", "minivan"]


def _sales(spark, source_dir):
    return read_source(spark, source_dir, "vendas")


def dealership_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dealership and month: sales, revenue, mean ticket, distinct buyers."""
    s = _sales(spark, source_dir).where(F.col("data_venda").isNotNull())
    return (s.groupBy("id_concessionarias", utc_month(F.col("data_venda")).alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("valor_pago").alias("revenue"),
                 F.try_divide(F.sum("valor_pago").cast("double"), F.count("valor_pago")).alias("ticket_medio"),
                 F.count_distinct("id_clientes").alias("buyers")))


DEALERSHIP_MONTHLY_REVENUE_SQL = """
SELECT id_concessionarias, CAST(date_trunc('month', data_venda) AS DATE) AS month, COUNT(*) AS sales,
       SUM(valor_pago) AS revenue, SUM(valor_pago)::DOUBLE / NULLIF(COUNT(valor_pago), 0) AS ticket_medio,
       COUNT(DISTINCT id_clientes) AS buyers
FROM vendas WHERE data_venda IS NOT NULL GROUP BY 1, 2
"""


def state_city_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and sales per (state, city), per state and in total, in one rollup."""
    s = sales_with_place(spark, source_dir)
    g = F.grouping_id("sigla", "cidade")
    return (s.rollup("sigla", "cidade")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("valor_pago").alias("revenue"), g.alias("_g"))
            .select(F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("total").alias("level"),
                    "sigla", "cidade", "sales", "revenue"))


STATE_CITY_ROLLUP_SQL = f"""
WITH s AS (SELECT v.valor_pago, p.sigla, p.cidade FROM vendas v
           LEFT JOIN {PLACES_SQL} p ON v.id_concessionarias = p.id_concessionarias)
SELECT 'city' AS level, sigla, cidade, COUNT(*) AS sales, SUM(valor_pago) AS revenue FROM s GROUP BY sigla, cidade
UNION ALL SELECT 'state', sigla, NULL, COUNT(*), SUM(valor_pago) FROM s GROUP BY sigla
UNION ALL SELECT 'total', NULL, NULL, COUNT(*), SUM(valor_pago) FROM s
"""


def vehicle_type_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per sale year with one column per vehicle type plus ``other``."""
    s = _sales(spark, source_dir).where(F.col("data_venda").isNotNull())
    typed = s.join(vehicles(spark, source_dir), "id_veiculos", "left")
    kind = strip_accents(F.lower(F.trim(F.col("tipo_raw"))))
    bucket = F.when(kind.isin(*VEHICLE_TYPES), kind).otherwise(F.lit("other"))
    pivoted = (typed.withColumn("_type", bucket).groupBy(utc_year(F.col("data_venda")).alias("year"))
               .pivot("_type", VEHICLE_TYPES + ["other"]).agg(F.sum("valor_pago")))
    zero = F.lit(0).cast("decimal(20,2)")
    return pivoted.select("year", *[F.coalesce(F.col(t), zero).cast("decimal(20,2)").alias(t)
                                    for t in VEHICLE_TYPES + ["other"]])


def _type_sql(expr: str) -> str:
    return f"translate(lower(trim({expr})), 'áàâãäéèêëíìîïóòôõöúùûüçñ', 'aaaaaeeeeiiiiooooouuuucn')"


VEHICLE_TYPE_YEAR_PIVOT_SQL = f"""
WITH s AS (SELECT CAST(year(v.data_venda) AS INTEGER) AS year, v.valor_pago,
                  CASE WHEN {_type_sql('m.tipo')} IN ({', '.join(f"'{t}'" for t in VEHICLE_TYPES)})
                       THEN {_type_sql('m.tipo')} ELSE 'other' END AS t
           FROM vendas v LEFT JOIN {VEICULOS_CURRENT_SQL} m ON v.id_veiculos = m.id_veiculos
           WHERE v.data_venda IS NOT NULL)
SELECT year, {', '.join(f"COALESCE(SUM(valor_pago) FILTER (WHERE t = '{t}'), 0) AS {t}" for t in VEHICLE_TYPES + ['other'])}
FROM s GROUP BY year
"""


def seller_rank_per_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by revenue within each dealership and year (ties share a rank)."""
    s = _sales(spark, source_dir).where(F.col("id_concessionarias").isNotNull()
                                        & F.col("id_vendedores").isNotNull() & F.col("data_venda").isNotNull())
    per = (s.groupBy("id_concessionarias", utc_year(F.col("data_venda")).alias("year"), "id_vendedores")
           .agg(F.coalesce(F.sum("valor_pago"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
                F.count(F.lit(1)).alias("sales")))
    w = Window.partitionBy("id_concessionarias", "year").orderBy(F.col("revenue").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


SELLER_RANK_SQL = """
WITH p AS (SELECT id_concessionarias, CAST(year(data_venda) AS INTEGER) AS year, id_vendedores,
                  COALESCE(SUM(valor_pago), 0) AS revenue, COUNT(*) AS sales
           FROM vendas WHERE id_concessionarias IS NOT NULL AND id_vendedores IS NOT NULL AND data_venda IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY id_concessionarias, year ORDER BY revenue DESC) AS INTEGER) AS rank FROM p
"""


def top_models_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling models per state (count desc, then model id)."""
    s = sales_with_place(spark, source_dir).where(F.col("sigla").isNotNull() & F.col("id_veiculos").isNotNull())
    counts = s.groupBy("sigla", "id_veiculos").agg(F.count(F.lit(1)).alias("sales"))
    w = Window.partitionBy("sigla").orderBy(F.col("sales").desc(), F.col("id_veiculos").asc())
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= 5).select("sigla", "position", "id_veiculos", "sales"))


TOP_MODELS_SQL = f"""
WITH c AS (SELECT p.sigla, v.id_veiculos, COUNT(*) AS sales FROM vendas v
           JOIN {PLACES_SQL} p ON v.id_concessionarias = p.id_concessionarias
           WHERE p.sigla IS NOT NULL AND v.id_veiculos IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sigla ORDER BY sales DESC, id_veiculos) AS INTEGER) AS position FROM c)
SELECT sigla, position, id_veiculos, sales FROM r WHERE position <= 5
"""


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct purchase times, first and last, mean and longest gap in days.

    The mean gap telescopes to (last - first) / (purchases - 1). The longest gap is the
    larger of the gaps inside each (customer, UTC day) and the gaps between consecutive
    days, so a customer holding a large share of all sales is spread over many tasks
    instead of one window partition.
    """
    s = (_sales(spark, source_dir).where(F.col("id_clientes").isNotNull() & F.col("data_venda").isNotNull())
         .select("id_clientes", "data_venda").distinct()
         .withColumn("_day", utc_date(F.col("data_venda"))))
    w_in = Window.partitionBy("id_clientes", "_day").orderBy("data_venda")
    inner = (s.withColumn("_gap", F.unix_micros("data_venda") - F.unix_micros(F.lag("data_venda").over(w_in)))
             .groupBy("id_clientes", "_day")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("data_venda").alias("_lo"),
                  F.max("data_venda").alias("_hi"), F.max("_gap").alias("_gap")))
    w_days = Window.partitionBy("id_clientes").orderBy("_day")
    across = inner.withColumn("_cross", F.unix_micros("_lo") - F.unix_micros(F.lag("_hi").over(w_days)))
    agg = across.groupBy("id_clientes").agg(
        F.sum("_n").alias("purchases"), F.min("_lo").alias("first_purchase"), F.max("_hi").alias("last_purchase"),
        F.greatest(F.max("_gap"), F.max("_cross")).alias("_max_gap"))
    span = F.unix_micros("last_purchase") - F.unix_micros("first_purchase")
    return agg.select(
        "id_clientes", F.col("purchases").cast("bigint").alias("purchases"), "first_purchase", "last_purchase",
        F.when(F.col("purchases") > 1, span / F.lit(float(MICROS_PER_DAY)) / (F.col("purchases") - 1)).alias("mean_gap_days"),
        (F.col("_max_gap") / F.lit(float(MICROS_PER_DAY))).alias("max_gap_days"))


CUSTOMER_PURCHASE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT id_clientes, data_venda FROM vendas WHERE id_clientes IS NOT NULL AND data_venda IS NOT NULL),
g AS (SELECT *, epoch_us(data_venda) - epoch_us(lag(data_venda) OVER (PARTITION BY id_clientes ORDER BY data_venda)) AS gap FROM t)
SELECT id_clientes, COUNT(*) AS purchases, MIN(data_venda) AS first_purchase, MAX(data_venda) AS last_purchase,
       AVG(gap / 86400000000.0) AS mean_gap_days, MAX(gap) / 86400000000.0 AS max_gap_days
FROM g GROUP BY id_clientes
"""


def dealership_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per dealership, its running total and trailing seven-day sum."""
    s = _sales(spark, source_dir).where(F.col("id_concessionarias").isNotNull() & F.col("data_venda").isNotNull())
    daily = (s.groupBy("id_concessionarias", utc_date(F.col("data_venda")).alias("day"))
             .agg(F.coalesce(F.sum("valor_pago"), F.lit(0).cast("decimal(20,2)")).alias("daily"))
             .withColumn("_d", F.unix_date("day")))
    w = Window.partitionBy("id_concessionarias").orderBy("_d")
    return daily.select(
        "id_concessionarias", "day", "daily",
        F.sum("daily").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(20,2)").alias("running"),
        F.sum("daily").over(w.rangeBetween(-6, 0)).cast("decimal(20,2)").alias("trailing_7d"))


DEALERSHIP_RUNNING_SQL = """
WITH d AS (SELECT id_concessionarias, CAST(data_venda AS DATE) AS day, COALESCE(SUM(valor_pago), 0) AS daily
           FROM vendas WHERE id_concessionarias IS NOT NULL AND data_venda IS NOT NULL GROUP BY 1, 2)
SELECT id_concessionarias, day, daily,
       SUM(daily) OVER (PARTITION BY id_concessionarias ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
       SUM(daily) OVER (PARTITION BY id_concessionarias ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trailing_7d
FROM d
"""


def discount_vs_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model: how far paid amounts fall below the current list price."""
    s = _sales(spark, source_dir).join(vehicles(spark, source_dir), "id_veiculos")
    s = s.where(F.col("valor_pago").isNotNull() & (F.col("valor_tabela") > 0))
    d = F.lit(1.0) - F.col("valor_pago").cast("double") / F.col("valor_tabela").cast("double")
    return (s.withColumn("_d", d).groupBy("id_veiculos")
            .agg(F.count(F.lit(1)).alias("sales"), F.avg("_d").alias("mean_discount"),
                 F.min("_d").alias("min_discount"), F.max("_d").alias("max_discount"),
                 F.count(F.when(F.col("_d") < 0, 1)).alias("above_list")))


DISCOUNT_SQL = f"""
WITH s AS (SELECT v.id_veiculos, 1 - v.valor_pago::DOUBLE / m.valor::DOUBLE AS d FROM vendas v
           JOIN {VEICULOS_CURRENT_SQL} m ON v.id_veiculos = m.id_veiculos
           WHERE v.valor_pago IS NOT NULL AND m.valor > 0)
SELECT id_veiculos, COUNT(*) AS sales, AVG(d) AS mean_discount, MIN(d) AS min_discount, MAX(d) AS max_discount,
       COUNT(*) FILTER (WHERE d < 0) AS above_list FROM s GROUP BY id_veiculos
"""


def _state_year(spark, source_dir):
    return (sales_with_place(spark, source_dir)
            .where(F.col("sigla").isNotNull() & F.col("data_venda").isNotNull())
            .withColumn("year", utc_year(F.col("data_venda"))))


def dealership_share_of_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dealership's share of its state's yearly revenue."""
    s = _state_year(spark, source_dir).where(F.col("id_concessionarias").isNotNull())
    per = s.groupBy("sigla", "year", "id_concessionarias").agg(F.sum("valor_pago").alias("revenue"))
    state = F.sum("revenue").over(Window.partitionBy("sigla", "year"))
    return per.withColumn("share", F.try_divide(F.col("revenue").cast("double"),
                                                F.when(state != 0, state.cast("double"))))


SHARE_OF_STATE_SQL = f"""
WITH p AS (SELECT p.sigla, CAST(year(v.data_venda) AS INTEGER) AS year, v.id_concessionarias, SUM(v.valor_pago) AS revenue
           FROM vendas v JOIN {PLACES_SQL} p ON v.id_concessionarias = p.id_concessionarias
           WHERE p.sigla IS NOT NULL AND v.data_venda IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, revenue::DOUBLE / NULLIF(SUM(revenue) OVER (PARTITION BY sigla, year), 0)::DOUBLE AS share FROM p
"""


def yoy_growth_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per state and year next to the previous year's, with the growth."""
    per = _state_year(spark, source_dir).groupBy("sigla", "year").agg(F.sum("valor_pago").alias("revenue"))
    prev = per.select("sigla", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue"))
    out = per.join(prev, ["sigla", "year"], "left")
    growth = F.try_divide(F.col("revenue").cast("double"),
                          F.when(F.col("prev_revenue") != 0, F.col("prev_revenue").cast("double"))) - 1
    return out.select("sigla", "year", "revenue", "prev_revenue", growth.alias("growth"))


YOY_SQL = f"""
WITH p AS (SELECT p.sigla, CAST(year(v.data_venda) AS INTEGER) AS year, SUM(v.valor_pago) AS revenue
           FROM vendas v JOIN {PLACES_SQL} p ON v.id_concessionarias = p.id_concessionarias
           WHERE p.sigla IS NOT NULL AND v.data_venda IS NOT NULL GROUP BY 1, 2)
SELECT a.sigla, a.year, a.revenue, b.revenue AS prev_revenue,
       a.revenue::DOUBLE / NULLIF(b.revenue, 0)::DOUBLE - 1 AS growth
FROM p a LEFT JOIN p b ON a.sigla = b.sigla AND b.year = a.year - 1
"""


def repeat_buyers(sales: DataFrame) -> DataFrame:
    """Per dealership: buying customers, those with two or more distinct sales, rate."""
    s = sales.where(F.col("id_concessionarias").isNotNull() & F.col("id_clientes").isNotNull())
    per = (s.groupBy("id_concessionarias", "id_clientes")
           .agg(F.count_distinct("id_vendas").alias("_p")).where(F.col("_p") >= 1))
    return (per.groupBy("id_concessionarias")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("_p") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_buyers(_sales(spark, source_dir))


REPEAT_CUSTOMER_SQL = """
WITH p AS (SELECT id_concessionarias, id_clientes, COUNT(DISTINCT id_vendas) AS n FROM vendas
           WHERE id_concessionarias IS NOT NULL AND id_clientes IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT id_vendas) >= 1)
SELECT id_concessionarias, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*) AS repeat_rate FROM p GROUP BY 1
"""


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every buying customer.

    A score is 1 + floor(5 (r - 1) / n) where r - 1 counts customers strictly worse;
    those counts come from ``count_ahead``, which ranks without a global window.
    """
    s = _sales(spark, source_dir).where(F.col("id_clientes").isNotNull() & F.col("data_venda").isNotNull())
    per = (s.groupBy("id_clientes")
           .agg(days_between(utc_instant("2026-01-01 00:00:00"), F.max("data_venda")).alias("recency_days"),
                F.count_distinct("id_vendas").alias("frequency"),
                F.coalesce(F.sum("valor_pago"), F.lit(0).cast("decimal(20,2)")).alias("monetary")))
    ensure_checkpoint_dir(spark)
    per = per.checkpoint()
    n = F.lit(per.count())
    ranked = count_ahead(per, "recency_days", "_r", descending=True)
    ranked = count_ahead(ranked, "frequency", "_f")
    ranked = count_ahead(ranked, "monetary", "_m")
    score = lambda c: (F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")
    return ranked.select("id_clientes", "recency_days", "frequency", "monetary",
                         score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))


RFM_SQL = """
WITH p AS (SELECT id_clientes,
                  (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(MAX(data_venda))) / 86400000000.0 AS recency_days,
                  COUNT(DISTINCT id_vendas) AS frequency, COALESCE(SUM(valor_pago), 0) AS monetary
           FROM vendas WHERE id_clientes IS NOT NULL AND data_venda IS NOT NULL GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM p)
SELECT id_clientes, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM p, n
"""


def top_customers_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty customers with the most revenue and their cumulative share of it."""
    s = _sales(spark, source_dir)
    total = s.agg(F.sum("valor_pago").cast("double")).first()[0]
    per = (s.where(F.col("id_clientes").isNotNull()).groupBy("id_clientes")
           .agg(F.sum("valor_pago").alias("revenue")))
    top = per.orderBy(F.col("revenue").desc_nulls_last(), F.col("id_clientes").asc()).limit(20)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("id_clientes").asc())
    return (top.withColumn("position", F.row_number().over(w).cast("int"))
            .withColumn("share", F.try_divide(F.col("revenue").cast("double"), F.lit(total)))
            .withColumn("cumulative_share", F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("position", "id_clientes", "revenue", "share", "cumulative_share"))


TOP_CUSTOMERS_SQL = """
WITH p AS (SELECT id_clientes, SUM(valor_pago) AS revenue FROM vendas WHERE id_clientes IS NOT NULL GROUP BY 1),
t AS (SELECT SUM(valor_pago)::DOUBLE AS total FROM vendas),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, id_clientes) AS INTEGER) AS position,
             id_clientes, revenue, revenue::DOUBLE / total AS share FROM p, t)
SELECT position, id_clientes, revenue, share,
       SUM(share) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM r WHERE position <= 20
"""


def dealership_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dealership: revenue, orphan-seller and late shares, repeat-buyer rate."""
    sales = _sales(spark, source_dir)
    known = parent_ids(read_source(spark, source_dir, "vendedores"), "id_vendedores", "_known")
    flagged = sales.join(known, "id_vendedores", "left")
    orphan = F.col("id_vendedores").isNotNull() & F.col("_known").isNull()
    late = F.coalesce(hours_between(F.col("data_inclusao"), F.col("data_venda")) > 24, F.lit(False))
    figures = (flagged.where(F.col("id_concessionarias").isNotNull()).groupBy("id_concessionarias")
               .agg(F.count(F.lit(1)).alias("sales"), F.sum("valor_pago").alias("revenue"),
                    F.count(F.when(orphan, 1)).alias("_orph"), F.count(F.when(late, 1)).alias("_late")))
    registry = parent_ids(read_source(spark, source_dir, "concessionarias"), "id_concessionarias", "in_registry")
    ids = registry.join(figures.select("id_concessionarias"), "id_concessionarias", "full")
    loyal = repeat_buyers(sales).select("id_concessionarias", "repeat_rate")
    sales_n = F.coalesce(F.col("sales"), F.lit(0))
    return (ids.join(figures, "id_concessionarias", "left").join(loyal, "id_concessionarias", "left")
            .select("id_concessionarias", F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
                    sales_n.alias("sales"), "revenue",
                    F.try_divide(F.col("_orph").cast("double"), F.col("sales")).alias("orphan_seller_share"),
                    F.try_divide(F.col("_late").cast("double"), F.col("sales")).alias("late_share"),
                    "repeat_rate"))


DEALERSHIP_SCORECARD_SQL = f"""
WITH ids AS (SELECT id_concessionarias FROM concessionarias WHERE id_concessionarias IS NOT NULL
             UNION SELECT id_concessionarias FROM vendas WHERE id_concessionarias IS NOT NULL),
f AS (SELECT id_concessionarias, COUNT(*) AS sales, SUM(valor_pago) AS revenue,
             COUNT(*) FILTER (WHERE id_vendedores IS NOT NULL AND id_vendedores NOT IN
                   (SELECT id_vendedores FROM vendedores WHERE id_vendedores IS NOT NULL)) AS orph,
             COUNT(*) FILTER (WHERE epoch_us(data_inclusao) - epoch_us(data_venda) > 86400000000) AS late
      FROM vendas WHERE id_concessionarias IS NOT NULL GROUP BY 1),
r AS ({REPEAT_CUSTOMER_SQL})
SELECT i.id_concessionarias,
       i.id_concessionarias IN (SELECT id_concessionarias FROM concessionarias WHERE id_concessionarias IS NOT NULL) AS in_registry,
       COALESCE(f.sales, 0) AS sales, f.revenue, f.orph::DOUBLE / f.sales AS orphan_seller_share,
       f.late::DOUBLE / f.sales AS late_share, r.repeat_rate
FROM ids i LEFT JOIN f ON i.id_concessionarias = f.id_concessionarias
LEFT JOIN r ON i.id_concessionarias = r.id_concessionarias
"""


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the customers who first bought in some month that buy again each later month.

    One aggregation reduces a customer's purchases to the set of months with one, so the size of
    what follows depends on customers and months alone.
    """
    day = utc_date(F.col("data_venda"))
    months = (read_source(spark, source_dir, "vendas").where("id_clientes IS NOT NULL AND data_venda IS NOT NULL")
              .groupBy("id_clientes").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months")))
    first = F.array_min("months")
    active = (months.select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_since"))
              .groupBy("first", "months_since").agg(F.count(F.lit(1)).alias("active")))
    customers = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return (active.withColumn("customers", customers)
            .select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
                    "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention")))


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT id_clientes, date_trunc('month', data_venda)::DATE AS month FROM vendas
           WHERE id_clientes IS NOT NULL AND data_venda IS NOT NULL),
f AS (SELECT id_clientes, MIN(month) AS cohort FROM m GROUP BY 1),
n AS (SELECT cohort, COUNT(*) AS customers FROM f GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, customers, COUNT(*) AS active,
       COUNT(*) / customers AS retention
FROM m JOIN f USING (id_clientes) JOIN n USING (cohort) GROUP BY cohort, month, customers
"""
