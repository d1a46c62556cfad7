"""Entity resolution against union-find; approximate queries within their bounds."""

from __future__ import annotations

import collections
import re
import statistics

import pytest
from pyspark.sql import functions as F

from lakestrata.plans import approx, customers, reports
from lakestrata.plans.ml import price_features, train_and_score
from lakestrata.sources.tables import read_source


def _norm(s):
    return None if s is None else re.sub(r"\s+", " ", s).strip().lower()


def test_entities_are_connected_components(spark, data_root):
    sf = f"{data_root}/odd"
    rows = read_source(spark, sf, "clientes").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = collections.defaultdict(set)
    for r in rows:
        if r.id_clientes is None:
            continue
        find(r.id_clientes)
        tax = re.sub(r"[^0-9]", "", r.cpf_cnpj or "")
        if tax:
            groups[("t", tax)].add(r.id_clientes)
        if _norm(r.cliente) is not None and _norm(r.endereco) is not None:
            groups[("n", _norm(r.cliente), _norm(r.endereco))].add(r.id_clientes)
    for ids in groups.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    members = collections.defaultdict(list)
    for i in list(parent):
        members[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.id_clientes: (r.entity_id, r.entity_size)
           for r in customers.customer_entity_resolution(spark, sf).collect()}
    assert got == expected


def test_distinct_buyers_within_five_percent(spark, medium):
    est = approx.approx_distinct_buyers(spark, medium)
    s = read_source(spark, medium, "vendas").where("id_concessionarias IS NOT NULL AND id_clientes IS NOT NULL "
                                                   "AND data_venda IS NOT NULL")
    exact = (s.groupBy("id_concessionarias", F.trunc(F.to_date("data_venda"), "month").alias("month"))
             .agg(F.count_distinct("id_clientes").alias("exact")))
    joined = est.join(exact, ["id_concessionarias", "month"], "full").collect()
    assert all(r.exact is not None and r.buyers_estimate is not None
               and abs(r.buyers_estimate - r.exact) <= 0.05 * r.exact for r in joined)


def test_heavy_hitters_exact_enough(spark, medium):
    s = read_source(spark, medium, "vendas")
    n = s.count()
    exact = {r.id_clientes: r["count"] for r in s.where("id_clientes IS NOT NULL").groupBy("id_clientes").count().collect()}
    got = {r.id_clientes: r.sales_estimate for r in approx.approx_heavy_hitter_customers(spark, medium).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_sample_is_reproducible_and_per_stratum_close(spark, medium):
    a = approx.stratified_sample_vendas(spark, medium).collect()
    b = approx.stratified_sample_vendas(spark, medium).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert sorted(map(tuple, approx.stratified_sample_vendas(spark, medium).collect())) == sorted(map(tuple, a))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    counts = collections.Counter(r.id_concessionarias for r in read_source(spark, medium, "vendas").collect())
    kept = collections.Counter(r.id_concessionarias for r in a)
    for k, n in counts.items():
        assert abs(kept[k] - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5 + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_model_beats_the_vehicle_mean(spark, data_root, folder):
    rows = price_features(spark, f"{data_root}/{folder}")
    held = F.col("id_vendas") % 5 == 0
    train, test = rows.where(~held), rows.where(held)
    scored = train_and_score(train, test)
    means = train.groupBy("id_veiculos").agg(F.avg("label").alias("m"))
    overall = train.agg(F.avg("label")).first()[0]
    base = (test.join(means, "id_veiculos", "left")
            .agg(F.avg(F.abs(F.col("label") - F.coalesce("m", F.lit(overall))))).first()[0])
    model = scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert model < base


def test_medians_sort_only_the_middle_of_a_key(spark):
    values = {1: [(i * 7919) % 10007 - 50 for i in range(5000)], 2: [5, 1], 3: [4], 4: [2, 2, 2, 9, 9, 9]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k bigint, v bigint")
    medians = approx.exact_medians(df, "k", "v")
    assert {r.k: r.median for r in medians.collect()} == {k: statistics.median(vs) for k, vs in values.items()}
    plan = medians._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"windowspecdefinition\(k#\d+L?, v#", plan)


def test_profile_does_not_copy_rows_per_column(spark):
    df = spark.createDataFrame([(1, "b"), (2, " "), (2, None), (None, "b")], "n bigint, t string")
    profile = reports.profile_table(df, "x")
    assert sorted(tuple(r) for r in profile.collect()) == [
        ("x", "n", 4, 1, 2, "1", "2", None, None), ("x", "t", 4, 1, 2, " ", "b", 1, 1)]
    assert tuple(reports.profile_table(df.limit(0), "x").first()) == ("x", "n", 0, 0, 0, None, None, None, None)
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
