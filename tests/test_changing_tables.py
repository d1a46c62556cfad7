"""Tables that change from batch to batch: merges, live sales, nights, erasure and gold jobs.

All customers, sales and changes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakestrata.catalog import Lake
from lakestrata.operators.asof import join_as_of
from lakestrata.plans import analytics, erasure, gold_jobs, repurchase
from lakestrata.sinks import merges
from lakestrata.sources.tables import SOURCE_SCHEMAS

KEY = b"0123456789abcdef"  # made up
UTC = dt.timezone.utc


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def sale(id_vendas: int, customer: int | None = 1, paid: int = 10, updated: int = 0, seller: int = 1) -> tuple:
    return (id_vendas, 1, 1, seller, customer, paid, day(0), day(0), day(updated))


def customer(id_clientes: int, name: str, tax_id: str | None = None, updated: int = 0, address: str | None = None) -> tuple:
    return (id_clientes, tax_id, name, address, 1, day(0), day(updated))


def table(spark, name: str, rows: list[tuple]):
    """Source rows with whole amounts, given their declared types."""
    typed = spark.createDataFrame([], SOURCE_SCHEMAS[name])
    return typed.union(spark.createDataFrame(rows, SOURCE_SCHEMAS[name].replace("DECIMAL(10,2)", "INT"))).select(
        *[F.col(f.name).cast(f.dataType) for f in typed.schema])


def test_interrupted_change_is_finished_and_partitions_can_empty(spark, monkeypatch):
    lake = Lake.fresh(spark, "m")
    merges.create_keyed(lake, "silver", "t", spark.range(100), "id", parts=4)
    finish, calls = merges.finish, []

    def stops_once(*args):
        calls.append(args)
        if len(calls) == 2:  # the new rows are in the journal, not yet in the table
            raise RuntimeError("stop")
        finish(*args)

    monkeypatch.setattr(merges, "finish", stops_once)
    with pytest.raises(RuntimeError):
        merges.rewrite(lake, "silver", "t", lambda rows: rows.where("parte = 2 AND id < 50"))
    assert lake.read("silver", "t").count() == 100
    left = merges.read_keyed(lake, "silver", "t")
    assert 0 < left.count() < 50 and lake.read("silver", "t").select("parte").distinct().count() == 1


CHANGES = [  # place in the log, operation, sale
    (10, "I", sale(7, paid=1)), (20, "D", sale(1)), (15, "U", sale(1, paid=99)), (30, "U", sale(2, customer=None, paid=5)),
    (25, "D", sale(2)), (40, "X", sale(3)), (41, None, sale(3)), (50, "D", sale(4)), (60, "I", sale(4, paid=8)), (60, "I", sale(4, paid=8))]


def test_as_of_join_by_hand(spark):
    events = spark.createDataFrame([(1, 5), (1, 10), (1, 15), (1, 15), (1, 30), (2, 5), (None, 5), (1, None), (3, 1)], "k long, at long")
    states = spark.createDataFrame([(1, 10, "a"), (1, 20, None), (1, 30, "c"), (2, 6, "x"), (None, 1, "n")], "k long, since long, s string")
    want = [(1, 5, None, None), (1, 10, 10, "a"), (1, 15, 10, "a"), (1, 15, 10, "a"), (1, 30, 30, "c"), (1, None, None, None),
            (2, 5, None, None), (3, 1, None, None), (None, 5, None, None)]
    for slice_rows in (1, 2, 1000):
        assert sorted(map(str, map(tuple, join_as_of(events, states, "k", "at", "since", slice_rows).collect()))) == sorted(map(str, want))


def test_gold_jobs_are_checked_before_any_of_them_writes(spark):
    lake = Lake.fresh(spark, "gold")
    spark.sql("SELECT 1 AS a, 2 AS b").write.saveAsTable(lake.table("silver", "t"))
    good = {"silver_table": "t", "gold_table": "g", "action": " Agregar ", "group_by": "a", "aggregations_input": "b:sum"}
    for wrong, says in [({"action": "drop"}, "unknown action"), ({"group_by": " "}, "group_by"), ({"silver_table": None}, "silver_table"),
                        ({"aggregations_input": "b:median"}, "median"), ({"colour": "red"}, "colour"), ({"join_type": "sideways"}, "sideways"),
                        ({"gold_table": "g; DROP"}, "identifier")]:
        with pytest.raises(ValueError, match=says):
            gold_jobs.run_gold_jobs(lake, [good, good | wrong])
        assert not lake.exists("gold", "g")
    with pytest.raises(ValueError, match="x, y"):
        gold_jobs.run_gold_jobs(lake, [good | {"columns_to_keep": "a, x, y"}])
    gold_jobs.run_gold_jobs(lake, [good])
    found = gold_jobs.run_gold_jobs(lake, [good | {"aggregations_input": "b:max", "partition_by": "a"}])[0]
    assert found.select("a", "max_b", "sum_b").collect() == [(1, 2, None)]


def test_cohorts_by_hand(spark, tmp_path):
    at = lambda *d: dt.datetime(*d, tzinfo=UTC)
    rows = [(1, at(2019, 12, 31, 23)), (1, at(2020, 1, 1)), (1, at(2020, 1, 9)), (2, at(2019, 12, 1)), (3, at(2020, 2, 1)), (None, at(2020, 2, 1)), (4, None)]
    spark.createDataFrame(rows, "id_clientes long, data_venda timestamp").write.parquet(f"{tmp_path}/vendas.parquet")
    got = sorted(map(tuple, analytics.customer_cohort_retention(spark, str(tmp_path)).collect()))
    december, february = dt.date(2019, 12, 1), dt.date(2020, 2, 1)
    assert got == [(december, 0, 2, 2, 1.0), (december, 1, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]


def test_repurchase_model_beats_the_constant_guess(spark, medium):
    rows = repurchase.repurchase_prediction(spark, medium).collect()
    known = repurchase.customer_features(spark.read.parquet(f"{medium}/vendas.parquet"), repurchase.CUT_OFF)
    share = known.where("id_clientes % 5 <> 0").selectExpr("avg(int(bought))").first()[0]
    assert len(rows) == known.where("id_clientes % 5 = 0").count() and all(0 <= r.probability <= 1 for r in rows)
    error = lambda guess: sum((guess(r) - r.bought) ** 2 for r in rows)
    assert error(lambda r: r.probability) <= 0.85 * error(lambda r: share)


def test_repurchase_features_stop_at_the_cut_off(spark):
    rows = [(1, i, day(-30 * i), 10) for i in (1, 2, 3)] + [(2, 9, day(5), 10), (3, 10, day(-1), None)]
    sales = spark.createDataFrame(rows, "id_clientes long, id_vendas long, data_venda timestamp, valor_pago int")
    later = spark.createDataFrame([(1, 50, day(9), 10_000)], sales.schema)
    features = lambda df: {r.id_clientes: r for r in repurchase.customer_features(df, day(0)).collect()}
    one, two = features(sales), features(sales.union(later))
    assert set(one) == {1, 3} and not one[1].bought and two[1].bought
    assert one[1][2:] == two[1][2:]
