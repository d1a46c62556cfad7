"""Edge cases of the silver and gold actions, joins, aggregation and sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakestrata.catalog import Lake
from lakestrata.operators.actions import (add_constant, apply_actions, dedupe_columns, filter_equals,
                                          keep_columns, rename_column, run_sql)
from lakestrata.operators.aggregates import group_aggregate, parse_aggregations
from lakestrata.operators.joins import join_tables
from lakestrata.operators.ranking import count_ahead
from lakestrata.operators.versions import history, latest_version, merge_latest
from lakestrata.sinks.tables import append_merge_schema, write_table


def test_filter_casts_the_value_and_never_matches_null(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 7)], "id bigint, v bigint")
    assert [r.id for r in filter_equals(df, "v", "5").collect()] == [1]
    assert filter_equals(df, "v", "abc").count() == 0
    text = spark.createDataFrame([("",), ("0",), (None,)], "s string")
    assert filter_equals(text, "s", "").count() == 1
    assert filter_equals(text, "s", "0").count() == 1


def test_filter_reaches_the_parquet_scan(spark, small):
    from lakestrata.sources.tables import read_source
    plan = filter_equals(read_source(spark, small, "clientes"), "id_concessionarias", "5")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id_concessionarias), EqualTo(id_concessionarias,5)]" in plan


def test_keep_columns_reports_every_missing_name(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, nome string")
    with pytest.raises(ValueError, match="Nome, x"):
        keep_columns(df, ["Nome", "id", "x"])
    assert keep_columns(df, ["nome", "id"]).columns == ["nome", "id"]


def test_add_constant_replaces_in_place_and_rename_of_unknown_is_noop(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, nome string")
    assert add_constant(df, "id", "0").columns == ["id", "nome"]
    assert add_constant(df, "origem", "").collect()[0].origem == ""
    assert rename_column(df, "missing", "x").columns == ["id", "nome"]


def test_chain_sees_earlier_names_and_sql_needs_no_input(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, cliente string")
    out = apply_actions(spark, df, [("rename", "cliente", "nome"),
                                    ("query", "SELECT * FROM {input} WHERE nome IS NOT NULL;"),
                                    ("select", ["nome"])])
    assert [r.nome for r in out.collect()] == ["a"]
    assert run_sql(spark, "SELECT 1 AS one;").collect()[0].one == 1


@pytest.fixture
def sides(spark):
    left = spark.createDataFrame([(1, "l1", "x"), (2, "l2", "y"), (None, "l3", "z")], "k bigint, v string, v_b string")
    right = spark.createDataFrame([(2, "r2"), (3, "r3"), (None, "r4")], "k bigint, v string")
    return left, right


def test_full_join_keeps_right_keys_and_unique_names(sides):
    left, right = sides
    out = join_tables(left, right, ["k"], "full")
    assert out.columns == ["k", "v", "v_b", "v_b_b"]
    rows = {(r.k, r.v, r.v_b_b) for r in out.collect()}
    assert len(out.collect()) == 5 and (3, None, "r3") in rows and (2, "l2", "r2") in rows


def test_semi_and_anti_return_left_columns(sides):
    left, right = sides
    semi = join_tables(left, right, ["k"], "left_semi")
    anti = join_tables(left, right, ["k"], "anti")
    assert semi.columns == left.columns and [r.k for r in semi.collect()] == [2]
    assert sorted(r.v for r in anti.collect()) == ["l1", "l3"]


def test_cross_keeps_the_key_condition(sides):
    left, right = sides
    assert join_tables(left, right, ["k"], "cross").count() == 1


def test_dedupe_columns_keeps_first_by_position(spark):
    a = spark.createDataFrame([(1, "a")], "id bigint, x string")
    b = spark.createDataFrame([(1, "b")], "ID bigint, x string")
    joined = a.join(b, a["id"] == b["ID"])
    out = dedupe_columns(joined)
    assert out.columns == ["id", "x"] and out.collect()[0].x == "a"


def test_aggregate_names_functions_and_rejects_unknown(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (None, 4.0)], "g bigint, v double")
    out = group_aggregate(df, ["g"], [("v", "sum"), ("v", "avg"), ("v", "count")])
    assert out.columns == ["g", "sum_v", "avg_v", "count_v"]
    assert {r.g: r.count_v for r in out.collect()} == {1: 1, None: 1}
    assert group_aggregate(df, [], [("v", "max")]).collect()[0].max_v == 4.0
    with pytest.raises(ValueError):
        group_aggregate(df, ["g"], [("v", "median")])
    assert parse_aggregations("v:sum, v:avg") == [("v", "sum"), ("v", "avg")]


def test_text_amounts_that_do_not_parse_are_null(spark):
    df = spark.createDataFrame([("a", "abc"), ("a", "2.5")], "g string, v string")
    assert group_aggregate(df, ["g"], [("v", "sum")]).collect()[0].sum_v == 2.5


def test_latest_version_breaks_ties_by_remaining_columns(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (1, None, 2), (2, "z", 1)], "id bigint, s string, t int")
    out = {r.id: r.s for r in latest_version(df, "id", ["t"]).collect()}
    assert out == {1: "b", 2: "z"}


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([(1, 5, "old")], "id bigint, t int, v string")
    batch = spark.createDataFrame([(1, 6, "new"), (1, 4, "older"), (2, 1, "ins")], "id bigint, t int, v string")
    once = merge_latest(target, batch, "id", ["t"])
    twice = merge_latest(once, batch, "id", ["t"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.v for r in once.collect()} == {1: "new", 2: "ins"}


def test_history_opens_versions_only_on_change(spark):
    rows = [(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 4, None), (1, 5, None)]
    df = spark.createDataFrame(rows, "id bigint, t int, v string").withColumn("i", F.col("t"))
    h = history(df, "id", ["v"], ts="t", tie=("i",)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.v, r.is_current) for r in h] == \
        [(1, 3, "a", False), (3, 4, "b", False), (4, None, None, True)]


def test_count_ahead_equals_rank(spark):
    values = [5, 3, 3, 9, 1, 3, 7, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    got = {r.id: r.r for r in count_ahead(df, "v", "r", partitions=3).collect()}
    assert got == {i: sum(1 for w in values if w < v) for i, v in enumerate(values)}
    got_desc = {r.id: r.r for r in count_ahead(df, "v", "r", descending=True, partitions=3).collect()}
    assert got_desc == {i: sum(1 for w in values if w > v) for i, v in enumerate(values)}


def test_save_modes_and_schema_merge(spark):
    lake = Lake.fresh(spark, "t")
    table = lake.table("silver", "m")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, p string")
    write_table(df, table, "overwrite", "p")
    write_table(df, table, "append", "p")
    write_table(df, table, "ignore", "p")
    with pytest.raises(Exception):
        write_table(df, table, "error", "p")
    assert spark.table(table).count() == 4 and spark.table(table).columns == ["id", "p"]
    merged = lake.table("silver", "merged")
    append_merge_schema(spark, spark.createDataFrame([(1, "a")], "id bigint, a string"), merged)
    append_merge_schema(spark, spark.createDataFrame([(2, "b")], "id bigint, b string"), merged)
    assert spark.table(merged).columns == ["id", "a", "b"]
    with pytest.raises(TypeError):
        append_merge_schema(spark, spark.createDataFrame([(3, 1)], "id bigint, a bigint"), merged)
    assert sorted(spark.table(merged).collect()) == sorted([(1, "a", None), (2, None, "b")])


def test_partitioned_writes_make_few_files(spark):
    table = Lake.fresh(spark, "t").table("gold", "many")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(0, 4000, 1, 40).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 50).alias("p"))
    write_table(df, table, "overwrite", "p")
    assert len(spark.table(table).inputFiles()) <= 26 + tasks
    assert sorted(spark.table(table).collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_appends_to_partitions_make_few_files(spark):
    table = Lake.fresh(spark, "t").table("silver", "twice")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(0, 2000, 1, 40).select("id", (F.col("id") % 50).alias("p"))
    for mode in ("overwrite", "append", "ignore"):
        write_table(df, table, mode, "p")
    assert len(spark.table(table).inputFiles()) <= 2 * (50 + tasks)
    assert spark.table(table).count() == 4000


def test_few_tasks_list_the_folders_of_a_partitioned_table(spark):
    table, context = Lake.fresh(spark, "t").table("silver", "listed"), spark.sparkContext
    folders = 4 * context.defaultParallelism + 40
    context.setJobGroup("listed", "")
    write_table(spark.range(folders).select("id", F.col("id").alias("p")), table, "overwrite", "p")
    context.setLocalProperty("spark.jobGroup.id", None)
    seen = context.statusTracker()
    stages = [seen.getStageInfo(s) for j in seen.getJobIdsForGroup("listed") for s in seen.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < folders
    assert spark.table(table).count() == folders
