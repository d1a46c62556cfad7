"""Loads that must not lose rows, values or tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lakestrata.catalog import Lake
from lakestrata.operators.actions import filter_equals
from lakestrata.sinks.merges import rewrite
from lakestrata.sinks.tables import write_table
from lakestrata.sources import landed
from tests.helpers import bag


def test_failed_replacement_keeps_the_old_rows(spark):
    lake = Lake.fresh(spark, "safe")
    table = lake.table("silver", "t")
    write_table(spark.range(5), table)
    for n in (6, 7):
        broken = F.when(F.col("id") == 3, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id")
        with pytest.raises(Exception, match="stop"):
            rewrite(lake, "silver", "t", lambda rows: rows.select(broken))
        assert spark.table(table).count() == n - 1
        rewrite(lake, "silver", "t", lambda rows: rows.union(spark.range(n - 1, n)))
        assert sorted(r.id for r in spark.table(table).collect()) == list(range(n))


def test_numeric_text_matches_numbers(spark):
    df = spark.sql("SELECT * FROM VALUES (5L, 5.00BD, 5D), (6L, 6.25BD, 6.25D), (NULL, NULL, NULL) AS t(a, b, c)")
    for column, value, n in [("a", "5", 1), ("a", "5.0", 1), ("a", " 5e0 ", 1), ("a", 5, 1), ("a", "5.5", 0), ("a", "abc", 0),
                             ("a", "1e60", 0), ("a", "NaN", 0), ("b", "6.250", 1), ("b", "6.251", 0), ("c", "6.25", 1), ("a", None, 0)]:
        assert filter_equals(df, column, value).count() == n, (column, value)


def test_long_fields_and_lone_carriage_returns(spark):
    # made-up lines
    rows = [("raw/t/b/a.csv", 1, "id,text"), ("raw/t/b/a.csv", 2, "1," + "x" * 200_000), ("raw/t/b/a.csv", 3, "2,a\rb"),
            ("raw/t/b/a.csv", 4, '3,"c\rd'), ("raw/t/b/a.csv", 5, 'e"')]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    found = {r.fields[0]: r.fields[1] for r in landed.parse_records(lines, *landed.dialect(lines)).collect()}
    assert found == {"1": "x" * 200_000, "2": "a\rb", "3": "c\rd\ne"}
