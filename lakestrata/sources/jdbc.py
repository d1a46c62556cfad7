"""Parallel snapshot of a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.catalog import check_identifier


def jdbc_snapshot(spark: SparkSession, url: str, table: str, split_column: str | None = None,
                  num_splits: int = 1, properties: dict | None = None) -> DataFrame:
    """Every row and column of ``table`` exactly once, read in ``num_splits`` ranges.

    Identifiers are validated before they reach SQL, and a missing table fails when
    the bounds are read, before anything is written. The bounds come from one
    ``MIN``/``MAX`` query; Spark adds ``IS NULL`` to the first range, so rows whose
    split column is NULL are read too. Ranges use separate connections, so they do not
    share one transaction; with one split the read is a single statement.
    """
    props = dict(properties or {})
    name = ".".join(check_identifier(part) for part in table.split("."))
    if split_column is None or num_splits <= 1:
        return spark.read.jdbc(url, name, properties=props)
    col = check_identifier(split_column)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {name}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, name, properties=props)
    return spark.read.jdbc(url, name, column=col, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_splits, properties=props)
