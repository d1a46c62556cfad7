"""Table sinks of the three layers; they share one implementation with different defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestrata.session import setting

#: Compression of Parquet tables: a quarter smaller than Spark's default.
CODEC = "zstd"
#: A partitioned table's folders are listed by as many tasks as it has folders unless this is lower.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def gather(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` sorted into tasks by ``columns``, so that few tasks share a value of them.

    A frequent value spreads over several tasks by the row's other values. The number of tasks is
    fixed: with many small partitions the time goes into files, not bytes, and merging tasks by
    their bytes would leave all files to one of them.
    """
    given = {c.lower() for c in columns}
    rest = [F.col(f"`{f.name}`") for f in df.schema.fields
            if f.name.lower() not in given and "map<" not in f.dataType.simpleString()]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *[F.col(f"`{c}`") for c in columns], F.xxhash64(*rest) if rest else F.lit(0))


def write_table(df: DataFrame, table: str, mode: str = "overwrite",
                partition_by: Sequence[str] | str | None = None, path: str | None = None,
                fmt: str = "parquet", gathered: bool = False) -> None:
    """Save ``df`` as a catalog table.

    ``mode`` is one of overwrite, append, ignore or error; ``path`` makes the table
    external (its files outlive ``DROP TABLE``); ``partition_by`` names partition
    columns, which Parquet tables store last. Appends match columns by name.

    Rows are first gathered by partition, as each task writes a file of its own into every
    partition that it has rows of. ``gathered`` leaves this out, for rows that are arranged so
    already or all belong to one partition.
    """
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    if partition_by and not gathered:
        df = gather(df, partition_by)
    writer = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    spark = df.sparkSession
    with setting(spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)):
        writer.saveAsTable(table)


def _columns(schema: StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def check_types(df: DataFrame, table: str) -> None:
    """Raise an error if a column of ``df`` has another type in the table."""
    have = _columns(df.sparkSession.table(table).schema)
    conflicts = [f"{name}: {have[name]} vs {kind}" for name, kind in _columns(df.schema).items()
                 if have.get(name, kind) != kind]
    if conflicts:
        raise TypeError(f"column types conflict with {table}: {'; '.join(conflicts)}")


def add_columns(df: DataFrame, table: str) -> None:
    """Give an existing table the columns that only ``df`` has; its rows read them as NULL."""
    check_types(df, table)
    spark = df.sparkSession
    have = _columns(spark.table(table).schema)
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name.lower() not in have]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")


def with_table_columns(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the columns that only the existing table has, as NULL."""
    if not df.sparkSession.catalog.tableExists(table):
        return df
    check_types(df, table)
    have = _columns(df.schema)
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name)
                            for f in df.sparkSession.table(table).schema.fields if f.name.lower() not in have])


def append_merge_schema(spark: SparkSession, df: DataFrame, table: str,
                        partition_by: Sequence[str] | str | None = None,
                        path: str | None = None) -> None:
    """Append a batch whose columns may differ from the table's.

    New columns are added to the table first (existing rows read them as NULL),
    columns the batch lacks are written as NULL, and a column whose type differs from
    the table's is an error raised before anything is written.
    """
    if not spark.catalog.tableExists(table):
        write_table(df, table, "append", partition_by, path)
        return
    add_columns(df, table)
    target = spark.table(table).schema
    present = {c.lower(): c for c in df.columns}
    aligned = df.select(*[F.col(f"`{present[f.name.lower()]}`").alias(f.name) if f.name.lower() in present
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(table)
