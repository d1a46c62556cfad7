"""The lake: one database per layer (raw, bronze, silver, gold) below one root folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakestrata.session import new_run_dir

LAYERS = ("bronze", "silver", "gold")
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    """Reject anything that is not a plain SQL identifier before it reaches SQL text."""
    if not _IDENT.match(name or ""):
        raise ValueError(f"invalid identifier {name!r}")
    return name


class Lake:
    """Names and locations of the layers.

    ``root`` holds the raw landing area (``raw/<table>/<batch>/``), the external table
    folders (``<layer>/<table>``), the databases' managed tables and stream checkpoints.
    ``prefix`` is prepended to the database names, so several lakes can share one
    catalog; the default gives the plain ``bronze``, ``silver`` and ``gold``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = check_identifier(prefix + "x")[:-1] if prefix else ""

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A lake of its own below the shared scratch folder, with its own databases."""
        tag = uuid.uuid4().hex[:8]
        return cls(spark, new_run_dir(spark, label), prefix=f"{check_identifier(label)}_{tag}_")

    def database(self, layer: str) -> str:
        return f"{self.prefix}{check_identifier(layer)}"

    def ensure_database(self, layer: str) -> str:
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}.db'")
        return db

    def table(self, layer: str, name: str) -> str:
        """Qualified name of a table, creating its database when missing."""
        return f"`{self.ensure_database(layer)}`.`{check_identifier(name)}`"

    def path(self, layer: str, name: str) -> str:
        """Folder of an external table of a layer."""
        return f"{self.root}/{layer}/{check_identifier(name)}"

    def raw_folder(self, table: str) -> str:
        return f"{self.root}/raw/{check_identifier(table)}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{check_identifier(name)}"

    def staging(self) -> str:
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def journal(self, layer: str, name: str) -> str:
        """Where new rows of a table wait until they are in the table."""
        return f"{self.root}/_journals/{self.database(layer)}/{check_identifier(name)}"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{check_identifier(name)}")
