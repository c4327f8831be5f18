"""Typed table scans (one Parquet dataset per table name under a root folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS

ROOT_ENV = "LEDGERLENS_DATA"


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when that exists, else ``<root>/<name>`` (a folder)."""
    path = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(path):
        return path
    return os.path.join(root, name)


def load_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Scan a named table with its declared schema.

    The location is ``root`` when given, else the ``LEDGERLENS_DATA``
    environment variable.  Tables without a declared schema (shared lookup
    tables) are read with the schema stored in their Parquet footer.
    """
    root = root or os.environ.get(ROOT_ENV)
    if not root:
        raise ValueError(f"no data root given and {ROOT_ENV} is unset")
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]
