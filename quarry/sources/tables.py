"""Reading the input tables of a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    Column pruning and filters are left to Catalyst, which pushes them into
    the Parquet scan (``ReadSchema`` / ``PushedFilters`` in the plan).
    """
    reader = spark.read.format(fmt)
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(data_dir, name))
