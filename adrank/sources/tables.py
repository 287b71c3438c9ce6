"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``: one Parquet file or folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a project table with its declared schema.

    The schema is declared rather than inferred, so the scan reads only the
    columns a plan needs and a file with an unexpected type fails early.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
