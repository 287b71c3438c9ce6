"""JSON records: one JSON object per row, nulls written out rather than dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def json_record(*columns: str | Column) -> Column:
    """The given columns as the text of one JSON object, nulls kept as ``null``."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def to_json_records(df: DataFrame, name: str = "record") -> DataFrame:
    """Each row of ``df`` as the text of one JSON object."""
    return df.select(json_record(*df.columns).alias(name))


def write_json_lines(records: DataFrame, path: str, column: str = "record") -> None:
    """Write one JSON record per line, replacing the folder's contents."""
    records.select(column).write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str, name: str = "record") -> DataFrame:
    """Read JSON lines back as text, one record per row."""
    return spark.read.text(path).withColumnRenamed("value", name)
