"""Relational databases through Spark's JDBC source and sink.

Reads are split into parallel slices on a date or numeric column; loads are
batched inserts from every task. Replacing the batch's dates needs a delete,
which Spark's writer cannot issue, so a publish first loads the batch into a
staging table in parallel and then runs one delete-and-insert transaction
over a single connection opened by the Spark driver. Connection details are
always supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types for tables created by the writer; plain VARCHAR keeps text
# comparable and indexable on databases whose default string type is a CLOB.
RECOMMENDATION_COLUMNS = (
    "date DATE, advertiser_id VARCHAR(255), product_id VARCHAR(255), ranking INTEGER, "
    "model VARCHAR(255)"
)
BEST_PRODUCT_COLUMNS = "advertiser_id VARCHAR(255), product_id VARCHAR(255), model VARCHAR(255)"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table or ``(query) alias``; with a partition column, in parallel slices.

    Spark splits ``lower_bound .. upper_bound`` into ``num_partitions``
    ranges; the first slice also takes values below the range and nulls, the
    last values above it, so every row is read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", int(num_partitions or 8))
        )
    return reader.load()


def read_jdbc_by_date(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table with a ``date`` column in parallel slices of its date range."""
    bounds = read_jdbc(
        spark, url, f"(SELECT MIN(date) AS lo, MAX(date) AS hi FROM {table}) bounds", properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return read_jdbc(spark, url, table, properties)
    return read_jdbc(
        spark, url, table, properties, "date", bounds["lo"], bounds["hi"], num_partitions
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Insert ``df`` from every task in batches; create the table when it is absent."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def run_transaction(spark: SparkSession, url: str, statements: list[str], properties=None) -> None:
    """Run statements in one transaction on one connection from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.executeUpdate(sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def publish_by_date_jdbc(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    table: str,
    staging_table: str,
    properties: dict[str, str] | None = None,
) -> int:
    """Replace every date of the batch in ``table`` in one transaction; return refused rows.

    Rows with a null date are refused. The dated rows are loaded into
    ``staging_table`` in parallel (replacing it), then the stored rows of
    the staged dates are deleted and the staged rows inserted together.
    """
    columns = ["date", "advertiser_id", "product_id", "ranking", "model"]
    refused = batch.where(F.col("date").isNull()).count()
    dated = batch.where(F.col("date").isNotNull()).select(*columns)
    write_jdbc(dated, url, staging_table, "overwrite", RECOMMENDATION_COLUMNS, properties)
    write_jdbc(dated.limit(0), url, table, "append", RECOMMENDATION_COLUMNS, properties)
    names = ", ".join(columns)
    run_transaction(
        spark,
        url,
        [
            f"DELETE FROM {table} WHERE date IN (SELECT DISTINCT date FROM {staging_table})",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging_table}",
        ],
        properties,
    )
    return refused


def append_new_keys_jdbc(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    table: str,
    staging_table: str,
    keys: list[str],
    refused_path: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Insert batch rows whose key is not stored, in one transaction; return the refused rows.

    The batch is staged in the database; rows whose key is already stored
    are written to ``refused_path`` before the insert, so the report does not
    change once the new rows land.
    """
    columns = ["advertiser_id", "product_id", "model"]
    write_jdbc(batch.select(*columns), url, staging_table, "overwrite", BEST_PRODUCT_COLUMNS, properties)
    write_jdbc(batch.select(*columns).limit(0), url, table, "append", BEST_PRODUCT_COLUMNS, properties)
    match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    read_jdbc(
        spark,
        url,
        f"(SELECT s.* FROM {staging_table} s WHERE EXISTS "
        f"(SELECT 1 FROM {table} t WHERE {match})) refused",
        properties,
    ).write.mode("overwrite").parquet(refused_path)
    names = ", ".join(columns)
    run_transaction(
        spark,
        url,
        [
            f"INSERT INTO {table} ({names}) SELECT {', '.join('s.' + c for c in columns)} "
            f"FROM {staging_table} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})"
        ],
        properties,
    )
    return spark.read.parquet(refused_path)
