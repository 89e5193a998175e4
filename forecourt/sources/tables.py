"""Read the warehouse's input tables.

Inputs are Parquet tables named after what they hold (``car_sales_staging``,
``load_watermarks``, ``gold_dim_branch`` ...), all in one folder. Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan, so a
job that needs two columns of staging reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.schema import SALES_COLUMNS, SALES_SCHEMA

STAGING = "car_sales_staging"
DROP_LINES = "sales_drop_lines"
WATERMARKS = "load_watermarks"
GOLD_FACT = "gold_fact_sales"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table with the sales schema in header order."""
    df = read_table(spark, tables_dir, STAGING)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields])


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bronze layer: sales with the ``batch_id`` that brought them."""
    return read_table(spark, tables_dir, "bronze_sales").select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields], "batch_id")


def read_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of archived CSV exports: ``file_name, line_no, line``."""
    return read_table(spark, tables_dir, "sales_archive_lines").select("file_name", "line_no", "line")


def read_gold_dimension(spark: SparkSession, tables_dir: str, dim_name: str) -> DataFrame:
    return read_table(spark, tables_dir, f"gold_dim_{dim_name}")


def read_gold_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GOLD_FACT)


def read_drop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DROP_LINES)


def read_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WATERMARKS)


def csv_scan(spark: SparkSession, path: str, corrupt_column: str | None = None) -> DataFrame:
    """Read source CSV files with the fixed sales schema.

    Header line, comma separator, double-quote quoting with doubled quotes as
    escapes, CRLF or LF endings. With ``corrupt_column`` the read is
    permissive and malformed lines land in that column for quarantine;
    without it a malformed line fails the read.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("enforceSchema", True)
    )
    if corrupt_column:
        schema = T.StructType(SALES_SCHEMA.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    else:
        schema = SALES_SCHEMA
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).csv(path)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    lower: str | None,
    upper: str,
    column: str = "Date_ID",
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational staging table with the load window applied at the source.

    The window ``lower < Date_ID <= upper`` is cut into ``num_partitions``
    contiguous date-code ranges, one query each, so the database answers
    every read from its index on the column and no connection carries the
    whole window. Codes outside the valid form are dropped afterwards by
    the window filter, as for any other source.
    """
    lo = int(lower[2:]) if lower and _is_code(lower) else -1
    hi = int(upper[2:])
    step = max(1, -(-(hi - lo) // num_partitions))
    bounds = list(range(lo, hi, step)) + [hi]
    predicates = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        cond = [f"{column} <= 'DT{b:05d}'"]
        if i > 0:
            cond.append(f"{column} > 'DT{a:05d}'")
        elif lower is not None:
            cond.append(f"{column} > '{lower}'")
        predicates.append(" AND ".join(cond))
    df = spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))
    return df.select(*SALES_COLUMNS)


def _is_code(value: str) -> bool:
    return len(value) == 7 and value.startswith("DT") and value[2:].isdigit()


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table (the staging copy step)."""
    df.select(*SALES_COLUMNS).write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def sql_on_files(spark: SparkSession, sql_template: str, path: str) -> DataFrame:
    """Run SQL over a Parquet folder by path, with no registered table.

    ``sql_template`` names the folder as ``{files}``, for example
    ``SELECT count(*) FROM {files}``.
    """
    return spark.sql(sql_template.format(files=f"parquet.`{path}`"))
