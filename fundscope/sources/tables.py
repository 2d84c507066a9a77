"""Reading the project's tables from a folder of Parquet files, one per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.schema import HOLDINGS_COLUMNS, TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` read with its declared schema where one exists."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*HOLDINGS_COLUMNS) if name == "fund_holdings" else df


def holdings_table_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/fund_holdings.parquet"
