"""Scan the base tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one base table from ``<base_dir>/<name>.parquet``.

    The declared schema is applied at the scan, so Parquet column pruning and
    filter pushdown keep working and type drift raises at read time.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def load_tables(
    spark: SparkSession, base_dir: str, names: tuple[str, ...] | list[str]
) -> dict[str, DataFrame]:
    return {n: scan_table(spark, base_dir, n) for n in names}
