"""CSV and table sinks, and the CSV reader used by the command-line jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: How values are written so that they read back unchanged: padding is kept, a missing
#: value differs from an empty string, and quotes and line breaks may occur in text.
#: Only a text that is exactly ``\\N`` would read back as missing.
CSV_FORMAT = {
    "header": "true", "encoding": "UTF-8", "nullValue": "\\N", "emptyValue": "", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`.

    Columns are found by their names in the header.  With a schema they are cast to its
    types, and those that the files lack are left out; without one all are text.
    """
    table = spark.read.options(**CSV_FORMAT, multiLine="true").csv(path)
    if schema is None:
        return table
    return table.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                          for f in schema.fields if f.name in table.columns])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV part files with a header, one folder per dataset."""
    df.write.mode(mode).options(**CSV_FORMAT | {"emptyValue": '""'}).csv(path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a dataset as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
