"""CSV scan and sink with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def csv_scan(spark: SparkSession, path: str, infer: bool = True, schema=None,
             null_value: str = "NA") -> DataFrame:
    """Read CSV files with a header.  With ``infer`` the column types are
    inferred; ``null_value`` names the missing-value token."""
    reader = spark.read.option("header", True).option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV files with one header line and no index column, replacing any
    earlier output at `path`."""
    df.write.mode("overwrite").option("header", True).csv(path)
