"""Tables that are replaced as a whole, at a path that stays the same.

Every version is written to a folder of its own, `version=N`. Readers take the last complete
one, so they see either the old table or the new one, and a failed run changes nothing. Old
versions stay until whoever owns the path removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, bool]:
    """Folders `prefix``N` at `path`: their numbers, and whether Spark finished writing them."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = [s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return {int(p.getName()[len(prefix):]): fs.exists(hadoop.Path(p, "_SUCCESS")) for p in sorted(found, key=str)}


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for the table's new version."""
    return f"{path.rstrip('/')}/version={max(numbered_folders(spark, path, 'version='), default=0) + 1}"


def last_version(spark: SparkSession, path: str) -> str:
    """The folder of the table's last complete version."""
    complete = [n for n, done in numbered_folders(spark, path, "version=").items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return f"{path.rstrip('/')}/version={max(complete)}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the table's new version and read it back."""
    df.write.parquet(next_version(df.sparkSession, path))
    return read_published(df.sparkSession, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table's last complete version."""
    return spark.read.parquet(last_version(spark, path))
