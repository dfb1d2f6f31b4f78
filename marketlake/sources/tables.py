"""Reading tables with declared schemas; a missing table reads as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.schemas import API_TABLES, RAW_TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 missing_ok: bool = False) -> DataFrame:
    """Read Parquet at ``path``; with ``missing_ok`` an absent path reads as an empty table."""
    if missing_ok and not path_exists(spark, path):
        if schema is None:
            raise ValueError(f"no table at {path} and no schema to make it empty")
        return empty_frame(spark, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a table read in fewer splits than the cluster has cores.

    A small file (one row group) scans as one task, and every per-row parse
    or vector scoring downstream would then run in that one task.  Large
    inputs already arrive in many splits and pass through unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the raw input tables (``news_items``, ``price_responses``, ...) from a folder."""
    # In a JSON object with a repeated key the last value counts, as in most JSON readers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_parquet(spark, table_path(data_dir, name), (RAW_TABLES | API_TABLES)[name])


def table_scan(spark: SparkSession, name_or_path: str, schema: T.StructType | None = None) -> DataFrame:
    """A catalog table by name, or a Parquet path; missing targets are empty."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    if "/" not in name_or_path:
        if schema is None:
            raise ValueError(f"table {name_or_path} does not exist")
        return empty_frame(spark, schema)
    return read_parquet(spark, name_or_path, schema, missing_ok=True)
