"""Keyed tables on plain Parquet, changed one partition at a time.

Parquet has no MERGE, and a job cannot overwrite the files it is reading.  A
keyed table is therefore stored partitioned by ``bucket``: by default
``pmod(xxhash64(keys), buckets)``, or a number of the owner's choice that keeps
together what changes together, such as the month of a price.  A merge reads
only the buckets its changes touch (partition pruning), computes their new
contents with a pure ``(current, changes) -> rows`` function, stages the result
under the checkpoint root, then replaces exactly those partitions (dynamic
partition overwrite).  ``insert`` only appends rows with new keys.  So the cost
of a batch follows the batch, not the table.  Both are idempotent: rerunning
one after a failure finishes it.  A bucket whose merged contents are empty keeps
its old files, so tables with deletes store a presence flag instead of dropping rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.changes import pick_per_key
from marketlake.session import scratch_path
from marketlake.sources.tables import path_exists

BUCKET = "bucket"


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this package created (staging areas only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


class KeyedTable:
    """A Parquet table with a primary key, merged bucket by bucket."""

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType, buckets: int = 64,
                 bucket_keys: Sequence[str] | None = None, bucket_by: Callable[[], Column] | None = None) -> None:
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets
        # Columns that choose the bucket: the key, or a coarser grouping that
        # keeps related rows (all requests of one watchlist entry) together.
        self.bucket_keys = list(bucket_keys) if bucket_keys else list(keys)
        # An integer expression of key columns in place of the hash.
        self.bucket_by = bucket_by

    def bucket(self):
        return self.bucket_by().cast("int") if self.bucket_by else bucket_of(self.bucket_keys, self.buckets)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession, with_bucket: bool = False) -> DataFrame:
        if not self.exists(spark):
            empty = spark.createDataFrame([], self.schema)
            return empty.withColumn(BUCKET, F.lit(None).cast("int")) if with_bucket else empty
        full = T.StructType(self.schema.fields + [T.StructField(BUCKET, T.IntegerType())])
        df = spark.read.schema(full).parquet(self.path)
        return df if with_bucket else df.drop(BUCKET)

    def merge(self, spark: SparkSession, changes: DataFrame,
              merge_fn: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Apply ``merge_fn(current_rows_of_touched_buckets, changes)`` to the table.

        ``merge_fn`` must return the complete new contents of the touched
        buckets (rows of other buckets are ignored).
        """
        changes = changes.select(*self.columns).withColumn(BUCKET, self.bucket())
        full = T.StructType(self.schema.fields + [T.StructField(BUCKET, T.IntegerType())])
        stage_in = scratch_path(spark, "changes")
        changes.write.mode("overwrite").parquet(stage_in)
        staged = spark.read.schema(full).parquet(stage_in)
        if staged.isEmpty():
            remove_path(spark, stage_in)
            return
        if not self.exists(spark):
            # A new table: nothing is read back, so the result goes straight to its path.
            merged = merge_fn(spark.createDataFrame([], self.schema), staged.drop(BUCKET))
            (merged.select(*self.columns).withColumn(BUCKET, self.bucket())
                   .write.mode("overwrite").partitionBy(BUCKET).parquet(self.path))
            remove_path(spark, stage_in)
            return
        touched = self._touched(staged)
        current = self.read(spark, with_bucket=True).where(touched)
        merged = merge_fn(current.drop(BUCKET), staged.drop(BUCKET))
        # Rows of other buckets would be written into partitions they do not
        # belong to; keep only the touched buckets.
        merged = (merged.select(*self.columns).withColumn(BUCKET, self.bucket())
                        .where(touched))
        stage_out = scratch_path(spark, "merged")
        merged.write.mode("overwrite").partitionBy(BUCKET).parquet(stage_out)
        result = spark.read.schema(full).parquet(stage_out)
        (result.select(*self.columns, BUCKET).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path))
        remove_path(spark, stage_in)
        remove_path(spark, stage_out)

    @staticmethod
    def _touched(staged: DataFrame) -> Column:
        """Whether a bucket is one of those in ``staged``, as a filter on their numbers, so that only they are read."""
        return F.col(BUCKET).isin([r[0] for r in staged.select(BUCKET).distinct().collect()])

    def insert(self, spark: SparkSession, changes: DataFrame, order: Sequence[str]) -> None:
        """First write wins: append rows with new keys, and rewrite only where a change is earlier by ``order``.

        Of the stored rows, only keys and order are read.
        """
        first = pick_per_key(changes.select(*self.columns), self.keys, order, latest=False)
        if not self.exists(spark):
            self.merge(spark, first, lambda current, new: new)
            return
        stage_in = scratch_path(spark, "changes")
        first.withColumn(BUCKET, self.bucket()).write.parquet(stage_in)
        staged = spark.read.schema(T.StructType(self.schema.fields + [T.StructField(BUCKET, T.IntegerType())])).parquet(stage_in)
        stored = (self.read(spark, with_bucket=True).where(self._touched(staged))
                  .select(*self.keys, F.struct(*order).alias("_stored")))
        fresh = staged.join(stored, self.keys, "left_anti").select(*self.columns, BUCKET)
        fresh.write.mode("append").partitionBy(BUCKET).parquet(self.path)
        earlier = staged.join(stored, self.keys).where(F.struct(*order) < F.col("_stored")).select(*self.columns)
        self.merge(spark, earlier, lambda current, new: pick_per_key(current.unionByName(new), self.keys, order, latest=False))
        remove_path(spark, stage_in)
