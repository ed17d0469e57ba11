"""Idempotent micro-batch output tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


@dataclass
class BatchTable:
    """A Parquet table written one micro-batch at a time, partitioned by batch id.

    Writing batch n replaces only partition n, so replaying a batch is harmless.
    """

    path: str
    schema: T.StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written so far, with their batch id; empty before the first batch."""
        full = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], full)
            raise

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Per key, the row from the latest batch that wrote the key (an upsert table)."""
        rows = self.read(spark)
        rest = [f.name for f in self.schema.fields if f.name not in keys]
        last = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *rest)).alias("_last"))
        return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows written by batches earlier than `batch_id`."""
        return self.read(spark).where(F.col(BATCH) < batch_id).drop(BATCH)

    def of_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows written by one batch."""
        return self.read(spark).where(F.col(BATCH) == batch_id).drop(BATCH)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish, re-raising its failure if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
