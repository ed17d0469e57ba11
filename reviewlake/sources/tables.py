"""Reading the stored tables and choosing where jobs write their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet under `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the session's `spark.checkpoint.dir`.

    On a local master with no checkpoint folder configured, a new private folder is made and
    set as the checkpoint folder; on a cluster the setting is required, since outputs and
    checkpoints must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
    root = tempfile.mkdtemp(prefix="reviewlake-")
    sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, not yet existing folder for one run's output of `job`."""
    root = (base or work_root(spark)).rstrip("/")
    return f"{root}/reviewlake/{job}/{uuid.uuid4().hex}"


# Partition column of a stored entity table. Its name must not be that of a column with another meaning, such
# as the `kind` of a merged store, which is taken from the trimmed type.
KIND_COLUMN = "untrimmed_kind"


def write_store(entities: DataFrame, path: str) -> str:
    """Write the entity store partitioned by KIND_COLUMN, the lower-case untrimmed type.

    Jobs select an entity kind by that same rule, so on a store written this way every kind
    filter becomes a partition filter and reads only that kind's files. Fails if `path`
    exists.
    """
    from pyspark.sql import functions as F

    (entities.withColumn(KIND_COLUMN, F.lower(F.coalesce(F.col("type"), F.lit(""))))
     .write.mode("errorifexists").partitionBy(KIND_COLUMN).parquet(path))
    return path
