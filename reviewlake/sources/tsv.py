"""Tab-separated text without header, the format the project's chained jobs hand over in.

Values are written unescaped, so a round trip is lossless only for values free of tabs and
line breaks. A row whose only column is the key is written without a tab.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions import strip


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """One `value` line per row: columns as text joined by tabs; nulls written as ''."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws("\t", *cols).alias("value"))


def write_tsv(df: DataFrame, path: str) -> str:
    """Write `df` as tab-separated text part files under a new folder; fail if it exists.

    Line order within the folder follows the DataFrame's partitions, so a sorted DataFrame
    keeps its order across part files.
    """
    to_tsv_lines(df).write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated text back as (key, value): empty lines skipped, key trimmed.

    Only line feeds end a line, so a carriage return inside a value is kept.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.length("value") > 0)
    parts = F.split("value", "\t", 2)
    return lines.select(strip(F.get(parts, 0)).alias("key"), F.get(parts, 1).alias("value"))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str,
             trim_values: bool = False) -> DataFrame:
    """Read tab-separated text into typed columns by position; empty lines skipped.

    The first column is trimmed; later columns are trimmed too when `trim_values` is set. A
    missing trailing column reads as null, and so does an empty field of a non-string column
    (nulls are written as empty fields); other values are cast with the schema's types and a
    malformed number fails the read.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields: Sequence[T.StructField] = schema.fields
    lines = spark.read.option("lineSep", "\n").text(path).where(F.length("value") > 0)
    parts = F.split("value", "\t", -1)
    cols = []
    for i, f in enumerate(fields):
        v = F.get(parts, i)
        if i == 0 or trim_values:
            v = strip(v)
        if not isinstance(f.dataType, T.StringType):
            v = F.when(v != "", v)
        cols.append(v.cast(f.dataType).alias(f.name))
    return lines.select(*cols)
