"""General table operators: filters, grouped aggregates, ranking, joins and unions.

They work on any DataFrame and leave physical choices to Catalyst and adaptive execution:
aggregates are partial (map-side combined), top-k is planned as `TakeOrderedAndProject`, and
joins are converted to broadcast joins at run time only when the measured side is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def containing(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose column contains `needle` as a literal, case-sensitive substring.

    A null value reads as ''. For a non-empty needle that cannot match, so the bare column is
    tested and the filter can be pushed to a Parquet scan.
    """
    c = F.col(col) if needle else F.coalesce(F.col(col), F.lit(""))
    return df.where(c.contains(needle))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key, as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], value: str, exact: bool = False,
            name: str = "avg_stars") -> DataFrame:
    """Mean of an integer column per key, as a double.

    With `exact` false the mean is the sum integer-divided by the count (14/3 gives 4.0), the
    project's historical rating; with `exact` true it is the true mean. Nulls are not counted.
    """
    agg = df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("long")).alias("_s"), F.count(value).alias("_n"))
    mean = F.col("_s") / F.col("_n") if exact else F.expr("_s div _n").cast("double")
    return agg.where(F.col("_n") > 0).select(*keys, mean.alias(name))


def one_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest `order_by` values, then greatest other values.

    Planned as a partial `max` over a struct, so no key's rows are ever gathered in one place.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    pick = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.max(pick).alias("_pick"))
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order_by, *rest]])
            .select(*df.columns))


def top_k(df: DataFrame, by: str | Column, k: int = 10,
          tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """The k rows with the greatest `by`, ties broken by `tie_break` ascending.

    Sort plus limit is planned as a per-partition top-k and a final merge of k rows each.
    """
    by_col = F.col(by) if isinstance(by, str) else by
    return df.orderBy(by_col.desc(), *tie_break).limit(k)


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows in key order (binary collation), duplicates kept; a range-partitioned sort."""
    return df.orderBy(*keys)


def union_tagged(parts: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Stack differently shaped tables, tagging each row with its origin; missing columns null."""
    out = None
    for tag, part in parts.items():
        t = part.select(F.lit(tag).alias(tag_col), *part.columns)
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_tagged needs at least one table")
    return out


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Inner join of a table with another one's columns; rows without a match are dropped.

    Adaptive execution replaces the shuffle with a broadcast when the measured size of a side is
    under the broadcast threshold.
    """
    return fact.join(dim, on, "inner")


def matching(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str,
             predicate: Column | None = None) -> DataFrame:
    """Rows of `fact` whose key appears in `dim` (after `predicate`); never multiplies rows."""
    if predicate is not None:
        dim = dim.where(predicate)
    keys = [on] if isinstance(on, str) else list(on)
    return fact.join(dim.select(*keys), keys, "left_semi")


def dense_index(df: DataFrame, col: str, name: str = "idx", buckets: int = 1024) -> DataFrame:
    """Number the distinct values of `col` 0, 1, 2, ... without collecting them anywhere.

    Values are hashed into `buckets`; a running total over the small per-bucket counts gives
    each bucket its offset, and row numbers inside a bucket finish the number. No task holds
    more than one bucket's values. Returns (col, name) with `name` an int.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    sizes = values.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_b").orderBy(col)
    return (values.join(F.broadcast(offsets), "_b")
            .select(col, (F.col("_off") + F.row_number().over(inside) - 1).cast("int")
                    .alias(name)))
