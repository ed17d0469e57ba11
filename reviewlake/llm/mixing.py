"""Mixing sources to target weights by weighted sampling without replacement.

Each document gets an exponential random key divided by its quality weight (Efraimidis and
Spirakis, 2006). A source's target is met by as many complete epochs as fit, and the rest by its
documents in the order of their keys until the budget is used up. The order is found in two
levels: words are summed per source and key bucket, the running sums give the bucket in which the
budget ends, and only that bucket's documents are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.common import WORD, stored
from reviewlake.sources.tables import read_table

#: Key buckets per source: a source's last, partly used bucket holds about this share of it.
BUCKETS = 4096


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def text_quality(text: str = "text") -> Column:
    """A weight between 0.25 and 1: the share of letters and spaces among the characters."""
    text = F.coalesce(F.col(text), F.lit(""))
    marks = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.25), 1 - marks / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float
                   ) -> DataFrame:
    """Targets of sources (source, source_size): `share` of all words, dealt out by weight.

    Weights repeat along the sources in code point order, null last. A target stops at `epochs`
    times its source's size; what is cut off is dealt to the other sources by weight, until no
    target is above its stop. Each pass is one aggregate over the source table.
    """
    sizes = stored(sizes, "sources")
    before = sizes.select(F.struct(F.col("source").isNull().alias("last"), "source").alias("_k"))
    order = _numbered(before, "_k").select(F.col("_k.source").alias("source"), "_i")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = stored(
        sizes.join(order, sizes["source"].eqNullSafe(order["source"])).select(
            sizes["source"], "source_size", (epochs * F.col("source_size")).alias("_stop"),
            F.get(cycle, F.pmod("_i", F.lit(len(weights)))).alias("_w")), "sources")
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = F.col("_stop") <= level * F.col("_w")
        now = table.agg(F.count_if(above), F.sum(F.when(above, F.col("_stop")).otherwise(0)),
                        F.sum(F.when(~above, F.col("_w")).otherwise(0))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (total - now[1]) / now[2]
    return table.select("source", "source_size",
                        F.least("_stop", F.lit(level) * F.col("_w")).alias("target"))


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Number distinct keys 0, 1, ... in their order: ranges of keys, then places inside each."""
    ranges = stored(rows.repartitionByRange(key).select(key, F.spark_partition_id().alias("_p")),
                    "ranges")
    counts = ranges.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_p", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_p").orderBy(key)
    return ranges.join(counts, "_p").select(
        key, (F.col("_before") + F.row_number().over(inside) - 1).alias("_i"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        epochs: float = 2.0, seed: int = 17, id_col: str = "doc_id", source: str = "source",
        text: str = "text", quality: Column | None = None) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns per row: id, source, size (words), source_size, target and taken. A document is taken
    once per complete epoch of its source; the last, partial epoch takes documents by their keys,
    and of the one in which the budget ends only the words that are left. `quality` weighs
    documents within their source (default: `text_quality`). The keys depend on id, size and
    seed only, so that a repeated run agrees. Rows that repeat an id share a key and follow each
    other. Null and empty texts have no words and give none; a null source is a source of its own.
    """
    quality = text_quality(text) if quality is None else quality
    unit = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
        (-F.log(unit) / quality).alias("_key")), "sizes")
    rows = rows.withColumn("_bucket", F.floor((1 - F.exp(-F.col("_key"))) * BUCKETS))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, epochs).select(
        "*", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("_epochs"))
    targets = targets.select("*", F.floor(
        F.col("target") - F.col("_epochs") * F.col("source_size")).alias("_budget"))

    running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words")).select(
        "source", "_bucket", "_words", F.coalesce(F.sum("_words").over(running), F.lit(0))
        .alias("_before"))
    ends = buckets.join(targets, buckets["source"].eqNullSafe(targets["source"])).where(
        "_before <= _budget and _budget < _before + _words").select(
        targets["source"], F.col("_bucket").alias("_end"), "_before")
    plan = stored(targets.join(ends, targets["source"].eqNullSafe(ends["source"]), "left")
                  .drop(ends["source"]), "plan")

    rows = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    whole = F.col("_epochs") * F.col("size")
    last = Window.partitionBy("source").orderBy("_key", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("_budget") - F.col("_before") - F.coalesce(F.sum("size").over(last), F.lit(0))
    ending = rows.where("_bucket = _end").withColumn(
        "taken", whole + F.greatest(F.lit(0), F.least("size", left)))
    others = rows.where("_end is null or _bucket != _end").withColumn("taken", whole + F.when(
        F.col("_bucket") < F.col("_end"), F.col("size")).otherwise(0))
    return ending.unionByName(others).select(
        "id", "source", "size", "source_size", "target", F.col("taken").cast("long"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    epochs: float = 2.0) -> DataFrame:
    """The mix itself: each document, with all its columns, as many times as it is taken.

    Texts are never cut: one that is taken in part counts as taken if at least half of it is.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source", "text",
                       F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"))
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    copies = mix(rows, weights, share, epochs, id_col="row").groupBy(F.col("id").alias("row")).agg(
        F.max(times).alias("times")).where("times > 0")
    return rows.select("doc", "row").join(copies, "row").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the documents' sources, weighing 3, 1, 2 in turn, to 150% of all words.

    Returns (doc_id, size, source_size, target, taken, source), one row per document.
    """
    return mix(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
