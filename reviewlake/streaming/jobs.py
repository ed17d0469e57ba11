"""Streaming jobs over the load stream of entity rows and over the dump manifest.

Each `run_*` function starts a query on the given streaming DataFrame with an available-now
trigger, lets it consume everything that has landed, and returns the job's final table. Calling
it again with the same checkpoint folder resumes where the previous run stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions import is_kind, star_int, tstrip, valid_date, valid_star
from reviewlake.plans.sqlbase import ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.schema import HEADER_TYPE
from reviewlake.sources.dump import GOOD, assemble_records, by_outcome, table_lines
from reviewlake.streaming.sinks import BatchTable, run_to_end


@dataclass
class StreamDirs:
    """Folders of one streaming job: operator state and progress, and its output tables."""

    checkpoint: str
    output: str

    def table(self, name: str, schema: T.StructType) -> BatchTable:
        return BatchTable(f"{self.output}/{name}", schema)


def _start(df: DataFrame, dirs: StreamDirs, handler, mode: str = "update", name: str = "q"):
    q = (df.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", f"{dirs.checkpoint}/{name}")
         .trigger(availableNow=True).start())
    run_to_end(q)


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# --- running counts per entity type --------------------------------------------------------

COUNTS_SCHEMA = "entity_type string, n bigint, last_loaded timestamp"


def run_entity_counts(spark: SparkSession, stream: DataFrame, dirs: StreamDirs) -> DataFrame:
    """Running record counts per trimmed type (headers left out), upserted per micro-batch.

    The counts live in Spark's checkpointed state store; each batch writes the types it
    changed, and the final table takes each type's latest row.
    """
    typed = stream.select(tstrip("type").alias("entity_type"), "loaded_at").where(
        F.lower(F.col("entity_type")) != HEADER_TYPE)
    agg = typed.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last_loaded"))
    table = dirs.table("counts", _schema(COUNTS_SCHEMA))
    _start(agg, dirs, lambda df, bid: table.write(df, bid))
    return table.latest(spark, ["entity_type"])


# --- per-business ratings ------------------------------------------------------------------

RATINGS_SCHEMA = "business_id string, n_reviews bigint, sum_stars bigint, last_loaded timestamp"


def run_business_ratings(spark: SparkSession, stream: DataFrame, dirs: StreamDirs) -> DataFrame:
    """A per-business rating table upserted as valid reviews stream in."""
    v = stream.where(is_kind("review") & valid_star("stars") & (tstrip("business_id") != ""))
    agg = v.groupBy(tstrip("business_id").alias("business_id")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(star_int("stars").cast("long")).alias("sum_stars"),
        F.max("loaded_at").alias("last_loaded"))
    table = dirs.table("ratings", _schema(RATINGS_SCHEMA))
    _start(agg, dirs, lambda df, bid: table.write(df, bid))
    t = table.latest(spark, ["business_id"])
    return t.select(
        "business_id", "n_reviews", "sum_stars",
        (F.col("sum_stars") / F.col("n_reviews")).alias("mean_exact"),
        F.expr("sum_stars div n_reviews").cast("double").alias("mean_truncated"),
        "last_loaded")


# --- first copy of each review -------------------------------------------------------------

DEDUPE_SCHEMA = ("review_id string, business_id string, user_id string, stars string, "
                 "text string, loaded_at timestamp, copies_seen bigint")


def run_dedupe_reviews(spark: SparkSession, stream: DataFrame, dirs: StreamDirs) -> DataFrame:
    """Pass on one row per review id: its first copy (least loaded_at, then least fields).

    Each micro-batch writes its first copy and its number of copies of each id to `review_copies`,
    which are combined on reading, so texts stay in the output table and no operator state holds
    them. Ids that no earlier batch has seen are also written to `first_copies`, once.
    """
    fields = ("business_id", "user_id", "stars", "text")
    r = stream.where(is_kind("review") & (tstrip("review_id") != "")).select(
        *[tstrip(c).alias(c) for c in ("review_id", *fields)], "loaded_at")
    copies = dirs.table("review_copies", _schema(DEDUPE_SCHEMA))
    firsts = dirs.table("first_copies", _schema(DEDUPE_SCHEMA))

    def first_copy(df: DataFrame, count: Column) -> DataFrame:
        return df.groupBy("review_id").agg(
            F.min(F.struct("loaded_at", *fields)).alias("f"), count.alias("copies_seen")).select(
            "review_id", *[f"f.{c}" for c in fields], "f.loaded_at", "copies_seen")

    def handle(df: DataFrame, bid: int) -> None:
        copies.write(first_copy(df, F.count(F.lit(1))), bid)
        rows = copies.read(spark)
        seen = rows.where(F.col("batch_id") < bid).select("review_id")
        firsts.write(rows.where(F.col("batch_id") == bid).join(seen, "review_id", "left_anti"), bid)

    _start(r, dirs, handle, mode="append")
    return first_copy(copies.read(spark), F.sum("copies_seen"))


# --- daily counts with late reviews set aside ----------------------------------------------

DAYS_SCHEMA = "day date, n bigint, s bigint"
NEWEST_SCHEMA = "newest bigint"
LATE_SCHEMA = "day date, review_id string, loaded_at timestamp"


def _deadline(lateness_days: int) -> Column:
    """The end of a day plus the lateness allowed, in milliseconds since 1970 (UTC)."""
    return (F.unix_date("day").cast("long") + 1 + lateness_days) * 86_400_000


def closed_days(spark: SparkSession, dirs: StreamDirs, lateness_days: int = 3) -> DataFrame:
    """The days whose deadline lies before the newest load time seen, with their on-time counts."""
    newest = dirs.table("newest", _schema(NEWEST_SCHEMA)).read(spark).agg(F.max("newest")).scalar()
    return dirs.table("days", _schema(DAYS_SCHEMA)).read(spark).where(
        _deadline(lateness_days) <= newest).groupBy("day").agg(F.sum("n").alias("n"))


def run_daily_review_counts(spark: SparkSession, stream: DataFrame, dirs: StreamDirs,
                            lateness_days: int = 3) -> DataFrame:
    """Daily valid review counts by review date; reviews loaded after their day's end plus
    `lateness_days` are written to a side table and never counted.

    Lateness follows from a review's own date and load time, so the order in which files arrive
    doesn't matter and no review is lost. Each micro-batch writes its totals per day, which are
    summed on reading. `closed_days` tells which days can no longer change.
    """
    v = stream.where(is_kind("review") & valid_star("stars") & (tstrip("business_id") != ""))
    v = v.select(valid_date("review_date").alias("day"), star_int("stars").alias("stars"),
                 tstrip("review_id").alias("review_id"), "loaded_at").where(
        F.col("day").isNotNull())
    days = dirs.table("days", _schema(DAYS_SCHEMA))
    late = dirs.table("late_reviews", _schema(LATE_SCHEMA))
    newest = dirs.table("newest", _schema(NEWEST_SCHEMA))
    in_time = F.coalesce(F.unix_millis("loaded_at") < _deadline(lateness_days), F.lit(False))

    def handle(df: DataFrame, bid: int) -> None:
        df.persist()
        days.write(df.where(in_time).groupBy("day").agg(
            F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")), bid)
        late.write(df.where(~in_time), bid)
        newest.write(df.agg(F.max(F.unix_millis("loaded_at")).alias("newest")), bid)
        df.unpersist()

    _start(v, dirs, handle)
    on_time = days.read(spark).groupBy("day").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    late_n = late.read(spark).groupBy("day").agg(F.count(F.lit(1)).alias("n_late"))
    j = on_time.join(late_n, "day", "full")
    return j.select(
        "day", F.coalesce("n", F.lit(0)).cast("long").alias("n_on_time"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_on_time"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"))


# --- reviews of matching businesses, as loaded ---------------------------------------------

VERSIONS_SCHEMA = ("business_id string, loaded_at timestamp, full_address string, "
                   "categories string, city string")
MATCHES_SCHEMA = "user_id string, text string, business_id string, loaded_at timestamp"


def _matching_spans(versions: DataFrame, needle: str) -> DataFrame:
    """The spans of load time, from `since` and before `until`, in which a business matches."""
    last = versions.groupBy("business_id", "loaded_at").agg(
        F.max(F.struct("full_address", "categories", "city")).alias("v"))
    following = F.lead("loaded_at").over(Window.partitionBy("business_id").orderBy("loaded_at"))
    spans = last.select("business_id", F.col("loaded_at").alias("since"), following.alias("until"),
                        F.col("v.city").contains(needle).alias("matches"))
    return spans.where("matches").drop("matches")


def run_reviews_in_city(spark: SparkSession, stream: DataFrame, dirs: StreamDirs,
                        needle: str = "Stanford") -> DataFrame:
    """Emit review rows of businesses that, at the review's load time, are in a matching city.

    Each micro-batch first adds its business rows to a table of business versions, and then joins
    its reviews to the spans in which their business matches. Business rows count before reviews
    of the same load time. The batch is read from the stream's source both times, as its texts
    take several times more room in memory than in the source's files.
    """
    rows = stream.where(is_kind("business") | is_kind("review")).select(
        is_kind("review").alias("is_review"), "loaded_at",
        *[tstrip(c).alias(c) for c in ("business_id", "full_address", "categories", "city",
                                       "user_id", "text")])
    versions = dirs.table("business_versions", _schema(VERSIONS_SCHEMA))
    matches = dirs.table("matches", _schema(MATCHES_SCHEMA))

    def handle(df: DataFrame, bid: int) -> None:
        versions.write(df.where(~F.col("is_review")), bid)
        spans = _matching_spans(versions.before(spark, bid + 1), needle)
        inside = (F.col("loaded_at") >= F.col("since")) & (
            F.col("until").isNull() | (F.col("loaded_at") < F.col("until")))
        matches.write(df.where("is_review").join(spans, "business_id").where(inside), bid)

    _start(rows, dirs, handle, mode="append")
    return matches.read(spark).drop("batch_id")


# --- alerts on several bad reviews within a week --------------------------------------------

NEWEST_LOAD_SCHEMA = "newest bigint"
RECENT_SCHEMA = "business_id string, review_id string, at bigint"
ALERTS_SCHEMA = "business_id string, alerted_at timestamp, n_bad bigint, review_ids array<string>"
DAY = 86_400_000_000  # in microseconds, as all load times below
WEEK = 7 * DAY


def _alert_times(due: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per business, the first due time and each next one at least a week after the last alert.

    `earlier` holds (business_id, last), the latest alert of businesses that lately had one.
    """
    times = due.groupBy("business_id").agg(F.array_sort(F.collect_set("at")).alias("times")).join(
        earlier, "business_id", "left")
    alerts = F.aggregate(
        "times", F.array(F.coalesce("last", F.lit(-WEEK))),
        lambda got, at: F.when(at - F.element_at(got, -1) >= WEEK, F.concat(got, F.array(at)))
        .otherwise(got))
    return times.select("business_id", F.explode(F.slice(alerts, F.lit(2), F.size(alerts)))
                        .alias("alert"))


def run_bad_review_alerts(spark: SparkSession, stream: DataFrame, dirs: StreamDirs,
                          n: int = 3) -> DataFrame:
    """Alert when a business gets its `n`-th bad review within a week of load time.

    A review counts once, when its id is first loaded, and is bad if it has 1 or 2 stars and was
    written in the week before. A business that had an alert is quiet for a week. Alerts hold the
    ids of the reviews behind them.

    The first copy of every id lives in Spark's checkpointed state store, without its text. Each
    micro-batch hands the bad reviews of the last week to the next one, so no batch reads the
    whole history. Rows are expected in the order of load time; a row that arrives after newer
    ones, up to a week late, still counts towards later alerts.
    """
    fields = ("business_id", "user_id", "stars", "review_date")
    r = stream.where(is_kind("review") & (tstrip("review_id") != "")).select(
        *[tstrip(c).alias(c) for c in ("review_id", *fields)], "loaded_at")
    firsts = r.groupBy("review_id").agg(F.min(F.struct("loaded_at", *fields)).alias("f"),
                                        F.max(F.unix_micros("loaded_at")).alias("last_copy"))
    newest = dirs.table("newest", _schema(NEWEST_LOAD_SCHEMA))
    recent = dirs.table("recent_bad_reviews", _schema(RECENT_SCHEMA))
    alerts = dirs.table("alerts", _schema(ALERTS_SCHEMA))
    at = F.unix_micros("f.loaded_at")
    age = F.floor(at / DAY) - F.unix_date(valid_date("f.review_date"))
    is_bad = (F.col("f.business_id") != "") & F.col("f.stars").isin("1", "2") & age.between(0, 7)

    def handle(df: DataFrame, bid: int) -> None:
        df.persist()
        since = newest.before(spark, bid).agg(F.max("newest")).first()[0] or 0
        until = max(since, df.agg(F.max("last_copy")).first()[0] or 0)
        # Ids that came again are handed over with their old first copy, which is known already.
        bad = df.where(is_bad & (at > since - WEEK)).select(
            "f.business_id", "review_id", at.alias("at")).union(
            recent.of_batch(spark, bid - 1)).distinct().persist()
        week = Window.partitionBy("business_id").orderBy("at").rangeBetween(1 - WEEK, 0)
        due = bad.withColumn("n_bad", F.count(F.lit(1)).over(week)).where(
            (F.col("n_bad") >= n) & (F.col("at") >= since))
        earlier = alerts.before(spark, bid).select(
            "business_id", F.unix_micros("alerted_at").alias("last")).where(
            F.col("last") > since - WEEK).groupBy("business_id").agg(F.max("last").alias("last"))
        behind = _alert_times(due, earlier).join(bad, "business_id").where(
            (F.col("at") > F.col("alert") - WEEK) & (F.col("at") <= F.col("alert")))
        alerts.write(behind.groupBy("business_id", F.timestamp_micros("alert").alias("alerted_at")).agg(
            F.count(F.lit(1)).alias("n_bad"),
            F.array_sort(F.collect_list("review_id")).alias("review_ids")), bid)
        recent.write(bad.where(F.col("at") > until - WEEK), bid)
        newest.write(spark.range(1).select(F.lit(until).alias("newest")), bid)
        bad.unpersist()
        df.unpersist()

    _start(firsts, dirs, handle)
    return alerts.read(spark).drop("batch_id")


# --- incremental ingest of announced dump files --------------------------------------------

INGESTED_SCHEMA = ("file_id bigint, record_no bigint, arrived_at timestamp, business_id string, "
                   "user_id string, review_id string, type string, stars string, text string, "
                   "first_line bigint, n_fields int, outcome string, record string")
FILES_SCHEMA = "file_id bigint, arrived_at timestamp"


def run_incremental_ingest(spark: SparkSession, announcements: DataFrame, dump_lines: DataFrame,
                           dirs: StreamDirs) -> DataFrame:
    """Ingest each announced dump file once, at its earliest announcement.

    Each micro-batch takes its announcements, drops files ingested by earlier batches, reads
    the new files' lines, assembles and validates them, and writes the records, good and rejected
    ones told apart by `outcome`, and the list of ingested files under its batch id. The scan of
    the lines is limited to the range of the new files' ids. Replaying a batch recomputes the same new
    files from the earlier batches' list, so a restart neither loses nor repeats a file.
    """
    files = dirs.table("files", _schema(FILES_SCHEMA))
    records = dirs.table("records", _schema(INGESTED_SCHEMA))

    def handle(batch: DataFrame, bid: int) -> None:
        earliest = batch.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"))
        new = earliest.join(files.before(spark, bid).select("file_id"), "file_id", "left_anti")
        new = new.persist()
        least, greatest = new.agg(F.min("file_id"), F.max("file_id")).first()
        if least is not None:
            lines = dump_lines.where(F.col("file_id").between(least, greatest)).join(
                new.select("file_id"), "file_id", "left_semi")
            records.write(by_outcome(assemble_records(table_lines(lines))).join(new, "file_id"), bid)
        files.write(new, bid)
        new.unpersist()

    _start(announcements.select("file_id", "arrived_at"), dirs, handle, mode="append")
    return records.read(spark).where(F.col("outcome") == GOOD).drop(
        "batch_id", "first_line", "n_fields", "outcome", "record")


# --- SQL statements of each job's final table, computed in one batch -----------------------

STREAM_ENTITY_COUNTS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_type AS entity_type, count(*) AS n, max(loaded_at) AS last_loaded FROM e
WHERE lower(t_type) <> 'type' GROUP BY 1
"""

STREAM_BUSINESS_RATINGS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_business_id AS business_id, count(*) AS n_reviews, CAST(sum(star) AS BIGINT) AS sum_stars,
       sum(star) / count(*) AS mean_exact,
       CAST(CAST(sum(star) AS BIGINT) // count(*) AS DOUBLE) AS mean_truncated,
       max(loaded_at) AS last_loaded
FROM vr GROUP BY 1
"""

STREAM_DEDUPE_REVIEWS_SQL = with_ctes(ENTITY_CTE) + """
SELECT review_id, business_id, user_id, stars, text, loaded_at, copies_seen FROM (
  SELECT t_review_id AS review_id, t_business_id AS business_id, t_user_id AS user_id,
         t_stars AS stars, t_text AS text, loaded_at,
         count(*) OVER (PARTITION BY t_review_id) AS copies_seen,
         row_number() OVER (PARTITION BY t_review_id ORDER BY loaded_at, t_business_id,
                            t_user_id, t_stars, t_text) AS rn
  FROM e WHERE kind = 'review' AND t_review_id <> '') x
WHERE rn = 1
"""

STREAM_DAILY_REVIEW_COUNTS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, t AS (SELECT rdate AS day, star,
               loaded_at < CAST(rdate AS TIMESTAMPTZ) + INTERVAL 4 DAY AS on_time
        FROM vr WHERE rdate IS NOT NULL)
SELECT day, count(*) FILTER (WHERE on_time) AS n_on_time,
       avg(star) FILTER (WHERE on_time) AS mean_on_time,
       count(*) FILTER (WHERE NOT on_time) AS n_late
FROM t GROUP BY day
"""

STREAM_REVIEWS_IN_CITY_SQL = with_ctes(ENTITY_CTE) + """
, b AS (SELECT t_business_id AS bid, loaded_at AS bl, t_full_address, t_categories, t_city
        FROM e WHERE kind = 'business'),
r AS (SELECT t_user_id AS user_id, t_text AS text, t_business_id AS business_id, loaded_at,
        (SELECT contains(t_city, 'Stanford') FROM b WHERE bid = e.t_business_id
           AND bl <= e.loaded_at
         ORDER BY bl DESC, t_full_address DESC, t_categories DESC, t_city DESC LIMIT 1) AS hit
      FROM e WHERE kind = 'review')
SELECT user_id, text, business_id, loaded_at FROM r WHERE hit
"""

# A business's next alert is its first due time at least a week after the last alert.
STREAM_BAD_REVIEW_ALERTS_SQL = with_ctes(ENTITY_CTE).replace("WITH", "WITH RECURSIVE", 1) + """
, f AS (
  SELECT * FROM e WHERE kind = 'review' AND t_review_id <> ''
  QUALIFY row_number() OVER (PARTITION BY t_review_id ORDER BY loaded_at, t_business_id, t_user_id,
                             t_stars, t_review_date, t_text) = 1),
bad AS (
  SELECT t_business_id AS business_id, t_review_id AS review_id, loaded_at AS loaded FROM f
  WHERE t_business_id <> '' AND star <= 2 AND CAST(loaded_at AS DATE) - rdate BETWEEN 0 AND 7),
due AS (
  SELECT x.business_id, x.loaded, count(*) AS n_bad, list_sort(list(b.review_id)) AS review_ids
  FROM (SELECT DISTINCT business_id, loaded FROM bad) x JOIN bad b
    ON b.business_id = x.business_id AND b.loaded > x.loaded - INTERVAL 7 DAY AND b.loaded <= x.loaded
  GROUP BY ALL HAVING count(*) >= 3),
following AS (
  SELECT a.business_id, a.loaded, min(b.loaded) AS following_alert
  FROM due a JOIN due b ON a.business_id = b.business_id AND b.loaded >= a.loaded + INTERVAL 7 DAY
  GROUP BY ALL),
alert AS (
  SELECT business_id, min(loaded) AS loaded FROM due GROUP BY business_id
  UNION ALL
  SELECT business_id, following_alert FROM alert JOIN following USING (business_id, loaded))
SELECT business_id, loaded AS alerted_at, n_bad, review_ids FROM alert JOIN due USING (business_id, loaded)
"""
