"""Jobs over raw dump files: ingest with quarantine, the five questions, audit and upsert.

Every job first ingests the dump lines: it assembles multi-line records in parallel, writes the
good and the rejected ones as one Parquet table, partitioned by outcome, and then answers from
the written table, so the assembly runs once per job and its lineage is cut there. Jobs
that hand over text results write them as tab-separated lines, without header, to a new folder,
failing if the folder exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import is_kind, strip, tstrip
from reviewlake.operators.relational import (
    containing,
    count_by,
    lookup,
    matching,
    one_per_key,
    sort_by_key,
    top_k,
)
from reviewlake.plans.sqlbase import trim_sql
from reviewlake.schema import FIELDS, KINDS, N_FIELDS
from reviewlake.sources.dump import (
    FIELD_COUNT,
    GOOD,
    UNFINISHED,
    Ingested,
    assemble_records,
    by_outcome,
    good_records,
    is_header,
    read_lines,
    rejected_records,
    table_lines,
)
from reviewlake.sources.tables import new_output_dir, read_table
from reviewlake.sources.tsv import write_tsv


def _ingest_records(assembled: DataFrame, out_dir: str | None) -> Ingested:
    spark = assembled.sparkSession
    root = out_dir or new_output_dir(spark, "dump_ingest")
    outcomes = by_outcome(assembled)
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(root)
    stored = spark.read.schema(outcomes.schema).parquet(root)
    return Ingested(good_records(stored), rejected_records(stored))


def ingest_dump(spark: SparkSession, dump_lines: DataFrame,
                out_dir: str | None = None) -> Ingested:
    """Assemble and validate the lines of a `dump_lines` table, and write the outcome.

    One write stores good and rejected records, partitioned by outcome, in a folder that must not
    exist yet. The result reads from it.
    """
    return _ingest_records(assemble_records(table_lines(dump_lines)), out_dir)


def ingest_text(spark: SparkSession, path: str, out_dir: str | None = None,
                n_fields: int = N_FIELDS) -> Ingested:
    """Like `ingest_dump`, for text files; `file_id` is then a file's path.

    `n_fields` 25 loads dumps whose records end in one more separator.
    """
    return _ingest_records(
        assemble_records(read_lines(spark, path), n_fields=n_fields, count_lines=True), out_dir)


def load_text_files(spark: SparkSession, path: str, out_dir: str | None = None) -> Ingested:
    """Load raw dump text files in which some records have surplus trailing separators.

    Writes one table, partitioned by outcome, to a folder that must not exist yet, and reads from it.
    Records: file_name, first_line and last_line (from 1, blank lines counted) and the 24 fields,
    untrimmed. Rejects: file_name, the lines, the number of fields, the reason and the raw record.
    Header records are in neither.
    """
    assembled = assemble_records(read_lines(spark, path), mode="loose", count_lines=True)
    outcomes = by_outcome(assembled, keep=("last_line",)).withColumn(
        "file_name", F.element_at(F.split("file_id", "/"), -1))
    root = out_dir or new_output_dir(spark, "text_load")
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(root)
    stored = spark.read.schema(outcomes.schema).parquet(root)
    lines = ("file_name", "first_line", "last_line")
    return Ingested(stored.where(F.col("outcome") == GOOD).select(*lines, *FIELDS),
                    stored.where(F.col("outcome").isin(FIELD_COUNT, UNFINISHED)).select(
                        *lines, "n_fields", F.col("outcome").alias("reason"), "record"))


def _ingest(spark: SparkSession, tables_dir: str) -> Ingested:
    return ingest_dump(spark, read_table(spark, tables_dir, "dump_lines"))


def _publish(spark: SparkSession, result: DataFrame, job: str,
             out_dir: str | None = None) -> DataFrame:
    """Compute the result once, write it as tab-separated lines to `out_dir` (which must not exist
    yet), or to a new folder under the checkpoint folder, and return it."""
    path = out_dir or new_output_dir(spark, job)
    result = result.checkpoint()
    write_tsv(result, path)
    return result


def answer_text_files(spark: SparkSession, path: str, question: Callable[[DataFrame], DataFrame],
                      out_dir: str | None = None, n_fields: int = N_FIELDS) -> DataFrame:
    """Answer a question, such as `dump_top_rated`, from raw text files and publish the answer."""
    records = ingest_text(spark, path, n_fields=n_fields).records
    return _publish(spark, question(records), "text_answer", out_dir)


# --- ingest and quarantine -----------------------------------------------------------------

def dump_ingest_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good dump records other than headers, as written to the record table."""
    return _ingest(spark, tables_dir).records


def dump_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: rejected records with file, record number, first line and reason."""
    return _ingest(spark, tables_dir).rejects


# --- the five questions over the dump ------------------------------------------------------

def dump_entity_counts(records: DataFrame) -> DataFrame:
    """Good records per trimmed type, case kept, ordered by type (headers already removed)."""
    typed = records.where(~is_header()).select(tstrip("type").alias("entity_type"))
    return sort_by_key(count_by(typed, ["entity_type"]), ["entity_type"])


def dump_businesses_at_address(records: DataFrame, needle: str = "Palo Alto") -> DataFrame:
    """Trimmed ids of business records whose assembled address contains `needle`."""
    b = containing(records.where(is_kind("business")), "full_address", needle)
    return b.select(strip("business_id").alias("business_id"))


def dump_review_stars(records: DataFrame) -> DataFrame:
    """Review records as (business_id, stars); stars must be integer text or the job fails."""
    r = records.where(is_kind("review"))
    text = strip("stars")
    stars = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("review stars are not an integer: "),
                               F.coalesce(F.col("stars"), F.lit("null")))))
    return r.select(strip("business_id").alias("business_id"),
                    F.when(is_kind("review"), stars).alias("stars"))


def _dump_ratings(records: DataFrame) -> DataFrame:
    agg = dump_review_stars(records).groupBy("business_id").agg(
        F.sum(F.col("stars").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return agg.select("business_id", F.expr("_s div _n").cast("double").alias("avg_stars"))


def dump_top_rated(records: DataFrame, k: int = 10) -> DataFrame:
    """Top k businesses by truncated mean stars, ties by id, in rank order."""
    top = top_k(_dump_ratings(records), "avg_stars", k, tie_break=["business_id"])
    return top.orderBy(F.desc("avg_stars"), "business_id")


def dump_businesses(records: DataFrame) -> DataFrame:
    """One row per trimmed business id: the greatest trimmed (full_address, categories, city)."""
    b = records.where(is_kind("business")).select(
        *[strip(c).alias(c) for c in ("business_id", "full_address", "categories", "city")])
    return one_per_key(b, ["business_id"], ["full_address", "categories", "city"])


def dump_top_rated_details(records: DataFrame, k: int = 10) -> DataFrame:
    """The dump's top k joined, after ranking, to each business's address and categories."""
    top = top_k(_dump_ratings(records), "avg_stars", k, tie_break=["business_id"])
    ranked_ids = F.broadcast(top.select(F.col("business_id").alias("_id")))
    candidates = records.where(is_kind("business")).join(
        ranked_ids, strip("business_id") == F.col("_id"), "left_semi")
    details = dump_businesses(candidates).select("business_id", "full_address", "categories")
    answer = lookup(top, details, "business_id").select(
        "business_id", "full_address", "categories", "avg_stars")
    return sort_by_key(answer, ["business_id"])


def dump_reviews_in_city(records: DataFrame, needle: str = "Stanford") -> DataFrame:
    """Trimmed author and text of dump reviews of businesses whose city contains `needle`."""
    revs = records.where(is_kind("review")).select(
        strip("business_id").alias("business_id"), strip("user_id").alias("user_id"),
        strip("text").alias("text"))
    cities = dump_businesses(records).select("business_id", "city")
    return matching(revs, cities, "business_id", F.col("city").contains(needle)).select(
        "user_id", "text")


def dump_entity_counts_job(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    out = dump_entity_counts(_ingest(spark, tables_dir).records)
    return _publish(spark, out, "dump_entity_counts", out_dir)


def dump_businesses_at_address_job(spark: SparkSession, tables_dir: str,
                                   needle: str = "Palo Alto",
                                   out_dir: str | None = None) -> DataFrame:
    out = dump_businesses_at_address(_ingest(spark, tables_dir).records, needle)
    return _publish(spark, out, "dump_businesses_at_address", out_dir)


def dump_top_rated_job(spark: SparkSession, tables_dir: str, k: int = 10,
                       out_dir: str | None = None) -> DataFrame:
    out = dump_top_rated(_ingest(spark, tables_dir).records, k)
    return _publish(spark, out, "dump_top_rated", out_dir)


def dump_top_rated_details_job(spark: SparkSession, tables_dir: str, k: int = 10,
                               out_dir: str | None = None) -> DataFrame:
    """The flagship job: ingest the dump, rank, join the top k to their details, publish."""
    out = dump_top_rated_details(_ingest(spark, tables_dir).records, k)
    return _publish(spark, out, "dump_top_rated_details", out_dir)


def dump_reviews_in_city_job(spark: SparkSession, tables_dir: str,
                             needle: str = "Stanford", out_dir: str | None = None) -> DataFrame:
    out = dump_reviews_in_city(_ingest(spark, tables_dir).records, needle)
    return _publish(spark, out, "dump_reviews_in_city", out_dir)


# --- manifest reconciliation ---------------------------------------------------------------

def dump_file_audit(dump_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """One row per file in the manifest or the lines, with record counts and a status."""
    manifest = dump_files.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("announced"),
        F.min(F.struct("arrived_at", "declared_records")).alias("_first"))
    manifest = manifest.select("file_id", "announced",
                               F.col("_first.declared_records").alias("declared"))
    lines = dump_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    recs = assemble_records(table_lines(dump_lines))
    header = is_header_record()
    per_file = recs.groupBy("file_id").agg(
        F.sum(F.when((F.col("status") == "good") & ~header, 1).otherwise(0)).alias("good"),
        F.sum(F.when((F.col("status") == "good") & header, 1).otherwise(0)).alias("headers"),
        F.sum(F.when(F.col("status") != "good", 1).otherwise(0)).alias("rejected"))
    delivered = lines.join(per_file, "file_id", "left")
    both = manifest.join(delivered, "file_id", "full")
    zero = F.lit(0).cast("long")
    out = both.select(
        "file_id",
        F.coalesce("announced", zero).alias("announced"),
        F.col("declared").cast("long").alias("declared"),
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce(F.col("good").cast("long"), zero).alias("good"),
        F.coalesce(F.col("headers").cast("long"), zero).alias("headers"),
        F.coalesce(F.col("rejected").cast("long"), zero).alias("rejected"),
    )
    status = (F.when((F.col("announced") > 0) & (F.col("n_lines") == 0), "missing")
              .when((F.col("n_lines") > 0) & (F.col("announced") == 0), "unannounced")
              .when(~F.col("good").eqNullSafe(F.col("declared")), "mismatch")
              .otherwise("ok"))
    return out.withColumn("status", status)


def is_header_record():
    """On an assembled record: its type field (field 22), trimmed, is 'type' in any case."""
    parts = F.split(F.col("record"), "::", -1)
    return F.lower(strip(F.coalesce(F.get(parts, FIELDS.index("type")), F.lit("")))) == "type"


def dump_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_file_audit(read_table(spark, tables_dir, "dump_files"),
                           read_table(spark, tables_dir, "dump_lines"))


# --- upsert into the entity store ----------------------------------------------------------

MERGE_COLUMNS = ("business_id", "user_id", "review_id", "full_address", "city", "categories",
                 "stars", "text")
_KEY_OF = {"business": "business_id", "user": "user_id", "review": "review_id"}


def _candidates(df: DataFrame, order: list, source: Column) -> DataFrame:
    kind = F.lower(tstrip("type"))
    key = F.when(kind == "business", tstrip("business_id")).when(
        kind == "user", tstrip("user_id")).when(kind == "review", tstrip("review_id"))
    return df.select(
        kind.alias("kind"), key.alias("entity_key"),
        F.struct(*order, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FIELDS],
                 source.cast("long").alias("source_file")).alias("_order"),
    ).where(F.col("kind").isin(*KINDS) & F.col("entity_key").isNotNull()
            & (F.col("entity_key") != ""))


def merge_dump_into_entities(entities: DataFrame, dump_records: DataFrame,
                             dump_files: DataFrame) -> DataFrame:
    """Upsert dump records into the store: one row per (kind, entity_key), the last version.

    Store rows come first, in loaded_at order (ties to the greatest 24 fields), then dump
    records of announced files in order of first arrival, file_id and record_no. The last
    candidate of each key is a `max` over that order, aggregated partially before the shuffle,
    so re-applying the same files gives the same table.

    The result has the 24 fields and `loaded_at` (for dump records their file's first arrival), so
    it can be the store of other jobs and of the next merge. `source_file` names the dump file a
    row came from.
    """
    arrival = dump_files.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"))
    store = _candidates(entities, [
        F.lit(0).alias("phase"), F.col("loaded_at").alias("ts"),
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("record_no")],
        F.col("source_file") if "source_file" in entities.columns else F.lit(None))
    files = dump_records.join(arrival, "file_id")
    dump = _candidates(files, [
        F.lit(1).alias("phase"), F.col("arrived_at").alias("ts"),
        F.col("file_id"), F.col("record_no")], F.col("file_id"))
    last = store.unionByName(dump).groupBy("kind", "entity_key").agg(
        F.max("_order").alias("_last"))
    return last.select(
        "kind", "entity_key",
        *[F.col(f"_last.{c}").alias(c) for c in FIELDS],
        F.col("_last.ts").alias("loaded_at"), F.col("_last.source_file").alias("source_file"))


def merge_dump_into_entities_job(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Ingest the dump, upsert it into the store and write the whole merged store to a new folder.

    Returns its main columns; other jobs can read the folder as their entity table.
    """
    ing = _ingest(spark, tables_dir)
    merged = merge_dump_into_entities(read_table(spark, tables_dir, "entities"), ing.records,
                                      read_table(spark, tables_dir, "dump_files"))
    path = out_dir or new_output_dir(spark, "merged_entities")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(merged.schema).parquet(path).select(
        "kind", "entity_key", *MERGE_COLUMNS, "source_file")


# --- SQL statements of the answers, for tests ------------------------------------------------

def _dump_records_sql() -> str:
    t = trim_sql
    fields = ",\n    ".join(
        f"string_split(record, '::')[{i + 1}] AS {f}" for i, f in enumerate(FIELDS))
    return rf"""WITH l AS (
  SELECT file_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
  FROM dump_lines
), m AS (
  SELECT *, CASE WHEN len(string_split(line, '::')) >= 2
                  AND NOT contains(string_split(line, '::')[-1], ':')
                  AND lower({t("string_split(line, '::')[-2]")}) IN
                      ('business', 'review', 'user', 'type') THEN 1 ELSE 0 END AS is_end
  FROM l
), n AS (
  SELECT *, coalesce(sum(is_end) OVER (PARTITION BY file_id ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rec
  FROM m
), r AS (
  SELECT file_id, rec + 1 AS record_no, min(line_no) AS first_line,
         string_agg(line, '' ORDER BY line_no) AS record, max(is_end) AS has_end,
         max(length({t("line")})) AS widest
  FROM n GROUP BY file_id, rec
), a AS (
  SELECT *, len(string_split(record, '::')) AS n_fields FROM r WHERE has_end = 1 OR widest > 0
), g AS (
  SELECT file_id, record_no,
    {fields}
  FROM a WHERE has_end = 1 AND n_fields = 24
), good AS (
  SELECT * FROM g WHERE lower({t("type")}) <> 'type'
)
"""


# Assembled dump records: `a` (all), `good` (good records without headers).
DUMP_RECORDS_SQL = _dump_records_sql()

DUMP_INGEST_RECORDS_SQL = DUMP_RECORDS_SQL + "SELECT * FROM good"

DUMP_REJECTS_SQL = DUMP_RECORDS_SQL + """
SELECT file_id, CAST(record_no AS BIGINT) AS record_no, first_line,
       CAST(n_fields AS INTEGER) AS n_fields,
       CASE WHEN has_end = 0 THEN 'unfinished' ELSE 'field_count' END AS reason, record
FROM a WHERE NOT (has_end = 1 AND n_fields = 24)
"""

DUMP_ENTITY_COUNTS_SQL = DUMP_RECORDS_SQL + f"""
SELECT {trim_sql('type')} AS entity_type, count(*) AS n FROM good
GROUP BY entity_type ORDER BY entity_type
"""

DUMP_BUSINESSES_AT_ADDRESS_SQL = DUMP_RECORDS_SQL + f"""
SELECT {trim_sql('business_id')} AS business_id FROM good
WHERE lower(type) = 'business' AND contains(full_address, 'Palo Alto')
"""

_DUMP_TOP_SQL = f"""SELECT {trim_sql('business_id')} AS business_id,
       CAST(CAST(sum(CAST({trim_sql('stars')} AS INTEGER)) AS BIGINT) // count(*) AS DOUBLE)
         AS avg_stars
FROM good WHERE lower(type) = 'review'
GROUP BY 1 ORDER BY avg_stars DESC, business_id LIMIT 10"""

DUMP_TOP_RATED_SQL = DUMP_RECORDS_SQL + _DUMP_TOP_SQL

_DUMP_BUSINESSES_SQL = f"""SELECT * FROM (
  SELECT {trim_sql('business_id')} AS business_id, {trim_sql('full_address')} AS full_address,
         {trim_sql('categories')} AS categories, {trim_sql('city')} AS city,
         row_number() OVER (PARTITION BY {trim_sql('business_id')}
           ORDER BY {trim_sql('full_address')} DESC, {trim_sql('categories')} DESC,
                    {trim_sql('city')} DESC) AS rn
  FROM good WHERE lower(type) = 'business') x WHERE rn = 1"""

DUMP_TOP_RATED_DETAILS_SQL = DUMP_RECORDS_SQL + f"""
SELECT t.business_id, b.full_address, b.categories, t.avg_stars
FROM ({_DUMP_TOP_SQL}) t JOIN ({_DUMP_BUSINESSES_SQL}) b USING (business_id)
ORDER BY business_id
"""

DUMP_REVIEWS_IN_CITY_SQL = DUMP_RECORDS_SQL + f"""
SELECT {trim_sql('user_id')} AS user_id, {trim_sql('text')} AS text FROM good
WHERE lower(type) = 'review' AND {trim_sql('business_id')} IN
  (SELECT business_id FROM ({_DUMP_BUSINESSES_SQL}) b WHERE contains(city, 'Stanford'))
"""

DUMP_FILE_AUDIT_SQL = DUMP_RECORDS_SQL + f"""
, per AS (
  SELECT file_id,
    sum(CASE WHEN has_end = 1 AND n_fields = 24
              AND lower({trim_sql("string_split(record, '::')[23]")}) <> 'type' THEN 1 ELSE 0 END)
      AS good,
    sum(CASE WHEN has_end = 1 AND n_fields = 24
              AND lower({trim_sql("string_split(record, '::')[23]")}) = 'type' THEN 1 ELSE 0 END)
      AS headers,
    sum(CASE WHEN NOT (has_end = 1 AND n_fields = 24) THEN 1 ELSE 0 END) AS rejected
  FROM a GROUP BY file_id
), man AS (
  SELECT file_id, count(*) AS announced, arg_min(declared_records, arrived_at) AS declared
  FROM dump_files GROUP BY file_id
), ln AS (SELECT file_id, count(*) AS n_lines FROM dump_lines GROUP BY file_id
), ids AS (SELECT file_id FROM man UNION SELECT file_id FROM ln)
SELECT ids.file_id, coalesce(man.announced, 0) AS announced, man.declared,
       coalesce(ln.n_lines, 0) AS n_lines, CAST(coalesce(per.good, 0) AS BIGINT) AS good,
       CAST(coalesce(per.headers, 0) AS BIGINT) AS headers,
       CAST(coalesce(per.rejected, 0) AS BIGINT) AS rejected,
       CASE WHEN coalesce(man.announced, 0) > 0 AND coalesce(ln.n_lines, 0) = 0 THEN 'missing'
            WHEN coalesce(ln.n_lines, 0) > 0 AND coalesce(man.announced, 0) = 0 THEN 'unannounced'
            WHEN coalesce(per.good, 0) IS DISTINCT FROM man.declared THEN 'mismatch'
            ELSE 'ok' END AS status
FROM ids LEFT JOIN man USING (file_id) LEFT JOIN ln USING (file_id) LEFT JOIN per USING (file_id)
"""

# Incremental ingest: the good records of announced files, with each file's first arrival.
DUMP_INCREMENTAL_INGEST_SQL = DUMP_RECORDS_SQL + """
SELECT g.file_id, CAST(g.record_no AS BIGINT) AS record_no, f.arrived_at, g.business_id, g.user_id,
       g.review_id, g.type, g.stars, g.text
FROM good g JOIN (SELECT file_id, min(arrived_at) AS arrived_at FROM dump_files GROUP BY 1) f
  USING (file_id)
"""


def _merge_sql() -> str:
    t = trim_sql
    fields = ", ".join(f"coalesce({f}, '') AS {f}" for f in FIELDS)
    order = ", ".join(f"{f} DESC" for f in FIELDS)
    key = (f"CASE lower({t('type')}) WHEN 'business' THEN {t('business_id')} "
           f"WHEN 'user' THEN {t('user_id')} WHEN 'review' THEN {t('review_id')} END")
    return DUMP_RECORDS_SQL + f"""
, cand AS (
  SELECT 0 AS phase, loaded_at AS ts, CAST(NULL AS BIGINT) AS file_id,
         CAST(NULL AS BIGINT) AS record_no, {fields} FROM entities
  UNION ALL
  SELECT 1, f.arrived_at, g.file_id, g.record_no, {", ".join(f"g.{x}" for x in FIELDS)}
  FROM good g JOIN (SELECT file_id, min(arrived_at) AS arrived_at FROM dump_files GROUP BY 1) f
    USING (file_id)
), k AS (
  SELECT lower({t('type')}) AS kind, {key} AS entity_key, * FROM cand
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, entity_key
    ORDER BY phase DESC, ts DESC, file_id DESC NULLS LAST, record_no DESC, {order}) AS rn
  FROM k WHERE kind IN ('business', 'user', 'review') AND entity_key <> ''
)
SELECT kind, entity_key, business_id, user_id, review_id, full_address, city, categories,
       stars, text, file_id AS source_file
FROM ranked WHERE rn = 1
"""


# Upsert of dump records into the store: the last candidate per (kind, entity_key).
MERGE_DUMP_INTO_ENTITIES_SQL = _merge_sql()


# --- delivery lateness ---------------------------------------------------------------------

def late_dump_files(dump_files: DataFrame) -> DataFrame:
    """Per announced file: the day its name says it covers, its first arrival, and the whole
    days between them (arrival day in UTC); files whose name carries no valid date get a null
    covered day."""
    first = dump_files.groupBy("file_id").agg(
        F.min(F.struct("arrived_at", "file_name")).alias("f"))
    covered = F.try_to_date(
        F.regexp_extract(F.col("f.file_name"), r"^dump-([0-9]{4}-[0-9]{2}-[0-9]{2})-", 1),
        "yyyy-MM-dd")
    return first.select(
        "file_id", F.col("f.file_name").alias("file_name"), covered.alias("covered_day"),
        F.col("f.arrived_at").alias("first_arrival"),
        F.datediff(F.date_from_unix_date(F.floor(F.unix_seconds("f.arrived_at") / 86400)
                                         .cast("int")), covered).alias("days_late"))


def late_dump_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_dump_files(read_table(spark, tables_dir, "dump_files"))


LATE_DUMP_FILES_SQL = r"""
SELECT file_id, arg_min(file_name, (arrived_at, file_name)) AS file_name,
       TRY_CAST(try_strptime(regexp_extract(arg_min(file_name, (arrived_at, file_name)),
         '^dump-([0-9]{4}-[0-9]{2}-[0-9]{2})-', 1), '%Y-%m-%d') AS DATE) AS covered_day,
       min(arrived_at) AS first_arrival,
       CAST(CAST(timezone('UTC', min(arrived_at)) AS DATE) - TRY_CAST(try_strptime(regexp_extract(
         arg_min(file_name, (arrived_at, file_name)), '^dump-([0-9]{4}-[0-9]{2}-[0-9]{2})-', 1),
         '%Y-%m-%d') AS DATE) AS INTEGER) AS days_late
FROM dump_files GROUP BY file_id
"""
