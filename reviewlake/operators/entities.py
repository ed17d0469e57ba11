"""Typed views of the entity store.

The store keeps every field as raw text, exactly as received. These views read a field the one
way every job agrees on: null as '', trimmed of U+0000 to U+0020, and the entity kind taken from
the untrimmed type ignoring case (so a space-padded type is no kind at all).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import is_kind, nz, star_int, tstrip, valid_date, valid_star
from reviewlake.schema import HEADER_TYPE
from reviewlake.sources.tables import KIND_COLUMN


def of_type(df: DataFrame, kind: str) -> DataFrame:
    """Rows of one entity kind; the type must equal `kind` ignoring case, untrimmed.

    On a store written by `write_store`, the test is made on its partition column, so only that
    kind's files are read.
    """
    if KIND_COLUMN in df.columns:
        return df.where(F.col(KIND_COLUMN) == F.lit(kind.lower()))
    return df.where(is_kind(kind))


def drop_header(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Drop rows copied from header lines: trimmed type equal to 'type' in any case."""
    return df.where(F.lower(tstrip(type_col)) != F.lit(HEADER_TYPE))


def _trimmed(*cols: str) -> list[Column]:
    return [tstrip(c).alias(c) for c in cols]


def businesses(entities: DataFrame, *extra: str) -> DataFrame:
    """Business rows with trimmed id, address, categories and city (plus `extra` trimmed fields).

    Line breaks inside the address are kept as stored.
    """
    cols = ["business_id", "full_address", "categories", "city", *extra]
    return of_type(entities, "business").select(*_trimmed(*cols), "loaded_at")


def reviews(entities: DataFrame) -> DataFrame:
    """Review rows, trimmed, with `stars` as an integer when it is 1 to 5 (else null).

    The cast is guarded, so a bad star value never fails a job that does not look at stars.
    """
    return of_type(entities, "review").select(
        *_trimmed("review_id", "business_id", "user_id", "text"),
        star_int("stars").alias("stars"),
        valid_date("review_date").alias("review_date"),
        nz("stars").alias("raw_stars"),
        "loaded_at",
    )


def valid_reviews(entities: DataFrame) -> DataFrame:
    """Reviews that count toward ratings: non-empty trimmed business_id and stars 1 to 5.

    Repeated rows are kept; each counts.
    """
    r = of_type(entities, "review").where(valid_star("stars") & (tstrip("business_id") != ""))
    return r.select(
        *_trimmed("review_id", "business_id", "user_id", "text"),
        star_int("stars").alias("stars"),
        valid_date("review_date").alias("review_date"),
        "loaded_at",
    )


# Columns of a business's details, in tie-break order after loaded_at.
DETAIL_ORDER = ("full_address", "categories", "city")


def latest_details(entities: DataFrame, keep_empty_id: bool = True,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per trimmed business_id: the business row loaded last.

    Returns business_id, loaded_at, full_address, categories, city, the trimmed `extra`
    fields (any of name, state, latitude, longitude, is_open, ...) and `n_versions`. Ties on
    loaded_at go to the greatest trimmed (full_address, categories, city). The pick is a `max`
    over a struct, which Spark aggregates partially on the map side, so a business with very
    many versions never gathers its rows in one task; only the requested fields are read.
    """
    b = of_type(entities, "business")
    if not keep_empty_id:
        b = b.where(tstrip("business_id") != "")
    pick = F.struct(
        F.col("loaded_at"),
        *[tstrip(c).alias(c) for c in DETAIL_ORDER],
        *[tstrip(c).alias(c) for c in extra],
    )
    return (
        b.groupBy(tstrip("business_id").alias("business_id"))
        .agg(F.max(pick).alias("d"), F.count(F.lit(1)).alias("n_versions"))
        .select("business_id", "d.*", "n_versions")
    )
