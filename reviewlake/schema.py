"""Record layout shared by the entity store and the raw dump files."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 fields of a dump record, in dump order (field 0 to field 23).
FIELDS = [
    "votes", "text", "business_id", "full_address", "name", "review_id", "review_date",
    "state", "user_id", "review_count", "categories", "latitude", "city", "longitude",
    "is_open", "average_stars", "neighborhoods", "url", "photo_url", "fans", "stars",
    "member_since", "type", "tag",
]
N_FIELDS = len(FIELDS)

# Field separator of the dump format; there is no quoting or escaping.
SEP = "::"

# Entity kinds, and the type value found on header lines.
KINDS = ("business", "review", "user")
HEADER_TYPE = "type"

# Characters removed by trimming: U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Stars accepted on a valid review.
STAR_VALUES = ("1", "2", "3", "4", "5")

ENTITY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in FIELDS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

DUMP_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DUMP_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("declared_records", T.LongType()),
])
