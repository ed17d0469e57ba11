"""Column expressions for the raw text fields.

Every expression here is a built-in Spark function, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.schema import STAR_VALUES, TRIM_CHARS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: str | Column) -> Column:
    """The field with null read as ''."""
    return F.coalesce(_col(c), F.lit(""))


def strip(c: str | Column) -> Column:
    """Trim characters U+0000 to U+0020 from both ends (`F.trim` removes spaces only)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def tstrip(c: str | Column) -> Column:
    """Null read as '', then trimmed: the normal way a raw field is read."""
    return strip(nz(c))


def blank(c: str | Column) -> Column:
    """True when the text is empty after trimming."""
    return tstrip(c) == F.lit("")


def is_kind(kind: str, type_col: str | Column = "type") -> Column:
    """The untrimmed type equals `kind` ignoring case; padded types match no kind."""
    return F.lower(nz(type_col)) == F.lit(kind.lower())


def valid_star(c: str | Column = "stars") -> Column:
    """Trimmed stars is one of 1 to 5."""
    return tstrip(c).isin(*STAR_VALUES)


def star_int(c: str | Column = "stars") -> Column:
    """Stars as an integer when valid, else null; never raises on bad text."""
    s = tstrip(c)
    return F.when(s.isin(*STAR_VALUES), s.cast("int"))


def valid_date(c: str | Column = "review_date") -> Column:
    """A real calendar date written YYYY-MM-DD, as a date; null otherwise."""
    s = tstrip(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def words(c: str | Column) -> Column:
    """Maximal runs of Unicode letters and digits after lower-casing, as an array."""
    return F.filter(F.split(F.lower(nz(c)), r"[^\p{L}\p{Nd}]+"), lambda w: w != F.lit(""))
