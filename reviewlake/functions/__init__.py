"""Column expressions used across the library; all are built-in Spark functions."""

from reviewlake.functions.columns import (
    blank,
    is_kind,
    nz,
    star_int,
    strip,
    tstrip,
    valid_date,
    valid_star,
    words,
)

__all__ = ["blank", "is_kind", "nz", "star_int", "strip", "tstrip", "valid_date",
           "valid_star", "words"]
