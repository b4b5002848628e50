"""GUID keys: repeatable ones derived from text, and new random ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_guid(c: Column) -> Column:
    """MD5 of the UTF-8 text as 32 lower-case hex digits, grouped 8-4-4-4-12."""
    h = F.md5(c.cast("string"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def random_guid() -> Column:
    """A new random version-4 GUID in lower case.

    The expression is non-deterministic: materialize the result (checkpoint or
    write) before anything reads it twice, so a key is generated only once.
    """
    return F.lower(F.uuid())
