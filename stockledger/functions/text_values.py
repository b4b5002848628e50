"""Strict reading of values that clients send as text: what does not fit its type becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"\A-?[0-9]+\z"
NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
MOMENT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def present(text: Column) -> Column:
    """The text; NULL if it is empty."""
    return F.when(text != "", text)


def parsed(text: Column, kind: str) -> Column:
    """``text`` as ``kind`` (``bigint``, ``timestamp_ntz``, a decimal or ``string``); NULL if it does not fit.

    Blanks, exponents, plus signs and decimal commas don't fit.  Decimals are
    rounded half away from zero.
    """
    if kind == "string":
        return present(text)
    pattern = {"bigint": WHOLE_NUMBER, "timestamp_ntz": MOMENT}.get(kind, NUMBER)
    return F.when(text.rlike(pattern), text).try_cast(kind)
