"""Row rules as Spark column expressions.

Every function returns a boolean Column that is TRUE when the row *breaks* the
rule.  A declared check rejects only a FALSE result: NULL (unknown) passes, so
each expression is wrapped to be FALSE rather than NULL on unknown input.
All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An article number is 'EM-', four ASCII digits, '-', two ASCII capitals,
# with nothing before or after (\A and \z also refuse a trailing newline).
ARTICLE_NUMBER_PATTERN = r"\AEM-[0-9]{4}-[A-Z]{2}\z"


def text_length(c: Column) -> Column:
    """Length in code points, not counting trailing spaces."""
    return F.length(F.rtrim(c))


def too_long(c: Column, limit: int) -> Column:
    return F.coalesce(text_length(c) > F.lit(limit), F.lit(False))


def is_missing(c: Column) -> Column:
    return c.isNull()


def not_in_list(c: Column, values: Iterable[str]) -> Column:
    """A non-NULL value that equals no listed label exactly."""
    return c.isNotNull() & ~c.isin(list(values))


def label_ordinal(c: Column, labels: Iterable[str]) -> Column:
    """1-based position of the value among the declared labels, 0 if absent."""
    arr = F.array(*[F.lit(v) for v in labels])
    return F.array_position(arr, c)


def bad_article_number(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(ARTICLE_NUMBER_PATTERN)


def bad_batch_number(c: Column) -> Column:
    """Not 14 code points with '-' at positions 5, 8 and 11."""
    ok = (
        (F.length(c) == 14)
        & (F.substring(c, 5, 1) == "-")
        & (F.substring(c, 8, 1) == "-")
        & (F.substring(c, 11, 1) == "-")
    )
    return c.isNotNull() & ~ok


def outside(c: Column, low: int, high: int) -> Column:
    return F.coalesce(~c.between(low, high), F.lit(False))


def not_positive(c: Column) -> Column:
    return F.coalesce(c <= 0, F.lit(False))


def over_capacity(occupancy: Column, capacity: Column) -> Column:
    return F.coalesce(occupancy > capacity, F.lit(False))


def delivery_dates_fail(shipped: Column, expected: Column, actual: Column) -> Column:
    """The declared rule is FALSE (not unknown) under three-valued logic."""
    rule = (expected > shipped) & (actual.isNull() | (actual >= shipped))
    return F.coalesce(~rule, F.lit(False))


def flagged(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules that a row breaks (empty if none)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
