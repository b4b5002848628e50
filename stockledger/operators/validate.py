"""Bulk validation of raw rows against a table spec.

Validation works on *distinct* rows: exact copies of a row (a replayed load)
are merged first, and the number of raw copies travels along as ``_copies``.
Every rule is a pure function of the row, or of the row's key group, so all
copies share a outcome and no rule needs to see the copies themselves.  Rows are
dealt by key for this, so that one shuffle serves both the merge and the count
of rows per key.  A task merges copies as it reads them, so they take no memory.

A row's outcome is the array ``rules`` of the names of the rules it breaks:

* row rules (``not_null``, ``length``, ``enum``, ``in_list`` and any
  table-specific ``pattern``, ``range`` or ``check``) are projections;
* ``primary_key``: the key is carried by two or more distinct rows;
* ``unique``: a declared unique value is carried by two or more distinct rows;
* ``foreign_key``: a non-NULL reference has no *accepted* parent.

Key rules count over windows, which spill, and reference rules are equi-joins, so
Spark picks a broadcast or a shuffled join by size, and adaptive execution
splits the partition of a parent with very many children.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions import rules as R
from stockledger.sources.tables import ForeignKey, TableSpec

COPIES = "_copies"
RULES = "rules"


@dataclass
class Validation:
    """The outcome of one load: every distinct raw row with the rules it breaks."""

    table: str
    columns: list[str]
    flagged: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows, each distinct row once, in the declared columns."""
        return self.flagged.filter(F.size(RULES) == 0).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        """Rejected rows with the rules they break and their raw copy count."""
        return self.flagged.filter(F.size(RULES) > 0).select(*self.columns, RULES, COPIES)

    def above(self, stored: DataFrame) -> Validation:
        """The same outcome, with generated ids above those of ``stored`` rows where the table has any."""
        return self

    def rule_counts(self) -> DataFrame:
        """Raw rows (copies included) per broken rule: table_name, rule, rows."""
        return (
            self.rejected.select(F.explode(RULES).alias("rule"), COPIES)
            .groupBy("rule")
            .agg(F.sum(COPIES).alias("rows"))
            .select(F.lit(self.table).alias("table_name"), "rule", "rows")
        )


def distinct_with_copies(df: DataFrame, keep_copies_where: Column | None = None) -> DataFrame:
    """Merge exact copies (NULLs equal) and count them in ``_copies``.

    Rows matching ``keep_copies_where`` are kept one by one, each with a count
    of 1, for tables where such rows are new entries rather than replays.
    """
    cols = df.columns
    if keep_copies_where is None:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    merged = df.filter(~keep_copies_where).groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    single = df.filter(keep_copies_where).withColumn(COPIES, F.lit(1).cast("long"))
    return merged.unionByName(single)


def key_column(spec: TableSpec, name: str | None = None) -> Column:
    c = F.col(name or spec.key)
    return F.lower(c) if spec.guid_key else c


def row_rules(spec: TableSpec, extra: Sequence[tuple[str, Column]] = ()) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    if spec.not_null_columns:
        rules.append(("not_null", _any([F.col(c).isNull() for c in spec.not_null_columns])))
    if spec.lengths:
        rules.append(("length", _any([R.too_long(F.col(c), n) for c, n in spec.lengths.items()])))
    if spec.enums:
        rules.append(("enum", _any([R.not_in_list(F.col(c), v) for c, v in spec.enums.items()])))
    if spec.in_lists:
        rules.append(("in_list", _any([R.not_in_list(F.col(c), v) for c, v in spec.in_lists.items()])))
    rules.extend(extra)
    return rules


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def distinct_by_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows with ``_copies``, dealt by ``_key``; ``_keyless`` spreads rows without a key over the tasks."""
    keyless = F.when(F.col(spec.key).isNull(), F.xxhash64(*spec.column_names))
    keyed = rows.select(*spec.column_names, key_column(spec).alias("_key"), keyless.alias("_keyless"))
    return distinct_with_copies(keyed.repartition("_key", "_keyless"))


def carried_twice(values: Sequence[Column], spread: Column) -> Column:
    """Whether two or more rows carry these values, all of them set.

    Counting over a window reads the rows once, where a join with the repeated
    values would merge all copies again.  ``spread`` is NULL unless a value is, and
    deals such rows over the tasks.
    """
    alike = Window.partitionBy(*values, spread)
    return _filled(values) & (F.count(F.lit(1)).over(alike) > 1)


def _filled(values: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, [v.isNotNull() for v in values])


def parent_keys(parents: DataFrame, fk: ForeignKey, name: str) -> DataFrame:
    """Distinct parent keys (lower case for GUIDs) as ``name``; never multiplies a child."""
    pk = F.col(fk.parent_key)
    return parents.select((F.lower(pk) if fk.case_insensitive else pk).alias(name)).distinct()


def validate(
    raw: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
    extra_rules: Sequence[tuple[str, Column]] = (),
    extra_flags: Sequence[tuple[str, str]] = (),
    distinct_rows: DataFrame | None = None,
    check_key: bool = True,
    extra_columns: Sequence[str] = (),
) -> Validation:
    """Validate ``raw`` against ``spec``.

    ``parents`` maps a parent table name to its *accepted* rows; every foreign
    key of the spec whose parent is given is checked against them.
    ``extra_flags`` names boolean columns already on ``distinct_rows`` that
    mark further rule breaks (used for rules computed outside, such as the
    category tree's fixed point).  ``distinct_rows`` may be passed when the
    caller already merged copies.  ``check_key`` is off for new rows that have
    no key yet.  ``extra_columns`` of ``distinct_rows`` are kept beside the outcome.
    """
    parents = parents or {}
    cols = spec.column_names
    if distinct_rows is None and spec.null_key_is_new:
        distinct_rows = distinct_with_copies(raw.select(*cols), F.col(spec.key).isNull())
    if distinct_rows is None:
        distinct_rows = distinct_by_key(raw, spec)
    elif "_key" not in distinct_rows.columns:
        keyless = F.when(F.col(spec.key).isNull(), F.xxhash64(*cols))
        distinct_rows = distinct_rows.withColumns({"_key": key_column(spec), "_keyless": keyless})
    # Row rules are resolved first, into the bits of one number, so that the shuffles
    # below carry only the columns that the caller reads.
    own = row_rules(spec, extra_rules)
    bits = [F.when(cond, F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, cond) in enumerate(own)]
    df = distinct_rows.withColumn("_broken", reduce(lambda a, b: a + b, bits, F.lit(0)))

    # Each key, unique and reference rule brings a marker column; all rules are then
    # resolved in a single projection.
    checks: list[tuple[str, Column]] = [
        (name, F.col("_broken").bitwiseAND(F.lit(1 << i)) != 0) for i, (name, _) in enumerate(own)
    ]

    row = F.pmod(F.coalesce("_keyless", F.xxhash64(spec.key)), F.lit(1 << 20))
    if check_key:
        df = df.withColumn("_pk", carried_twice([F.col("_key")], F.col("_keyless")))
        checks.append(("primary_key", F.col("_pk")))

    for i, ucols in enumerate(spec.unique):
        values = [F.col(c) for c in ucols]
        df = df.withColumn(f"_u{i}", carried_twice(values, F.when(~_filled(values), row)))
        checks.append(("unique", F.col(f"_u{i}")))

    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent in parents and fk.parent != spec.name:
            keys = parent_keys(parents[fk.parent], fk, f"_fk{i}")
            child = F.lower(F.col(fk.column)) if fk.case_insensitive else F.col(fk.column)
            # Rows without a reference match nothing; a second key spreads them over the tasks.
            spread = F.when(F.col(fk.column).isNull(), row).otherwise(F.lit(0))
            keys = keys.withColumn(f"_at{i}", F.lit(0).cast("long"))
            df = df.join(keys, (child == keys[f"_fk{i}"]) & (spread == keys[f"_at{i}"]), "left")
            checks.append(("foreign_key", F.col(fk.column).isNotNull() & F.col(f"_fk{i}").isNull()))

    for name, colname in extra_flags:
        checks.append((name, F.coalesce(F.col(colname), F.lit(False))))

    # One name per rule, even when several columns break it; NULL checks count as passed.
    by_rule: dict[str, list[Column]] = {}
    for name, cond in checks:
        by_rule.setdefault(name, []).append(F.coalesce(cond, F.lit(False)))
    outcome = R.flagged([(name, _any(conds)) for name, conds in by_rule.items()])
    flagged = df.select(*[F.col(c) for c in (*extra_columns, *cols)], F.col(COPIES), outcome.alias(RULES))
    return Validation(spec.name, cols, flagged)
