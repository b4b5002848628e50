"""Data-quality reports over the raw tables.

Every report is a union of per-table Spark aggregates or filters over the
*distinct* raw rows, so a replayed load is reported once.  Key reports say
which keys repeat and whether the repeats are pure replays; rule reports list
each broken rule with the row's key; the rejected-rows report counts what the
twelve loads set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import rules as R
from stockledger.operators.validate import COPIES
from stockledger.plans.accepted_sql import with_accepted
from stockledger.plans.context import Tables
from stockledger.sources.tables import SPECS, TABLE_ORDER

# Foreign keys as declared between raw tables: child table, column, parent table, parent key.
FOREIGN_KEYS = (
    ("warehouse_movements", "batch_id", "production_batches", "batch_id"),
    ("invoice_lines", "batch_id", "production_batches", "batch_id"),
    ("invoice_lines", "sale_id", "invoices", "sale_id"),
    ("categories", "parent_category_id", "categories", "category_id"),
    ("articles", "product_category_id", "categories", "category_id"),
    ("lots", "product_id", "articles", "product_id"),
    ("storage_cells", "warehouse_id", "sites", "warehouse_id"),
    ("shipments", "from_warehouse_id", "sites", "warehouse_id"),
    ("product_transactions", "from_cell_id", "storage_cells", "cell_id"),
    ("product_transactions", "to_cell_id", "storage_cells", "cell_id"),
    ("product_transactions", "batch_id", "lots", "batch_id"),
    ("shipments", "batch_id", "lots", "batch_id"),
)

# Unique keys other than the primary key.
UNIQUE_KEYS = (
    ("categories", ("category_code",)),
    ("articles", ("article_number",)),
    ("lots", ("batch_number",)),
    ("sites", ("code",)),
    ("storage_cells", ("warehouse_id", "cell_code")),
)

# Production enums and logistics allowed lists, as (table, column, labels).
ENUM_COLUMNS = tuple(
    (t, c, labels) for t in TABLE_ORDER for c, labels in SPECS[t].enums.items()
)
IN_LIST_COLUMNS = tuple(
    (t, c, labels) for t in TABLE_ORDER for c, labels in SPECS[t].in_lists.items()
)


def _guid(table: str) -> bool:
    return SPECS[table].guid_key


def _text(c: Column) -> Column:
    return c.cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_rows(t: Tables, table: str) -> DataFrame:
    """Distinct rows used by the key reports; articles as current versions."""
    if table == "articles":
        return t.current_articles.withColumn(COPIES, F.lit(1).cast("long"))
    return t.distinct(table)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carried by two or more raw rows, and NULL keys, per table.

    ``rows`` counts raw rows, ``distinct_rows`` rows after copies are merged;
    ``distinct_rows = 1`` marks a pure replay, more marks a real clash.
    """
    t = Tables(spark, folder)
    frames = []
    for table in TABLE_ORDER:
        spec = SPECS[table]
        key = F.col(spec.key)
        key_text = F.lower(key) if spec.guid_key else _text(key)
        rows = _key_rows(t, table)
        if spec.null_key_is_new:
            rows = rows.filter(key.isNotNull())
        grouped = rows.groupBy(key_text.alias("key_value")).agg(
            F.sum(COPIES).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        frames.append(
            grouped.filter((F.col("rows") >= 2) | F.col("key_value").isNull()).select(
                F.lit(table).alias("table_name"), "key_value", "rows", "distinct_rows"
            )
        )
    return _union(frames)


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Declared unique values carried by two or more distinct primary keys."""
    t = Tables(spark, folder)
    frames = []
    for table, cols in UNIQUE_KEYS:
        spec = SPECS[table]
        pk = F.lower(F.col(spec.key)) if spec.guid_key else F.col(spec.key)
        rows = _key_rows(t, table).filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        value = F.concat_ws(",", *[_text(F.col(c)) for c in cols]) if len(cols) > 1 else _text(F.col(cols[0]))
        grouped = rows.groupBy(*cols).agg(F.count_distinct(pk).alias("holders"))
        frames.append(
            grouped.filter(F.col("holders") >= 2).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_name"),
                value.alias("key_value"),
                "holders",
            )
        )
    return _union(frames)


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct child rows whose non-NULL reference matches no raw parent row."""
    t = Tables(spark, folder)
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        ci = _guid(parent) and parent_key == SPECS[parent].key
        norm = F.lower if ci else (lambda c: c)
        parents = t.raw(parent).select(norm(F.col(parent_key)).alias("_p")).distinct()
        rows = t.distinct(child).filter(F.col(column).isNotNull())
        orphans = rows.join(parents, norm(F.col(column)) == F.col("_p"), "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                _text(F.col(SPECS[child].key)).alias("row_key"),
                _text(F.col(column)).alias("ref_value"),
            )
        )
    return _union(frames)


def restrict_delete_of(t: Tables, parent_table: str, keys: DataFrame | list | None = None) -> DataFrame:
    """Which proposed deletions of ``parent_table`` keys are blocked by children.

    ``keys`` is a list of key values, a one-column DataFrame, or None for every
    key of the parent table.  Nothing is deleted.
    """
    spec = SPECS[parent_table]
    ci = spec.guid_key
    norm = F.lower if ci else (lambda c: c)
    if keys is None:
        proposed = t.raw(parent_table).select(F.col(spec.key).alias("_k"))
    elif isinstance(keys, DataFrame):
        proposed = keys.select(F.col(keys.columns[0]).cast(dict(spec.columns)[spec.key]).alias("_k"))
    else:
        proposed = t.spark.createDataFrame([(k,) for k in keys], f"_k {dict(spec.columns)[spec.key].simpleString()}")
    proposed = proposed.filter(F.col("_k").isNotNull()).select(norm(F.col("_k")).alias("_k")).distinct()
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if parent != parent_table:
            continue
        refs = (
            t.distinct(child)
            .filter(F.col(column).isNotNull())
            .groupBy(norm(F.col(column)).alias("_k"))
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        blocked = refs.join(proposed, "_k", "left_semi")
        frames.append(
            blocked.select(
                _text(F.col("_k")).alias("key_value"),
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                "child_rows",
            )
        )
    if not frames:
        return t.spark.createDataFrame([], "key_value string, child_table string, child_column string, child_rows long")
    return _union(frames)


def restrict_delete(spark: SparkSession, folder: str, parent_table: str = "lots", keys=None) -> DataFrame:
    """Blocked deletions of the given parent keys (all keys of the table by default)."""
    return restrict_delete_of(Tables(spark, folder), parent_table, keys)


def rejected_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows rejected per table and rule across the twelve loads."""
    t = Tables(spark, folder)
    return _union([t.validation(table).rule_counts() for table in TABLE_ORDER])


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows, clashing keys and NULL keys."""
    t = Tables(spark, folder)
    frames = []
    for table in TABLE_ORDER:
        key = SPECS[table].key
        d = t.distinct(table)
        per_key = d.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum(COPIES).alias("_rows"))
        frames.append(
            per_key.agg(
                F.sum("_rows").alias("rows"),
                F.sum("_versions").alias("distinct_rows"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("_versions") >= 2), 1)).alias("clashing_keys"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.col("clashing_keys").cast("long"),
                F.col("null_keys").cast("long"),
            )
        )
    return _union(frames)


def _per_column(t: Tables, table: str, checks: list[tuple[str, Column, Column]], extra: str) -> DataFrame:
    """One row per (distinct row, failing column): stack the checks, keep failures."""
    key = SPECS[table].key
    d = t.distinct(table)
    entries = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), cond.alias("_bad"), val.alias(extra))
            for col, cond, val in checks
        ]
    )
    exploded = d.select(_text(F.col(key)).alias("row_key"), F.explode(entries).alias("_e"))
    return exploded.filter(F.col("_e._bad")).select(
        F.lit(table).alias("table_name"),
        "row_key",
        F.col("_e.column_name").alias("column_name"),
        F.col(f"_e.{extra}").alias(extra),
    )


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every required column left NULL, per distinct raw row."""
    t = Tables(spark, folder)
    frames = []
    for table in TABLE_ORDER:
        cols = SPECS[table].not_null_columns
        checks = [(c, F.col(c).isNull(), F.lit(None).cast("string")) for c in cols]
        frames.append(_per_column(t, table, checks, "_unused").drop("_unused"))
    return _union(frames)


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded text values longer than declared (code points, trailing spaces not counted)."""
    t = Tables(spark, folder)
    frames = []
    for table in TABLE_ORDER:
        bounds = SPECS[table].declared_lengths
        if not bounds:
            continue
        checks = [(c, R.too_long(F.col(c), n), R.text_length(F.col(c))) for c, n in bounds.items()]
        frames.append(_per_column(t, table, checks, "length"))
    return _union(frames)


def _label_violations(t: Tables, columns) -> DataFrame:
    frames = []
    by_table: dict[str, list] = {}
    for table, col, labels in columns:
        by_table.setdefault(table, []).append((col, R.not_in_list(F.col(col), labels), F.col(col)))
    for table, checks in by_table.items():
        frames.append(_per_column(t, table, checks, "value"))
    return _union(frames)


def enum_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Production labels outside their declared lists (NULL not reported), with the valid ones in declared order."""
    valid = F.create_map(*(F.lit(x) for table, c, labels in ENUM_COLUMNS for x in (f"{table}.{c}", list(labels))))
    found = _label_violations(Tables(spark, folder), ENUM_COLUMNS)
    return found.withColumn("valid_labels", valid[F.concat_ws(".", "table_name", "column_name")])


def in_list_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Logistics values outside their allowed lists (NULL passes)."""
    return _label_violations(Tables(spark, folder), IN_LIST_COLUMNS)


def article_number_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Article versions whose number breaks the EM-dddd-LL pattern."""
    d = Tables(spark, folder).distinct("articles")
    return d.filter(R.bad_article_number(F.col("article_number"))).select(
        "product_id", "modified_at", "article_number"
    )


def batch_number_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lots whose batch number is not 4-2-2-3 characters with hyphens."""
    d = Tables(spark, folder).distinct("lots")
    return d.filter(R.bad_batch_number(F.col("batch_number"))).select("batch_id", "batch_number")


def warranty_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Article versions with a warranty outside 12 to 120 months."""
    d = Tables(spark, folder).distinct("articles")
    return d.filter(R.outside(F.col("warranty_months"), 12, 120)).select(
        "product_id", "modified_at", "warranty_months"
    )


def lot_quantity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lots whose quantity is zero or negative."""
    d = Tables(spark, folder).distinct("lots")
    return d.filter(R.not_positive(F.col("quantity"))).select("batch_id", "quantity")


def capacity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose stored occupancy exceeds capacity."""
    d = Tables(spark, folder).distinct("sites")
    return d.filter(R.over_capacity(F.col("current_occupancy"), F.col("capacity"))).select(
        "warehouse_id",
        "capacity",
        "current_occupancy",
        (F.col("current_occupancy").cast("long") - F.col("capacity")).alias("excess"),
    )


def delivery_date_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments whose delivery-date rule is FALSE (unknown passes)."""
    d = Tables(spark, folder).distinct("shipments")
    cond = R.delivery_dates_fail(
        F.col("shipment_date"), F.col("expected_delivery_date"), F.col("actual_delivery_date")
    )
    return d.filter(cond).select(
        "shipment_id", "shipment_date", "expected_delivery_date", "actual_delivery_date"
    )


# Reference SQL (DuckDB) for the reports above, over the raw tables as views.


def _sql_text(col: str) -> str:
    return f"CAST({col} AS VARCHAR)"


def _sql_quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _sql_rows(table: str) -> str:
    if table == "articles":
        return f"(SELECT *, 1 AS n FROM ({with_accepted('current_articles')} SELECT * FROM acc_current_articles))"
    return f"(SELECT *, count(*) AS n FROM {table} GROUP BY ALL)"


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, key_value, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT {'lower(' + SPECS[t].key + ')' if SPECS[t].guid_key else _sql_text(SPECS[t].key)} AS key_value, n
      FROM {_sql_rows(t)} r {'WHERE ' + SPECS[t].key + ' IS NOT NULL' if SPECS[t].null_key_is_new else ''}) k
GROUP BY key_value HAVING sum(n) >= 2 OR key_value IS NULL"""
    for t in TABLE_ORDER
)

UNIQUE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{",".join(cols)}' AS key_name,
       concat_ws(',', {", ".join(_sql_text(c) for c in cols)}) AS key_value,
       CAST(count(DISTINCT {'lower(' + SPECS[t].key + ')' if SPECS[t].guid_key else SPECS[t].key}) AS BIGINT) AS holders
FROM {_sql_rows(t)} r WHERE {" AND ".join(c + " IS NOT NULL" for c in cols)}
GROUP BY {", ".join(cols)} HAVING holders >= 2"""
    for t, cols in UNIQUE_KEYS
)

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, {_sql_text(SPECS[c].key)} AS row_key,
       {_sql_text(col)} AS ref_value
FROM (SELECT DISTINCT * FROM {c}) r
WHERE {col} IS NOT NULL AND {'lower(' + col + ')' if SPECS[p].guid_key else col} NOT IN (
  SELECT {'lower(' + pk + ')' if SPECS[p].guid_key else pk} FROM {p} WHERE {pk} IS NOT NULL)"""
    for c, col, p, pk in FOREIGN_KEYS
)

RESTRICT_DELETE_SQL = "\nUNION ALL\n".join(
    f"""SELECT lower({col}) AS key_value, '{c}' AS child_table, '{col}' AS child_column,
       CAST(count(*) AS BIGINT) AS child_rows
FROM (SELECT DISTINCT * FROM {c}) r
WHERE lower({col}) IN (SELECT lower(batch_id) FROM lots)
GROUP BY lower({col})"""
    for c, col, p, pk in FOREIGN_KEYS
    if p == "lots"
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT {SPECS[t].key} FROM (SELECT DISTINCT * FROM {t})
             WHERE {SPECS[t].key} IS NOT NULL GROUP BY {SPECS[t].key} HAVING count(*) >= 2)) AS BIGINT)
         AS clashing_keys,
       CAST((SELECT count(*) FROM {t} WHERE {SPECS[t].key} IS NULL) AS BIGINT) AS null_keys"""
    for t in TABLE_ORDER
)

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_sql_text(SPECS[t].key)} AS row_key, '{c}' AS column_name
FROM (SELECT DISTINCT * FROM {t}) r WHERE {c} IS NULL"""
    for t in TABLE_ORDER
    for c in SPECS[t].not_null_columns
)

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_sql_text(SPECS[t].key)} AS row_key, '{c}' AS column_name,
       CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length
FROM (SELECT DISTINCT * FROM {t}) r WHERE length(rtrim({c}, ' ')) > {n}"""
    for t in TABLE_ORDER
    for c, n in SPECS[t].declared_lengths.items()
)


def _labels_sql(columns, with_labels: bool = False) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, {_sql_text(SPECS[t].key)} AS row_key, '{c}' AS column_name,
       {c} AS value{f", [{', '.join(_sql_quote(v) for v in labels)}] AS valid_labels" if with_labels else ""}
FROM (SELECT DISTINCT * FROM {t}) r
WHERE {c} IS NOT NULL AND {c} NOT IN ({", ".join(_sql_quote(v) for v in labels)})"""
        for t, c, labels in columns
    )


ENUM_VIOLATIONS_SQL = _labels_sql(ENUM_COLUMNS, with_labels=True)
IN_LIST_VIOLATIONS_SQL = _labels_sql(IN_LIST_COLUMNS)

ARTICLE_NUMBER_VIOLATIONS_SQL = """
SELECT product_id, modified_at, article_number FROM (SELECT DISTINCT * FROM articles) r
WHERE article_number IS NOT NULL AND NOT regexp_full_match(article_number, 'EM-[0-9]{4}-[A-Z]{2}')
"""

BATCH_NUMBER_VIOLATIONS_SQL = """
SELECT batch_id, batch_number FROM (SELECT DISTINCT * FROM lots) r
WHERE batch_number IS NOT NULL AND NOT (length(batch_number) = 14 AND substr(batch_number, 5, 1) = '-'
  AND substr(batch_number, 8, 1) = '-' AND substr(batch_number, 11, 1) = '-')
"""

WARRANTY_VIOLATIONS_SQL = """
SELECT product_id, modified_at, warranty_months FROM (SELECT DISTINCT * FROM articles) r
WHERE warranty_months NOT BETWEEN 12 AND 120
"""

LOT_QUANTITY_VIOLATIONS_SQL = """
SELECT batch_id, quantity FROM (SELECT DISTINCT * FROM lots) r WHERE quantity <= 0
"""

CAPACITY_VIOLATIONS_SQL = """
SELECT warehouse_id, capacity, current_occupancy,
       CAST(current_occupancy AS BIGINT) - capacity AS excess
FROM (SELECT DISTINCT * FROM sites) r WHERE current_occupancy > capacity
"""

DELIVERY_DATE_VIOLATIONS_SQL = """
SELECT shipment_id, shipment_date, expected_delivery_date, actual_delivery_date
FROM (SELECT DISTINCT * FROM shipments) r
WHERE NOT coalesce(expected_delivery_date > shipment_date
                   AND (actual_delivery_date IS NULL OR actual_delivery_date >= shipment_date), TRUE)
"""
