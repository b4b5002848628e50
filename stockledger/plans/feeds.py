"""Loads that arrive as text lines of a client: strict parsing, one verdict per line, appends to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.text_values import parsed, present
from stockledger.operators.identity import assign_identity
from stockledger.operators.validate import COPIES, RULES, validate
from stockledger.plans.accepted_sql import accepted_rows_sql
from stockledger.plans.context import Tables
from stockledger.session import checkpoint
from stockledger.sources.tables import SPECS

MOVEMENTS = SPECS["warehouse_movements"]
COLUMNS = tuple((c, kind.simpleString()) for c, kind in MOVEMENTS.columns)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/movement_feed.parquet").select("line_id", *MOVEMENTS.column_names)


def unfit_values(lines: DataFrame, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Values of text ``lines`` that don't fit the declared types: ``line_id``, ``column_name``, ``value`` as sent."""
    entries = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), (present(F.col(c)).isNotNull() & parsed(F.col(c), kind).isNull()).alias("unfit"))
        for c, kind in columns
    ))
    found = lines.select("line_id", F.explode(F.filter(entries, lambda e: e["unfit"])).alias("e"))
    return found.select("line_id", "e.column_name", "e.value")


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the movement feed that don't fit their column's type, for the client to correct."""
    return unfit_values(_feed(spark, folder), COLUMNS)


def judge_movements(lines: DataFrame, stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Typed feed lines with the names of the rules that each breaks, and ids for new movements.

    ``lines`` holds ``line_id`` and the movement columns as text, ``stored`` the movements
    stored so far and ``batches`` the accepted batches.  An id must be new; of valid
    lines that share one, the first is accepted.  Accepted lines without an id are
    numbered in the order sent, above every id stored or accepted.
    """
    typed = lines.select(
        "line_id",
        *(parsed(F.col(c), kind).alias(c) for c, kind in COLUMNS),
        *((present(F.col(c)).isNotNull() & parsed(F.col(c), kind).isNull()).alias(f"_unfit_{c}") for c, kind in COLUMNS),
    )
    unfit = [f"_unfit_{c}" for c in MOVEMENTS.column_names]
    ids = stored.filter("movement_id is not null").select(F.col("movement_id").alias("_known")).distinct()
    rows = typed.join(ids, typed["movement_id"] == ids["_known"], "left").withColumns(
        {"_stored": F.col("_known").isNotNull(), COPIES: F.lit(1).cast("long")}
    )
    flags = [("type", c) for c in unfit] + [("primary_key", "_stored")]
    checked = validate(
        rows, MOVEMENTS, {"production_batches": batches}, extra_flags=flags, distinct_rows=rows, check_key=False, extra_columns=("line_id",)
    ).flagged.drop(COPIES)
    valid = checked.filter((F.size(RULES) == 0) & F.col("movement_id").isNotNull())
    first = valid.groupBy(F.col("movement_id").alias("_id")).agg(F.min("line_id").alias("_first"))
    later = (F.size(RULES) == 0) & (F.col("line_id") > F.col("_first"))
    judged = checkpoint(
        checked.join(first, checked["movement_id"] == first["_id"], "left")
        .withColumn(RULES, F.when(later, F.array(F.lit("primary_key"))).otherwise(F.col(RULES)))
        .withColumn("_new", (F.size(RULES) == 0) & F.col("movement_id").isNull())
        .drop("_id", "_first")
    )
    taken = ids.select(F.col("_known").alias("id")).union(judged.filter(F.size(RULES) == 0).select("movement_id"))
    highest = taken.agg(F.max("id")).first()[0] or 0
    new = assign_identity(judged.filter("_new").drop("movement_id"), [F.col("line_id")], F.lit(highest).cast("long"), "movement_id")
    return judged.filter("not _new").unionByName(new).drop("_new")


def append_movements(lines: DataFrame, table_path: str, quarantine_path: str, batches: DataFrame) -> DataFrame:
    """Judge text ``lines`` and append the accepted ones to the movements stored at ``table_path``.

    The others are set aside at ``quarantine_path`` as they were sent, with the
    names of the rules they break.  Ids continue from the highest one stored, so
    feeds loaded one after another never share an id.  Returns one row per line with ``accepted``.
    """
    spark = lines.sparkSession
    stored = spark.read.schema(MOVEMENTS.schema).parquet(table_path)
    judged = checkpoint(judge_movements(lines, stored, batches))
    accepted = F.size(RULES) == 0
    broken = judged.filter(~accepted).select("line_id", RULES)
    lines.join(broken, "line_id").withColumn("loaded_at", F.localtimestamp()).write.mode("append").parquet(quarantine_path)
    judged.filter(accepted).select(*MOVEMENTS.column_names).write.mode("append").parquet(table_path)
    return judged.select("line_id", *MOVEMENTS.column_names, accepted.alias("accepted"))


def append_movement_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored movements, then append the next feed of text lines to them; one verdict per line."""
    t = Tables(spark, folder)
    t.load("warehouse_movements")
    return append_movements(
        _feed(spark, folder), f"{t.store}/tables/warehouse_movements", f"{t.store}/quarantine/movement_feed", t.parent("production_batches")
    )


def _parsed_sql(column: str, kind: str) -> str:
    if kind == "string":
        return f"nullif({column}, '')"
    pattern, name = {
        "bigint": ("-?[0-9]+", "BIGINT"),
        "timestamp_ntz": ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "TIMESTAMP"),
    }.get(kind, (r"-?[0-9]+(\.[0-9]+)?", kind))
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS {name}) END"


TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT line_id, '{c}' AS column_name, {c} AS value FROM movement_feed WHERE {c} <> '' AND {_parsed_sql(c, kind)} IS NULL"
    for c, kind in COLUMNS
)

APPEND_MOVEMENT_FEED_SQL = f"""
WITH stored AS ({accepted_rows_sql("warehouse_movements")}),
batches AS ({accepted_rows_sql("production_batches")}),
typed AS (
  SELECT line_id, {", ".join(f"{_parsed_sql(c, kind)} AS {c}" for c, kind in COLUMNS)},
    {" OR ".join(f"coalesce({c} <> '' AND {_parsed_sql(c, kind)} IS NULL, false)" for c, kind in COLUMNS)} AS unfit,
    coalesce(movement_id, '') = '' AS is_new
  FROM movement_feed),
judged AS (
  SELECT *, NOT unfit AND batch_id IS NOT NULL AND quantity IS NOT NULL AND movement_type IS NOT NULL
    AND movement_type IN ({", ".join(f"'{x}'" for x in MOVEMENTS.enums["movement_type"])})
    AND length(rtrim(coalesce(reason, ''))) <= 255
    AND batch_id IN (SELECT batch_id FROM batches)
    AND (movement_id IS NULL OR movement_id NOT IN (SELECT movement_id FROM stored)) AS valid
  FROM typed),
ranked AS (
  SELECT *, coalesce(valid AND (is_new OR row_number() OVER (PARTITION BY movement_id, valid ORDER BY line_id) = 1), false) AS accepted
  FROM judged),
highest AS (
  SELECT greatest((SELECT max(movement_id) FROM stored), (SELECT max(movement_id) FROM ranked WHERE accepted)) AS m)
SELECT line_id,
  CASE WHEN accepted AND is_new THEN m + row_number() OVER (PARTITION BY accepted AND is_new ORDER BY line_id) ELSE movement_id END AS movement_id,
  batch_id, movement_date, quantity, movement_type, reason, employee_id, accepted
FROM ranked, highest
"""
