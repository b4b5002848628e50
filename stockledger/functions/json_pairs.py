"""Key/value rows from JSON objects held in text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAIR = "struct<key:string,value:string>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A parser prints numbers anew (1.50 as 1.5).  To keep them as written, they are
# read as texts that start with a noncharacter, which real text never holds.
_MARK = "\ufdd0"
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# The next number outside texts, after what the last match left off.
_NEXT_NUMBER = rf'(?s)\G((?:[^"0-9-]++|{_TEXT})*+)({_NUMBER})'


def json_object_pairs(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per top-level key of a JSON object in ``text_col``.

    Columns: ``keep`` + ``key, value, well_formed``.  String values come back
    unquoted; numbers, booleans, arrays and objects as compact JSON text, with
    numbers as written.  A repeated key keeps its last value.  An empty object gives one row with
    NULL key and value; malformed text, an empty string or a non-object gives
    one such row with ``well_formed`` false; NULL text gives no row.
    """
    text = F.col(text_col)
    parsed = _object(text)
    well = parsed.isNotNull()
    entries = F.map_entries(parsed)
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]),
    )
    # A JSON null is parsed as NULL; the key tells it from an empty object.
    value = F.when(F.col("_kv.key").isNotNull(), F.coalesce(_unmarked(F.col("_kv.value")), F.lit("null")))
    empty = F.array(F.lit(None).cast(_PAIR))
    items = F.when(well & (F.size(entries) > 0), last_wins.cast(f"array<{_PAIR}>")).otherwise(empty)
    return (
        df.filter(text.isNotNull())
        .select(*keep, well.alias("well_formed"), F.explode(items).alias("_kv"))
        .select(*keep, F.col("_kv.key").alias("key"), value.alias("value"), "well_formed")
    )


def is_json_object(text: Column) -> Column:
    return _object(text).isNotNull()


def _object(text: Column) -> Column:
    """The object as a map of texts, numbers marked; NULL unless ``text`` is one strict JSON object and nothing else.

    The text must parse both inside an array and inside an object: a stray closing
    bracket could end one of them early, but not both.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)
    marked = F.regexp_replace(text, F.lit(_NEXT_NUMBER), F.lit(f'$1"{_MARK}$2"'))
    member = F.from_json(F.concat(F.lit('{"v":'), marked, F.lit("}")), "struct<v:map<string,string>>", _STRICT)["v"]
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when((F.size(listed) == 1) & bare.startswith("{") & bare.endswith("}"), member)


def _unmarked(value: Column) -> Column:
    return F.regexp_replace(value, F.lit(rf'\A{_MARK}|"{_MARK}([^"]*)"'), F.lit("$1"))
