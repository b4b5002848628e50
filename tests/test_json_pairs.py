"""Key/value rows of JSON texts, well-formed and not."""

from __future__ import annotations

import pytest

from stockledger.functions.json_pairs import json_object_pairs

REFUSED = [(None, None, False)]


@pytest.mark.parametrize(
    "text, want",
    [
        ('{"a": 1, "b": "x"}', [("a", "1", True), ("b", "x", True)]),
        ('\n {"a": true}\n', [("a", "true", True)]),
        ('{"a": null}', [("a", "null", True)]),
        ('{"a": ["x", 2]}', [("a", '["x",2]', True)]),
        ('{"a": 1, "a": 2}', [("a", "2", True)]),
        ('{"a": 1.50, "b": 1e3, "c": -0.0}', [("a", "1.50", True), ("b", "1e3", True), ("c", "-0.0", True)]),
        ('{"a": [1.50, {"b": 2E+2}], "1": "7.0 \\"8.0\\" 9"}', [("1", '7.0 "8.0" 9', True), ("a", '[1.50,{"b":2E+2}]', True)]),
        ('{"a": "' + "x1" * 20000 + '", "b": 2.0}', [("a", "x1" * 20000, True), ("b", "2.0", True)]),
        ("{}", [(None, None, True)]),
        ("{1: 2}", REFUSED),
        ('{"a": 01}', REFUSED),
        ('{"a": 1 2}', REFUSED),
        ('{"a":1}] , [{"b":2}', REFUSED),
        ('{"a":1}, "v": {"b":2}', REFUSED),
        ("{'a': 1}", REFUSED),
        ('{"a": NaN}', REFUSED),
        ('{"a":1}{"b":2}', REFUSED),
        ('{"a":1},{"b":2}', REFUSED),
        ('{"a":1} x }', REFUSED),
        ("[1]", REFUSED),
        ("", REFUSED),
        (None, []),
    ],
)
def test_json_object_pairs(spark, text, want):
    df = spark.createDataFrame([(1, text)], "id long, t string")
    assert sorted(tuple(r)[1:] for r in json_object_pairs(df, "t", ["id"]).collect()) == want
