"""How many lines hold a number of letters, from every line on."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockledger.llm.line_dedup import _reaches


def test_reach_of_every_line_equals_a_count_line_by_line(spark):
    rows = [[60, 3, 120, 40, 30, 50], [1] * 130, [9, 14, 11, 20, 8, 13, 12, 17, 10, 16, 9, 15], [99], [100], []]
    docs = spark.createDataFrame([(r,) for r in rows], "lengths array<int>")

    def plain(lengths: list[int], letters: int) -> list[int | None]:
        sums = lambda i: (n for n in range(1, len(lengths) - i + 1) if sum(lengths[i : i + n]) >= letters)
        return [next(sums(i), None) for i in range(len(lengths))]

    for letters in (1, 50, 100):
        found = docs.select("lengths", _reaches(F.col("lengths"), letters).alias("r")).collect()
        assert [x.r for x in found] == [plain(x.lengths, letters) for x in found]
