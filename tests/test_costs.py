"""Issues valued first in, first out: against reference SQL and a replay unit by unit."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.operators.matching import take_in_turn
from stockledger.plans import costs
from tests.conftest import assert_same_rows, duck

JOBS = [(costs.fifo_issue_costs, costs.FIFO_ISSUE_COSTS_SQL), (costs.monthly_gross_margin, costs.MONTHLY_GROSS_MARGIN_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cost_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall(), job.__name__)


def replay(supplies, demands):
    """Each demand in turn takes the earliest units left."""
    left, out = [list(s) for s in supplies], []
    for name, need in demands:
        for s in left:
            took = min(need, s[1])
            if took:
                out.append((name, s[0], took))
                s[1] -= took
                need -= took
        if need:
            out.append((name, None, need))
    return out


def test_take_in_turn_equals_a_replay_for_a_busy_key(spark):
    rng = random.Random(5)
    amounts = lambda n: [(i, rng.choice([1, 1, 2, 5, 400])) for i in range(n)]
    # Key 1 has most rows, key 2 no supplies, key 3 no demands, key 4 equal ends, key 5 more supplies than demands.
    cases = {
        1: (amounts(900), amounts(1100)),
        2: ([], amounts(5)),
        3: (amounts(5), []),
        4: ([(0, 3), (1, 2)], [(0, 3), (1, 2)]),
        5: (amounts(40), amounts(10)),
    }
    rows, want = [], []
    for key, (supplies, demands) in cases.items():
        for side, items in enumerate((supplies, demands)):
            upto = 0
            for name, n in items:
                upto += n
                rows.append((key, Decimal(n), Decimal(upto), (name,) if side == 0 else None, (name,) if side == 1 else None))
        want += [(key, *r) for r in replay(supplies, demands)]
    flows = spark.createDataFrame(
        rows, "key long, amount decimal(10,3), upto decimal(20,3), supply struct<id:long>, demand struct<id:long>"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        taken = take_in_turn(flows, "key").select("key", "demand.id", F.col("supply.id").alias("s"), F.col("taken").cast("long")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_same_rows(taken, want)
