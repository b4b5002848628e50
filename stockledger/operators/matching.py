"""First in, first out: give what came in to what goes out, each in its own order.

Laid end to end, the supplies of a key cover an axis of quantity, and so do its
demands.  A demand takes from the supplies that it overlaps there.  Between two
neighbouring ends on the axis exactly one supply and one demand are in force, so
each end yields one row: its own supply or demand with the next of the other
kind.  That needs one sort instead of a range join, and the result has at most
as many rows as the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.session import checkpoint

POSITION = "decimal(28,3)"


def take_in_turn(flows: DataFrame, key: str) -> DataFrame:
    """Match supplies and demands of each ``key``, the earliest with the earliest.

    ``flows`` holds ``key``, ``amount`` (above 0), ``upto`` (the running total of
    the row's own kind, itself included) and two structs of which one is NULL:
    ``supply`` and ``demand``.  Returns ``key, demand, supply, taken`` for each pair that
    meets; what no supply covers comes as one row per demand with ``supply`` NULL.

    The axis is cut into ranges of similar row counts, also within a busy key, and
    each range learns from a small table which supply and demand follow it.
    """
    item = flows.schema["supply"].dataType.simpleString()
    end = F.col("upto").cast(POSITION)
    start = (end - F.col("amount")).cast(POSITION).alias("start")
    brings = F.col("supply").isNotNull()
    ends = flows.select(
        key,
        end.alias("_end"),
        brings.alias("_brings"),
        F.when(brings, F.struct(start, F.col("supply").alias("item"))).alias("_supply"),
        F.when(~brings, F.struct(start, F.col("demand").alias("item"))).alias("_demand"),
    )
    # At equal ends the demand sorts first, so that the pair appears once.
    ranged = ends.repartitionByRange(key, "_end", "_brings").withColumn("_range", F.spark_partition_id())
    # Written once: the two readers below must see the same ranges.
    ranged = checkpoint(ranged)

    after = Window.partitionBy(key, "_range").orderBy(F.desc("_end"), F.desc("_brings"))
    after = after.rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumns({f"_next{c}": F.last(c, ignorenulls=True).over(after) for c in ("_supply", "_demand")})

    firsts = ranged.groupBy(key, "_range").agg(
        F.min_by("_supply", F.when(F.col("_brings"), F.col("_end"))).alias("_supply"),
        F.min_by("_demand", F.when(~F.col("_brings"), F.col("_end"))).alias("_demand"),
        F.max(F.when(F.col("_brings"), F.col("_end"))).alias("_brought"),
    )
    later = Window.partitionBy(key).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    brought = F.coalesce(F.max("_brought").over(Window.partitionBy(key)), F.lit(0)).cast(POSITION)
    nothing = F.struct(brought.alias("start"), F.lit(None).cast(item).alias("item"))
    following = firsts.select(
        key,
        "_range",
        F.coalesce(F.last("_supply", ignorenulls=True).over(later), nothing).alias("_later_supply"),
        F.last("_demand", ignorenulls=True).over(later).alias("_later_demand"),
    )
    pairs = within.join(following, [key, "_range"]).select(
        key,
        "_end",
        F.coalesce("_supply", "_next_supply", "_later_supply").alias("_supply"),
        F.coalesce("_demand", "_next_demand", "_later_demand").alias("_demand"),
    )
    taken = F.col("_end") - F.greatest("_supply.start", "_demand.start")
    return pairs.select(
        key, F.col("_demand.item").alias("demand"), F.col("_supply.item").alias("supply"), taken.alias("taken")
    ).filter(F.col("demand").isNotNull() & (F.col("taken") > 0))
