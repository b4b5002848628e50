"""Material requirements: what produced quantities consume, against material stock.

A recipe row says how much of a component one unit of a product needs, in a
unit of measure.  Produced quantities are summed per product first (a partial
aggregate, so a product with many batches is one row), multiplied through the
recipes, and summed per (component, unit).  A left join to materials gives
the stock; components with no material row and recipe units that differ from
the material's unit are flagged rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.ledger import day_number, running_sum

REQUIRED = "decimal(38,6)"


def material_requirements(batches: DataFrame, recipes: DataFrame, materials: DataFrame) -> DataFrame:
    """Requirements per component and unit.

    ``batches``: ``product_id, quantity_produced``; ``recipes``: ``product_id,
    component_id, quantity, unit_of_measure``; ``materials``: ``material_id,
    material_name, unit_of_measure, current_stock``.
    """
    produced = batches.groupBy("product_id").agg(F.sum("quantity_produced").alias("_produced"))
    needs = (
        recipes.select("product_id", "component_id", F.col("quantity").alias("_per_unit"),
                       F.col("unit_of_measure").alias("unit"))
        .join(produced, "product_id")
        .groupBy("component_id", "unit")
        .agg(
            F.sum(F.col("_produced") * F.col("_per_unit")).cast(REQUIRED).alias("required"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    stock = materials.select(
        F.col("material_id").alias("component_id"),
        "material_name",
        F.col("unit_of_measure").alias("material_unit"),
        F.coalesce(F.col("current_stock"), F.lit(0)).alias("current_stock"),
        F.lit(True).alias("_known"),
    )
    out = needs.join(stock, "component_id", "left")
    return out.select(
        "component_id",
        "unit",
        "required",
        "products",
        "material_name",
        "material_unit",
        "current_stock",
        F.when(F.col("_known").isNotNull(), (F.col("required") - F.col("current_stock")).cast(REQUIRED)).alias(
            "shortfall"
        ),
        F.col("_known").isNull().alias("unknown_component"),
        (F.col("_known").isNotNull() & ~F.col("unit").eqNullSafe(F.col("material_unit"))).alias("unit_mismatch"),
    )


def producible(recipes: DataFrame, materials: DataFrame) -> DataFrame:
    """Units of each product that the material stock allows, as if it alone were made.

    Returns ``product_id``, ``units`` (rounded down to three decimals),
    ``limiting_component`` (the lowest id on ties) and ``blocked``, the number of
    components without a known stock in the recipe's unit.  With a blocked
    component, or none that is needed, units and component are NULL.  Negative
    stock counts as 0.
    """
    needs = recipes.groupBy("product_id", "component_id").agg(
        F.sum("quantity").cast("decimal(20,3)").alias("need"),
        F.min("unit_of_measure").alias("_unit"),
        F.max("unit_of_measure").alias("_other_unit"),
    )
    stock = materials.select("material_id", "current_stock", F.col("unit_of_measure").alias("_stock_unit"))
    known = (
        F.col("current_stock").isNotNull()
        & (F.col("_unit") == F.col("_stock_unit"))
        & (F.col("_other_unit") == F.col("_stock_unit"))
    )
    needed = F.col("need") > 0
    held = F.greatest("current_stock", F.lit(0).cast("decimal(10,3)"))
    parts = needs.join(stock, needs["component_id"] == stock["material_id"], "left").select(
        "product_id",
        F.when(needed, ~F.coalesce(known, F.lit(False))).alias("_blocked"),
        F.when(needed, F.struct((held / F.col("need")).alias("ratio"), "component_id")).alias("_part"),
    )
    least = parts.groupBy("product_id").agg(F.count_if("_blocked").alias("blocked"), F.min("_part").alias("_least"))
    free = F.col("blocked") == 0
    return least.select(
        "product_id",
        F.when(free, F.floor("_least.ratio", F.lit(3))).cast("decimal(13,3)").alias("units"),
        F.when(free, F.col("_least.component_id")).alias("limiting_component"),
        "blocked",
    )


def allocate(batches: DataFrame, recipes: DataFrame, materials: DataFrame) -> DataFrame:
    """Give each component's stock to ``batches`` by production date, then id; tell what each still lacks.

    A batch takes what it needs or all that is left, whatever its other
    components lack.  What the batches before it need is a running total that
    spreads a component used everywhere over one task per production day.
    Unknown, NULL and negative stock give nothing.  Returns ``batch_id,
    component_id, needed, taken, missing, unit_differs``.
    """
    parts = recipes.groupBy("product_id", "component_id").agg(
        F.sum("quantity").cast("decimal(20,3)").alias("_per_unit"),
        F.min("unit_of_measure").alias("_unit"),
        F.max("unit_of_measure").alias("_other_unit"),
    )
    needs = (
        batches.select("batch_id", "product_id", "production_date", "quantity_produced")
        .join(parts, "product_id")
        .withColumn("needed", (F.col("quantity_produced") * F.col("_per_unit")).cast(REQUIRED))
        .filter("needed > 0")
    )
    order = [F.col("production_date").asc_nulls_first(), F.col("batch_id")]
    queued = running_sum(needs, ["component_id"], order, "needed", day_number(F.col("production_date")), "_upto")
    stock = materials.select("material_id", F.col("unit_of_measure").alias("_stock_unit"), "current_stock")
    left = F.coalesce("current_stock", F.lit(0)) - (F.col("_upto") - F.col("needed"))
    taken = F.greatest(F.least(F.col("needed"), left), F.lit(0)).cast(REQUIRED)
    differs = (F.col("_unit") != F.col("_stock_unit")) | (F.col("_other_unit") != F.col("_stock_unit"))
    return (
        queued.join(stock, queued["component_id"] == stock["material_id"], "left")
        .withColumn("taken", taken)
        .select(
            "batch_id",
            "component_id",
            "needed",
            "taken",
            (F.col("needed") - F.col("taken")).cast(REQUIRED).alias("missing"),
            F.coalesce(differs, F.lit(False)).alias("unit_differs"),
        )
    )
