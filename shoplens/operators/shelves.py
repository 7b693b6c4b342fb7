"""What products cost over time, and what was lost while they were out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import micros_to_dollars, money_micros, sum_micros
from shoplens.operators.reports import viewed_product
from shoplens.operators.timeline import last_known, running_sum


def lost_sales(events: DataFrame, inventory: DataFrame, items: DataFrame) -> DataFrame:
    """Units and revenue lost per product because it was out of stock when
    visitors looked at it.

    Each product view meets the stock of its moment.  Views that found none are
    taken to have sold as well as the others would have.  Products without any
    inventory row are left out, as their stock is unknown; the losses are NULL
    where no view found stock."""
    views = events.filter((F.col("event_type") == "product") & F.col("created_at").isNotNull()).select(
        viewed_product().alias("product_id"), F.col("created_at").alias("_time"), F.lit(True).alias("_view"),
        F.lit(0).alias("_change")).filter(F.col("product_id").isNotNull())
    # A unit sold before it was stocked was never on the shelf.
    units = inventory.filter(F.col("sold_at").isNull() | (F.col("sold_at") > F.col("created_at")))
    moves = units.select("product_id", F.explode(F.array(
        F.struct(F.col("created_at").alias("_time"), F.lit(1).alias("_change")),
        F.struct(F.col("sold_at").alias("_time"), F.lit(-1).alias("_change")))).alias("_move")).select(
        "product_id", "_move._time", F.lit(False).alias("_view"), "_move._change").filter(F.col("_time").isNotNull())
    # Changes of the same instant come before the view.
    stock = running_sum(views.unionByName(moves), "product_id", "_time", ["_view"], "_change", "_stock").filter("_view")
    seen = stock.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("_stock") <= 0).alias("views_out_of_stock"))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_units"), sum_micros("sale_price").alias("_micros"))
    units_sold = F.coalesce("_units", F.lit(0).cast("long"))
    found = F.col("views") - F.col("views_out_of_stock")

    def lost(total) -> F.Column:
        return F.try_divide(F.col("views_out_of_stock") * total, found.cast("double"))

    return (seen.join(inventory.select("product_id").distinct(), "product_id").join(sold, "product_id", "left")
            .select("product_id", "views", "views_out_of_stock", units_sold.alias("units_sold"),
                    lost(units_sold).alias("lost_units"),
                    lost(F.coalesce(micros_to_dollars("_micros"), F.lit(0.0))).alias("lost_revenue")))


def cost_periods(inventory: DataFrame) -> DataFrame:
    """Periods of equal cost per product, from the costs at which its units were
    stocked: ``product_id``, ``cost``, ``valid_from``, ``valid_to`` and ``_first``
    (the product's first period).

    Of units stocked at the same time the one with the highest id counts."""
    stocked = inventory.filter(F.col("cost").isNotNull()).groupBy("product_id", F.col("created_at").alias("valid_from")).agg(
        F.max_by("cost", "inventory_item_id").alias("cost"))
    changes = last_known(stocked, "product_id", "valid_from", [], "cost", "_before", upto=-1).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("cost")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return changes.select("product_id", "cost", "valid_from", following.alias("valid_to"), F.col("_before").isNull().alias("_first"))


def product_cost_history(inventory: DataFrame, items: DataFrame) -> DataFrame:
    """What each product cost over time, with the units sold in each period and
    their margin at the cost then in force.

    Sales before a product's first period count in it; products without a known
    cost are left out."""
    periods = cost_periods(inventory)
    begins = periods.select("product_id", F.col("valid_from").alias("_time"), F.lit(False).alias("_sale"),
                            F.struct("valid_from", "cost").alias("_period"))
    sales = items.select("product_id", F.col("created_at").alias("_time"), F.lit(True).alias("_sale"), "sale_price")
    # A period that begins with the sale counts.
    dated = last_known(begins.unionByName(sales, allowMissingColumns=True), "product_id", "_time", ["_sale"], "_period", "_at").filter("_sale")
    totals = dated.groupBy("product_id", F.col("_at.valid_from").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("_units"), F.count("sale_price").alias("_priced"), sum_micros("sale_price").alias("_micros"))
    early = totals.filter("valid_from is null").select(
        "product_id", F.lit(True).alias("_first"), *[F.col(c).alias(f"_early{c}") for c in ("_units", "_priced", "_micros")])
    joined = periods.join(totals, ["product_id", "valid_from"], "left").join(early, ["product_id", "_first"], "left")

    def total(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0).cast("long")) + F.coalesce(f"_early{name}", F.lit(0).cast("long"))

    return joined.select(
        "product_id", "cost", "valid_from", "valid_to", total("_units").alias("units_sold"),
        micros_to_dollars(total("_micros")).alias("revenue"),
        micros_to_dollars(total("_micros") - total("_priced") * money_micros("cost")).alias("margin"))
