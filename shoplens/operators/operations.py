"""Returns, deliveries, stock age and movement, regions and baskets.

Exports repeat some rows in full.  Where a figure must not count copies, the
columns it needs are made distinct together with the row's id first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import micros_to_dollars, money_micros, r2, sum_micros, total_micros
from shoplens.functions.timeutil import elapsed_micros, utc_date
from shoplens.operators.finance import EXCLUDED_SALES_STATUSES

MICROS_PER_HOUR = 3_600_000_000.0

#: Highest age in days of each stock age bucket; older units are in the last one.
AGE_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]
OLDEST_BUCKET = "over 365"


def _month(column: str | Column) -> Column:
    return F.trunc(utc_date(column), "month")


def refund_impact(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, orders and revenue lost to returns per return day and product.

    An item's return time is its own or else its order's; items with neither
    are no returns, whatever their status."""
    units = items.select("order_item_id", "order_id", "product_id", "sale_price", "returned_at").distinct()
    returned_orders = orders.filter(F.col("returned_at").isNotNull()).groupBy("order_id").agg(
        F.max("returned_at").alias("_order_returned_at"))
    returned = units.join(returned_orders, "order_id", "left").withColumn(
        "_returned_at", F.coalesce("returned_at", "_order_returned_at")).filter(F.col("_returned_at").isNotNull())
    return returned.groupBy(utc_date("_returned_at").alias("return_date"), "product_id").agg(
        F.count(F.lit(1)).alias("units_returned"),
        F.count_distinct("order_id").alias("orders_affected"),
        micros_to_dollars(sum_micros("sale_price")).alias("revenue_lost"),
    )


def delivery_lead_times(items: DataFrame, centers: DataFrame) -> DataFrame:
    """Mean hours from order to shipment and from shipment to delivery, per
    distribution center and month of the item.

    ``centers`` has ``product_id`` and ``distribution_center_id``; a product
    listed under several centers counts in each.  Times are summed per product
    before the join, so a best seller is a few rows there."""
    wait = elapsed_micros("created_at", "shipped_at").cast("decimal(20,0)")
    travel = elapsed_micros("shipped_at", "delivered_at").cast("decimal(20,0)")
    per_product = (
        items.select("order_item_id", "product_id", "created_at", "shipped_at", "delivered_at").distinct()
        .groupBy("product_id", _month("created_at").alias("month")).agg(
            F.count(F.lit(1)).alias("_items"), F.count("shipped_at").alias("_shipped"),
            F.count(travel).alias("_delivered"), F.sum(wait).alias("_wait"), F.sum(travel).alias("_travel")))
    known = centers.filter(F.col("distribution_center_id").isNotNull()).distinct()
    hours = lambda total, count: F.try_divide(F.sum(total).cast("double"), F.sum(count)) / MICROS_PER_HOUR
    return per_product.join(known, "product_id").groupBy("distribution_center_id", "month").agg(
        F.sum("_items").alias("items"), F.sum("_shipped").alias("shipped_items"),
        F.sum("_delivered").alias("delivered_items"),
        hours("_wait", "_shipped").alias("avg_hours_to_ship"),
        hours("_travel", "_delivered").alias("avg_hours_to_deliver"),
    )


def stock_ageing(inventory: DataFrame, as_of) -> DataFrame:
    """Unsold units per category and age bucket, with their value at cost.

    Units stocked after ``as_of`` are in the youngest bucket; units without a
    stocking time have a NULL bucket."""
    age = F.date_diff(F.lit(str(as_of)).cast("date"), utc_date("created_at"))
    bucket = F.when(F.col("_age").isNull(), F.lit(None).cast("string"))
    for oldest, name in AGE_BUCKETS:
        bucket = bucket.when(F.col("_age") <= oldest, name)
    return (
        inventory.filter(F.col("sold_at").isNull()).withColumn("_age", age.cast("long"))
        .groupBy("product_category", bucket.otherwise(OLDEST_BUCKET).alias("age_bucket")).agg(
            F.count(F.lit(1)).alias("units"), F.avg("_age").alias("avg_age_days"),
            F.max("_age").alias("oldest_age_days"),
            F.coalesce(micros_to_dollars(sum_micros("cost")), F.lit(0.0)).alias("stock_cost"))
    )


def stock_movement(inventory: DataFrame) -> DataFrame:
    """Opening, received, sold and closing units per month and category.

    Every category has a row for every month from the first to the last in
    which any unit moved.  Units sold before they were received lower the stock
    until they arrive."""
    cost = F.coalesce(total_micros("cost"), F.lit(0).cast("decimal(28,0)"))
    moves = F.explode(F.array(
        F.struct(_month("created_at").alias("month"), F.lit(1).alias("received"), F.lit(0).alias("sold"),
                 cost.alias("cost")),
        F.struct(_month("sold_at").alias("month"), F.lit(0).alias("received"), F.lit(1).alias("sold"),
                 (-cost).cast("decimal(28,0)").alias("cost"))))
    flow = inventory.select("product_category", moves.alias("_move")).groupBy(
        "product_category", F.col("_move.month").alias("month")).agg(
        F.sum("_move.received").alias("received_units"), F.sum("_move.sold").alias("sold_units"),
        F.sum("_move.cost").alias("_cost"))
    # One row per category and month from here on.
    first, last = flow.agg(F.min("month")).scalar(), flow.agg(F.max("month")).scalar()
    grid = flow.select(F.col("product_category").alias("_category")).distinct().select(
        "_category", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("_month"))
    here = F.col("product_category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month"))
    so_far = Window.partitionBy("_category").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast("long")
    received, sold = F.coalesce("received_units", none), F.coalesce("sold_units", none)
    closing = F.sum(received - sold).over(so_far)
    return grid.join(flow, here, "left").select(
        F.col("_month").alias("month"), F.col("_category").alias("product_category"),
        (closing - received + sold).alias("opening_units"),
        received.alias("received_units"), sold.alias("sold_units"), closing.alias("closing_units"),
        r2(micros_to_dollars(F.coalesce(F.sum("_cost").over(so_far), F.lit(0)))).alias("closing_cost"),
    )


def reconcile_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Why item revenue and profit-and-loss revenue differ, month by month.

    ``pnl_revenue`` is ``item_revenue`` less the items without an order, without
    an order status, cancelled and returned, plus what repeated order rows add.
    ``clean_revenue`` counts every kept item once."""
    kept = F.col("status").isNotNull() & ~F.col("status").isin(*EXCLUDED_SALES_STATUSES)
    per_order = orders.groupBy("order_id").agg(
        F.count_if(kept).alias("_kept"), F.max("status").alias("_status"), F.lit(True).alias("_known"))
    # Copies of an item row are counted, not dropped: both kinds of sum need them.
    rows = items.groupBy("order_item_id", "order_id", "created_at", "sale_price").agg(
        F.count(F.lit(1)).alias("_copies")).join(per_order, "order_id", "left")
    once = total_micros("sale_price")
    price = once * F.col("_copies")
    dropped = F.col("_known") & (F.col("_kept") == 0)

    def total(amount: Column, when: Column | None = None) -> Column:
        chosen = amount if when is None else F.when(when, amount)
        return micros_to_dollars(F.coalesce(F.sum(chosen.cast("decimal(28,0)")), F.lit(0)))

    return rows.groupBy(_month("created_at").alias("month")).agg(
        total(price).alias("item_revenue"),
        total(price, F.col("_known").isNull()).alias("no_order"),
        total(price, dropped & F.col("_status").isNull()).alias("no_status"),
        total(price, dropped & (F.col("_status") == "Cancelled")).alias("cancelled"),
        total(price, dropped & (F.col("_status") == "Returned")).alias("returned"),
        total(price * (F.col("_kept") - 1), F.col("_kept") > 0).alias("repeated_orders"),
        total(price * F.col("_kept"), F.col("_kept") > 0).alias("pnl_revenue"),
        total(once, F.col("_kept") > 0).alias("clean_revenue"),
    )


def revenue_by_region(items: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, orders, units and revenue per state, per country and in total.

    Items without a known user have no country and state; ``level`` tells them
    from subtotals."""
    baskets = items.select("order_item_id", "order_id", "user_id", "sale_price").distinct().groupBy(
        "user_id", "order_id").agg(F.count(F.lit(1)).alias("_units"), F.sum(money_micros("sale_price")).alias("_revenue"))
    placed = baskets.join(users.select("user_id", "country", "state").distinct(), "user_id", "left")
    level = (F.when(F.grouping_id() == 0, "state").when(F.grouping_id() == 1, "country").otherwise("total"))
    place = [F.col("country"), F.col("state")]
    return placed.groupingSets([place, place[:1], []], *place).agg(
        level.alias("level"), F.count_distinct("user_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"), F.sum("_units").alias("units"),
        micros_to_dollars(F.sum(F.col("_revenue").cast("decimal(28,0)"))).alias("revenue"),
    ).select("level", "country", "state", "customers", "orders", "units", "revenue")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift: how much more
    often they are bought together than by chance."""
    contents = items.filter(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = contents.agg(F.count_distinct("order_id")).scalar()
    sold = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    pairs = (
        contents.withColumnRenamed("product_id", "product_a")
        .join(contents.withColumnRenamed("product_id", "product_b"), "order_id")
        .filter("product_a < product_b").groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * orders
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )
