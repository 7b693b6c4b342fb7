"""What visitors did: their paths through the shop, the carts they left, and how
far they came within some days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import r2
from shoplens.functions.timeutil import utc_date
from shoplens.operators.reports import viewed_product
from shoplens.operators.sessions import session_id_of, session_key


def session_path_top(sessions: DataFrame, metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent paths of event types, for converting and for
    other sessions of signed-in users.

    A type that repeats the one before it is left out of the path; a session
    without types has an empty path."""
    in_order = Window.partitionBy("user_id", "session_id").orderBy("event_time", "event_id")
    steps = sessions.filter(F.col("session_id").isNotNull() & F.col("event_type").isNotNull()).withColumn(
        "_before", F.lag("event_type").over(in_order)).filter(~F.col("event_type").eqNullSafe(F.col("_before")))
    step = F.struct("event_time", "event_id", "event_type")
    paths = steps.groupBy("user_id", "session_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(step)), lambda s: s["event_type"]), " > ").alias("path"))
    counted = (
        metrics.filter(F.col("session_id").isNotNull()).select("session_id", "is_converting_session")
        .join(paths, "session_id", "left")
        .groupBy(F.col("is_converting_session").alias("converting"), F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    totals = counted.groupBy("converting").agg(F.sum("sessions").alias("_all"))
    ranking = Window.partitionBy("converting").orderBy(F.col("sessions").desc(), "path")
    # Spark keeps the first k rows of each task before the shuffle.
    top = counted.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= k)
    return top.join(totals, "converting").select(
        "converting", F.col("rank").cast("int").alias("rank"), "path", "sessions",
        r2(F.col("sessions") / F.col("_all") * 100.0).alias("share_pct"))


def _next_orders(carts: DataFrame, items: DataFrame) -> DataFrame:
    """``carts`` with ``next_order_time``, the user's first order after
    ``cart_time``.

    Carts and orders are lined up within each user's day; later days are looked
    up in one row per user and day, so a busy user is never one task."""
    ordered = items.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", F.col("created_at").alias("_time"), F.lit(True).alias("_is_order")).distinct()
    line = carts.withColumns({"_time": F.col("cart_time"), "_is_order": F.lit(False)}).unionByName(
        ordered, allowMissingColumns=True).withColumn("_day", utc_date("_time"))
    order_time = F.when(F.col("_is_order"), F.col("_time"))
    # Latest first, and carts before orders of the same instant: the rows so
    # far then hold exactly the later orders.
    same_day = Window.partitionBy("user_id", "_day").orderBy(F.col("_time").desc(), "_is_order").rowsBetween(
        Window.unboundedPreceding, 0)
    later_days = Window.partitionBy("user_id").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = line.filter(F.col("_day").isNotNull()).groupBy("user_id", "_day").agg(
        F.min(order_time).alias("_first")).select("user_id", "_day", F.min("_first").over(later_days).alias("_later"))
    found = line.withColumn("_same", F.min(order_time).over(same_day)).filter(~F.col("_is_order"))
    return found.join(days, ["user_id", "_day"], "left").select(
        *carts.columns, F.coalesce("_same", "_later").alias("next_order_time"))


def abandoned_carts(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """Sessions of signed-in users whose last cart event has no purchase after
    it, with the product last viewed before it and the user's next order."""
    at = F.struct("event_time", "event_id")
    earlier = Window.partitionBy("user_id", "_snum").orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, 0)
    is_cart = F.col("event_type") == "cart"
    ends = (
        session_key(sessions).filter(F.col("user_id").isNotNull())
        .filter(F.col("event_type").isin("cart", "purchase", "product"))
        .withColumn("_viewed", F.last(viewed_product(), ignorenulls=True).over(earlier))
        .groupBy("user_id", "_snum").agg(
            F.max(F.when(is_cart, at)).alias("_cart"),
            F.max(F.when(F.col("event_type") == "purchase", at)).alias("_purchase"),
            F.max_by("_viewed", F.when(is_cart, at)).alias("last_product_id"))
    )
    left = ends.filter(F.col("_cart").isNotNull() & ~F.coalesce(F.col("_purchase") > F.col("_cart"), F.lit(False)))
    carts = left.select(session_id_of(F.col("user_id"), F.col("_snum")).alias("session_id"), "user_id",
                        F.col("_cart.event_time").alias("cart_time"), "last_product_id")
    return _next_orders(carts, items)


def ordered_funnel(events: DataFrame, days: int = 7) -> DataFrame:
    """Per month, how many visitors who viewed a product went on to the cart and
    from there to a purchase, in this order and within ``days`` of the view.

    Each user's timeline is cut into stretches of ``days``.  Carts and purchases
    also count in the stretch before theirs, so every view finds all that can
    follow it in time, and no user is one task."""
    length = days * 86_400_000_000
    kind, at = F.col("event_type"), F.unix_micros("created_at")
    stretch = F.floor(at / length)
    steps = events.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & kind.isin("product", "cart", "purchase")).select(
        "user_id", "created_at", "id", "event_type", at.alias("_at"), (kind == "product").alias("_viewed"),
        F.explode(F.when(kind == "product", F.array(stretch)).otherwise(F.array(stretch - 1, stretch))).alias("_stretch"))
    # Latest first: the rows before a row are those that come after it in time.
    later = Window.partitionBy("user_id", "_stretch").orderBy(F.desc("created_at"), F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_sale", F.last(F.when(kind == "purchase", F.col("_at")), ignorenulls=True).over(later))
    next_cart = F.last(F.when(kind == "cart", F.struct("_at", "_sale")), ignorenulls=True).over(later)
    views = steps.withColumn("_cart", next_cart).filter("_viewed")

    def in_time(step: str) -> F.Column:
        return F.coalesce(F.max(F.col(step) - F.col("_at") <= length), F.lit(False))

    per_user = views.groupBy(F.trunc(utc_date("created_at"), "month").alias("month"), "user_id").agg(
        in_time("_cart._at").alias("_carted"), in_time("_cart._sale").alias("_bought"))
    counts = per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("_carted").alias("cart_users"), F.count_if("_bought").alias("buyers"))
    return counts.select("*", r2(F.col("cart_users") / F.col("viewers") * 100.0).alias("cart_pct"),
                         r2(F.col("buyers") / F.col("viewers") * 100.0).alias("purchase_pct"))
