"""Accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import micros_to_dollars, sum_micros
from shoplens.operators.components import connected_components
from shoplens.sources.sinks import stored


def _plain(text: str | Column) -> Column:
    return F.lower(F.trim(text))


def _name_links(people: DataFrame) -> DataFrame:
    """Links between people of one postal code whose names are one character
    apart.  ``people`` has one row per ``_postal`` and ``_name``, with an ``id``.

    Two names differ in one replaced character if they are equal without the
    character at one place, and in an added one if one equals the other without
    some character.  So names are grouped by what is left of them, and no two are
    compared.  Within a group all hang on one."""
    places = F.sequence(F.lit(1), F.length("_name"))
    shorter = F.transform(places, lambda i: F.struct(
        i.alias("_at"), F.concat(F.substring("_name", F.lit(1), i - 1), F.substring("_name", i + 1, F.length("_name"))).alias("_rest")))
    cut = people.filter(F.length("_name") > 0).select("_postal", "id", F.explode(shorter).alias("_cut")).select("_postal", "id", "_cut.*")
    replaced = cut.groupBy("_postal", "_at", "_rest").agg(F.min("id").alias("b"), F.collect_set("id").alias("_ids")).filter(
        F.size("_ids") > 1).select(F.explode("_ids").alias("a"), "b")
    added = cut.join(people.select("_postal", F.col("_name").alias("_rest"), F.col("id").alias("b")), ["_postal", "_rest"]).select(
        F.col("id").alias("a"), "b")
    return replaced.union(added)


def account_links(users: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all accounts with equal e-mails, or with
    equal postal codes and names that differ in one character at most.

    Case, blanks at either end and the number of blanks within names do not
    count.  NULL and empty e-mails, and names or postal codes that are NULL, match
    nothing."""
    full = F.concat("first_name", F.lit(" "), "last_name")
    accounts = stored(users.filter(F.col("id").isNotNull()).select(
        "id", _plain("email").alias("_email"), _plain("postal_code").alias("_postal"),
        _plain(F.regexp_replace(full, " +", " ")).alias("_name")).distinct(), "accounts")
    links = None
    for keys, some in ((["_email"], accounts.filter("_email <> ''")), (["_postal", "_name"], accounts.dropna(subset=["_postal", "_name"]))):
        people = some.groupBy(*keys).agg(F.min("id").alias("b"), F.count("*").alias("_n"))
        same = some.join(people.filter("_n > 1"), keys).select(F.col("id").alias("a"), "b")
        links = same if links is None else links.union(same)
    return links.union(_name_links(people.select("_postal", "_name", F.col("b").alias("id"))))


def match_customers(users: DataFrame, items: DataFrame) -> DataFrame:
    """Every account with its customer, the smallest id among the accounts that
    match it directly or through others, and what the customer bought with all of
    them.  ``users`` are raw user rows, with postal codes."""
    roots = connected_components(account_links(users))
    accounts = users.filter(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    customers = stored(accounts.join(roots, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("root", "user_id").alias("customer_id")), "customers")
    # One row per order first, so that a busy account is small.
    orders = items.groupBy("user_id", "order_id").agg(sum_micros("sale_price").alias("_micros"))
    bought = orders.join(customers, "user_id").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("_orders"), F.sum("_micros").alias("_micros"))
    people = customers.groupBy("customer_id").agg(F.count("*").alias("accounts")).join(bought, "customer_id", "left")
    return customers.join(people, "customer_id").select(
        "user_id", "customer_id", "accounts", F.coalesce("_orders", F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce(micros_to_dollars("_micros"), F.lit(0.0)).alias("lifetime_value"))
