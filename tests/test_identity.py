"""Accounts of the same person against pairwise comparison.  All people are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.operators.identity import match_customers
from shoplens.plans import jobs
from shoplens.sources.readers import read_source
from tests.builders import raw, staged


def near(a, b):
    """At most one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(users, items):
    """Customer of each account by comparing all pairs."""
    def plain(text):
        return None if text is None else text.strip(" ").lower()

    rows, root = [], {}
    for u in users:
        name = None if None in (u["first_name"], u["last_name"]) else plain(re.sub(" +", " ", f"{u['first_name']} {u['last_name']}"))
        rows.append((u["id"], plain(u["email"]), plain(u["postal_code"]), name))
        root[u["id"]] = u["id"]

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (a, mail, postal, name) in enumerate(rows):
        for b, other_mail, other_postal, other_name in rows[:i]:
            if mail and mail == other_mail or None not in (postal, name, other_name) and postal == other_postal and near(name, other_name):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    groups, orders, spent = {}, {}, {}
    for i in root:
        groups.setdefault(find(i), []).append(i)
    for x in items:
        if x["user_id"] in root:
            customer = find(x["user_id"])
            orders.setdefault(customer, set()).add(x["order_id"])
            spent[customer] = spent.get(customer, 0) + (x["sale_price"] or 0)
    return {i: (find(i), len(groups[find(i)]), len(orders.get(find(i), set()) - {None}), pytest.approx(spent.get(find(i), 0.0))) for i in root}


def found(df):
    rows = df.collect()
    assert df.columns == ["user_id", "customer_id", "accounts", "total_orders", "lifetime_value"]
    assert len({r.user_id for r in rows}) == len(rows)
    return {r.user_id: tuple(r)[1:] for r in rows}


def test_random_people(spark):
    rng = random.Random(8)
    first, last = ["Ann", "Anna", "Äna", " an ", "Bo", "", "B  o", None], ["Li", "lie", "Lí", "L", " de  Lis", "De Lis"]
    users = [{"id": i, "first_name": rng.choice(first), "last_name": rng.choice(last), "postal_code": rng.choice(["1", " 1", "2", "a", "A", "3", "4", "5", None]),
              "email": rng.choice([None, "", " ", f"m{rng.randrange(60)}@x", f" M{rng.randrange(60)}@X "])} for i in range(90)]
    items = [{"id": i, "user_id": rng.choice([None, *range(100)]), "order_id": rng.choice([None, *range(50)]), "sale_price": rng.choice([None, 2.5])} for i in range(200)]
    df = match_customers(raw(spark, "shop_users", users + users[:9]), staged(spark, "order_items", items))
    result = expected(users, items)
    assert 5 < len({c for c, *_ in result.values()}) < 80
    assert found(df) == result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_samples(spark, request, folder):
    folder = request.getfixturevalue(folder)
    users = [r.asDict() for r in read_source(spark, folder, "shop_users").select("id", "first_name", "last_name", "postal_code", "email").distinct().collect()]
    items = [r.asDict() for r in jobs.stage_order_items(spark, folder).filter(F.col("user_id").isNotNull()).collect()]
    assert found(jobs.match_customers(spark, folder)) == expected(users, items)
