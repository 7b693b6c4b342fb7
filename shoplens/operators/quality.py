"""Data-quality assertions on the staged shop tables.

Each ``check_*`` returns the violating rows (or values); an empty result
passes.  ``quality_report`` evaluates every rule of the project in a single
Spark job and returns one row per rule with its failure count, and
``quarantine_order_items`` splits order items into clean and quarantined
rows with the names of the rules they break.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import spread_key
from shoplens.sources.schemas import ORDER_STATUSES


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen in more than one row, with counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` of ``parent``.

    An anti join: repeated parent keys do not multiply rows.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return (
        child.filter(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is false; NULL passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~pred)


def check_unique_keys(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated keys of the three keyed tables: (table, column, value, count)."""
    parts = [
        ("shop_orders", "order_id", orders),
        ("order_items", "order_item_id", items),
        ("products", "product_id", products),
    ]
    return reduce(DataFrame.unionByName, [
        check_unique(df, col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("value").cast("long").alias("value"), "occurrences")
        for table, col, df in parts
    ])


@dataclass(frozen=True)
class Rule:
    """One assertion: the staged table and column it covers and its kind."""

    table: str
    column: str
    rule: str
    expression: str | None = None
    parent: tuple[str, str] | None = None
    values: tuple[str, ...] | None = None


#: The project's 21 assertions on staged tables (table names are raw names).
PROJECT_RULES: list[Rule] = [
    Rule("shop_orders", "order_id", "unique"),
    Rule("shop_orders", "order_id", "not_null"),
    Rule("shop_orders", "user_id", "not_null"),
    Rule("shop_orders", "user_id", "relationships", parent=("shop_users", "user_id")),
    Rule("shop_orders", "status", "accepted_values", values=ORDER_STATUSES),
    Rule("shop_orders", "created_at", "not_null"),
    Rule("order_items", "order_item_id", "unique"),
    Rule("order_items", "order_item_id", "not_null"),
    Rule("order_items", "order_id", "not_null"),
    Rule("order_items", "order_id", "relationships", parent=("shop_orders", "order_id")),
    Rule("order_items", "sale_price", "not_null"),
    Rule("order_items", "sale_price", "expression", expression="sale_price >= 0"),
    Rule("marketing_spend", "date", "not_null"),
    Rule("marketing_spend", "campaign_id", "not_null"),
    Rule("marketing_spend", "spend", "not_null"),
    Rule("marketing_spend", "spend", "expression", expression="spend >= 0"),
    Rule("marketing_spend", "clicks", "expression", expression="clicks >= 0"),
    Rule("products", "product_id", "unique"),
    Rule("products", "product_id", "not_null"),
    Rule("products", "cost", "expression", expression="cost >= 0"),
    Rule("products", "retail_price", "expression", expression="retail_price >= 0"),
]


def quality_report(tables: dict[str, DataFrame], rules: list[Rule] = PROJECT_RULES) -> DataFrame:
    """One row per rule: table_name, column_name, rule, failures, passed.

    Row-level rules (not_null, expression) of a table are counted together
    in a single aggregate over that table; unique, relationships and
    accepted_values each reduce to one count.  All counts are unioned into
    one frame, so the whole report is a single Spark job.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Rule]]] = {}
    for idx, rule in enumerate(rules):
        by_table.setdefault(rule.table, []).append((idx, rule))

    def labelled(rule: Rule, failures: Column) -> list[Column]:
        return [F.lit(rule.table).alias("table_name"),
                F.lit(rule.column).alias("column_name"), F.lit(rule.rule).alias("rule"),
                failures.cast("long").alias("failures")]

    for table, table_rules in by_table.items():
        df = tables[table]
        row_rules = [(i, r) for i, r in table_rules if r.rule in ("not_null", "expression")]
        if row_rules:
            counts = df.agg(*[
                (F.count_if(F.col(r.column).isNull()) if r.rule == "not_null"
                 else F.count_if(~F.expr(r.expression))).alias(f"_r{i}")
                for i, r in row_rules
            ])
            # One row per rule out of the one row of counts: the table is read once.
            parts.append(counts.select(F.inline(F.array(*[
                F.struct(*labelled(r, F.col(f"_r{i}"))) for i, r in row_rules]))))
        for i, r in table_rules:
            if r.rule == "unique":
                failed = check_unique(df, r.column).agg(F.count(F.lit(1)).alias("_n"))
            elif r.rule == "relationships":
                parent_table, parent_col = r.parent
                failed = check_relationship(df, r.column, tables[parent_table], parent_col) \
                    .agg(F.count(F.lit(1)).alias("_n"))
            elif r.rule == "accepted_values":
                failed = check_accepted_values(df, r.column, r.values).agg(F.count(F.lit(1)).alias("_n"))
            else:
                continue
            parts.append(failed.select(*labelled(r, F.col("_n"))))

    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "table_name", "column_name", "rule", "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def with_failed_rules(table: str, rows: DataFrame, tables: dict[str, DataFrame],
                      rules: list[Rule] = PROJECT_RULES) -> DataFrame:
    """``rows`` of ``table`` with ``failed_rules``, the rules each row breaks as
    ``<column>_<rule>``.

    All rows sharing a non-NULL value break its unique rule; a parent counts as
    present if ``tables`` holds it, whatever rules it breaks itself."""
    columns, failed = rows.columns, []
    for i, r in enumerate(rule for rule in rules if rule.table == table):
        value = F.col(r.column)
        if r.rule in ("unique", "relationships"):
            if r.rule == "unique":
                keys = check_unique(rows.select(*columns), r.column).select("value")
            else:
                keys = tables[r.parent[0]].select(F.col(r.parent[1]).alias("value")).filter("value is not null").distinct()
            keys = keys.select(F.col("value").alias(f"_key{i}"))
            rows = rows.join(keys, value == F.col(f"_key{i}"), "left")
            listed = F.col(f"_key{i}").isNotNull()
            broken = listed if r.rule == "unique" else value.isNotNull() & ~listed
        elif r.rule == "not_null":
            broken = value.isNull()
        elif r.rule == "accepted_values":
            broken = ~value.isin(*r.values)
        else:
            broken = ~F.expr(r.expression)
        failed.append(F.when(broken, f"{r.column}_{r.rule}"))
    none = F.array().cast("array<string>")
    return rows.select(*columns, (F.array_compact(F.array(*failed)) if failed else none).alias("failed_rules"))


#: Names of the order-item rules used by ``quarantine_order_items``.
ITEM_RULES = (
    "order_item_id_not_null", "order_id_not_null", "order_id_relationships",
    "sale_price_not_null", "sale_price_non_negative", "order_item_id_unique",
)

ITEM_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id", "status",
    "created_at", "shipped_at", "delivered_at", "returned_at", "sale_price",
]


def quarantine_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every staged order item with ``failed_rules``: the names of the rules it
    breaks (empty for clean rows).

    The unique rule keeps one copy of an exactly repeated row and fails the
    other copies; when differing rows share an id, all of them fail.  Every
    input row appears once, so clean plus quarantined rows add up to the input.
    """
    known_orders = orders.filter(F.col("order_id").isNotNull()).groupBy(
        F.col("order_id").alias("_okey")).agg(F.lit(True).alias("_has_order"),
                                              F.lit(True).alias("_order_exists"))
    # Items without an order id join on a flagged stand-in key that matches
    # nothing, so they do not all hash into the partition of NULL.
    with_parent = items.withColumns({
        "_has_order": F.col("order_id").isNotNull(),
        "_okey": spread_key("order_id", "long", *ITEM_COLUMNS),
    }).join(known_orders, ["_okey", "_has_order"], "left").drop("_okey", "_has_order")

    row = F.struct(*ITEM_COLUMNS)
    same_id = Window.partitionBy("order_item_id")
    copies = Window.partitionBy("order_item_id").orderBy(*ITEM_COLUMNS)
    # Anonymous ids (NULL) are never duplicates of each other; keeping them
    # out of the id window also keeps a large NULL group out of one task.
    keyed = with_parent.filter(F.col("order_item_id").isNotNull()).withColumns({
        "_differs": ~F.min(row).over(same_id).eqNullSafe(F.max(row).over(same_id)),
        "_copy": F.row_number().over(copies),
    })
    unkeyed = with_parent.filter(F.col("order_item_id").isNull()).withColumns({
        "_differs": F.lit(False), "_copy": F.lit(1),
    })
    checked = keyed.unionByName(unkeyed)
    failures = F.array_compact(F.array(
        F.when(F.col("order_item_id").isNull(), F.lit(ITEM_RULES[0])),
        F.when(F.col("order_id").isNull(), F.lit(ITEM_RULES[1])),
        F.when(F.col("order_id").isNotNull() & F.col("_order_exists").isNull(), F.lit(ITEM_RULES[2])),
        F.when(F.col("sale_price").isNull(), F.lit(ITEM_RULES[3])),
        F.when(F.col("sale_price") < 0, F.lit(ITEM_RULES[4])),
        F.when(F.col("_differs") | (F.col("_copy") > 1), F.lit(ITEM_RULES[5])),
    ))
    return checked.select(*ITEM_COLUMNS, failures.alias("failed_rules"))


__all__ = [
    "ITEM_COLUMNS",
    "ITEM_RULES",
    "PROJECT_RULES",
    "Rule",
    "check_accepted_values",
    "check_expression",
    "check_not_null",
    "check_relationship",
    "check_unique",
    "check_unique_keys",
    "quality_report",
    "quarantine_order_items",
    "with_failed_rules",
]
