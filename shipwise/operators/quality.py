"""Checks of the raw input tables before any report runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.operators.shipments import distinct_lines
from shipwise.sources.tables import TABLE_KEYS, TABLE_SCHEMAS, Warehouse

VALIDATION_RULES = ("null_key", "repeated_row", "conflicting_key")


def row_variants(df: DataFrame) -> DataFrame:
    """Each distinct row of `df` with its number of copies (`_copies`), NULLs equal."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def conflicting_keys(name: str, variants: DataFrame) -> DataFrame | None:
    """Identifying values that more than one distinct row has; None for a table without any."""
    keys = TABLE_KEYS.get(name, ())
    if not keys:
        return None
    return (
        variants.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1).drop("_variants")
    )


def _same_key(name: str) -> Column:
    return reduce(lambda a, b: a & b, [
        F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(TABLE_KEYS[name])])


def table_checks(name: str, df: DataFrame, variants: DataFrame | None = None,
                 shared: DataFrame | None = None) -> DataFrame:
    """Rows, NULL keys, repeated rows and conflicting rows of one table (3 rows).

    `variants` and `shared` may supply `row_variants(df)` and their `conflicting_keys`
    already computed.
    """
    first = df.columns[0]
    variants = variants if variants is not None else row_variants(df)
    shared = shared if shared is not None else conflicting_keys(name, variants)
    stats = variants.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_copies"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_row"),
    )
    if shared is not None:
        conflicts = variants.join(shared, _same_key(name), "left_semi").select(F.coalesce(F.sum("_copies"), F.lit(0)))
        stats = stats.withColumn("conflicting_key", conflicts.scalar())
    else:
        stats = stats.withColumn("conflicting_key", F.lit(0).cast("long"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("bad_rows")) for r in VALIDATION_RULES
    ]))
    return stats.select(F.lit(name).alias("table_name"), F.col("rows").cast("long").alias("rows"),
                        rules.alias("r")).select("table_name", "r.rule", "rows", "r.bad_rows")


def raw_table_validation(wh: Warehouse, tables=tuple(TABLE_SCHEMAS)) -> DataFrame:
    """One row per input table and rule: rows, and rows failing the rule."""
    return reduce(DataFrame.unionByName, [table_checks(t, wh[t]) for t in tables])


def split_accepted(name: str, df: DataFrame, variants: DataFrame | None = None,
                   shared: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) rows of one table.

    Quarantined rows fail null_key or conflicting_key and carry the rule name
    in `rule` (one row per failed rule and copy); accepted rows are the other
    distinct rows, one copy each. Both are told by the identifying columns alone,
    so whole rows meet only the few conflicting keys.
    """
    first = df.columns[0]
    variants = variants if variants is not None else row_variants(df)
    shared = shared if shared is not None else conflicting_keys(name, variants)
    quarantined = variants.where(F.col(first).isNull()).withColumn("rule", F.lit("null_key"))
    accepted = variants.where(F.col(first).isNotNull())
    if shared is not None:
        quarantined = quarantined.unionByName(
            variants.join(shared, _same_key(name), "left_semi").withColumn("rule", F.lit("conflicting_key")))
        accepted = accepted.join(shared, _same_key(name), "left_anti")
    expand = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return (
        accepted.drop("_copies"),
        quarantined.select(*df.columns, "rule", expand.alias("_n")).drop("_n"),
    )


# (child table, child column, parent table, parent column), in report order.
REFERENCES = (
    ("order_line", "order_id", "customer_order", "order_id"),
    ("shipment", "order_id", "customer_order", "order_id"),
    ("order_line", "shipment_id", "shipment", "shipment_id"),
    ("exporting_flags", "shipment_id", "shipment", "shipment_id"),
    ("exporting_shipments", "shipment_id", "shipment", "shipment_id"),
    ("proship_shipment_lookup", "shipment_id", "shipment", "shipment_id"),
    ("order_line", "sku", "sku", "sku"),
    ("inventory_summary", "sku", "sku", "sku"),
    ("inventory_work_queue", "sku", "sku", "sku"),
    ("wh_storage_unit", "inventory_summary_id", "inventory_summary", "id"),
    ("wh_storage_unit", "parent_storage_unit_id", "wh_storage_unit", "id"),
    ("inventory_transaction", "inventory_work_queue_id", "inventory_work_queue", "id"),
    ("inventory_transaction", "created_admin_id", "administrators", "id"),
    ("inventory_transaction", "completed_admin_id", "administrators", "id"),
)


def reference_check(wh: Warehouse, child: str, col: str, parent: str, pcol: str) -> DataFrame:
    """Child rows with a non-NULL reference, and those whose value no parent row has."""
    values = wh[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    found = wh[parent].where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("_v")).distinct().withColumn("_hit", F.lit(True))
    return values.join(found, "_v", "left").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
    ).select(F.lit(f"{child}.{col}").alias("child_column"), F.lit(f"{parent}.{pcol}").alias("parent_column"),
             "child_rows", "orphan_rows")


def referential_orphans(wh: Warehouse) -> DataFrame:
    """Per reference between tables: child rows, and those pointing at no parent row."""
    return reduce(DataFrame.unionByName, [reference_check(wh, *r) for r in REFERENCES])


def order_line_quarantine(wh: Warehouse) -> DataFrame:
    """Order lines held back, one row per line and failed rule."""
    lines = distinct_lines(wh).select("order_sku_id", "sku", "shipment_id", "quantity")
    known_sku = wh.sku.select("sku").distinct().withColumn("_sku_ok", F.lit(True))
    known_shipment = wh.shipment.select("shipment_id").distinct().withColumn("_ship_ok", F.lit(True))
    checked = lines.join(known_sku, "sku", "left").join(known_shipment, "shipment_id", "left")
    reasons = F.array(
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity")),
        F.when(F.col("_sku_ok").isNull(), F.lit("unknown_sku")),
        F.when(F.col("_ship_ok").isNull(), F.lit("unknown_shipment")),
    )
    return checked.select("order_sku_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def clean_order_lines(wh: Warehouse) -> DataFrame:
    """Distinct order lines that fail no quarantine rule."""
    held = order_line_quarantine(wh).select("order_sku_id")
    return distinct_lines(wh).join(held, "order_sku_id", "left_anti")
