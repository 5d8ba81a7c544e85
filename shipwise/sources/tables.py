"""Declared schemas of the input tables and a checked loader.

Every table is read with its declared schema: a missing column fails the run
instead of turning silently into NULLs, and a column stored with another but
castable type is cast once at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A StructType from `name type, name type, ...` with the types used here."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind.lower()], True))
    return T.StructType(fields)


TABLE_SCHEMAS: dict[str, T.StructType] = {
    name: schema_of(ddl)
    for name, ddl in {
        "customer_order": "order_id bigint, date_created timestamp_ntz, is_cancelled int, "
        "is_hold int, is_temp_hold int, order_source string, external_ref string",
        "shipment": "shipment_id bigint, order_id bigint, authorized timestamp_ntz, "
        "imported_date timestamp_ntz, shipped_date timestamp_ntz, is_backorder int, "
        "is_drop_ship int, is_cancelled int, is_hold int, is_temp_hold int, "
        "updated_at timestamp_ntz",
        "order_line": "order_sku_id bigint, order_id bigint, shipment_id bigint, sku bigint, "
        "quantity bigint, created_at timestamp_ntz",
        "exporting_flags": "shipment_id bigint, priority_code string, work_type_id bigint, "
        "work_type string, is_gb int, flagged_at timestamp_ntz",
        "exporting_shipments": "shipment_id bigint, requeue int, requeue_processed int, "
        "attempted_at timestamp_ntz",
        "proship_shipment_lookup": "shipment_id bigint, requested_ship_method string, "
        "expected_delivery_date timestamp_ntz, expected_send_date timestamp_ntz, "
        "expected_days_in_transit int, quoted_at timestamp_ntz",
        "sku": "sku bigint, sze string, color string, title string, inventory bigint, "
        "is_bits int, is_drop_ship int, reno_enable int, sls_max_3_day bigint",
        "administrators": "id bigint, username string, role string, is_active int",
        "inventory_summary": "id bigint, sku bigint, quantity bigint, location_type_id int, "
        "loc_max_units bigint, container_key string",
        "wh_storage_unit": "id bigint, inventory_summary_id bigint, "
        "parent_storage_unit_id bigint, name string, loc1 string",
        "inventory_work_queue": "id bigint, container_key string, sku bigint, quantity bigint, "
        "work_type_id bigint, end_location string, started_date timestamp_ntz, "
        "completed_date timestamp_ntz, cancelled_date timestamp_ntz",
        "inventory_transaction": "id bigint, inventory_work_queue_id bigint, "
        "created_admin_id bigint, completed_admin_id bigint, created_at timestamp_ntz, "
        "loaded_at timestamp_ntz",
    }.items()
}

# Columns that identify a row of each table, used by the validation report.
# Tables without an identifying key map to an empty tuple.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "customer_order": ("order_id",),
    "shipment": ("shipment_id", "updated_at"),
    "order_line": ("order_sku_id",),
    "exporting_flags": (),
    "exporting_shipments": (),
    "proship_shipment_lookup": (),
    "sku": ("sku",),
    "administrators": ("id",),
    "inventory_summary": ("id",),
    "wh_storage_unit": ("id",),
    "inventory_work_queue": ("id",),
    "inventory_transaction": ("id",),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores one with an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of `df` in declared order, casting where needed."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        have = actual[f.name]
        if have == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(have, T.StructType | T.ArrayType | T.MapType | T.BinaryType):
            raise SchemaMismatch(f"{table}.{f.name}: stored as {have.simpleString()}")
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from `root` and check it against its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), TABLE_SCHEMAS[name], name)


class Warehouse:
    """The input tables of one data folder, each read lazily with a checked schema.

    `wh.shipment` or `wh["shipment"]` gives the DataFrame; a table is read (its
    footer checked) the first time it is named and reused afterwards, so one plan
    that names a table twice scans it through the same relation.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._derived: dict[object, DataFrame] = {}

    def derived(self, key, build) -> DataFrame:
        """A frame derived from the tables, built once per warehouse and key.

        Operators that need the same intermediate (the current shipment state,
        the distinct lines, the queue) get the same DataFrame, so one plan holds
        one copy of that subtree and Spark computes its shuffle once.
        """
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    @classmethod
    def from_frames(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "Warehouse":
        """A warehouse over DataFrames already in hand, conformed to the declared schemas."""
        return cls(spark, "", {n: conform(df, TABLE_SCHEMAS[n], n) for n, df in tables.items()})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in TABLE_SCHEMAS:
                raise KeyError(name)
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]
