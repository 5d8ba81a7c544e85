"""Stock by site, product labels, and each product's position across sites and docks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.operators.docks import dock_stock
from shipwise.sources.tables import Warehouse

INVENTORY_COLUMNS = [
    "sku",
    "description",
    "master_inventory",
    "reno_transit",
    "reno_staging",
    "reno",
    "indy_transit",
    "indy_stage",
    "indy",
    "indy_putaway",
    "brooklyn_docks",
    "brooklyn",
]


def _among(df: DataFrame, skus: DataFrame | None) -> DataFrame:
    return df if skus is None else df.join(skus.select("sku"), "sku", "left_semi")


def sku_description(wh: Warehouse, skus: DataFrame | None = None) -> DataFrame:
    """Size-and-colour label and master inventory for every product.

    A colour that is an HTML space (`nbsp` in any case, or `#160`) leaves the
    size alone; otherwise the label is size, a space and colour, NULL when
    either is NULL.
    """
    color = F.col("color")
    html_space = F.upper(color).contains("NBSP") | color.contains("#160")
    description = F.when(html_space, F.col("sze")).otherwise(
        F.concat(F.col("sze"), F.lit(" "), color)
    )
    return _among(wh.sku, skus).select("sku", description.alias("description"),
                         F.col("inventory").alias("master_inventory"))


def site_stock(wh: Warehouse, cfg: ReportConfig, skus: DataFrame | None = None) -> DataFrame:
    """Units of each SKU at each configured site, over bins with a non-zero capacity.

    One scan and one aggregate: each site is a conditional sum, NULL where the
    SKU has no qualifying bin there (or only NULL quantities).
    """
    rows = _among(wh.inventory_summary, skus).where(
        F.col("sku").isNotNull()
        & F.col("loc_max_units").isNotNull()
        & (F.col("loc_max_units") != 0)
        & F.col("location_type_id").isin(cfg.site_location_types)
    )
    sums = [
        F.sum(F.when(F.col("location_type_id").isin(list(types)), F.col("quantity"))).alias(name)
        for name, types in cfg.sites
    ]
    return rows.groupBy("sku").agg(*sums)


def available_units(cfg: ReportConfig, prefix: str = "") -> F.Column:
    """Sum of the site columns with NULL counting 0."""
    return reduce(lambda a, b: a + b,
                  [F.coalesce(F.col(prefix + name), F.lit(0)) for name in cfg.site_names])


def warehouse_inventory(wh: Warehouse, cfg: ReportConfig, skus: DataFrame | None = None) -> DataFrame:
    """Each stocked product's position across all sites and docks.

    A product is kept when any site total is non-NULL or it has dock movement;
    then the nine figures are filled with 0. Products absent from the master
    table have no row. `skus` limits the work to the listed products (every
    figure is per product, so theirs are unchanged).
    """
    sites = site_stock(wh, cfg, skus)
    docks = dock_stock(wh, cfg, skus).withColumn("_moving", F.lit(True))
    stocked = reduce(lambda a, b: a | b,
                     [F.col(n).isNotNull() for n in cfg.site_names] + [F.col("_moving").isNotNull()])
    joined = (
        sku_description(wh, skus)
        .join(sites, "sku", "left")
        .join(docks, "sku", "left")
        .where(stocked)
    )
    figures = {n: F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
               for n in cfg.site_names + cfg.bucket_names}
    return joined.select(
        *[figures.get(c, F.col(c)) for c in INVENTORY_COLUMNS
          if c in figures or c in ("sku", "description", "master_inventory")]
    )
