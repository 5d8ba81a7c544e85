"""Walks of the storage tree: parents, all ancestors, roots, loops and subtree stock.

The tree is stored as parent links and may hold dangling parents and loops.
The walk advances every node's path one parent per step with one join against
the parent links; it stops a path when the parent is NULL, missing, or a node
the path already reached. Each step is checkpointed, so the plan does not grow
with the depth and a lost executor recomputes one step, not the whole walk.
Storage trees are shallow (site, zone, aisle, bin), so the number of steps is
the depth of the deepest chain, not the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut
from shipwise.sources.tables import Warehouse

WALK_COLUMNS = ["node_id", "ancestor_id", "depth"]


def storage_unit_lineage(wh: Warehouse) -> DataFrame:
    """Parent and grandparent (ids and names) of every stock-holding storage unit."""
    units = wh.wh_storage_unit
    parents = units.select(F.col("id").alias("parent_id"), F.col("name").alias("parent_name"),
                           F.col("parent_storage_unit_id").alias("grandparent_id"))
    grandparents = units.select(F.col("id").alias("grandparent_id"), F.col("name").alias("grandparent_name"))
    return (
        units.where(F.col("inventory_summary_id").isNotNull())
        .select("id", "inventory_summary_id", F.col("parent_storage_unit_id").alias("parent_id"))
        .join(parents, "parent_id", "left")
        .join(grandparents, "grandparent_id", "left")
        .select("id", "inventory_summary_id", "parent_id", "parent_name", "grandparent_id", "grandparent_name")
    )


def _walk(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(ancestry rows, end of each walk).

    Ancestry rows are (node_id, ancestor_id, depth). The end of each walk is
    (node_id, last_id, depth, stop) with stop one of `root` (the last node has
    a NULL parent), `dangling` (its parent id names no node) or `loop` (its
    parent is a node already reached; `closes` tells whether that node is the
    start itself).
    """
    nodes = wh.wh_storage_unit.select(F.col("id"), F.col("parent_storage_unit_id").alias("parent"))
    # one row per node: its parent, and whether that parent exists as a node
    links = cut(
        nodes.join(nodes.select(F.col("id").alias("parent"), F.lit(True).alias("_exists")), "parent", "left")
        .select("id", "parent", F.coalesce("_exists", F.lit(False)).alias("parent_exists"))
    )
    frontier = links.select(
        F.col("id").alias("node_id"), F.col("id").alias("last_id"), F.lit(0).alias("depth"),
        F.array(F.col("id")).alias("path"),
    )
    ancestry_steps: list[DataFrame] = []
    ends: list[DataFrame] = []
    while True:
        step = frontier.join(
            links.select(F.col("id").alias("last_id"), "parent", "parent_exists"), "last_id"
        )
        stop = (
            F.when(F.col("parent").isNull(), F.lit("root"))
            .when(~F.col("parent_exists"), F.lit("dangling"))
            .when(F.array_contains("path", F.col("parent")), F.lit("loop"))
        )
        step = cut(step.withColumn("stop", stop))
        ends.append(step.where(F.col("stop").isNotNull()).select(
            "node_id", "last_id", "depth", "stop", (F.col("parent") == F.col("node_id")).alias("closes")
        ))
        advancing = step.where(F.col("stop").isNull())
        if advancing.isEmpty():
            break
        reached = advancing.select(
            "node_id", F.col("parent").alias("last_id"), (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array(F.col("parent"))).alias("path"),
        )
        ancestry_steps.append(reached.select("node_id", F.col("last_id").alias("ancestor_id"), "depth"))
        # `reached` reads the checkpointed step, so the next step's plan stays one step deep
        frontier = reached
    spark = wh.spark
    ancestry = spark.createDataFrame([], "node_id bigint, ancestor_id bigint, depth int")
    for s in ancestry_steps:
        ancestry = ancestry.unionByName(s)
    end = ends[0]
    for e in ends[1:]:
        end = end.unionByName(e)
    return ancestry, end


def storage_unit_ancestry(wh: Warehouse) -> DataFrame:
    """Every ancestor of every storage node with its depth, stopping at loops."""
    return _walk(wh)[0].select(WALK_COLUMNS)


def storage_unit_root(wh: Warehouse) -> DataFrame:
    """The top node each storage node hangs under, or whether its chain dangles or loops."""
    _, end = _walk(wh)
    names = wh.wh_storage_unit.select(F.col("id").alias("last_id"), F.col("name").alias("_name"))
    status = F.when(F.col("stop") == "root", "rooted").otherwise(F.col("stop"))
    rooted = F.col("stop") == "root"
    return end.join(names, "last_id", "left").select(
        "node_id",
        status.alias("status"),
        F.when(rooted, F.col("last_id")).alias("root_id"),
        F.when(rooted, F.col("_name")).alias("root_name"),
        F.col("depth").cast("int").alias("depth"),
    )


def storage_loops(wh: Warehouse) -> DataFrame:
    """Storage nodes whose parent chain returns to themselves, with the loop length."""
    _, end = _walk(wh)
    return end.where((F.col("stop") == "loop") & F.col("closes")).select(
        "node_id", (F.col("depth") + 1).cast("int").alias("loop_length")
    )


def stock_rollup_by_node(wh: Warehouse, ancestry: DataFrame | None = None) -> DataFrame:
    """Distinct stock rows and their units beneath every storage node, over its whole subtree.

    A node high in the tree holds many leaves; the distinct (node, stock row)
    pairs and the per-node sums are both partial aggregates, so a busy node is
    combined in every task before its rows meet.
    """
    ancestry = ancestry if ancestry is not None else storage_unit_ancestry(wh)
    stock = wh.inventory_summary.select(F.col("id").alias("inventory_summary_id"), "quantity")
    leaves = (
        wh.wh_storage_unit.where(F.col("inventory_summary_id").isNotNull())
        .select(F.col("id").alias("node_id"), "inventory_summary_id")
        .join(stock, "inventory_summary_id")
    )
    under = (
        leaves.join(ancestry.select("node_id", "ancestor_id"), "node_id")
        .select(F.col("ancestor_id").alias("node_id"), "inventory_summary_id", "quantity")
        .distinct()
    )
    return under.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("stock_rows"), F.sum("quantity").alias("units")
    )
