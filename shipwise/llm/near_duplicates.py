"""Near-duplicate documents by a chosen-path similarity join on five-word shingles.

Documents of equal shingle sets are joined first and go on as one set. Each run then hangs
the sets into a tree: a set follows those of its shingles whose hash, mixed with the path
so far, falls below 1 / (0.8 x its size), so that two sets of similarity 0.8 share a path
on average, while others soon part. Small buckets are compared by brute force, larger ones
follow further paths. Runs with other hashes are added until a pair at the threshold is
found with the target probability.

Near copies share their paths at every depth, so thousands of them never part. They gather
around a middle instead, the shingles that most of them hold. Jaccard distance obeys the
triangle inequality: sets within half the allowed distance of the middle are all linked with
each other, and with none beyond one and a half times of it. Neither is compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut, cut_step
from shipwise.llm.components import connected_components
from shipwise.llm.text import whole_text, words


@dataclass(frozen=True)
class JoinSettings:
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    small_bucket: int = 500
    max_depth: int = 3
    block: int = 1000
    further_paths: int = 3

    @property
    def runs(self) -> int:
        """Runs after which a pair at the threshold is missed with 1 - `recall` at most."""
        # a pair at the threshold shares one path a run on average, and none with chance 1 / e
        return max(1, math.ceil(-math.log(1 - self.recall)))


def shingle_sets(documents: DataFrame, size: int = 5) -> DataFrame:
    """doc_id, the distinct shingle hashes of its whole text, and a key equal for equal sets.

    A text of fewer than `size` words has one shingle, of all its words; texts without
    words are left out.
    """
    df = documents.select("doc_id", words(whole_text()).alias("words")).where(F.size("words") > 0)
    hashed = F.transform("words", lambda _, i: F.hash(*(F.get(F.col("words"), i + k) for k in range(size))))
    df = df.select("doc_id", F.array_distinct(
        F.slice(hashed, 1, F.greatest(F.size("words") - (size - 1), F.lit(1)))).alias("shingles"))
    ordered = F.sort_array("shingles")
    return df.select("doc_id", "shingles", F.struct(
        F.xxhash64(ordered).alias("h"), F.hash(ordered).alias("g"), F.size("shingles").alias("n")).alias("key"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def follow_paths(sets: DataFrame, similarity: float, seeds: list[int]) -> DataFrame:
    """`paths`, where each row goes on from its `path`, in place of `path` and `shingles`.

    The paths of all seeds stand in one array; the other columns, all longs, stay.
    """
    rest = [c for c in sets.columns if c not in ("path", "shingles")]

    def choose(batches: Iterator) -> Iterator:
        import pyarrow as pa

        # a thousand rows at a time, to keep the arrays of hashes small
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            lists = batch.column("shingles")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            tokens = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            own = np.repeat(np.arange(len(sizes)), sizes)
            limit = (2.0**64 / (similarity * np.maximum(sizes, 2)))[own]
            paths = batch.column("path").to_numpy(zero_copy_only=False).view(np.uint64)
            base = tokens + _mixed(paths)[own]
            rows, found = [], []
            for seed in seeds:
                hashed = _mixed(base + _mixed(np.array([seed], np.uint64)))
                taken = (hashed < limit) | (sizes[own] == 1)
                rows.append(own[taken])
                found.append(_mixed(hashed[taken] + np.uint64(1)).view(np.int64))
            row = np.concatenate(rows)
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(sizes)))).astype(np.int32)
            chosen = pa.array(np.concatenate(found)[np.argsort(row, kind="stable")])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.ListArray.from_arrays(pa.array(ends), chosen)], [*rest, "paths"])

    schema = ", ".join(f"{c} long" for c in rest) + ", paths array<long>"
    return sets.select(*rest, "path", "shingles").mapInArrow(choose, schema)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of the given sets have at least this Jaccard similarity, as a matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    _, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row = np.repeat(np.arange(n), sizes)
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = min(4096, int(shared.sum()))
    for first in range(0, int(shared.sum()), max(width, 1)):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    either = sizes[:, None] + sizes[None, :] - common
    out = common >= similarity * either - 1e-4
    np.fill_diagonal(out, False)
    return out


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the least row it is connected with."""
    root = np.arange(len(links))
    while True:
        least = np.where(links, root[None, :], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _zones(groups: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Large groups (`group`, `id`, `members`) with `copies`, `shingles` and `zone` of each set.

    Zone 0 lies within half the allowed distance of the group's middle, zone 2 beyond one
    and a half times of it. Any middle gives right zones; that of some 16 sets serves well.
    """
    some = cut_step(groups.where(F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / 16)) == 0).select("group", "id"))
    held = sets.join(some, "id").groupBy("group").agg(
        F.count("*").cast("int").alias("n"), F.sort_array(F.flatten(F.collect_list("shingles"))).alias("held"))
    most = F.filter("held", lambda x, i: x == F.get("held", i + F.floor(F.col("n") / 2).cast("int")))
    middles = cut_step(held.select("group", F.array_distinct(most).alias("middle")))

    middle = F.coalesce("middle", F.array().cast("array<int>"))
    both = F.size(F.array_intersect("shingles", middle))
    distance = 1 - both / (F.size("shingles") + F.size(middle) - both)
    allowed = 1 - settings.similarity
    zone = F.when(distance <= 0.5 * allowed - 1e-6, 0).when(distance <= 1.5 * allowed + 1e-6, 1).otherwise(2)
    return sets.join(groups, "id").join(middles, "group", "left").select(
        "group", "id", "copies", "shingles", zone.cast("long").alias("zone"))


def _measured(zoned: DataFrame) -> DataFrame:
    """The sets of large groups with how many sets each zone of their group holds."""
    inner = F.col("zone") == 0
    counts = zoned.groupBy("group").agg(
        *(F.count_if(F.col("zone") == i).alias(f"zone{i}") for i in range(3)),
        F.min(F.when(inner, F.col("id"))).alias("root"), F.sum(F.when(inner, F.col("copies"))).alias("inner_copies"))
    return zoned.join(counts, "group").select(
        "group", "id", "zone", "zone0", "zone1", "zone2", "root", (F.col("inner_copies") - F.col("copies")).alias("links"))


def _unmeasured(groups: DataFrame) -> DataFrame:
    """Small groups in the columns of `_measured`: all their sets are compared."""
    none = F.lit(0).cast("long")
    return groups.select(
        "group", "id", F.lit(1).cast("long").alias("zone"), none.alias("zone0"), F.col("members").alias("zone1"),
        none.alias("zone2"), F.lit(None).cast("long").alias("root"), none.alias("links"))


def compare_groups(groups: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare the sets of each group, given with their zones.

    Gives for every set that has a link its id, a linked `root` and `links`, the copies
    of the sets linked with it. Sets of zone 0 are linked with each other as they are; all
    other pairs but those of zones 0 and 2 are compared. Zones of more than one block are
    dealt out as pairs of blocks, so `id` may come several times, with links to add up.
    """
    sure = groups.where("zone = 0 and zone0 > 1").select("id", "root", "links")
    blocks = [F.ceil(F.col(f"zone{i}") / settings.block).cast("int") for i in range(3)]
    ends = [F.lit(0), blocks[0], blocks[0] + blocks[1], blocks[0] + blocks[1] + blocks[2]]

    def by_zone(*values: Column) -> Column:
        return F.when(F.col("zone") == 0, values[0]).when(F.col("zone") == 1, values[1]).otherwise(values[2])

    rows = groups.select(
        "group", "id", (by_zone(*ends[:3]) + F.pmod(F.xxhash64("id"), by_zone(*blocks)).cast("int")).alias("block"),
        by_zone(ends[1], ends[0], ends[1]).alias("first"), by_zone(ends[2], ends[3], ends[3]).alias("end"))
    rows = rows.where("first < end").join(sets, "id")
    rows = rows.withColumn("other", F.explode(F.sequence(F.col("first"), F.col("end") - 1)))
    rows = rows.select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "copies", "shingles")

    def compared(block: list, ids: list, copies: list, sets: list) -> list[tuple[int, int, int]]:
        if len(ids) == 2:
            both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
            if both < settings.similarity * (len(sets[0]) + len(sets[1]) - both) - 1e-4:
                return []
            root = min(ids)
            return [(ids[0], root, copies[1]), (ids[1], root, copies[0])]
        links = linked(sets, settings.similarity)
        if len(set(block)) > 1:  # pairs within a block are compared where it meets itself
            side = np.array(block)
            links &= side[:, None] != side[None, :]
        order = np.argsort(ids, kind="stable")
        root = _roots(links[np.ix_(order, order)])
        total = links @ np.array(copies, dtype=np.float64)
        return [(ids[i], ids[order[root[k]]], int(total[i])) for k, i in enumerate(order) if links[i].any()]

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def tabled(found: list) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "root", "links"])

        key, held = None, ([], [], [], [])
        for batch in batches:
            found = []
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            rest = [batch.column(i).to_pylist() for i in (3, 4, 5)]
            lists = batch.column(6)
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy()).tolist()
            for i, k in enumerate(keys):
                if k != key:
                    if len(held[1]) > 1:
                        found += compared(*held)
                    key, held = k, ([], [], [], [])
                for into, column in zip(held, rest, strict=False):
                    into.append(column[i])
                held[3].append(flat[ends[i - 1] if i else 0 : ends[i]].copy())
            yield tabled(found)
        if len(held[1]) > 1:
            yield tabled(compared(*held))

    keys = ["group", "low", "high"]
    rows = rows.repartition(*keys).sortWithinPartitions(*keys)
    return sure.union(rows.mapInArrow(compare, "id long, root long, links long"))


def _counted(rows: DataFrame) -> DataFrame:
    """id, path and members of the buckets that gather more than one set.

    Runs often gather the same few sets again; one such bucket is enough.
    """
    rows = rows.distinct()
    sizes = rows.groupBy("path").agg(
        F.count("*").alias("members"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
    sizes = sizes.where("members > 1").groupBy("members", "who").agg(F.min("path").alias("path"))
    return cut(rows.join(sizes.select("path", "members"), "path"))


def _split_large(buckets: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """The small buckets, and what large ones come down to, as groups to compare.

    The sets near the middle of a large bucket are one group. If more than a block of sets lie
    farther off, all but the innermost go on along further paths, where those that are alike
    meet. Buckets that are still large at the greatest depth are compared whole.
    """
    small = F.col("members") <= settings.small_bucket
    buckets = buckets.withColumnRenamed("path", "group")
    done = _unmeasured(buckets.where(small))
    for depth in range(1, settings.max_depth + 1):
        large = cut_step(buckets.where(~small))
        if large.isEmpty():
            break
        zoned = _zones(large, sets, settings)
        if depth == settings.max_depth:
            return done.union(_measured(cut(zoned.drop("shingles"))))
        seeds = [100 * depth + i for i in range(settings.further_paths)]
        zoned = cut(follow_paths(zoned.withColumn("path", F.col("group")), settings.similarity, seeds))
        groups = cut(_measured(zoned.drop("paths")))
        # a block of far sets costs less to compare than further paths for all the others
        parted = F.col("zone2") > settings.block
        done = done.union(groups.where(~parted | (F.col("zone") < 2)).withColumn(
            "zone2", F.when(parted, 0).otherwise(F.col("zone2")).cast("long")))
        onward = zoned.join(groups.where(parted & (F.col("zone") > 0)).select("group", "id"), ["group", "id"], "left_semi")
        buckets = _counted(onward.select("id", F.explode("paths").alias("path"))).withColumnRenamed("path", "group")
        done = done.union(_unmeasured(buckets.where(small)))
    return done


def _whole_classes(classes: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Every class as one group to compare."""
    sizes = classes.groupBy("component").agg(F.count("*").alias("members"))
    groups = classes.join(sizes, "component").select(
        F.col("component").alias("group"), F.col("node").alias("id"), "members")
    small = F.col("members") <= settings.block
    large = cut_step(groups.where(~small))
    done = _unmeasured(groups.where(small))
    if large.isEmpty():
        return done
    return done.union(_measured(cut(_zones(large, sets, settings).drop("shingles"))))


def near_duplicate_classes(documents: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """doc_id, class_id and n_links of every row of `documents`.

    Documents are linked when their whole texts' five-word shingles have a Jaccard
    similarity of 0.8 or more; classes are what links connect, named by their least
    doc_id; `n_links` counts the other documents linked with this one, copies included.
    NULL texts and texts without words have no links and are classes of their own.
    Repeated rows are copies of each other; where rows share a doc_id but not the text, one
    of the texts stands for all. Other columns are ignored.
    """
    shingled = shingle_sets(documents, settings.shingle_words)
    # shingles outweigh all else, so they are made again below instead of kept for all rows
    start = shingled.select("doc_id", "key.h", F.col("key.g").cast("long").alias("g"),
                            F.col("key.n").cast("long").alias("n"),
                            F.lit(0).cast("long").alias("path"), "shingles")
    first = cut(follow_paths(start, settings.similarity, list(range(1, settings.runs + 1))))
    alike = first.groupBy("h", "g", "n").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    members = cut(first.join(alike, ["h", "g", "n"]).select(
        "doc_id", "id", "copies", F.when(F.col("doc_id") == F.col("id"), F.col("paths")).alias("paths")))
    buckets = _counted(members.select("id", F.explode("paths").alias("path")))

    gathered = buckets.select("id").distinct().join(
        members.where("doc_id = id").groupBy("id").agg(F.max("copies").alias("copies")), "id")
    sets = cut(shingled.select("doc_id", "shingles").join(gathered, F.col("doc_id") == F.col("id")).select(
        "id", "copies", "shingles").dropDuplicates(["id"]))
    edges = compare_groups(_split_large(buckets, sets, settings), sets, settings).select(
        F.col("id").alias("a"), F.col("root").alias("b"))
    classes = cut(connected_components(edges))

    links = compare_groups(_whole_classes(classes, sets, settings), sets, settings).groupBy("id").agg(
        F.sum("links").alias("links"))
    found = classes.join(links, F.col("node") == F.col("id"), "left").select("node", "component", "links")
    own = members.join(found, F.col("id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    wordless = documents.select("doc_id", F.size(words(whole_text())).alias("n")).where("n = 0").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return own.union(wordless)


def one_of_each_class(documents: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """`documents` with one row left of every class: that of the least doc_id.

    Rows without a doc_id can't be told apart by it and stay, but for repeated ones.
    """
    classes = near_duplicate_classes(documents, settings)
    # rows without a doc_id match none of these and stay
    own = classes.groupBy(F.col("doc_id").alias("_other")).agg(F.max(F.col("doc_id") == F.col("class_id")).alias("own"))
    others = own.where("not own").select("_other")
    rows = documents.select("doc_id", "text", F.struct("*").alias("_row"))
    kept = rows.join(others, F.col("doc_id") == F.col("_other"), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select("_row.*")
