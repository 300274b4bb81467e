"""A Merkle manifest: one digest vouches for every row of a dataset, and each row has a short proof.

Rows are hashed to leaves. Eight neighbours hash to their parent, and so on up
to one root per group and one over all groups. What is stored is a graph
addressed by content: records of a digest and its children. A proof is read
from those records alone. Each leaf's place, written in base eight, tells which
child to take at every record from the root down; the children not taken are
the siblings that its proof needs.

A row's proof holds 7 digests a level at most, so its size grows with the
logarithm of the dataset's. Leaves travel in blocks of ``STEP`` levels, which
share the way down to their block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.tables import numbered, store
from statpanel.session import run_folder, small_table

DIGIT = 3  # bits of a base-eight digit
FANOUT = 1 << DIGIT
STEP = 3
# A broadcast of records holds at most this many; each is about 600 bytes.
SMALL_LEVEL = 20_000

RECORD = "struct<depth:int,digest:string,children:array<string>>"
NODE = "struct<digest:string,leaves:array<{leaf}>,sides:struct<left:string,right:string>>"


@dataclass
class Manifest:
    """``root`` (None without rows), the stored ``records`` ``(depth, digest, children)``, and the stored ``blocks``
    of leaves. Groups start ``top`` levels below the root, and the deepest has ``levels`` levels."""

    root: str | None
    records: DataFrame
    blocks: DataFrame
    top: int
    levels: int


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value's UTF-8 length, a colon and the value; ``-`` for null.

    The lengths keep rows apart whose values only join to the same text.
    """
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(digests: Column) -> Column:
    return F.sha2(F.concat_ws("", digests), 256)


def _digit(place: Column, height: Column) -> Column:
    """The base-eight digit of ``place`` that tells a node's child at ``height`` levels above the leaves."""
    return F.call_function("shiftright", place, (height * DIGIT).cast("int")).bitwiseAND(FANOUT - 1).cast("int")


def _levels(count: Column) -> Column:
    """Levels above ``count`` leaves: none for one leaf."""
    powers = F.array(*[F.lit(FANOUT**k) for k in range(63 // DIGIT)])
    return F.size(F.filter(powers, lambda p: p < count))


def _runs(digests: Column) -> Column:
    """Lists of ``FANOUT`` neighbours, the last one with what is left."""
    last = F.shiftright(F.size(digests) - 1, DIGIT)
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(digests, i * FANOUT + 1, FANOUT))


def _level(depth: Column, runs: Column, digests: Column) -> Column:
    """The records of one level: a digest for every run of children."""
    return F.transform(runs, lambda children, i: F.struct(
        depth.cast("int").alias("depth"), F.get(digests, i).alias("digest"), children.alias("children")
    ))


def _gathered(tops: DataFrame, place: str, *by: Column) -> DataFrame:
    """Digests of 512 neighbours at most to a row, by ``place``."""
    block = F.shiftright(place, DIGIT * STEP).alias("block")
    ordered = F.sort_array(F.collect_list(F.struct(place, "digest")))
    return tops.groupBy(*by, block).agg(F.transform(ordered, lambda x: x["digest"]).alias("digests"))


def _grow(blocks: DataFrame, above: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Records and top digests of trees whose leaves come in blocks ``(tree, levels, block, digests)``.

    Each turn hashes ``STEP`` levels inside every block and hands its top on to
    a block of tops, so a turn shuffles a 512th of what the one before did.
    """
    records, tops = [], []
    for low in range(0, max(most, 1), STEP):
        rows = blocks.withColumn("_0", F.col("digests"))
        found = []
        for k in range(1, STEP + 1):
            below, here = F.col(f"_{k - 1}"), F.col("levels") >= low + k
            rows = rows.withColumn(f"_r{k}", F.when(here, _runs(below)))
            rows = rows.withColumn(f"_{k}", F.when(here, F.transform(f"_r{k}", _digest)).otherwise(below))
            level = _level(F.col("levels") - (low + k) + above, F.col(f"_r{k}"), F.col(f"_{k}"))
            found.append(F.when(here, level).otherwise(F.array().cast(f"array<{RECORD}>")))
        built = store(rows.select(
            "tree", "levels", "block", F.get(f"_{STEP}", 0).alias("digest"), F.flatten(F.array(*found)).alias("records")
        ), "manifest-level")
        records.append(built.select(F.inline("records")))
        tops.append(built.where(F.col("levels") <= low + STEP).select("tree", "digest"))
        blocks = _gathered(built.where(F.col("levels") > low + STEP), "block", F.col("tree"), F.col("levels"))
    return records, reduce(DataFrame.union, tops)


def build(leaves: DataFrame, key: str, group: str, digest: str = "digest") -> Manifest:
    """Builds and stores the manifest of ``leaves``, which carry any further columns along.

    Within a ``group`` leaves stand by ``key``; groups stand in their own order.
    Null comes first in both. Rows that share a key are told apart by their
    digest, so their order never changes the root. Without rows there is no root.
    """
    spark = leaves.sparkSession
    rows = leaves.select(F.struct("*").alias("row"))
    group_, key_, digest_ = (F.col(f"row.`{c}`") for c in (group, key, digest))
    placed = numbered(rows, group_.asc_nulls_first(), key_.asc_nulls_first(), digest_.asc())
    sizes = placed.groupBy(group_.alias("_group")).agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"))
    groups = numbered(sizes, F.col("_first").asc()).withColumnRenamed("position", "tree")
    groups = store(groups.withColumn("levels", _levels(F.col("_n"))), "manifest-groups")
    count, levels = groups.agg(F.count(F.lit(1)), F.max("levels")).first()
    top = next(k for k in range(63) if FANOUT**k >= count)

    placed = placed.join(small_table(groups), group_.eqNullSafe(F.col("_group")))
    leaf = F.struct((F.col("position") - F.col("_first")).alias("rank"), digest_.alias("digest"), "row")
    block = F.shiftright(F.col("position") - F.col("_first"), DIGIT * STEP).alias("block")
    blocks = store(
        placed.select("tree", "levels", block, leaf.alias("leaf")).groupBy("tree", "levels", "block").agg(
            F.sort_array(F.collect_list(F.struct("leaf.rank", "leaf"))).alias("leaves")
        ).select("tree", "levels", "block", F.transform("leaves", lambda x: x["leaf"]).alias("leaves")),
        "manifest-leaves",
    )
    digests = F.transform("leaves", lambda x: x["digest"])
    records, subroots = _grow(blocks.select("tree", "levels", "block", digests.alias("digests")), top, levels or 0)
    over = _gathered(subroots, "tree", F.lit(0).alias("_all"), F.lit(top).alias("levels")).withColumnRenamed("_all", "tree")
    upper, roots = _grow(over, 0, top)
    root = roots.first()
    path = _write_records(reduce(DataFrame.union, records + upper))
    stored = spark.read.schema("digest string, children array<string>, depth int").parquet(path)
    return Manifest(root and root["digest"], stored, blocks, top, levels or 0)


def _write_records(records: DataFrame) -> str:
    """Stores each record once; a folder per depth lets the way down read one level at a time."""
    path = run_folder(records.sparkSession, "manifest-records")
    distinct = records.dropDuplicates(["depth", "digest"]).select("digest", "children", "depth")
    distinct.hint("rebalance", "depth").write.partitionBy("depth").parquet(path)
    return path


def prove(manifest: Manifest) -> DataFrame:
    """``(row, digest, group_root, path)`` for every leaf of the manifest.

    ``path`` leads from the leaf to the root: at each level the digests of its
    siblings, joined, to its ``left`` and to its ``right``. Requests go down
    together while they share their digits. Records of the upper levels, which
    all requests meet, are few and broadcast.
    """
    blocks = manifest.blocks
    leaf = blocks.schema["leaves"].dataType.elementType.simpleString()
    node = NODE.format(leaf=leaf)
    rows = blocks.select(
        "tree", "levels", "leaves", F.lit(manifest.root).alias("digest"), F.lit(None).cast("string").alias("group_root"),
        F.array().cast("array<struct<left:string,right:string>>").alias("path"),
    )
    for depth in range(manifest.top + manifest.levels + 1):
        if depth == manifest.top:
            rows = rows.withColumn("group_root", F.col("digest"))
        if depth == manifest.top + manifest.levels:
            break
        level = manifest.records.where(F.col("depth") == depth).select(F.col("digest").alias("_at"), "children")
        met = rows.join(small_table(level, SMALL_LEVEL), F.col("digest") == F.col("_at"), "left")

        def child(place: Column, leaves: Column) -> Column:
            at = place + 1
            return F.struct(
                F.get("children", place).alias("digest"), leaves.alias("leaves"),
                F.struct(
                    F.concat_ws("", F.slice("children", 1, place)).alias("left"),
                    F.concat_ws("", F.slice("children", at + 1, FANOUT)).alias("right"),
                ).alias("sides"),
            )

        if depth < manifest.top:
            height, place = F.lit(manifest.top - 1 - depth), F.col("tree")
            chosen = F.array(child(_digit(place, height), F.col("leaves")))
        else:
            height = F.col("levels") + (manifest.top - 1 - depth)
            together = child(_digit(F.get("leaves", 0)["rank"], height), F.col("leaves"))
            apart = F.transform(
                F.array_distinct(F.transform("leaves", lambda x: _digit(x["rank"], height))),
                lambda i: child(i, F.filter("leaves", lambda x: _digit(x["rank"], height) == i)),
            )
            chosen = F.when(height >= STEP, F.array(together)).otherwise(apart)
        arrived = F.array(F.struct("digest", "leaves", F.lit(None).alias("sides"))).cast(f"array<{node}>")
        nodes = F.when(F.col("_at").isNull(), arrived).otherwise(chosen.cast(f"array<{node}>"))
        rows = met.select("tree", "levels", "group_root", "path", F.inline(nodes)).select(
            "tree", "levels", "leaves", "digest", "group_root",
            F.when(F.col("sides").isNull(), F.col("path")).otherwise(F.array_append("path", F.col("sides"))).alias("path"),
        )
    return rows.select(F.inline("leaves"), "group_root", F.reverse("path").alias("path")).drop("rank")


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up, left to right."""
    return _digest(F.transform(path, lambda s: F.concat(s["left"], s["right"])))


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf with this digest and these siblings would have."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def audit(rows: DataFrame, columns: Sequence[str], key: str, group: str, now: dict[str, str] | None = None) -> DataFrame:
    """Proves every row and tells whether its present values still lead to the manifest's root.

    The manifest covers ``columns``. ``now`` maps those that may have changed
    since to the columns that hold their present values. Returns ``(key, leaf,
    subroot, root, path, folded_root, verified)``. Null and empty values differ.
    Repeated rows each have their own proof; a table without rows has none.
    """
    later = [F.col(f"`{(now or {}).get(c, c)}`") for c in columns]
    leaves = rows.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"),
        row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"), row_digest(later).alias("present"),
    )
    manifest = build(store(leaves, "manifest-rows"), "key", "group")
    proved = prove(manifest).select(
        F.col("row.key").alias("key"), F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"),
        F.lit(manifest.root).alias("root"), "path", fold(F.col("row.present"), F.col("path")).alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
