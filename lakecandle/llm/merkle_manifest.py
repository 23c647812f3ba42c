"""A Merkle manifest of a dataset: one root hash, and for each document the way from it to the root.

The documents of a source, in the order of their ids, are the leaves of a tree in which 16
consecutive nodes have one parent. The roots of the sources, in the order of their names, are the
leaves of another such tree, whose root stands for the whole dataset.

A block of 4096 aligned nodes keeps each of its levels as one string of fixed-width hexadecimal
digests. Parents are hashes of substrings, and a node's siblings are the substrings on either
side of it. The roots of the blocks are nodes of the next level and are treated in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.sources.tables import stage_to

#: Levels within a block of 16**3 nodes; a digest takes 64 characters, a run of 16 takes 1024.
_BLOCK, _LEVELS = 4096, 3

_PARENTS = "cast(array_join(transform(sequence(0, (length({0}) - 1) div 1024), r -> sha2(substring({0}, cast(r * 1024 + 1 as int), 1024), 256)), '') as binary)"
#: Left and right siblings, level by level, of the node that has number ``i`` in its block.
_SIBLINGS = """transform(levels, (level, k) -> struct(
    substring(level, shiftright({i}, 4 * k) div 16 * 1024 + 1, shiftright({i}, 4 * k) % 16 * 64) as left,
    substring(level, shiftright({i}, 4 * k) * 64 + 65, (15 - shiftright({i}, 4 * k) % 16) * 64) as right))"""
_PROOF = "sha2(aggregate({path}, cast('' as binary), (all, s) -> concat(all, s.left, s.right)), 256)"
_FOLDED = "aggregate({path}, {leaf}, (node, s) -> sha2(concat(s.left, cast(node as binary), s.right), 256))"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """Hexadecimal SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _same(names: Sequence[str]) -> Column:
    return F.expr(" and ".join(["true", *[f"a.`{n}` <=> b.`{n}`" for n in names]]))


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the group's ``total``.

    Rows are dealt to ranges of (group, order), so that a group may span many tasks. What is
    written is numbered: a range that is computed again can't differ from its first version.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    ranged, _ = stage_to(rows.sparkSession, rows.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()))
    counts = ranged.groupBy(*group, "range").agg(F.count("*").alias("size"))
    whole = Window.partitionBy(*group)
    counts = counts.select(*group, "range", (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("before"), F.sum("size").over(whole).alias("total"))
    place = F.row_number().over(Window.partitionBy(*group, "range").orderBy(*keys)) - 1
    return (ranged.withColumn("place", place).alias("a").join(counts.alias("b"), _same([*group, "range"]))
            .select("a.*", (F.col("before") + F.col("place")).alias("position"), "total").drop("range", "place"))


def _blocks(nodes: DataFrame, tree: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """One row for each block of ``nodes(*tree, position, total, node, *kept)``: its members, its levels and its top node."""
    members = F.array_sort(F.collect_list(F.struct("position", "node", *kept)))
    level = F.expr("cast(array_join(transform(members, m -> m.node), '') as binary)")
    blocks = nodes.groupBy(*tree, "total", F.floor(F.col("position") / _BLOCK).alias("block")).agg(members.alias("members")).withColumn("l0", level)
    # A tree of one block ends where one node is left; blocks of larger trees have all levels.
    for k in range(_LEVELS):
        blocks = blocks.withColumn(f"l{k + 1}", F.when(F.col("total") > 16**k, F.expr(_PARENTS.format(f"l{k}"))))
    levels = F.filter(F.array(*[F.when(F.col(f"l{k + 1}").isNotNull(), F.col(f"l{k}")) for k in range(_LEVELS)]), lambda x: x.isNotNull())
    return (blocks.withColumn("levels", levels).withColumn("top", F.coalesce(*[F.col(f"l{k}") for k in range(_LEVELS, -1, -1)]).cast("string"))
            .drop(*[f"l{k}" for k in range(_LEVELS + 1)]))


def _roots(blocks: DataFrame, tree: Sequence[str]) -> DataFrame:
    """``*tree, block, root, above``: the root over each block, and its siblings on the way there."""
    most = blocks.agg(F.max("total")).first()[0] or 0
    if most <= _BLOCK:
        return blocks.select(*tree, "block", F.col("top").alias("root"), F.expr("filter(transform(levels, x -> struct(x as left, x as right)), x -> false)").alias("above"))
    parents = blocks.select(*tree, F.col("block").alias("position"), F.ceil(F.col("total") / _BLOCK).alias("total"), F.col("top").alias("node"))
    return _paths(parents, tree).withColumnRenamed("position", "block").withColumnRenamed("path", "above").drop("node")


def _paths(nodes: DataFrame, tree: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """``*tree, position, node, *kept, root, path`` for each node, where ``path`` has its siblings level by level."""
    blocks, _ = stage_to(nodes.sparkSession, _blocks(nodes, tree, kept))
    path = F.concat(F.expr(_SIBLINGS.format(i=f"cast(m.position % {_BLOCK} as int)")), F.col("above"))
    return (blocks.alias("a").join(_roots(blocks, tree).alias("b"), _same([*tree, "block"]))
            .select("a.*", "root", "above").withColumn("m", F.explode("members"))
            .select(*tree, "m.position", "m.node", *[f"m.{k}" for k in kept], "root", path.alias("path")))


def merkle_manifest(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                    received: Mapping[str, str] | None = None) -> DataFrame:
    """``id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every document.

    ``leaf`` hashes the ``columns``, ``subroot`` stands for the source and ``root`` for the whole
    table. ``proof_sha256`` hashes all siblings from the leaf to the root. ``received`` maps columns
    to those that hold their values as they arrived at the other end: ``folded_root`` is computed
    from these values and the siblings, and ``verified`` tells whether it equals the root.

    Documents ascend by id, null first, and those with the same id by leaf; repeated rows are leaves
    of their own. Sources ascend by their UTF-8 bytes, null first. An empty table gives no rows.
    """
    spark = documents.sparkSession
    arrived = [F.col((received or {}).get(c, c)) for c in columns]
    changed = F.lit(False)
    for name, value in zip(columns, arrived, strict=True):
        changed = changed | ~F.col(name).eqNullSafe(value)
    own = leaf_hash([F.col(c) for c in columns])
    leaves = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), own.alias("node"), F.when(changed, leaf_hash(arrived)).alias("arrived"))
    leaves, _ = stage_to(spark, leaves)

    blocks, _ = stage_to(spark, _blocks(numbered(leaves, ["source"], ["id", "node"]), ["source"], ["id", "arrived"]))
    over, _ = stage_to(spark, _roots(blocks, ["source"]).withColumnRenamed("root", "subroot"))
    sources = over.where("block = 0").select("source", F.col("subroot").alias("node"))
    top = _paths(numbered(sources, [], ["source"]), [], ["source"]).select("source", "root", F.col("path").alias("last"))
    # A few kilobytes for each block: the siblings above it, which all of its documents share.
    over = over.alias("a").join(top.alias("b"), _same(["source"])).select("a.source", "block", "subroot", "root", F.concat("above", "last").alias("above"))

    siblings = f"concat({_SIBLINGS.format(i='i')}, above)"
    rows = F.expr(f"""transform(members, (m, i) -> struct(m.id as id, m.node as leaf,
        {_PROOF.format(path=siblings)} as proof_sha256, {_FOLDED.format(path=siblings, leaf='coalesce(m.arrived, m.node)')} as folded_root))""")
    return (blocks.alias("a").join(over.alias("b"), _same(["source", "block"])).select("members", "levels", "subroot", "root", "above")
            .select("subroot", "root", F.explode(rows).alias("d"))
            .select(F.col("d.id").alias(id_col), "d.leaf", "subroot", "root", "d.proof_sha256", "d.folded_root", (F.col("d.folded_root") == F.col("root")).alias("verified")))
