"""Placing documents in shards with a hierarchical weighted hash tree.

A document descends from the root through regions and racks to a shard. At each node every
child draws a number from the hash of the document's key and the child's name, scaled by the
child's weight, and the best draw wins. A child's draws depend on nothing but its own name
and weight, so a change of weights moves documents only into, out of or within the subtrees
whose weights change. A shard that opens in a region of its own takes documents only into
itself, and none moves between the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.ranges import with_running_total
from cambio.sources.tables import read_table


@dataclass(frozen=True)
class Node:
    """A region or rack with its children, or a shard with its number."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        """That of a shard, or the sum of those below."""
        return sum(child.weight for child in self.children) if self.children else self.own_weight


def balanced_tree(regions: int, racks: int, shards: int) -> Node:
    """Shards of equal weight, numbered from 0: so many in a rack, racks in a region, regions."""
    numbers = iter(range(regions * racks * shards))
    return Node("root", tuple(
        Node(f"region {i}", tuple(
            Node(f"region {i} rack {j}", tuple(Node(f"shard {n}", shard=n) for n in islice(numbers, shards)))
            for j in range(racks)
        ))
        for i in range(regions)
    ))


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, which opens a rack in a region of its own."""
    leaf = Node(f"shard {shard}", shard=shard, own_weight=weight)
    region = Node(f"region of shard {shard}", (Node(f"rack of shard {shard}", (leaf,)),))
    return Node(tree.name, (*tree.children, region))


def _choice(key: Column, node: Node) -> Column:
    """The position of the child with the best draw: the least exponential, by weight."""
    if len(node.children) == 1:
        return F.lit(0)
    draws = []
    for i, child in enumerate(node.children):
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(share) / F.lit(child.weight)).alias("draw"), F.lit(i).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def with_shard(df: DataFrame, key: str, tree: Node, name: str = "shard") -> DataFrame:
    """``df`` with the number of the shard that each row's key descends to.

    Equal keys go to the same shard, and null is a key like any other. The levels are
    columns, so each draw is made once a row.
    """
    level = [tree]
    df = df.withColumn("_at", F.lit(0))
    while any(node.children for node in level):
        following, pick = [], None
        for i, node in enumerate(level):
            at = F.lit(len(following)) + (_choice(F.col(key), node) if node.children else F.lit(0))
            pick = F.when(F.col("_at") == i, at) if pick is None else pick.when(F.col("_at") == i, at)
            following += node.children or (node,)
        df = df.withColumn("_at", pick)
        level = following
    numbers = F.array(*[F.lit(leaf.shard) for leaf in level])
    return df.withColumn(name, numbers[F.col("_at")]).drop("_at")


def place_documents(docs: DataFrame, tree: Node, grown: Node, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its key, size, checksum, shard, place in the shard, and shard once grown.

    ``size`` is the text's UTF-8 bytes (none for null) and 1, ``slot`` counts a shard's rows
    from 0 without gaps, in order of the key. Repeated rows each take a place.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    )
    rows = with_shard(with_shard(rows, key, tree), key, grown, "grown_shard")
    return with_running_total(rows, "slot", [key, "text_crc32"], within="shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal weight, and where they are with a seventeenth."""
    tree = balanced_tree(regions=4, racks=2, shards=2)
    placed = place_documents(read_table(spark, tables_dir, "documents"), tree, with_new_region(tree, 16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
