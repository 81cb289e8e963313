"""Merkle manifest of a dataset: a digest of every row, one root for all, and a witness that ties each row to it.

Rows are appended in order to one tree per group, and the groups' roots to a
tree above.  Each task appends an aligned block of nodes: a stack holds the open
subtrees with the partial witnesses of their nodes, and whenever a sibling is
completed, it is added to the witnesses on the other side.  Block roots are
appended as the nodes of further blocks until one root is left, so no tree is
ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysift.llm.storage import stored
from citysift.operators.ordering import rank_within_groups

#: Nodes that one task appends as a block: 2 ** HEIGHT.
HEIGHT = 10


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text; ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def append_block(digests: Sequence[str], height: int | None) -> tuple[str, list[list[bytes | None]]]:
    """Root of the given nodes, and each node's siblings from the bottom up; null where it has none.

    Two nodes become the hash of both, a last single one its own hash.  With a
    ``height`` the root is taken that many levels up, as part of a larger tree;
    without, as soon as one node is left.
    """
    witnesses: list[list[bytes | None]] = [[] for _ in digests]
    subtrees: list[tuple[int, str, int]] = []  # height, digest and first node of each open subtree

    def close(end: int) -> None:
        """Joins the last subtree with its completed sibling, or lifts it alone if that one is lower."""
        level, right, middle = subtrees.pop()
        if subtrees and subtrees[-1][0] == level:
            _, left, begin = subtrees.pop()
            for witness in witnesses[begin:middle]:
                witness.append(bytes.fromhex(right))
            for witness in witnesses[middle:end]:
                witness.append(bytes.fromhex(left))
            joined = left + right
        else:
            for witness in witnesses[middle:end]:
                witness.append(None)
            joined, begin = right, middle
        subtrees.append((level + 1, sha256(joined.encode()).hexdigest(), begin))

    for i, digest in enumerate(digests):
        subtrees.append((0, digest, i))
        while len(subtrees) > 1 and subtrees[-1][0] == subtrees[-2][0]:
            close(i + 1)
    while len(subtrees) > 1 or (height is not None and subtrees[0][0] < height):
        close(len(digests))
    return subtrees[0][1], witnesses


def _appender(height: int):
    """Appends the blocks of a partition, whose rows are sorted by tree and position."""

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (tree, block), members in groupby(rows, key=lambda row: (row[0], row[1] >> height)):
            _, positions, digests, sizes = zip(*members)
            root, witnesses = append_block(digests, height if sizes[0] > 1 << height else None)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([tree] * len(positions), pa.int64()), pa.array(positions, pa.int64()),
                    pa.array([block] * len(positions), pa.int64()), pa.array([root] * len(positions)),
                    pa.array(witnesses, pa.list_(pa.binary())),
                ],
                ["tree", "position", "block", "root", "siblings"],
            )

    return append


def append_nodes(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Root and siblings of each node of ``nodes(tree, position, digest, size)``.

    Positions count from 0 within a tree of ``size`` nodes.  Returns tree,
    position, root (of the whole tree) and siblings (binary, from the bottom up;
    null where a node is alone).  Tasks append blocks of 2 ** ``height`` nodes.
    """
    dealt = nodes.select("tree", "position", "digest", "size", F.shiftright("position", height).alias("_block"))
    dealt = dealt.repartition("tree", "_block").sortWithinPartitions("tree", "position").drop("_block")
    shape = "tree bigint, position bigint, block bigint, root string, siblings array<binary>"
    below = stored(dealt.mapInArrow(_appender(height), shape), "witnesses")
    blocks = F.ceil(F.col("size") / (1 << height)).cast("bigint")
    further = (
        below.where(F.col("position") == F.shiftleft("block", height))
        .select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))
        .join(nodes.where("position = 0").select("tree", blocks.alias("size")), "tree")
        .where("size > 1")
    )
    if further.isEmpty():
        return below.drop("block")
    above = append_nodes(stored(further, "block-roots"), height).select(
        "tree", F.col("position").alias("block"), F.col("root").alias("_root"), F.col("siblings").alias("_above")
    )
    return below.join(above, ["tree", "block"], "left").select(
        "tree", "position", F.coalesce("_root", "root").alias("root"),
        F.when(F.col("_above").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "_above")).alias("siblings"),
    )


def _numbered(rows: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    return rank_within_groups(rows, groups, order, "position").withColumn("position", F.col("position") - 1)


def build_manifest(rows: DataFrame, group: str = "lang", key: str = "doc_id", digest: str = "leaf", height: int = HEIGHT) -> DataFrame:
    """Adds to each row its place in the manifest of ``rows`` and what is needed to check it.

    Each value of ``group`` has a tree of its rows by ascending ``key``; the trees'
    roots, by ascending group (null first, texts by their UTF-8 bytes), make the
    tree above.  Ties of the key are ordered by digest, so equal data give equal
    roots however they are partitioned.  Rows with a null key come first.

    Adds position, siblings and subroot for the row's own tree, group_position and
    group_siblings for the tree above, and root.  Columns so named are replaced.
    An empty table has an empty manifest.
    """
    added = ["position", "siblings", "subroot", "group_position", "group_siblings", "root", "tree", "size"]
    rows = rows.drop(*added)
    numbered = stored(_numbered(rows, [group], [F.col(key).asc_nulls_first(), F.col(digest)]), "manifest-rows")
    trees = numbered.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("size"))
    trees = stored(_numbered(trees, [], [F.col("_group").asc_nulls_first()]).withColumnRenamed("position", "tree"), "trees")
    own = F.broadcast(trees) if trees.count() < 100_000 else trees
    placed = numbered.join(own, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")

    lower = append_nodes(placed.select("tree", "position", F.col(digest).alias("digest"), "size"), height)
    subroots = stored(lower.where("position = 0").select("tree", "root"), "subroots")
    n_trees = F.lit(subroots.count()).cast("bigint")
    upper = append_nodes(
        subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"), F.col("root").alias("digest"), n_trees.alias("size")), height
    ).select(F.col("position").alias("tree"), F.col("siblings").alias("group_siblings"), "root")
    upper = F.broadcast(upper) if trees.count() < 100_000 else upper
    witnessed = lower.withColumnRenamed("root", "subroot").join(upper, "tree")
    return placed.drop("size").join(witnessed, ["tree", "position"]).withColumnRenamed("tree", "group_position")


def fold(digest: Column | str, position: Column | str, siblings: Column | str) -> Column:
    """The root that a digest leads to with the siblings of its witness."""
    digest, position, siblings = (F.col(c) if isinstance(c, str) else c for c in (digest, position, siblings))

    def step(state: Column, sibling: Column) -> Column:
        own, other = state["digest"], F.lower(F.hex(sibling))
        text = F.when(sibling.isNull(), own).when(state["position"] % 2 == 1, F.concat(other, own)).otherwise(F.concat(own, other))
        return F.struct(F.sha2(text, 256).alias("digest"), F.shiftright(state["position"], 1).alias("position"))

    return F.aggregate(siblings, F.struct(digest.alias("digest"), position.alias("position")), step, lambda state: state["digest"])


def folded_root(digest: Column | str) -> Column:
    """The root of the whole manifest that a row's digest leads to; other than ``root`` if the row was changed."""
    return fold(fold(digest, "position", "siblings"), "group_position", "group_siblings")


def witness_digest() -> Column:
    """SHA-256 of a row's siblings from the bottom to the root, as one hexadecimal text."""
    known = F.filter(F.concat("siblings", "group_siblings"), lambda s: s.isNotNull())
    return F.sha2(F.array_join(F.transform(known, lambda s: F.lower(F.hex(s))), ""), 256)
