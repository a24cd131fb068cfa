"""A Merkle manifest of a data set, and versions of it with single leaves changed.

Each row is a leaf; every 8 neighbours hash to a node, up to one root for
each part of the data set and one over all parts.  The tree is persistent:
a changed leaf makes a new version that copies only the nodes above that leaf
and shares all others.  Leaves lie in aligned blocks of 8**4, which are whole
subtrees.  A task copies the part of a path inside its block; the path goes
on in the blocks of the block roots, level by level, where there are 8**4
times fewer nodes each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value
from tallybook.operators.running import numbered
from tallybook.sources.tables import ensure_checkpoint_dir

FAN = 8
BLOCK = FAN**4

#: One level of a path: the hashes of a node's siblings before and after it, joined.
Siblings = tuple[str, str]
TREE = {"tree": "string", "place": "long"}
PATH = {"path": "array<array<string>>"}
ARROW = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<string>": pa.list_(pa.string()), PATH["path"]: pa.list_(pa.list_(pa.string()))}


def leaf_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the fields, each preceded by its length in bytes; a null is ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def block_levels(hashes: list[str], whole: bool) -> list[list[str]]:
    """The nodes of a block, from its leaves to its root.

    A block that is a whole tree ends as soon as one node is left; another one
    has as many levels as a full block, since its root stands beside theirs.
    """
    levels = [hashes]
    while len(levels[-1]) > 1 or (not whole and FAN ** (len(levels) - 1) < BLOCK):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def path_above(levels: list[list[str]], place: int) -> list[Siblings]:
    """The siblings next to the path from a leaf to the root of its block."""
    path = []
    for nodes in levels[:-1]:
        start = place - place % FAN
        path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + FAN])))
        place //= FAN
    return path


def copy_path(leaf: str, path: Sequence[Siblings]) -> list[str]:
    """The nodes that a version with this leaf does not share: the leaf and all above it, the root last."""
    copies = [leaf]
    for left, right in path:
        copies.append(_digest(left + copies[-1] + right))
    return copies


def _blocks(nodes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Aligned blocks of the ``nodes`` (``tree, place`` from 0, ``hash``), at most 8**4 to a row."""
    members = F.array_sort(F.collect_list(F.struct("place", "hash", *carried)))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
    whole = blocks.groupBy(F.col("tree").alias("_tree")).agg((F.max("block") == 0).alias("whole"))
    joined = blocks.join(whole, F.col("tree").eqNullSafe(F.col("_tree")))
    return joined.select("tree", "block", "whole", *[F.col(f"members.{name}").alias(name) for name in ("hash", *carried)])


def _map_blocks(blocks: DataFrame, each: Callable[[dict], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Applies ``each`` to every block; what it yields become rows of ``columns``."""
    ship_by_value(__name__)
    schema = pa.schema([(name, ARROW[kind]) for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # a block at a time, to bound memory
                values = zip(*each(batch.slice(i, 1).to_pylist()[0]))
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(values, schema)], schema=schema)

    return blocks.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _rooted(nodes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The blocks of ``nodes``, each with the ``path`` from its own root up to its tree's ``root``."""
    blocks = _blocks(nodes, carried).checkpoint()

    def top(block: dict) -> Iterator[tuple]:
        yield block["tree"], block["block"], block["whole"], block_levels(block["hash"], block["whole"])[-1][0]

    tops = _map_blocks(blocks, top, TREE | {"whole": "boolean", "hash": "string"}).checkpoint()
    above = tops.filter("whole").select("tree", "place", F.array().cast(PATH["path"]).alias("path"), F.col("hash").alias("root"))
    if not (split := tops.filter("NOT whole")).isEmpty():
        above = above.unionByName(_paths(split.select("tree", "place", "hash")))
    above = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), "path", "root")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).drop("_tree", "_block")


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree, place, path, root`` of every node."""

    def climb(block: dict) -> Iterator[tuple]:
        levels = block_levels(block["hash"], block["whole"])
        for i in range(len(levels[0])):
            yield block["tree"], block["block"] * BLOCK + i, [*path_above(levels, i), *block["path"]], block["root"]

    return _map_blocks(_rooted(nodes), climb, TREE | PATH | {"root": "string"})


def trace_versions(leaves: DataFrame) -> DataFrame:
    """The place of every leaf in the manifest, and the version in which that leaf is another.

    ``leaves`` has ``part, id, leaf, other``: the part of the data set (any
    string; null is a part of its own and comes first), a whole number that
    orders its leaves (nulls first), the leaf's hash, and the hash it has in
    the version (null: the same).  Each row makes a version of its own.

    Returns ``part, id, leaf, subroot, root``, with ``proof``: the SHA-256 of
    all siblings from the leaf to the root, and ``copies``: the nodes of the
    version that the manifest does not share, from the leaf to the version's
    root.  Rows with equal ids are ordered by hash and stay apart.  Without
    rows the result is empty.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    rows = leaves.select(F.col("part").cast("string").alias("tree"), F.col("id").cast("long"), F.col("leaf").alias("hash"), "other").checkpoint()
    placed = numbered(rows, ["tree"], ["id", "hash", "other"], "place").withColumn("place", F.col("place") - 1)
    blocks = _rooted(placed, ["id", "other"])

    parts = blocks.select("tree", F.col("root").alias("hash")).distinct().withColumn("all", F.lit(""))
    ordered = numbered(parts, ["all"], ["tree"], "place").withColumn("place", F.col("place") - 1).checkpoint()
    upper = _paths(ordered.select(F.col("all").alias("tree"), "place", "hash")).select("place", F.col("path").alias("upper"), F.col("root").alias("top"))
    tops = ordered.join(upper, "place").select(F.col("tree").alias("_tree"), "upper", "top")

    def trace(block: dict) -> Iterator[tuple]:
        levels = block_levels(block["hash"], block["whole"])
        above = [*block["path"], *block["upper"]]
        for i, (leaf, key, other) in enumerate(zip(block["hash"], block["id"], block["other"])):
            path = [*path_above(levels, i), *above]
            proof = _digest("".join(left + right for left, right in path))
            yield block["tree"], key, leaf, block["root"], block["top"], proof, copy_path(other or leaf, path)

    whole = blocks.join(tops, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
    columns = {"part": "string", "id": "long"} | dict.fromkeys(("leaf", "subroot", "root", "proof"), "string") | {"copies": "array<string>"}
    return _map_blocks(whole, trace, columns)
