"""What conversations share: a trie of their prefixes, with totals of every subtree.

Conversations that begin with the same turns share a path from the root, so
a model need only read those turns once.  Subtree totals come from parallel
tree contraction: each round rakes all leaves into their parents and then
compresses chains of nodes with one child by cutting every node whose coin
falls right, so that a long chain takes as few rounds as a broad tree.
Contracted nodes are then expanded again, the last round first, and get their
totals from the node that stood below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value
from tallybook.operators.running import numbered, running_totals
from tallybook.sources.tables import ensure_checkpoint_dir

#: Ids that are joined to one string before they are hashed; bounds memory, not results.
IDS_EACH = 1000
PREFIX = ["depth", "a", "b"]
NODE = ["conv_id", "n_convs"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation.

    Two 64-bit hashes, each the XOR over the prefix of its turns' hashes by
    place, tell prefixes apart.  ``own_a`` and ``own_b`` are those of the last turn.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    # Turns that stand at the same place are ordered by role and text.
    steps = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")).filter("conv_id IS NOT NULL")
    placed = numbered(steps, ["conv_id"], ["turn", "role", "text"], "depth").select(
        "conv_id",
        "depth",
        F.xxhash64(F.lit(1), "depth", "role", "text").alias("own_a"),
        F.xxhash64(F.lit(2), "depth", "text", "role").alias("own_b"),
        F.char_length("text").cast("long").alias("chars"),
    )
    return running_totals(placed.checkpoint(), ["conv_id"], ["depth"], {"a": (F.bit_xor, "own_a"), "b": (F.bit_xor, "own_b"), "path_chars": (F.sum, "chars")})


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct prefixes with their members, and the parent of each."""
    members = [F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")]
    below = prefixes.groupBy(*PREFIX).agg(*members, *[F.min(name).alias(name) for name in ("own_a", "own_b", "chars", "path_chars")])
    root = conversations.agg(*members).filter("n_convs > 0").select("*", *[F.lit(0).cast("long").alias(name) for name in [*PREFIX, "chars", "path_chars"]])
    nodes = below.unionByName(root, allowMissingColumns=True).checkpoint()
    parents = nodes.select(
        (F.col("depth") + 1).alias("_depth"), F.col("a").alias("_a"), F.col("b").alias("_b"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs")
    )
    of_parent = (F.col("depth") == F.col("_depth")) & (F.col("a").bitwiseXOR(F.col("own_a")) == F.col("_a")) & (F.col("b").bitwiseXOR(F.col("own_b")) == F.col("_b"))
    return nodes.join(parents, of_parent, "left").drop("_depth", "_a", "_b", "own_a", "own_b")


def _coin(node: list[str], toss: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(toss), *node), F.lit(2)) == 1


def subtree_totals(tree: DataFrame, node: list[str], parent: list[str], values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, itself included.

    ``tree`` has one row per node: the columns that name it, those that name
    its parent (null for a root) and ``values``.  There may be several trees.
    """
    child, joined = [f"child_{name}" for name in node], [f"_{name}" for name in node]
    renamed = dict(zip(parent, node))
    kids = tree.filter(F.col(parent[0]).isNotNull()).groupBy(*parent).agg(F.count(F.lit(1)).alias("kids")).withColumnsRenamed(renamed)
    # ``up_`` values belong to nodes cut out above this one: its parent gets them, it doesn't.
    alive = tree.join(kids, node, "left").select(*node, *parent, *values, F.coalesce("kids", F.lit(0)).alias("kids"), *[F.lit(0).cast("long").alias(f"up_{v}") for v in values])
    leaves, cuts, toss = [], [], 0
    while True:
        alive = alive.checkpoint()
        if alive.isEmpty():
            break
        # Rake: leaves are done, and their parents gather them.
        done = alive.filter("kids = 0")
        leaves.append(done.select(*node, *values))
        given = done.filter(F.col(parent[0]).isNotNull()).groupBy(*parent).agg(F.count(F.lit(1)).alias("_gone"), *[F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"_{v}") for v in values])
        raked = alive.filter("kids > 0").join(given.withColumnsRenamed(renamed), node, "left").select(
            *node, *parent, (F.col("kids") - F.coalesce("_gone", F.lit(0))).alias("kids"), *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], *[f"up_{v}" for v in values]
        ).checkpoint()
        # Compress: of two neighbours in a chain at most one is cut, the lower one's coin being up and the upper one's down.
        toss += 1
        cut = raked.filter((F.col("kids") == 1) & F.col(parent[0]).isNotNull() & _coin(node, toss) & ~_coin(parent, toss))
        above = cut.select(*[F.col(n).alias(j) for n, j in zip(node, joined)], *[F.col(p).alias(f"_{p}") for p in parent], *[F.col(v).alias(f"_{v}") for v in values], *[F.col(f"up_{v}").alias(f"_up_{v}") for v in values])
        met = raked.join(above, reduce(Column.__and__, [F.col(p) == F.col(j) for p, j in zip(parent, joined)]), "left").withColumn("_spliced", F.col(joined[0]).isNotNull()).checkpoint()
        spliced = met.filter("_spliced")
        if not spliced.isEmpty():
            cuts.append(spliced.select(*[F.col(j).alias(n) for j, n in zip(joined, node)], *[F.col(n).alias(c) for n, c in zip(node, child)], *[(F.col(f"_{v}") + F.col(f"up_{v}")).alias(v) for v in values]))
        is_cut = (F.col("kids") == 1) & F.col(parent[0]).isNotNull() & _coin(node, toss) & ~_coin(parent, toss)
        alive = met.filter(~is_cut).select(
            *node,
            *[F.when(F.col("_spliced"), F.col(f"_{p}")).otherwise(F.col(p)).alias(p) for p in parent],
            *values,
            "kids",
            *[(F.col(f"up_{v}") + F.when(F.col("_spliced"), F.col(f"_{v}") + F.col(f"_up_{v}")).otherwise(0)).alias(f"up_{v}") for v in values],
        )
    totals = reduce(DataFrame.unionByName, leaves) if leaves else tree.select(*node, *values)
    for round_cuts in reversed(cuts):
        below = totals.select(*[F.col(n).alias(c) for n, c in zip(node, child)], *[F.col(v).alias(f"_{v}") for v in values])
        expanded = round_cuts.join(below, child).select(*node, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        totals = totals.unionByName(expanded).checkpoint()
    return totals


def _hash_ids(ends: DataFrame) -> DataFrame:
    """``PREFIX, ends_sha256``: the SHA-256 of the ids of each node, ascending and joined by commas.

    One hash can only be computed in order, but it needs no list of the ids:
    strings of up to 1,000 of them pass through it one by one.
    """
    ship_by_value(__name__)
    placed = numbered(ends, PREFIX, ["conv_id"], "place").withColumn("chunk", F.floor((F.col("place") - 1) / IDS_EACH))
    chunks = placed.groupBy(*PREFIX, "chunk").agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        names = [*PREFIX, "ends_sha256"]

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*[pa.array([x], pa.int64()) for x in last], pa.array([digest.hexdigest()])], names)

        for batch in batches:
            for *key, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    yield row()
                last, digest = key, hashlib.sha256(ids.encode())
        if last is not None:
            yield row()

    ordered = chunks.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "chunk").select(*PREFIX, "ids")
    return ordered.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def share_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns that some conversation begins with.

    ``turns`` has ``conv_id`` (a whole number), ``turn`` (anything that can be
    ordered; nulls first), ``role`` and ``text``; null roles and texts count as
    empty.  ``conversations`` names all ``conv_id``, for those without turns;
    by default it is taken from ``turns``.  Rows without ``conv_id`` belong to no
    conversation and are left out.  Repeated turns stay turns of their own.

    A node is named by its ``depth`` and the smallest ``conv_id`` that passes it.
    Returned with it: ``parent_conv_id``, ``n_convs`` that pass it,
    ``n_children``, ``n_leaves`` below it, ``saved_tokens`` (characters that need
    not be read again, over its subtree) and ``ends_sha256`` of the
    conversations that end at it.  Without conversations there are no nodes.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    every = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL").distinct().checkpoint()
    prefixes = _prefixes(turns).checkpoint()
    nodes = _nodes(prefixes, every).checkpoint()

    # Nodes with the same members form a chain in which no conversation turns off or ends; one sum settles it.
    saved = (F.col("n_convs") - 1) * (F.max("path_chars") - F.min("path_chars") + F.min_by("chars", "depth"))
    chains = nodes.groupBy(*NODE).agg(
        *[F.min_by(F.struct("parent_conv_id", "parent_convs"), "depth").getField(name).alias(name) for name in ("parent_conv_id", "parent_convs")],
        saved.alias("saved"),
        F.max("path_chars").alias("end_chars"),
    ).checkpoint()
    parents = chains.filter("parent_convs IS NOT NULL").groupBy("parent_conv_id", "parent_convs").agg(F.count(F.lit(1)).alias("kids"))
    counted = chains.join(parents.withColumnsRenamed({"parent_conv_id": "conv_id", "parent_convs": "n_convs"}), NODE, "left")
    tree = counted.withColumn("leaves", F.when(F.col("kids").isNull(), 1).otherwise(0).cast("long"))
    totals = subtree_totals(tree.select(*NODE, "parent_conv_id", "parent_convs", "saved", "leaves"), NODE, ["parent_conv_id", "parent_convs"], ["saved", "leaves"])
    below = chains.select(*NODE, "end_chars", F.col("saved").alias("_own")).join(totals, NODE)

    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*PREFIX), "depth").alias("last"))
    ends = every.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{name}", F.lit(0)).alias(name) for name in PREFIX])
    from_here = (F.col("n_convs") - 1) * (F.col("end_chars") - F.col("path_chars") + F.col("chars"))
    joined = nodes.join(below, NODE).join(children, ["conv_id", "depth"], "left").join(_hash_ids(ends.checkpoint()), PREFIX, "left")
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - F.col("_own") + from_here).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
