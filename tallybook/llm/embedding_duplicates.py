"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned at random, by three rounds of sign flips and fast
Hadamard transforms, and hashed to the axis that it then lies closest to.
Close vectors mostly share that axis; where they don't, the next closest
axes of one are among those of the other, so each vector enters the
buckets of its few closest axes in each of several turned spaces.  Vectors
that meet in a bucket are compared exactly.  Equal vectors are one from
the start, and buckets return counts and spanning links, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value
from tallybook.operators.similarity import connected_components
from tallybook.sources.tables import ensure_checkpoint_dir

#: Rows compared at once; the parts of a larger bucket meet two by two, in tasks of their own.
BLOCK_ROWS = 1000
SEED = 7


def turned(vectors: np.ndarray, space: int) -> np.ndarray:
    """``vectors`` in random turned space number ``space``, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, space, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def closest_axes(vectors: np.ndarray, space: int, probes: int) -> np.ndarray:
    """The ``probes`` axes of the space that each vector lies closest to, both directions of an axis counting as two."""
    out = turned(vectors, space)
    axes = np.argsort(-np.abs(out), axis=1, kind="stable")[:, :probes]
    return (2 * axes + (np.take_along_axis(out, axes, 1) < 0)).astype(np.int32)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; the division by the largest part keeps huge and tiny ones from overflowing."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple]:
    """Links that connect all rows and columns that the true cells of ``linked`` connect."""
    links, rows, columns = [], set(np.flatnonzero(linked.any(axis=1)).tolist()), linked.any(axis=0)
    while rows:
        reached = [rows.pop()]
        while reached:
            row = reached.pop()
            for column in np.flatnonzero(linked[row] & columns).tolist():
                columns[column] = False
                links.append((left[row], right[column]))
                new = rows.intersection(np.flatnonzero(linked[:, column]).tolist())
                links.extend((left[other], right[column]) for other in new)
                rows -= new
                reached.extend(new)
    return links


def _buckets(classes: DataFrame, spaces: int, probes: int) -> DataFrame:
    """``classes`` with ``axes``: the buckets of every space, one space after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = unit(_matrix(part.column("vector")).astype(np.float64))
                axes = np.concatenate([closest_axes(vectors, space, min(probes, size)) for space in range(spaces)], axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, axes.size + 1, axes.shape[1]), pa.int32()), pa.array(axes.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "axes"])

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in classes.schema)
    return classes.mapInArrow(run, f"{schema}, axes array<int>")


def _compare(bucketed: DataFrame, spaces: int, least: float) -> DataFrame:
    """``v, n, a, b``: rows with ``v`` add ``n`` links to that class, rows with ``a`` and ``b`` connect two."""
    # Probes of one space follow each other, so a bucket is known by its space and axis.
    each = F.transform("axes", lambda axis, i: F.struct(F.floor(i * spaces / F.size("axes")).cast("int").alias("space"), axis.alias("axis")))
    bucket = ["label", "size", "space", "axis"]
    dealt = bucketed.withColumns({"size": F.size("vector"), "_b": F.explode(each)}).select("*", "_b.space", "_b.axis").drop("_b")
    counts = bucketed.select("label", F.size("vector").alias("size"), F.explode(each).alias("_b")).groupBy("label", "size", "_b.space", "_b.axis").agg(F.count(F.lit(1)).alias("_rows"))
    large = counts.filter(F.col("_rows") > BLOCK_ROWS).select(*bucket, F.ceil(F.col("_rows") / BLOCK_ROWS).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64("v"), parts).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(other, part).alias("i"), F.greatest(other, part).alias("j")))
    met = dealt.join(large, bucket, "left").select(*bucket, "v", "weight", "vector", "axes", part.alias("part"), F.explode(meetings).alias("_m")).select("*", "_m.i", "_m.j").drop("_m")

    def run(table: pa.Table) -> pa.Table:
        first = {name: table.column(name)[0].as_py() for name in ("space", "axis", "i", "j")}
        names, weights = table.column("v").to_numpy(), table.column("weight").to_numpy()
        vectors = unit(_matrix(table.column("vector").combine_chunks()).astype(np.float64))
        axes = _matrix(table.column("axes").combine_chunks())
        part = table.column("part").to_numpy()
        left, right = np.flatnonzero(part == first["i"]), np.flatnonzero(part == first["j"])
        linked = vectors[left] @ vectors[right].T >= least
        if first["i"] == first["j"]:
            np.fill_diagonal(linked, False)
        links = spanning(linked, names[left], names[right])
        # A pair may meet in several buckets; only the first one counts it.
        i, j = np.nonzero(linked)
        probes, seen = axes.shape[1] // spaces, np.zeros(len(i), bool)
        for space in range(first["space"] + 1):
            own = axes[:, space * probes : (space + 1) * probes]
            for one in range(probes):
                mine = own[left[i], one]
                earlier = mine < first["axis"] if space == first["space"] else True
                for other in range(probes):
                    seen |= (mine == own[right[j], other]) & earlier
        i, j = i[~seen], j[~seen]
        found = np.bincount(left[i], weights[right[j]], len(names))
        if first["i"] != first["j"]:
            found += np.bincount(right[j], weights[left[i]], len(names))
        some = np.flatnonzero(found)
        nothing = [None] * len(some)
        return pa.table(
            {
                "v": pa.array([*names[some], *[None] * len(links)], pa.string()),
                "n": pa.array([*found[some].astype(np.int64).tolist(), *[None] * len(links)], pa.int64()),
                "a": pa.array([*nothing, *[a for a, _ in links]], pa.string()),
                "b": pa.array([*nothing, *[b for _, b in links]], pa.string()),
            }
        )

    return met.groupBy(*bucket, "i", "j").applyInArrow(run, "v string, n long, a string, b string")


def group_embeddings(embeddings: DataFrame, least: float = 0.93, spaces: int = 6, probes: int = 2) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``embeddings`` (``vec_id, embedding, label``).

    Vectors of one label are linked if their cosine, in double precision, is at
    least ``least``.  ``n_links`` counts the other vectors linked to one, and
    ``component_id`` is the smallest id reachable over links.  More ``spaces``
    or ``probes`` find more of the pairs close to ``least``; no pair below it
    is ever linked.

    Vectors that are null, empty or zero, or hold nulls or non-finite numbers,
    and vectors without label are linked with nothing.  Vectors of different
    length are not linked.  Repeated rows are vectors of their own.  Null ids are
    never the smallest.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    ship_by_value(__name__)
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(doubles, lambda x: x != 0), F.lit(False))
    # Equal vectors of one label are a class, named by 128 bits of hashes.
    name = F.concat_ws(":", F.xxhash64(F.lit(1), "label", "embedding"), F.xxhash64(F.lit(2), "embedding", "label"))
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding", F.when(usable, name).alias("v"))
    classes = rows.filter("v IS NOT NULL").groupBy("v").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight"), F.first("label").alias("label"), F.first("embedding").alias("vector")
    ).checkpoint()
    found = _compare(_buckets(classes.select("v", "label", "weight", "vector"), spaces, probes).checkpoint(), spaces, least).checkpoint()
    links = found.filter("v IS NOT NULL").groupBy("v").agg(F.sum("n").alias("n"))
    labels = connected_components(classes.select("v"), found.filter("a IS NOT NULL").select("a", "b"), []).join(classes.select("v", "first", "weight"), "v").checkpoint()
    smallest = labels.groupBy(F.col("label").alias("group")).agg(F.min("first").alias("component_id"))
    grouped = labels.join(smallest, F.col("label") == F.col("group")).join(links, "v", "left").select("v", "component_id", (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return rows.select("vec_id", "v").join(grouped, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("v").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    )
