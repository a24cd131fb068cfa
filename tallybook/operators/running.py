"""Running totals over groups of any size.

A window over one group sorts and sums it in one task.  ``running_totals``
instead deals all rows by range, so that a large group spreads over many
tasks, sums each slice alone, and opens each slice with what the slices
before it have gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.sources.tables import ensure_checkpoint_dir

Totals = dict[str, tuple[Callable[[str], Column], str]]


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Totals) -> DataFrame:
    """Adds ``totals`` of each row and the rows before it in its group, in the order of ``order``.

    ``totals`` maps a new column to an aggregate function and the column it
    takes.  The function must give the same when it is applied to its own
    results, as ``F.sum``, ``F.max`` and ``F.bit_xor`` do.  ``order`` should
    tell all rows of a group apart; rows equal in it count in any order.
    Nulls come first.  Null keys form a group of their own.

    ``rows`` is read twice, once to find the ranges, so write costly rows
    before they come here.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys, order = list(keys), list(order)
    slices = rows.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    # Only a slice's first group can have begun before it, so at most one opening row remains for each slice.
    sums = slices.groupBy("_slice", *keys).agg(*[aggregate(column).alias(f"_of_{name}") for name, (aggregate, column) in totals.items()])
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.row_number().over(Window.partitionBy(*keys).orderBy("_slice")) > 1
    opening = sums.select(
        "_slice", *keys, opened.alias("_opened"), *[aggregate(f"_of_{name}").over(before).alias(f"_of_{name}") for name, (aggregate, _) in totals.items()]
    ).filter("_opened")
    valued = slices.withColumns({f"_of_{name}": F.col(column) for name, (_, column) in totals.items()})
    within = Window.partitionBy("_slice", *keys).orderBy(F.col("_opened").desc_nulls_last(), *order).rowsBetween(Window.unboundedPreceding, 0)
    summed = valued.unionByName(opening, allowMissingColumns=True).select(
        "*", *[aggregate(f"_of_{name}").over(within).alias(name) for name, (aggregate, _) in totals.items()]
    )
    return summed.filter(F.col("_opened").isNull()).select(*rows.columns, *totals)


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Adds each row's place in its group, from 1, in the order of ``order``."""
    counted = running_totals(rows.withColumn("_one", F.lit(1).cast("long")), keys, order, {name: (F.sum, "_one")})
    return counted.drop("_one")
