"""Ordered keyword categorisation: first matching rule wins.

Rules stay a table.  Each one is parsed on the executors into a list of tree
nodes, the rules of a set are gathered in order, and rows meet their rule
set in a join.  Array functions then evaluate the rules on each row, so no
row is paired with keywords and the plan is the same for any number of rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.columns import MONEY, RULE_FIELDS, UNKNOWN_INCOME, UNKNOWN_PAYMENT
from tallybook.functions import rule_tree
from tallybook.functions.rule_tree import build_tree, postfix
from tallybook.functions.tasks import ship_by_value

ship_by_value(__name__, rule_tree.__name__)

RULE_COLUMNS = ["rule_set_id", "position", "category"]
NODES = pa.list_(pa.struct({"op": pa.string(), "field": pa.int32(), "keywords": pa.list_(pa.string()), "children": pa.int32()}))


def distinct_rules(rules: DataFrame) -> DataFrame:
    return rules.select(*RULE_COLUMNS, "rule").dropDuplicates(["rule_set_id", "position"])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [build_tree(text) for text in batch.column("rule").to_pylist()]
        nodes = pa.array([None if tree is None else postfix(tree) for tree in trees], NODES)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in RULE_COLUMNS), nodes], [*RULE_COLUMNS, "nodes"])


def rule_sets(rules: DataFrame) -> DataFrame:
    """``rule_set_id, _rules``: the valid rules of each set in the order they are tried.

    ``any_field`` marks a rule without ``and``, which holds as soon as one keyword is found.
    """
    parsed = distinct_rules(rules).select(F.col("rule_set_id").cast("long"), F.col("position").cast("int"), "category", "rule").mapInArrow(
        _parse,
        "rule_set_id long, position int, category string, "
        "nodes array<struct<op: string, field: int, keywords: array<string>, children: int>>",
    )
    # Keywords are lower-cased by Spark, which maps every letter as it does in the rows' texts.
    nodes = F.transform("nodes", lambda n: n.withField("keywords", F.transform(n["keywords"], F.lower))).alias("nodes")
    rule = F.struct("position", "category", nodes, F.forall("nodes", lambda n: n["op"] != "and").alias("any_field"))
    return parsed.filter("nodes IS NOT NULL").groupBy("rule_set_id").agg(F.sort_array(F.collect_list(rule)).alias("_rules"))


def _holds(rule: Column, texts: Column) -> Column:
    """Whether a rule holds for the lower-cased ``texts``: each node takes its children's values off a stack.

    Rules without ``and`` need no stack, which is several times quicker.
    """

    def found(node: Column) -> Column:
        text = F.get(texts, node["field"])
        return F.exists(node["keywords"], lambda k: text.contains(k))

    def step(stack: Column, node: Column) -> Column:
        rest = F.size(stack) - node["children"]
        values = F.slice(stack, rest + 1, node["children"])
        value = (
            F.when(node["op"] == "field", found(node))
            .when(node["op"] == "and", F.forall(values, lambda v: v))
            .otherwise(F.exists(values, lambda v: v))
        )
        return F.concat(F.slice(stack, F.lit(1), rest), F.array(value))

    value = F.get(F.aggregate(rule["nodes"], F.array().cast("array<boolean>"), step), F.lit(0))
    return F.when(rule["any_field"], F.exists(rule["nodes"], found)).otherwise(value)


def _with_texts(body: Callable[[Column], Column]) -> Column:
    """``body`` of the row's lower-cased rule fields, which are computed once."""
    texts = F.array(*[F.lower(F.coalesce(F.col(f), F.lit(""))) for f in RULE_FIELDS])
    return F.get(F.transform(F.array(texts), body), F.lit(0))


def lowered_fields(prefix: str = "_lc_") -> dict[str, Column]:
    return {f: F.col(prefix + f) for f in RULE_FIELDS}


def with_lowered_fields(df: DataFrame, prefix: str = "_lc_") -> DataFrame:
    """Adds lower-cased copies of the rule fields (null reads as '')."""
    return df.withColumns({prefix + f: F.lower(F.coalesce(F.col(f), F.lit(""))) for f in RULE_FIELDS})


def first_match() -> Column:
    """Category of the first of the row's ``_rules`` that holds, else null."""

    def first(texts: Column) -> Column:
        none = F.lit(None).cast("string")
        return F.aggregate("_rules", none, lambda found, rule: F.coalesce(found, F.when(_holds(rule, texts), rule["category"])))

    return _with_texts(first)


def fallback_category(amount: Column) -> Column:
    """'Unknown Income' for a positive amount, else 'Unknown Payment' (zero included)."""
    return F.when(amount > 0, F.lit(UNKNOWN_INCOME)).otherwise(F.lit(UNKNOWN_PAYMENT))


def categorize(
    df: DataFrame,
    rules: DataFrame,
    rule_set_col: str = "rule_set_id",
    keep_existing: str | None = None,
    out_col: str = "category",
) -> DataFrame:
    """Labels each row with its rule set's first matching category.

    ``rules`` has ``rule_set_id, position, category, rule``; there may be any
    number of them.  ``keep_existing`` names a column whose non-null value is
    kept as is ('' too).  Unmatched rows fall back on the sign of ``amount``.
    """
    sets = rule_sets(rules).withColumnRenamed("rule_set_id", rule_set_col)
    label = F.coalesce(first_match(), fallback_category(F.col("amount")))
    if keep_existing is not None:
        label = F.coalesce(F.col(keep_existing), label)
    return df.join(sets, rule_set_col, "left").withColumn(out_col, label).drop("_rules")


def rule_hits(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: rows of its rule set that it matches, and rows it wins by order.

    ``df`` carries the rule fields and ``rule_set_id``.  Each row yields only
    the positions of the rules it matches, counted before the shuffle.
    """
    holding = _with_texts(lambda texts: F.transform(F.filter("_rules", lambda r: _holds(r, texts)), lambda r: r["position"]))
    hits = df.join(rule_sets(rules), "rule_set_id").select("rule_set_id", F.posexplode(holding).alias("before", "position"))
    counts = hits.groupBy("rule_set_id", "position").agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col("before") == 0).alias("won"))
    return distinct_rules(rules).join(counts, ["rule_set_id", "position"], "left").select(
        *RULE_COLUMNS, F.coalesce("matched", F.lit(0)).alias("matched"), F.coalesce("won", F.lit(0)).alias("won")
    )


def rule_conflicts(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows that a rule takes from later rules of another category, per pair of such rules.

    ``df`` is as for ``rule_hits``, with ``amount``.  A row that several rules
    lose to the first one counts for each of them.
    """
    matching = _with_texts(
        lambda texts: F.transform(F.filter("_rules", lambda r: _holds(r, texts)), lambda r: F.struct(r["position"], r["category"]))
    )
    hits = df.join(rule_sets(rules), "rule_set_id").select("rule_set_id", "amount", matching.alias("_hits")).filter(F.size("_hits") > 1)
    first = F.get("_hits", F.lit(0))
    lost = F.filter("_hits", lambda hit: hit["category"] != first["category"])
    pairs = hits.select("rule_set_id", "amount", first.alias("won"), F.explode(lost).alias("lost"))
    return pairs.groupBy(
        "rule_set_id",
        F.col("won.position").alias("position"),
        F.col("won.category").alias("category"),
        F.col("lost.position").alias("lost_position"),
        F.col("lost.category").alias("lost_category"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(MONEY).alias("total"))
