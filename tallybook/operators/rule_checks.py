"""Rule-set validation: every problem found anywhere in each rule's tree."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import rule_tree
from tallybook.functions.rule_tree import INVALID_PROBLEMS, problems
from tallybook.functions.tasks import ship_by_value

ship_by_value(__name__, rule_tree.__name__)

PROBLEM_SCHEMA = "rule_set_id long, position int, category string, problem string"


def _problem_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [
            (row.rule_set_id, row.position, row.category, problem)
            for row in pdf.itertuples(index=False)
            for problem in problems(row.rule)
        ]
        yield pd.DataFrame(out, columns=["rule_set_id", "position", "category", "problem"])


def validate_rule_set(rules: DataFrame) -> DataFrame:
    """One row per (rule_set_id, position, problem); invalid marks the
    problems that stop a rule from ever matching.

    The JSON tree walk is a small per-rule helper run in Arrow batches on the
    executors; the rule table is never collected here.
    """
    distinct = rules.select("rule_set_id", "position", "category", "rule").dropDuplicates(["rule_set_id", "position"])
    found = distinct.mapInPandas(_problem_rows, PROBLEM_SCHEMA)
    return found.withColumn("invalid", F.col("problem").isin(*INVALID_PROBLEMS))
