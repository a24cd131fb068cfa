"""Keyword rule trees: validation and compilation to a Spark Column.

A rule is a JSON object.  Its keys are the text fields ``payment_party``,
``description`` and ``type_of_transfer`` (each mapped to a list of
keywords) or the operators ``and`` / ``or`` (each mapped to an object of
the same kind).  A field entry matches when some keyword, lower-cased, is a
literal substring of the lower-cased field; ``[]`` never matches and the
keyword ``""`` always does.  ``and`` needs all of its entries (empty: true),
``or`` needs one (empty: false).  At the top level an ``and`` key decides
alone, else an ``or`` key decides alone, else the fields are ORed.  A rule
that is invalid anywhere in its tree never matches.  A rule nested deeper
than ``MAX_DEPTH`` levels counts as unreadable, like broken JSON.

The tree walk is plain Python on one rule at a time.  It runs on the
executors for rule tables, and on the driver for a single rule given as an
argument, which becomes a Column.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.columns import RULE_FIELDS

OPERATORS = ("and", "or")
MAX_DEPTH = 100

# Problems that make a rule invalid; the others only describe it.
INVALID_PROBLEMS = ("bad_json", "unknown_field", "not_a_list", "not_an_object")
PROBLEMS = INVALID_PROBLEMS + ("hidden_sibling", "never_matches", "always_matches")


@dataclass
class Node:
    """A checked rule (sub)tree: ``op`` is 'and', 'or' or 'field'."""

    op: str
    name: str = ""
    keywords: tuple[str, ...] = ()
    children: list["Node"] = field(default_factory=list)


def parse_rule(text: str | None) -> object | None:
    """JSON text to a Python value, or None when it is not a JSON object or too deep."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, TypeError, RecursionError):
        return None
    level = [value]
    for _ in range(MAX_DEPTH):
        level = [below for obj in level if isinstance(obj, dict) for below in obj.values()]
    return value if isinstance(value, dict) and not level else None


def problems(text: str | None) -> list[str]:
    """Every distinct problem of one rule, in the order of ``PROBLEMS``."""
    value = parse_rule(text)
    if value is None:
        return ["bad_json"]
    found: set[str] = set()
    keys = set(value)
    if "and" in keys and len(keys) > 1:
        found.add("hidden_sibling")
    elif "or" in keys and any(k in RULE_FIELDS for k in keys):
        found.add("hidden_sibling")
    _walk_problems(value, found)
    return [p for p in PROBLEMS if p in found]


def _walk_problems(obj: dict, found: set[str]) -> None:
    for key, val in obj.items():
        if key in RULE_FIELDS:
            if not isinstance(val, list) or not all(isinstance(k, str) for k in val):
                found.add("not_a_list")
            elif not val:
                found.add("never_matches")
            elif "" in val:
                found.add("always_matches")
        elif key in OPERATORS:
            if not isinstance(val, dict):
                found.add("not_an_object")
                continue
            if not val:
                found.add("never_matches" if key == "or" else "always_matches")
            _walk_problems(val, found)
        else:
            found.add("unknown_field")


def is_valid(text: str | None) -> bool:
    return not any(p in INVALID_PROBLEMS for p in problems(text))


def build_tree(text: str | None) -> Node | None:
    """The effective tree of a valid rule (hidden siblings removed), else None."""
    if not is_valid(text):
        return None
    value = parse_rule(text)
    assert value is not None
    if "and" in value:
        return _operator("and", value["and"])
    if "or" in value:
        return _operator("or", value["or"])
    return Node("or", children=[_field(k, v) for k, v in value.items()])


def _field(name: str, keywords: list[str]) -> Node:
    return Node("field", name=name, keywords=tuple(keywords))


def _operator(op: str, obj: dict) -> Node:
    children = []
    for key, val in obj.items():
        if key in OPERATORS:
            children.append(_operator(key, val))
        else:
            children.append(_field(key, val))
    return Node(op, children=children)


def postfix(node: Node) -> list[dict]:
    """The nodes of a tree as rows, children before their parent."""
    below = [row for child in node.children for row in postfix(child)]
    place = RULE_FIELDS.index(node.name) if node.op == "field" else None
    return [*below, {"op": node.op, "field": place, "keywords": list(node.keywords), "children": len(node.children)}]


def balanced(cols: Sequence[Column], combine: Callable[[Column, Column], Column]) -> Column:
    """Combine many Columns as a balanced tree, keeping expression depth low."""
    items = list(cols)
    while len(items) > 1:
        paired = [combine(items[i], items[i + 1]) for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            paired.append(items[-1])
        items = paired
    return items[0]


def compile_tree(node: Node | None, fields: dict[str, Column]) -> Column:
    """A Boolean Column for a tree; ``fields`` maps field names to lower-cased text."""
    if node is None:
        return F.lit(False)
    if node.op == "field":
        if not node.keywords:
            return F.lit(False)
        if "" in node.keywords:
            return F.lit(True)
        text = fields[node.name]
        # lower() of a literal is folded to a constant by the optimizer; it uses
        # the same Unicode case mapping as the lower-cased field.
        tests = [text.contains(F.lower(F.lit(k))) for k in dict.fromkeys(node.keywords)]
        return balanced(tests, lambda a, b: a | b)
    parts = [compile_tree(c, fields) for c in node.children]
    if node.op == "and":
        return balanced(parts, lambda a, b: a & b) if parts else F.lit(True)
    return balanced(parts, lambda a, b: a | b) if parts else F.lit(False)


def compile_rule(text: str | None, fields: dict[str, Column]) -> Column:
    return compile_tree(build_tree(text), fields)


def matches(text: str | None, record: dict[str, str | None]) -> bool:
    """Pure-Python evaluation of one rule on one record (for small checks)."""

    def ev(node: Node) -> bool:
        if node.op == "field":
            value = (record.get(node.name) or "").lower()
            return any(k.lower() in value for k in node.keywords)
        results = [ev(c) for c in node.children]
        return all(results) if node.op == "and" else any(results)

    tree = build_tree(text)
    return False if tree is None else ev(tree)
