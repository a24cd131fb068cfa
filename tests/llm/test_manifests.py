"""The Merkle manifest against one built in memory, on small rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallybook.llm import manifests


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("block", [8, 8**4])
def test_versions_match_whole_rebuilds(spark, block, monkeypatch):
    monkeypatch.setattr(manifests, "BLOCK", block)
    sizes = {None: 1, "": 9, "de": 600, "en": 64, **{f"x{i}": 1 for i in range(8)}}
    rows = [(part, i // 2 if part == "" else i, digest(f"{part}{i}"), digest(f"new {part}{i}") if i % 7 == 1 else None, "clash") for part, n in sizes.items() for i in range(n)]
    rows.append(("en", None, digest("no id"), None, "clash"))
    traced = manifests.trace_versions(spark.createDataFrame(rows, "part string, id long, leaf string, other string, root string")).collect()

    parts = sorted(sizes, key=lambda p: (p is not None, p or ""))
    leaves = {p: sorted((r for r in rows if r[0] == p), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for p in parts}
    own = {p: [r[2] for r in leaves[p]] for p in parts}
    roots = {p: build(own[p])[-1][0] for p in parts}
    whole = build([roots[p] for p in parts])[-1][0]
    assert len(traced) == len(rows)
    for row in traced:
        assert (row.subroot, row.root) == (roots[row.part], whole)
        other = next(r[3] for r in leaves[row.part] if r[2] == row.leaf)
        version = build([other if other and h == row.leaf else h for h in own[row.part]])[-1][0]
        assert row.copies[-1] == build([version if p == row.part else roots[p] for p in parts])[-1][0]
        assert row.copies[0] == (other or row.leaf)


def test_leaf_hash_marks_nulls_and_lengths(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string").select(manifests.leaf_hash([F.col("a"), F.col("b"), F.col("c")])).first()
    assert row[0] == digest("1:7-2:é")


def test_lone_leaf_and_empty_table(spark):
    schema = "part string, id long, leaf string, other string"
    row = manifests.trace_versions(spark.createDataFrame([("a", 1, "x", None)], schema)).first()
    assert (row.subroot, row.root, row.proof, row.copies) == ("x", "x", digest(""), ["x"])
    assert manifests.trace_versions(spark.createDataFrame([], schema)).count() == 0
