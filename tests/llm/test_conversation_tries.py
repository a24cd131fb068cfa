"""The prefix trie against one built in memory, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tallybook.llm import conversation_tries

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def build(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
        ends[tuple(turns)].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] += not children[prefix]
        saved[prefix] += (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        if prefix:
            children[prefix[:-1]] += 1
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("ids_each", [2, 1000])
def test_trie(spark, ids_each, monkeypatch):
    monkeypatch.setattr(conversation_tries, "IDS_EACH", ids_each)
    greeting = [("user", "Hello"), ("assistant", "Hi, how can I help? 漢字")]
    conversations = {i: greeting[: i % 3] + [("user", f"question {i // 4}")] * (i % 5) for i in range(40)}
    conversations |= {100 + i: greeting for i in range(7)}
    conversations |= {200 + i: [("user", "count")] + [("user", str(j)) for j in range(i)] for i in range(30)}  # each goes on where the last one ended
    conversations |= {300: [("", ""), ("", "")], 301: []}
    rows = [(i, place, *turn, "clash") for i, turns in conversations.items() for place, turn in enumerate(turns)]
    rows = [(i, None if place == 0 else place, role or None, text or None, clash) for i, place, role, text, clash in rows]
    rows.append((None, 1, "user", "belongs to none", "clash"))
    names = spark.createDataFrame([(i, "clash") for i in conversations], "conv_id long, text string")
    found = conversation_tries.share_prefixes(spark.createDataFrame(rows, SCHEMA), names).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == build(conversations)


def test_no_conversations(spark):
    assert conversation_tries.share_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_subtree_totals_of_chains_and_bushes(spark):
    parents = {0: None, **{i: i - 1 for i in range(1, 120)}, **{i: (i * 37) % i for i in range(120, 200)}, 200: None}
    wanted = dict.fromkeys(parents, 0)
    for i in parents:
        up = i
        while up is not None:
            wanted[up] += i
            up = parents[up]
    tree = spark.createDataFrame([(i, p, i) for i, p in parents.items()], "id long, parent long, value long")
    totals = conversation_tries.subtree_totals(tree, ["id"], ["parent"], ["value"]).collect()
    assert {row.id: row.value for row in totals} == wanted and len(totals) == len(wanted)
