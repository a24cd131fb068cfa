"""Near-duplicate embeddings against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tallybook.llm import embedding_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, v string"


def links(rows):
    """Ids of linked vectors by brute force."""
    found = []
    for i, (a, x, label, _) in enumerate(rows):
        for b, y, other, _ in rows[:i]:
            if label is not None and label == other and x and y and len(x) == len(y) and None not in x and None not in y:
                x1, y1 = np.array(x, float), np.array(y, float)
                norms = np.linalg.norm(x1) * np.linalg.norm(y1)
                if np.isfinite(norms) and norms and x1 @ y1 / norms >= 0.93:
                    found.append((a, b))
    return found


@pytest.mark.parametrize("block_rows", [5, 1000])
def test_groups_match_brute_force(spark, block_rows, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    centres = np.float32(rng.normal(size=(6, 24)))
    rows = [(i, (centres[i % 6] * (1 + i % 4) + np.float32(rng.normal(size=24) * 0.1)).tolist(), i % 2, "clash") for i in range(90)]
    rows += [(100 + i, centres[0].tolist(), 0, "clash") for i in range(8)] + [(110, centres[0].tolist(), 1, "clash")]
    rows += [(120, None, 0, None), (121, [], 0, None), (122, [0.0] * 24, 0, None), (123, [None] * 24, 0, None), (124, [float("nan")] * 24, 0, None)]
    rows += [(125, centres[0].tolist(), None, None), (126, [1.0], 0, None), (127, [2.0], 0, None), (128, [3.0, 3.0, 3.0], 0, None)]
    group, counts = {row[0]: row[0] for row in rows}, dict.fromkeys((row[0] for row in rows), 0)
    pairs = links(rows)
    for a, b in pairs:
        counts[a] += 1
        counts[b] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = embedding_duplicates.group_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == {i: (counts[i], group[i]) for i in group}
    assert len(found) == len(rows)


def test_pairs_at_the_limit_are_mostly_found(spark):
    """Pairs with a cosine of 0.93 to 0.94 are the hardest; at least nine in ten must be found."""
    rng = np.random.default_rng(2)
    a, noise = rng.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosine = rng.uniform(0.9301, 0.94, (1500, 1))
    b = cosine * a + np.sqrt(1 - cosine**2) * noise
    rows = [(i, x.tolist(), 0, None) for i, x in enumerate(np.concatenate([a, b]))]
    found = embedding_duplicates.group_embeddings(spark.createDataFrame(rows, SCHEMA)).filter("n_links = 1 AND component_id = vec_id % 1500").count()
    assert found / 3000 >= 0.9


def test_no_vectors(spark):
    assert embedding_duplicates.group_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
