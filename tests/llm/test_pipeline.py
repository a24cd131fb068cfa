"""The whole corpus pipeline on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "This line of a menu stands on every page of the site."


def prose(seed: int, n: int = 80) -> str:
    return " ".join(f"w{(seed * 131 + i * i * 7 + i) % 9973}" for i in range(n))


def test_stages_drop_what_they_are_for(spark, tmp_path):
    passage = prose(777, 12)
    texts = {i: f"{prose(i)}\n{SHARED}" for i in range(8)}
    texts |= {20: prose(20), 21: prose(20), 30: f"{prose(30)} {passage} {prose(31)}", 40: "too short", 41: None, 42: "", 43: "again and " * 200, 50: prose(50, 9_000)}
    rows = [(i, t, "en" if i % 2 else None, None, None if t is None else len(t)) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame([*rows, rows[0]], SCHEMA),
        "labels": spark.createDataFrame([(0, 1, 0), (40, 0, None), (None, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage), (2, None), (None, "")], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    docs, left = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == tables["documents"].columns
        left.append({r.doc_id: r for r in docs.collect()})
    good = set(range(8)) | {20, 21, 30, 50}
    assert [set(part) for part in left] == [good, good, good - {21}, good - {21, 30}]
    assert [i for i in range(8) if SHARED in left[1][i].text] == [7]
    assert all(r.n_chars == len(r.text) for r in left[1].values())

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in encoded) == sorted(good - {21, 30}) and all(r.token_ids for r in encoded)


def test_empty_tables_pass_through(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_report_counts_what_each_stage_removes(spark, tmp_path):
    """Documents here are made up: one too short, a shared line, a copy, and a benchmark passage."""
    passage = prose(777, 12)
    texts = [f"{prose(i)}\n{SHARED}" for i in range(3)] + [prose(20), prose(20), f"{prose(30)} {passage}", "too short", None]
    rows = [(i, t, "en", None if i < 3 else "web", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.stage, r.source): (r.docs, r.docs_removed, r.chars_removed) for r in corpus_pipeline.report(spark, str(tmp_path)).collect()}
    assert got == {
        ("quality rules", None): (3, 0, 0), ("quality rules", "web"): (5, 2, len("too short")),
        ("line dedup", None): (3, 0, 2 * len(SHARED) + 2), ("line dedup", "web"): (3, 0, 0),
        ("near-duplicates", None): (3, 0, 0), ("near-duplicates", "web"): (3, 1, len(texts[4])),
        ("decontamination", None): (3, 0, 0), ("decontamination", "web"): (2, 1, len(texts[5])),
    }
