"""Every job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from tallybook.plans import exports, feed, schedule_book
from tallybook.plans.reference import reference_names, reference_sql
from tests.reference_check import compare

JOBS = {}
for module in (feed, schedule_book, exports):
    for name in reference_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_batch_reference_has_a_job():
    streamed = {"postings_stream_upsert", "monthly_category_net_stream", "ingest_statements_stream"}
    assert set(reference_names()) - streamed == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    n_spark, n_duck, only_spark, only_duck = compare(JOBS[name](spark, base), base, reference_sql(name))
    assert (only_spark, only_duck) == ([], []), (n_spark, n_duck)
    assert n_spark == n_duck
