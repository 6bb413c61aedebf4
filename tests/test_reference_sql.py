"""Every query with reference SQL returns the same rows as the SQL run in DuckDB.

Runs on the medium sample and on the small sample of odd rows (nulls,
repeated rows, repeated keys); the streaming jobs run on the smallest sample.
"""

from __future__ import annotations

import os

import pytest

from dbpulse import jobs
from dbpulse.plans import sql as reference_sql
from tests.compare import compare

QUERIES = reference_sql.all_queries()
BATCH = sorted(n for n in QUERIES if not n.startswith("stream_"))
STREAMS = sorted(n for n in QUERIES if n.startswith("stream_"))


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    problems = compare(getattr(jobs, name)(spark, data_dir), data_dir, QUERIES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql_on_odd_rows(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    if not os.path.isdir(data_dir):
        pytest.skip("no odd-rows sample")
    problems = compare(getattr(jobs, name)(spark, data_dir), data_dir, QUERIES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_drains_to_batch_result(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    problems = compare(getattr(jobs, name)(spark, data_dir), data_dir, QUERIES[name])
    assert not problems, "\n".join(problems)
