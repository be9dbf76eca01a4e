"""Each batch job equals its reference SQL run by DuckDB on the same tables."""

import os

import pytest

from tests.oracle import diff, duck, duck_rows, reference_sql, spark_rows
from tests.queries import BATCH, STREAMING


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in BATCH if reference_sql(n)))
def test_batch_job_matches_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    got = spark_rows(BATCH[name](spark, tables))
    want = duck_rows(duck(tables), reference_sql(name))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(n for n in STREAMING if reference_sql(n)))
def test_streaming_job_matches_sql(spark, sf001, name):
    got = spark_rows(STREAMING[name](spark, sf001))
    want = duck_rows(duck(sf001), reference_sql(name))
    assert got == want, diff(got, want)
