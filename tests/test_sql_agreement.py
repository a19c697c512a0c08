"""Every job that has SQL returns what its SQL returns, on two table sets:
the regular tables and the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same
from cohortkit.jobs import analysis, checks, ingest, trial
from cohortkit.jobs.sql import available, load_sql

JOB_MODULES = [analysis, trial, ingest, checks]


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, tables):
    root = f"{data_dir}/{tables}"
    assert_same(_job(name)(spark, root), load_sql(name), root)
