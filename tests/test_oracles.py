"""Every query with a DuckDB statement returns the same rows as that statement.

The statements state each result over the raw input tables independently of
the Spark code; they run on the sf0.01 tables and on the small table copies
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from loglens import jobs
from loglens.plans import sql
from tests.compare import assert_same_rows
from tests.conftest import data_root

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_statement(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    result = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(result, data_dir, sql.statement(name))
