"""Every named query that has reference SQL returns exactly its rows, on the
small scale tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from cardlake import queries, sql
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    result = getattr(queries, name)(spark, root)
    assert_same(result, root, sql.load(name))
