"""Every query that has reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from conftest import data_dir
from eventstats.plans import queries, reference_sql

CHECKED = sorted(n[:-4].lower() for n in dir(reference_sql)
                 if n.endswith("_SQL") and hasattr(queries, n[:-4].lower()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, folder, name):
    con = duck(folder)
    assert_same(getattr(queries, name)(spark, folder), con, getattr(reference_sql, name.upper() + "_SQL"))


def test_every_checked_query_is_listed():
    assert len(CHECKED) >= 45
