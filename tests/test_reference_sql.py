"""Each query with a reference statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from vendalake.operators.sql import available, reference_sql
from vendalake.plans import runs


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    got = getattr(runs, name)(spark, tables_dir).collect()
    want = duck(tables_dir).execute(reference_sql(name)).fetchall()
    assert_same(got, want)
