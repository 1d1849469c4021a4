"""Each table query equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from quotelens.plans import lines, records, stages


def _statements():
    found = []
    for module in (records, lines, stages):
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                query = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(query) and query.__module__ == module.__name__:
                    found.append(pytest.param(query, getattr(module, attr), id=attr[:-4].lower()))
    return found


@pytest.mark.parametrize("query, sql", _statements())
@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_query_equals_statement(spark, request, dataset, query, sql):
    base_dir = request.getfixturevalue(dataset)
    assert_same(query(spark, base_dir), base_dir, sql)
