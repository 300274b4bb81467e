"""Each job with reference SQL returns what DuckDB computes from the same tables."""

import pytest

from statpanel.plans import jobs
from statpanel.plans.reference import reference_sql
from tests.compare import diff, duck, duck_rows, rows_of

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, folder):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, root)
    cols, want = duck_rows(duck(root), SQL[name])
    assert got.columns == cols
    have = rows_of(got)
    assert have == want, diff(have, want)
