"""Every query with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from tarmac.plans import queries
from tarmac.plans.oracle import oracle_queries
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    got_df = getattr(queries, name)(spark, tables_dir)
    want = duck_rows(duck(tables_dir), ORACLES[name])
    got = spark_rows(got_df)
    assert [f.name for f in got_df.schema.fields] == [
        c[0] for c in duck(tables_dir).execute(ORACLES[name]).description
    ]
    assert_same_rows(got, want)
