"""Every report with an exactly defined result equals its reference SQL, on the
small scale and on the folder of odd rows (nulls, repeated rows, repeated keys)."""

import pytest

from pasalista.plans import reports
from pasalista.plans.reference_sql import REFERENCE_SQL
from tests import oracle


@pytest.fixture(scope="module")
def cons(small_dir, odd_dir):
    return {"small": oracle.duck(small_dir), "odd": oracle.duck(odd_dir)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_sql(spark, cons, small_dir, odd_dir, which, name):
    folder = small_dir if which == "small" else odd_dir
    result = getattr(reports, name)(spark, folder)
    assert oracle.diff(result, cons[which], REFERENCE_SQL[name]) is None
