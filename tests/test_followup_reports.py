"""Follow-up jobs against their reference SQL, on regular and odd data."""

from __future__ import annotations

import os

import pytest

from arrears.plans import followup
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(followup.REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    rows = getattr(followup, name)(spark, data_dir)
    assert not rows.isEmpty()
    assert_same(rows, data_dir, followup.REFERENCE_SQL[name])
