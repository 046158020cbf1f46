"""Cases reports against their reference SQL, on regular and odd data."""

from __future__ import annotations

import os

import pytest

from arrears.plans import cases
from tests.oracle import assert_same

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(cases.REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    assert_same(getattr(cases, name)(spark, data_dir), data_dir, cases.REFERENCE_SQL[name])
