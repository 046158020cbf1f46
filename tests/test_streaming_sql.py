"""Streams, once caught up, against reference SQL over the whole tables."""

from __future__ import annotations

import os

import pytest

from arrears.plans import streaming
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(streaming.REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    assert_same(getattr(streaming, name)(spark, data_dir), data_dir,
                streaming.REFERENCE_SQL[name])
