"""The shared work folder comes from the session, with a local fallback."""

from __future__ import annotations

from unittest import mock

from arrears.session import work_dir


def test_work_dir_uses_the_checkpoint_setting(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_work_dir_falls_back_without_changing_settings(spark):
    conf_type = type(spark.conf)
    real_get = conf_type.get

    def hidden(self, key, default=None):
        return None if key == "spark.checkpoint.dir" else real_get(self, key, default)

    with mock.patch.object(conf_type, "get", hidden):
        first, second = work_dir(spark), work_dir(spark)
    assert first and first == second
