"""Shared storage locations come from the session, never from a local temp folder."""

from __future__ import annotations

import re

from basketlens.session import RECOMMENDED_CONF, checkpoint_root, unique_name, work_path


def test_work_paths_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_path(spark, "quarantine"), work_path(spark, "quarantine")
    assert a.startswith(root + "/basketlens/quarantine-") and a != b


def test_unique_names_are_catalog_safe():
    names = {unique_name("top_categories") for _ in range(50)}
    assert len(names) == 50
    assert all(re.fullmatch(r"top_categories_[0-9a-f]{10}", n) for n in names)


def test_recommended_conf_turns_on_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
