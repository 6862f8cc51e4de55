"""Change sets applied to small tables and to a whole release."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.errors import PySparkException
from plantrisk.plans import releases as R
from plantrisk.sources import lake
from plantrisk.sources.raw import RawTables

COLUMNS = "v string, k string, w string"


def test_a_failed_update_leaves_the_releases_as_they_were(spark, sf0001):
    root = tempfile.mkdtemp(prefix="plantrisk-test-")
    old, changes = os.path.join(root, "old"), os.path.join(root, "changes")
    raw = RawTables.load(spark, sf0001)
    R.export_release(spark, raw, old)
    R.export_release(spark, raw.as_of("2024-01-01"), os.path.join(root, "past"))
    R.release_changes(spark, os.path.join(root, "past"), old, changes)
    before = lake.current(spark, old)
    with pytest.raises(PySparkException, match="does not fit"):
        R.update_release(spark, old, changes, old)  # made from the past release, not from this one
    assert lake.current(spark, old) == before
