"""Every dataset with a DuckDB statement of its result matches it on the sample tables."""

from __future__ import annotations

import os

import pytest

from plantrisk import catalog
from plantrisk.plans import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_rows, rows_of

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, name, root):
    folder = os.path.join(data_dir(), root)
    fn = getattr(catalog, name)
    assert_same_rows(rows_of(fn(spark, folder)), duck_rows(folder, reference_sql.load(name)), f"{name}@{root}")
