"""References between columns, found from small tables made up for the tests."""

from __future__ import annotations

import pytest

from conftest import data_dir
from saldo.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_finds_the_declared_references(spark, folder):
    found = {(r.child, r.parent): r.missing_rows for r in jobs.undeclared_references(spark, data_dir(folder)).collect()}
    declared = jobs.check_foreign_keys(spark, data_dir(folder)).collect()
    hits = [r for r in declared if (r.child, r.parent) in found]
    assert len(hits) >= 12
    assert all(found[r.child, r.parent] == r.missing_rows for r in hits)
