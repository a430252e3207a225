"""Quote, formulary and request analytics against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from rxcost.plans import formulary
from tests.compare import assert_same


def test_added_formulary_version_overlaps(spark, sf_dir, duck):
    assert_same(formulary.formulary_version_overlaps(spark, sf_dir), duck, formulary.VERSION_OVERLAPS_SQL)
