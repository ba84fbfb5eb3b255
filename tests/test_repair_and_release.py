"""Repairs of an unchecked warehouse and the release of quarantined lines, and that doing either again changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from blotter.operators.merge import MergeError, upsert
from blotter.plans.release import release_quarantine
from blotter.plans.repair import repair_load


def test_merge_refuses_a_key_twice(spark):
    target = spark.createDataFrame([(1, 2)], "district_id_pk int, area_id_fk int")
    with pytest.raises(MergeError):
        upsert(target, spark.createDataFrame([(1, 3), (1, 4)], target.schema), ["district_id_pk"])
