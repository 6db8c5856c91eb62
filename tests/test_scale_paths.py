"""The code paths taken at large scale, forced on small tables and compared with the SQL.

Dimensions are numbered over several partitions, no join may broadcast by size,
and hot keys are spread over few buckets.
"""

from __future__ import annotations

import functools
import os

import pytest

from clickstar import jobs
from clickstar.operators import keys
from clickstar.plans import clean_sql
from tests.helpers import assert_same_rows


@pytest.fixture()
def large_paths(spark, monkeypatch):
    monkeypatch.setattr(keys, "dense_keys", functools.partial(keys.dense_keys, partitions=5))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_clean_with_few_buckets(spark, data_dir):
    from clickstar.plans import clean as clean_plan

    root = os.path.join(data_dir, "odd")
    clean = clean_plan.clean_events(jobs._raw(spark, root), jobs._countries(spark, root), buckets=3)
    assert_same_rows(clean, clean_sql.CLEAN_EVENTS, root)
