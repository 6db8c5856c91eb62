"""Physical plans: filters and projections reach the scan, no Python evaluation, no
cartesian products, and cleaning shuffles the events once."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from clickstar import jobs
from clickstar.plans.star import fact_rows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_time_filter_is_pushed_to_the_scan(spark, root):
    text = plan_text(jobs.filter_time_range(spark, root))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in text


def test_name_filter_is_pushed_to_the_scan(spark, root):
    assert "EqualTo(event,search)" in plan_text(jobs.filter_event_name(spark, root))


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(jobs.first_known_user(spark, root))
    assert "ReadSchema: struct<event:string,time:timestamp_ntz,unique_visitor_id:string,ha_user_id:string>" in text


@pytest.mark.parametrize("name", ["clean_events", "rank_visitor_events", "assign_windows", "serve_event_requests", "conflict_audit"])
def test_no_python_and_no_cartesian_product(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_cleaning_shuffles_the_events_once(spark, root):
    text = plan_text(jobs.clean_events(spark, root))
    full_row_exchanges = [
        line for line in text.splitlines()
        if line.startswith("Arguments: hashpartitioning(") and "REPARTITION_BY_COL" in line
    ]
    assert len(full_row_exchanges) == 1, full_row_exchanges
