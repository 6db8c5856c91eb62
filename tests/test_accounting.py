"""The refresh in recorded steps: stopped runs continue, and every landed row is accounted for."""

from __future__ import annotations

import os

import pytest

from clickstar.plans.accounting import account_for_events, refresh_in_steps
from clickstar.session import read_table
from clickstar.sources.ledger import Ledger, files_version

STEPS = ["raw", "quarantine", "clean", "warehouse", "reports"]


class StoppedLedger(Ledger):
    """Loses the run at the end of one step, before the step is recorded."""

    def __init__(self, spark, root, stop_in):
        super().__init__(spark, root)
        self.stop_in = stop_in

    def step(self, name, inputs, work):
        def lost(path):
            work(path)
            raise ConnectionError(name)

        return super().step(name, inputs, lost if name == self.stop_in else work)


def test_a_run_stopped_in_any_step_continues_there(spark, data_dir, scratch, capsys):
    root = os.path.join(data_dir, "odd")
    tables = [read_table(spark, root, name) for name in ("feed_responses", "country_codes", "holiday_rules")]
    for number, name in enumerate(STEPS):
        stopped = StoppedLedger(spark, os.path.join(scratch, "steps"), name)
        with pytest.raises(ConnectionError, match=name):
            refresh_in_steps(stopped, *tables)
        assert sorted(folder.split("-")[0] for folder in stopped.finished()) == sorted(STEPS[:number])
    resumed, whole = Ledger(spark, os.path.join(scratch, "steps")), Ledger(spark, os.path.join(scratch, "whole"))
    before = resumed.finished()
    steps = refresh_in_steps(resumed, *tables)
    assert set(before) < set(resumed.finished()) and refresh_in_steps(resumed, *tables) == steps
    counts = [sorted(map(str, account_for_events(run, refresh_in_steps(run, *tables)).collect())) for run in (resumed, whole)]
    assert counts[0] == counts[1] != []
    capsys.readouterr()
    account_for_events(resumed, steps).explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1  # the times, which are too many to broadcast


def test_only_steps_with_changed_inputs_are_done_again(spark, scratch):
    source, ledger, done = os.path.join(scratch, "source"), Ledger(spark, os.path.join(scratch, "steps")), []

    def run():
        first = ledger.step("first", [files_version(spark.read.schema("id long").parquet(source))], done.append)
        ledger.step("second", [first], done.append)
        ledger.step("other", ["unchanged"], done.append)

    spark.range(3).write.parquet(source)
    run()
    run()
    assert len(done) == 3
    spark.range(2).write.mode("append").parquet(source)
    run()
    assert [os.path.basename(path).split("-")[0] for path in done[3:]] == ["first", "second"]
