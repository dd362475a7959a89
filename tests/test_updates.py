"""Tests for incremental refresh correctness across batches, interruptions and replays."""

import random

import pytest

from parapet.cli import find_jobs
from parapet.sources import folders
from tests.awkward import generate_edge_case_tables, write_table, write_tables
from tests.brute.expected import EXPECTED
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("order", ["received", "delivered", "shuffled"])
def test_refresh_handles_late_and_duplicate_changes_for_any_month(
    spark, worlds, tmp_path, order
):
    tables = generate_edge_case_tables()
    changes = tables.pop("building_changes")
    if order == "received":
        changes.sort(key=lambda change: change["received_at"])
    elif order == "shuffled":
        random.Random(2).shuffle(changes)
    for received_changes in changes[:60], changes[:-30], changes:
        data_dir = write_tables(
            tmp_path / str(len(received_changes)),
            **tables,
            building_changes=received_changes,
        )
        result_df = find_jobs()["heat_incremental_refresh"](
            spark, data_dir, str(tmp_path / "out")
        )
    assert_rows_equal(
        result_df, EXPECTED["heat_incremental_refresh"](worlds("awkward"))
    )


@pytest.mark.parametrize("table", ["buildings", "totals"])
def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, worlds, tmp_path, monkeypatch, table
):
    refresh = find_jobs()["heat_incremental_refresh"]
    world = worlds("awkward")
    mark_finished = folders.mark_finished

    def fail_on_second_delta(session, folder):
        if f"{table}/delta=2" in folder:
            raise InterruptedError
        mark_finished(session, folder)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "mark_finished", fail_on_second_delta)
        refresh(spark, world.data_dir, str(tmp_path))
    refresh(spark, world.data_dir, str(tmp_path))
    files_before_rerun = set(tmp_path.rglob("*"))
    assert_rows_equal(
        refresh(spark, world.data_dir, str(tmp_path)),
        EXPECTED["heat_incremental_refresh"](world),
    )
    assert set(tmp_path.rglob("*")) == files_before_rerun
