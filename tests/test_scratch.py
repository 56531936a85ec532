"""Tests for scratch storage, session defaults and concurrent jobs."""

from pathlib import Path

import pytest

from sectorpulse import filesystem
from sectorpulse.scratch import materialize_and_clean_up, materialize, scratch_scope
from sectorpulse.session import defaults, run_concurrently
from tests.faults import InjectedError


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "lasting")
    with scratch_scope():
        run_concurrently(spark, [lambda: materialize(spark.range(3), "passing")] * 2)
        assert len(list(checkpoint_dir.glob("passing-*"))) == 2
    assert not list(checkpoint_dir.glob("passing-*"))
    assert outer_df.count() == 3


def test_cleanup_removes_intermediate_tables_and_keeps_result(spark):
    result_df = materialize_and_clean_up(
        lambda: materialize(materialize(spark.range(3), "step"), "step"), "result"
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("step-*"))
    assert result_df.count() == 3


def test_create_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.create_temp_dir(spark, str(tmp_path))


def test_defaults_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaults(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    def fail():
        raise InjectedError

    counts = []
    with pytest.raises(InjectedError):
        run_concurrently(spark, [fail, lambda: counts.append(spark.range(3).count())])
    assert counts == [3]
