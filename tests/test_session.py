from pathlib import Path
from unittest import mock

import pytest

from instep import SyncError
from instep.scratch import (
    CHECKPOINT_DIR_SETTING,
    checkpoint,
    loop_storage,
    scratch_path,
    get_checkpoint_dir,
)
from instep.session import run_concurrently


def test_scratch_path_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_DIR_SETTING, str(tmp_path))
    assert Path(scratch_path(spark, "rows")).parent == tmp_path


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(SyncError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)


def test_loop_storage_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    with loop_storage(spark) as store:
        checkpointed_df = checkpoint(store(store(spark.range(5)).where("id > 2")))
        paths_before_cleanup = set(checkpoint_dir.rglob("*"))
    removed_paths = paths_before_cleanup - set(checkpoint_dir.rglob("*"))
    assert removed_paths and all("/loop-" in str(path) for path in removed_paths)
    assert checkpointed_df.count() == 2


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
