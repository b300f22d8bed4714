"""Tests for where intermediate results are staged and for helpers restoring session state."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from marketbars.sources.files import HadoopFolder
from marketbars.sources.workspace import (
    cached,
    session_setting,
    short_lived_stages,
    run_concurrently,
    stage,
    new_work_folder,
)


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_folder_uses_configured_checkpoint_dir():
    assert new_work_folder(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/m")


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(make_fake_cluster_session({}), "x")


def test_staged_table_is_read_from_files(spark):
    staged_df = stage(spark.range(5), "numbers")
    assert staged_df.inputFiles() and staged_df.count() == 5


def test_short_lived_stages_deletes_only_tables_staged_inside_block(spark):
    (retained_file,) = stage(spark.range(1, numPartitions=1), "lasting").inputFiles()
    with short_lived_stages(spark):
        (temp_file,) = run_concurrently(
            spark, lambda: stage(spark.range(1, numPartitions=1), "passing")
        )[0].inputFiles()
    assert [Path.from_uri(file).exists() for file in (retained_file, temp_file)] == [
        True,
        False,
    ]


def test_existing_folder_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopFolder(spark, str(tmp_path)).create_for_this_run()


def test_cached_unpersists_only_dataframes_it_cached(spark):
    with cached(spark.range(3)) as outer_df:
        with cached(outer_df):
            pass
        assert outer_df.is_cached
    assert not outer_df.is_cached


def test_session_setting_is_restored_after_error(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session_setting(spark, key, 77):
        raise KeyError(key)
    assert spark.conf.get(key) == original_value
