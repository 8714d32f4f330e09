"""Tests for atomic folder commits, metadata files and session tuning."""

from pathlib import Path

import pytest

from feedworks import session, storage


def write_file(folder: str) -> None:
    path = Path(folder.removeprefix("file:"))
    path.mkdir(parents=True)
    (path / "new").write_text("new")


def test_commit_folder_is_atomic(spark, tmp_path):
    def write_then_fail(folder):
        write_file(folder)
        assert not (tmp_path / "target").exists()
        raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError, match="made-up failure"):
        storage.commit_folder(spark, str(tmp_path / "target"), write_then_fail)
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == []
    storage.commit_folder(spark, str(tmp_path / "target"), write_file)
    assert (tmp_path / "target" / "new").exists()


def test_commit_folder_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "target").mkdir()
    (tmp_path / "target" / "old").write_text("old")
    with pytest.raises(FileExistsError):
        storage.commit_folder(spark, str(tmp_path / "target"), write_file)
    assert [path.name for path in (tmp_path / "target").iterdir()] == ["old"]


def test_get_or_create_metadata_keeps_first_value(spark, tmp_path):
    metadata_path = str(tmp_path / "folder" / "note.json")
    assert storage.read_metadata(spark, metadata_path) is None
    assert [
        storage.get_or_create_metadata(spark, metadata_path, lambda: {"é": value})
        for value in (1, 2)
    ] == [{"é": 1}] * 2


def test_small_file_tuning_respects_and_restores_session_config(spark):
    explicit_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with session.overridden(spark, {explicit_key: 77}), session.tuned_for_small_files(
        spark
    ):
        assert (
            spark.conf.get(explicit_key) == "77"
            and spark.conf.get(unset_key, None) is not None
        )
    assert (
        spark.conf.get(explicit_key, None) is None
        and spark.conf.get(unset_key, None) is None
    )
