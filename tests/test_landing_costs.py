"""Test the filesystem footprint of ingesting many small files. All records are synthetic."""

from datetime import datetime

import pytest

from reelmart.runtime.files import Draft, Folder
from reelmart.runtime.session import get_shuffle_partitions
from reelmart.sources.replay import FileReplay
from tests.support import create_df

JAN = datetime(2024, 1, 1)
ARCHIVE_SCHEMA = (
    "source_name string, source_modified_date timestamp_ntz, arrived_at timestamp_ntz, "
    "file_text string"
)


def make_file_replay(spark, path, file_contents: dict[str, str | None]) -> FileReplay:
    archive = create_df(
        spark,
        [(name, JAN, JAN, text) for name, text in file_contents.items()],
        ARCHIVE_SCHEMA,
    )
    return FileReplay(archive, Folder(spark, str(path)))


def test_replay_does_not_create_a_directory_per_file(spark, tmp_path):
    make_file_replay(
        spark, tmp_path, {f"{n}.json": f"[{n}]" for n in range(100)}
    ).deliver("all")
    entries = list((tmp_path / "all").rglob("*"))
    assert sum(entry.is_dir() for entry in entries) <= get_shuffle_partitions(spark)
    assert sum(entry.is_file() for entry in entries) == 100


def test_replay_rejects_directory_not_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Draft, "absolute_path", lambda draft: str(tmp_path / "unshared")
    )
    with pytest.raises(Exception, match="must share the folder"):
        make_file_replay(spark, tmp_path, {"a.json": "[]"}).deliver("all")
    assert not (tmp_path / "all").exists() and not (tmp_path / "unshared").exists()
