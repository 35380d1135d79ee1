"""The shared folder of a session."""

from __future__ import annotations

import os

import pytest

from catalogmatch import session


def test_many_folders_lie_beside_each_other(spark):
    root = session.shared_dir(spark)
    folders = {session.new_folder(spark, "part") for _ in range(500)}
    assert len(folders) == 500 and session.shared_dir(spark) == root
    assert {os.path.dirname(f) for f in folders} == {root}


def test_only_own_folders_are_removed(spark, tmp_path):
    path = session.new_folder(spark, "part")
    spark.range(3).write.parquet(path)
    session.remove_folder(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))
    with pytest.raises(ValueError):
        session.remove_folder(spark, str(tmp_path))
    assert tmp_path.exists()
