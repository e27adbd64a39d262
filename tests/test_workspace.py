"""Work folders that are removed once a job's result is written."""

import os

import pytest

from changelake.workspace import new_work_dir, passing_tables


def test_only_folders_made_inside_are_removed(spark):
    def table(name):
        path = new_work_dir(spark, name)
        spark.range(3).write.parquet(path)
        return path

    before = table("before")
    with passing_tables(spark):
        kept = before + "-result"
        outer = table("outer")
        with pytest.raises(ValueError), passing_tables(spark):
            inner = table("inner")
            raise ValueError
        assert os.path.exists(outer) and not os.path.exists(inner)
        spark.read.parquet(outer).write.parquet(kept)
    after = table("after")
    assert [os.path.exists(p) for p in (before, outer, kept, after)] == [True, False, True, True]
