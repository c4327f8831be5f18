"""Tables in parts: merges by key, untouched parts, and loads that stop midway."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from ledgerlens.sources.parted_table import last_commit, merge_by_key, read_parts

ROW = "k long, v string"


def rows_of(spark, path, **options):
    return sorted(tuple(r) for r in read_parts(spark, path, spark.createDataFrame([], ROW).schema, **options).collect())


def test_insert_or_ignore(spark, tmp_path):
    target = str(tmp_path / "t")
    batch = spark.createDataFrame([(1, "b"), (1, "a"), (2, "z")], ROW)
    assert merge_by_key(batch, target, "k") == 2
    assert merge_by_key(batch, target, "k") == 0 and last_commit(spark, target) == 1
    assert merge_by_key(spark.createDataFrame([(2, "changed"), (3, "c")], ROW), target, "k") == 1
    assert rows_of(spark, target) == [(1, "a"), (2, "z"), (3, "c")]
    assert rows_of(spark, target, commit=1) == [(1, "a"), (2, "z")]
    assert merge_by_key(spark.createDataFrame([(None, "x")], ROW), target, "k") == 0
    assert merge_by_key(batch, target, "k", reset=True) == 2 and rows_of(spark, target) == [(1, "a"), (2, "z")]
    assert merge_by_key(batch.limit(0), str(tmp_path / "none"), "k") == 0 and rows_of(spark, str(tmp_path / "none")) == []


def test_a_load_rewrites_only_the_parts_it_changes(spark, tmp_path):
    target = str(tmp_path / "t")
    merge_by_key(spark.createDataFrame([(k, "old") for k in range(200)], ROW), target, "k", buckets=8)
    before = set(os.listdir(f"{target}/data"))
    assert merge_by_key(spark.createDataFrame([(5, "new"), (6, "alike")], ROW), target, "k", version="v") == 0  # "new" < "old"
    assert merge_by_key(spark.createDataFrame([(5, "older"), (6, "alike")], ROW), target, "k", version="v", buckets=99) == 1
    (folder,) = set(os.listdir(f"{target}/data")) - before
    assert len([f for f in os.listdir(f"{target}/data/{folder}") if f.startswith("_part=")]) == 1
    assert rows_of(spark, target) == sorted([(k, "old") for k in range(200) if k != 5] + [(5, "older")])


def test_a_stopped_load_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    merge_by_key(spark.createDataFrame([(1, "a")], ROW), target, "k")
    write = DataFrameWriter.parquet

    def stops_before_the_commit(self, path, *args, **options):
        if "/commits/" in path:
            raise OSError("stopped")
        return write(self, path, *args, **options)

    more = spark.createDataFrame([(1, "b"), (2, "b")], ROW)
    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stops_before_the_commit)
        with pytest.raises(OSError):
            merge_by_key(more, target, "k", version="v")
    assert rows_of(spark, target) == [(1, "a")]
    assert merge_by_key(more, target, "k", version="v") == 2 and rows_of(spark, target) == [(1, "b"), (2, "b")]
