"""Outputs are replaced as a whole or not at all."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from registry_geo.sinks.parquet import (
    NothingPublishedError, new_version, publish, read_output, superseded_versions, write_replacing, write_table)


def test_replaces_its_own_output_and_absent_or_empty_folders(spark, tmp_path):
    target = str(tmp_path / "out")
    write_replacing(spark.range(5), target)
    write_replacing(spark.range(2).selectExpr("id", "id % 2 AS part"), target, ["part"])
    assert sorted(r.id for r in read_output(spark, target).collect()) == [0, 1]
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(NothingPublishedError):
        read_output(spark, str(empty))
    write_replacing(spark.range(1), str(empty))
    assert read_output(spark, str(empty)).count() == 1


def test_leaves_other_files_alone(spark, tmp_path):
    # A made-up file standing for data the sink did not write.
    (tmp_path / "keep.txt").write_text("not a table\n")
    write_replacing(spark.range(3), str(tmp_path))
    write_replacing(spark.range(4), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "not a table\n"
    assert read_output(spark, str(tmp_path)).count() == 4


def test_replaces_its_output_where_success_markers_are_off(spark, tmp_path):
    target = str(tmp_path / "unmarked")
    frame = spark.range(4).selectExpr("id", "id % 2 AS part")
    write_replacing(frame, target, ["part"])
    for folder, _, files in os.walk(target):
        if "_SUCCESS" in files:
            os.remove(f"{folder}/_SUCCESS")
    write_replacing(frame.where("id = 3"), target, ["part"])
    assert [r.id for r in read_output(spark, target).collect()] == [3]


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_a_stopped_write_leaves_the_earlier_output(spark, tmp_path, partition_by):
    target = str(tmp_path / "out")
    frame = spark.range(0, 8, numPartitions=4).selectExpr("id", "id % 2 AS part")
    write_replacing(frame, target, partition_by)
    # The other tasks finish their files before or while one fails.
    broken = frame.withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("stopped")).cast("long")).otherwise(-1))
    with pytest.raises(Exception, match="stopped"):
        write_replacing(broken, target, partition_by)
    assert sorted(r.id for r in read_output(spark, target).collect()) == list(range(8))


def test_tables_of_one_version_are_replaced_together(spark, tmp_path):
    folder = str(tmp_path)
    first, second = new_version(folder), new_version(folder)
    for name in ("a", "b", "c"):
        write_table(spark.range(1), f"{first}/{name}")
    publish(spark, folder, first, ["a", "b", "c"])
    write_table(spark.range(2), f"{second}/a")
    write_table(spark.range(2), f"{second}/b")
    sizes = lambda: [read_output(spark, folder, name).count() for name in ("a", "b", "c")]
    assert sizes() == [1, 1, 1] and superseded_versions(spark, folder) == []
    publish(spark, folder, second, ["a", "b"])
    assert sizes() == [2, 2, 1]
    assert superseded_versions(spark, folder) == [f"{first}/a", f"{first}/b"]
