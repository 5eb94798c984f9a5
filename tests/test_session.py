"""Session helpers: the shared work folder, and how objects are dealt to tasks."""

import os

import pytest

from builders import document_object, envelope, listing
from reelmetrics.functions.dates import validate_run_date
from reelmetrics.session import checkpoint_root, new_workspace, temporary_workspace
from reelmetrics.sources import raw_zone as RZ


def test_work_folders_live_under_the_configured_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_objects_are_dealt_out_only_when_asked(spark):
    zone = listing(spark, [document_object("2024-03-08", envelope(i)) for i in range(20)]).coalesce(1)
    assert RZ.scan_objects(zone).rdd.getNumPartitions() == 1
    assert RZ.scan_objects(zone, parse_partitions=5).rdd.getNumPartitions() == 5
    spark.conf.set(RZ.PARSE_PARTITIONS, "3")
    try:
        assert RZ.scan_objects(zone, "2024-03-08").rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(RZ.PARSE_PARTITIONS)


def test_temporary_work_folders_are_removed(spark):
    with temporary_workspace(spark, "job") as path:
        spark.range(3).write.parquet(path)
        assert spark.read.parquet(path).count() == 3
    assert not os.path.exists(path.removeprefix("file:"))


@pytest.mark.parametrize("bad", ["../x", "2024-3-8", "2024-02-30", "2024-03-08/..", "", None])
def test_run_dates_are_validated(bad):
    with pytest.raises((ValueError, TypeError)):
        validate_run_date(bad)
    assert validate_run_date("2024-02-29") == "2024-02-29"
